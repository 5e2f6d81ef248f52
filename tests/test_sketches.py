"""Approximate statistics stay within their stated error of brute-force exact values."""

from collections import Counter

from pyspark.sql import functions as F

from reviewlens.functions.text import clean_text, tokenize
from reviewlens.plans import evaluation_jobs, sketch_jobs


def exact_tokens(spark, sf):
    rows = spark.read.parquet(f"{sf}/review_rows.parquet")
    return [t for r in rows.select(tokenize(clean_text("review_text"), ascii_input=True).alias("t")).collect()
            for t in r["t"]]


def test_top_terms_and_distinct(spark, sf001):
    tokens = exact_tokens(spark, sf001)
    counts = Counter(tokens)
    total = len(tokens)
    c100 = sorted(counts.values(), reverse=True)[99]
    got = {r["term"]: r["est_count"] for r in sketch_jobs.approx_top_terms(spark, sf001).collect()}
    assert len(got) <= 100
    for term, est in got.items():
        assert abs(est - counts[term]) <= 0.001 * total
        assert counts[term] >= c100 - 0.002 * total
    for term, c in counts.items():
        if c > c100 + 0.002 * total:
            assert term in got
    d = sketch_jobs.approx_distinct_terms(spark, sf001).first()
    assert d["total_tokens"] == total
    assert abs(d["distinct_terms_estimate"] - len(counts)) <= 0.02 * len(counts)


def test_length_quantiles(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/review_rows.parquet").filter(F.col("review_text").isNotNull())
    lengths = sorted(len(r[0]) for r in rows.select("review_text").collect())
    n = len(lengths)
    for r in sketch_jobs.approx_text_length_quantiles(spark, sf001).collect():
        ranks = [i for i, v in enumerate(lengths, start=1) if v == r["length_estimate"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n


def test_doc_freq_and_auc(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/review_rows.parquet")
    vocab = {r["term"] for r in spark.read.parquet(f"{sf001}/saved_vocabulary.parquet").collect()}
    df = Counter()
    for r in rows.select(clean_text("review_text").alias("c")).collect():
        df.update({w for w in r["c"].split(" ") if w in vocab})
    n = rows.count()
    for r in sketch_jobs.approx_doc_freq(spark, sf001).collect():
        assert abs(r["doc_freq_estimate"] - df[r["term"]]) <= max(0.02 * df[r["term"]], 0.0005 * n)
    exact = evaluation_jobs.roc_auc(spark, sf001).first()["roc_auc"]
    approx = sketch_jobs.approx_roc_auc(spark, sf001).first()["roc_auc_estimate"]
    assert abs(exact - approx) <= 0.005
