"""Approximate statistics for very large review sets, each a single pass with mergeable sketches.

* top terms: DataSketches frequent-items sketch (``approx_top_k``), merged across tasks;
* distinct terms: HLL sketch (``hll_sketch_agg``);
* text length quantiles: ``percentile_approx`` (a bounded-rank-error sketch);
* document frequencies of a fixed vocabulary: per-task partial counts over at
  most V keys after a broadcast semi-join, which is already as cheap as a sketch;
* ROC AUC: scores rounded to 1e-6, so the running sums run over at most a
  million score bins however many rows are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_text, tokenize
from reviewlens.operators import evaluation as E
from reviewlens.operators import tfidf
from reviewlens.plans.evaluation_jobs import scored
from reviewlens.plans.feature_jobs import saved_vocabulary
from reviewlens.plans.inputs import review_rows

TOP_TERMS = 100
# Items tracked by the frequent-items sketch; its count error is about 3.5 / this share of all tokens.
TRACKED_ITEMS = 65_536
HLL_LG_K = 16


def _all_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = review_rows(spark, tables_dir)
    # An outer generator keeps the optimizer from re-running cleaning in an inferred filter.
    tokens = rows.select(F.explode_outer(tokenize(clean_text("review_text"), ascii_input=True)).alias("term"))
    return tokens.filter(F.col("term").isNotNull())


def approx_top_terms(spark: SparkSession, tables_dir: str, top_n: int = TOP_TERMS) -> DataFrame:
    tokens = _all_tokens(spark, tables_dir)
    top = tokens.agg(F.expr(f"approx_top_k(term, {top_n}, {TRACKED_ITEMS})").alias("top"))
    items = top.select(F.inline("top")).select(F.col("item").alias("term"), F.col("count").alias("est_count"))
    rank = F.row_number().over(Window.orderBy(F.col("est_count").desc(), F.col("term").asc()))
    return items.select("term", F.col("est_count").cast("bigint"), rank.cast("int").alias("rank"))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = _all_tokens(spark, tables_dir)
    return tokens.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("term", HLL_LG_K)).cast("bigint").alias("distinct_terms_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("total_tokens"),
    )


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = review_rows(spark, tables_dir).filter(F.col("review_text").isNotNull())
    qs = [0.5, 0.9, 0.99]
    est = rows.agg(F.percentile_approx(F.length("review_text"), qs, 10_000).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("length_estimate")))
    ).select(F.col("q").cast("double"), F.col("length_estimate").cast("bigint"))


def approx_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = saved_vocabulary(spark, tables_dir)
    rows = review_rows(spark, tables_dir)
    texts = rows.select(F.split(clean_text("review_text"), " ").alias("words"))
    freq = tfidf.document_frequencies(texts, vocab, "words")
    return freq.select("term_index", "term", F.col("doc_freq").alias("doc_freq_estimate"))


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    binned = scored(spark, tables_dir).withColumn("p1", F.round("p1", 6))
    return E.roc_auc(binned.persist()).select(F.col("roc_auc").alias("roc_auc_estimate"))
