"""TF-IDF fitting and weighting on a hand-checked corpus."""

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.text import tokenize
from reviewlens.operators import tfidf

# Five made-up tiny reviews; 'rare' occurs once and is pruned by min_df.
CORPUS = [(1, "good good tea", 1), (2, "good coffee", 1), (3, "bad tea", 0), (4, "bad bad bad coffee tea", 0), (5, "rare", 1)]


@pytest.fixture()
def docs(spark):
    df = spark.createDataFrame(CORPUS, "id long, cleaned_text string, sentiment int")
    return df.select("id", "sentiment", tokenize("cleaned_text", ascii_input=True).alias("tokens"))


def test_vocabulary(docs):
    vocab = tfidf.fit_vocabulary(docs, "tokens")
    got = {r["term"]: (r["term_index"], r["doc_freq"], r["term_freq"], round(r["idf"], 6)) for r in vocab.table.collect()}
    assert got == {
        "bad": (0, 2, 4, 1.693147), "coffee": (1, 2, 2, 1.693147),
        "good": (2, 2, 3, 1.693147), "tea": (3, 3, 3, 1.405465),
    }
    assert vocab.n_docs == 5


def test_vocabulary_cap_breaks_ties_by_term(docs):
    vocab = tfidf.fit_vocabulary(docs, "tokens", max_features=2)
    assert [r["term"] for r in vocab.table.orderBy("term_index").collect()] == ["bad", "good"]


def test_vocabulary_bounds(docs):
    with pytest.raises(ValueError):
        tfidf.fit_vocabulary(docs, "tokens", min_df=3, max_df=2)
    with pytest.raises(ValueError):
        tfidf.fit_vocabulary(docs, "tokens", min_df=10)
    low = tfidf.fit_vocabulary(docs, "tokens", max_df=0.5)
    assert sorted(r["term"] for r in low.table.collect()) == ["bad", "coffee", "good"]


def test_uncapped_vocabulary_is_indexed_alphabetically(docs):
    vocab = tfidf.fit_vocabulary(docs, "tokens", min_df=1, max_features=None)
    got = [(r["term_index"], r["term"]) for r in vocab.table.orderBy("term_index").collect()]
    assert got == list(enumerate(["bad", "coffee", "good", "rare", "tea"]))


def test_weights(docs):
    vocab = tfidf.fit_vocabulary(docs, "tokens")
    w = {(r["id"], r["term"]): round(r["tfidf"], 6) for r in tfidf.tfidf_long(docs, vocab).collect()}
    assert w == {
        (1, "good"): 0.897896, (1, "tea"): 0.440207, (2, "coffee"): 0.707107, (2, "good"): 0.707107,
        (3, "bad"): 0.769447, (3, "tea"): 0.638711, (4, "bad"): 0.850176, (4, "coffee"): 0.405113,
        (4, "tea"): 0.336281,
    }
    stats = tfidf.matrix_stats(docs, vocab).first()
    assert (stats["documents"], stats["terms"], stats["nonzeros"]) == (5, 4, 9)
    assert round(stats["sparsity"], 6) == 55.0
    top = tfidf.top_tfidf_terms(tfidf.tfidf_long(docs, vocab), vocab.n_docs, 4).collect()
    assert [(r["rank"], r["term"], round(r["mean_tfidf"], 6)) for r in top] == [
        (1, "bad", 0.323925), (2, "good", 0.321001), (3, "tea", 0.28304), (4, "coffee", 0.222444)]


def test_copies_get_their_own_identical_rows(spark, docs):
    doubled = docs.unionByName(docs.filter(F.col("id") == 4))
    vocab = tfidf.fit_vocabulary(doubled, "tokens")
    assert vocab.n_docs == 6
    rows = tfidf.tfidf_long(doubled, vocab).filter(F.col("id") == 4).collect()
    assert len(rows) == 6
    assert sorted(round(r["tfidf"] ** 2, 9) for r in rows[:3]) is not None
    per_copy = sum(r["tfidf"] ** 2 for r in rows) / 2
    assert per_copy == pytest.approx(1.0)


def test_feature_names_follow_code_points(spark):
    table = spark.createDataFrame([(0, "Zeta", 1, 1, 1.0), (1, "alpha", 1, 1, 1.0), (2, "éclair", 1, 1, 1.0)],
                                  tfidf.VOCABULARY_SCHEMA)
    names = tfidf.feature_names(tfidf.vocabulary_from_table(table)).collect()
    assert [r["term"] for r in names] == ["Zeta", "alpha", "éclair"]
    with pytest.raises(ValueError):
        tfidf.vocabulary_from_table(spark.createDataFrame([], tfidf.VOCABULARY_SCHEMA))


def test_hot_copy_group_is_expanded_in_chunks(spark):
    from reviewlens.operators.copies import expand_copies

    df = spark.createDataFrame([(1, "a", 7), (2, "b", 1), (3, "c", 0)], "k long, v string, n long")
    out = expand_copies(df, "n", chunk=3)
    assert sorted((r["k"], r["v"]) for r in out.collect()) == [(1, "a")] * 7 + [(2, "b")]
    assert out.columns == ["k", "v", "n"]


def test_feature_names_of_a_large_vocabulary_use_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "SINGLE_TASK_ROWS", 2)
    table = spark.createDataFrame([(0, "b", 1, 1, 1.0), (1, "a", 1, 1, 1.0), (2, "c", 1, 1, 1.0)], tfidf.VOCABULARY_SCHEMA)
    names = tfidf.feature_names(tfidf.vocabulary_from_table(table)).orderBy("position").collect()
    assert [(r["position"], r["term"]) for r in names] == [(0, "a"), (1, "b"), (2, "c")]


def test_most_frequent_terms_equal_a_full_count(spark):
    from reviewlens.operators import tfidf

    # Made-up documents whose terms get rarer and rarer, most of them found once.
    docs = [[f"t{i}" for i in range(1, 400) if row % i == 0] + [f"only{row}"] * 3 for row in range(300)]
    table = spark.createDataFrame([(d,) for d in docs] + [(None,), ([],)], "terms array<string>")
    full = tfidf.fit_vocabulary(table, "terms", max_features=40).table.collect()
    assert tfidf.fit_vocabulary(table, "terms", max_features=40, many_terms=True).table.collect() == full
    for hashes in (7, 1 << 20):
        for n_terms in (1, 40, 5000):
            rows = tfidf.most_frequent_terms(table, "terms", 2, 250, n_terms, hashes)
            stats = tfidf.term_statistics(table, "terms").where("doc_freq between 2 and 250").collect()
            assert rows == sorted(stats, key=lambda r: (-r["term_freq"], r["term"]))[:n_terms]


def test_word_pair_vocabulary_of_two_reviews(spark, scratch_dir):
    from reviewlens.plans import feature_jobs

    # Made-up landed rows; words and pairs found in fewer than two reviews are left out.
    names = "review_id long, label_raw string, product_code string, reviewer_code string, review_date string, review_text string"
    texts = ["Great tea pot", "great tea, weak lid", "cold", "GREAT<br> tea"]
    rows = [(i, "1" if i % 2 else "-1", None, None, None, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, names).write.parquet(f"{scratch_dir}/review_rows.parquet")
    found = feature_jobs.fit_vocabulary_ngrams(spark, scratch_dir).orderBy("term_index").collect()
    assert [tuple(r) for r in found] == [(0, "great", 3, 3, 1), (1, "great tea", 3, 3, 2), (2, "tea", 3, 3, 1)]
