"""Exact stratified quotas and the seeded splits."""

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import split as S


def test_quotas_small():
    quotas = {q.label: (q.train, q.test) for q in S.split_quotas({1: 7, 0: 3}, 0.2)}
    assert quotas == {1: (6, 1), 0: (2, 1)}


def test_quotas_reviews_scale():
    quotas = {q.label: (q.train, q.test) for q in S.split_quotas({1: 299, 0: 51}, 0.2)}
    assert quotas == {1: (239, 60), 0: (41, 10)}


@pytest.mark.parametrize("counts", [{1: 9, 0: 1}, {1: 1, 0: 1}, {}])
def test_quotas_errors(counts):
    with pytest.raises(ValueError):
        S.split_quotas(counts, 0.2)


def test_quota_ties_go_to_smaller_label():
    quotas = {q.label: q.train for q in S.split_quotas({0: 5, 1: 5, 2: 5}, 0.2)}
    assert sum(quotas.values()) == 12 and quotas == {0: 4, 1: 4, 2: 4}
    quotas = {q.label: q.train for q in S.split_quotas({0: 3, 1: 3}, 0.5)}
    assert quotas == {0: 2, 1: 1}


def rows(spark, n_pos, n_neg, copies=()):
    data = [(i, 1) for i in range(n_pos)] + [(10_000 + i, 0) for i in range(n_neg)]
    data += [(i, 1) for i in copies]
    return spark.createDataFrame(data, "id long, sentiment int")


def test_exact_split_sizes_and_determinism(spark, monkeypatch):
    df = rows(spark, 299, 51, copies=range(0, 40))
    counts = {1: 339, 0: 51}
    quotas = {q.label: q for q in S.split_quotas(counts, 0.2)}
    # Short digits take several histograms to find the cut.
    monkeypatch.setattr(S, "DIGIT_BITS", 4)
    out = S.stratified_split(df)
    got = {(r["sentiment"], r["split"]): r["n"] for r in out.groupBy("sentiment", "split").agg(F.count("*").alias("n")).collect()}
    for label, q in quotas.items():
        assert got[(label, "test")] == q.test and got[(label, "train")] == q.train
    assert out.count() == df.count()
    monkeypatch.undo()
    again = S.stratified_split(df.repartition(7))
    a = sorted((r["id"], r["split"]) for r in out.collect())
    b = sorted((r["id"], r["split"]) for r in again.collect())
    assert a == b


def test_exact_split_rejects_tiny_class(spark):
    with pytest.raises(ValueError):
        S.stratified_split(rows(spark, 9, 1))


def test_approx_split_bounds(spark):
    df = rows(spark, 3000, 800)
    out = S.approx_stratified_split(df)
    for label, n in ((1, 3000), (0, 800)):
        test = out.filter((F.col("sentiment") == label) & (F.col("split") == "test")).count()
        assert abs(test - 0.2 * n) <= 3 * math.sqrt(0.16 * n) + 1
    assert sorted(r[0] for r in out.select("id").collect()) == sorted(r[0] for r in df.select("id").collect())


def test_exact_split_with_a_large_copy_group(spark, monkeypatch):
    # One made-up review id repeated 60 times among 40 single reviews per class.
    data = [(i, 1) for i in range(40)] + [(1000 + i, 0) for i in range(40)] + [(7, 1)] * 60
    df = spark.createDataFrame(data, "id long, sentiment int")
    quotas = {q.label: q for q in S.split_quotas({1: 100, 0: 40}, 0.2)}
    for bits in (15, 5):
        monkeypatch.setattr(S, "DIGIT_BITS", bits)
        out = S.stratified_split(df)
        got = {(r["sentiment"], r["split"]): r["n"]
               for r in out.groupBy("sentiment", "split").agg(F.count("*").alias("n")).collect()}
        for label, q in quotas.items():
            assert got[(label, "test")] == q.test and got[(label, "train")] == q.train
        assert out.filter(F.col("id") == 7).count() == 61


def test_quota_ties_go_to_the_smaller_label():
    assert [q.train for q in S.split_quotas({-1: 2, 0: 5, 1: 29}, 0.2)] == [2, 4, 22]


def test_approx_split_divides_the_copies_of_one_id(spark):
    # One made-up id holds a third of all rows.
    df = rows(spark, 2000, 1).unionByName(spark.range(1001).selectExpr("7L id", "1 sentiment"))
    out = S.approx_stratified_split(df)
    test = out.filter("sentiment = 1 and split = 'test'").count()
    assert out.count() == df.count() and abs(test - 0.2 * 3001) <= 3 * math.sqrt(0.16 * 3001) + 1


def test_a_class_without_test_rows_and_a_cut_among_copies(spark):
    # Made-up rows: class -1 is too small for a test row, and class 0 has one id only.
    data = [(i, 1, f"t{i}") for i in range(29)] + [(100, 0, "same")] * 5 + [(200 + i, -1, "x") for i in range(2)]
    out = S.stratified_split(spark.createDataFrame(data, "id long, sentiment int, text string"))
    quotas = {q.label: q.test for q in S.split_quotas({1: 29, 0: 5, -1: 2}, 0.2)}
    test = {r["sentiment"]: r["count"] for r in out.where("split = 'test'").groupBy("sentiment").count().collect()}
    assert {label: test.get(label, 0) for label in quotas} == quotas and 0 in quotas.values()
    assert sorted(tuple(r) for r in out.select("id", "sentiment", "text").collect()) == sorted(data)

