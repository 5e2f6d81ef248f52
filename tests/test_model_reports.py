"""Reports on a small made-up model: known weights, so every figure can be worked out by hand."""

import math

import pytest

from reviewlens.operators import evaluation as E
from reviewlens.operators.model import SentimentModel
from reviewlens.operators.tfidf import Vocabulary
from reviewlens.plans.scoring_jobs import complaint_terms, sentiment_shift

ROWS = "review_id long, review_text string, product_code string"


@pytest.fixture(scope="module")
def model(spark):
    terms = spark.createDataFrame(
        [(0, "awful", 1, 1, 1.0), (1, "broke", 1, 1, 1.0), (2, "great", 1, 1, 1.0)],
        "term_index int, term string, doc_freq bigint, term_freq bigint, idf double")
    weights = spark.createDataFrame([(0, 0, -2.0), (0, 1, -2.0), (0, 2, 3.0)],
                                    "coef_row int, term_index int, coefficient double")
    return SentimentModel(Vocabulary(terms, 3, 3), weights, [0.5], [0, 1], ["Negative", "Positive"])


def test_complaint_terms(spark, model):
    # Review 1 is there twice; product codes differ only in case and white space.
    rows = spark.createDataFrame([
        (1, "Awful, broke!", " p1"), (1, "Awful, broke!", " p1"), (2, "great but AWFUL", "P1 "),
        (3, "great", "p2"), (4, "broke", ""), (5, "broke", None), (6, None, "p1"),
    ], ROWS)
    got = {(r["product_code"], r["rank"]): (r["term"], r["reviews"], round(r["contribution"], 9))
           for r in complaint_terms(rows, model).collect()}
    half = 2 / math.sqrt(2)
    assert got == {
        ("P1", 1): ("awful", 2, round(-2 * half, 9)), ("P1", 2): ("broke", 1, round(-half, 9)),
        (None, 1): ("broke", 2, -4.0),
    }
    tied = complaint_terms(rows.filter("review_id = 1"), model, top_n=1).collect()
    assert [(r["rank"], r["term"]) for r in tied] == [(1, "awful")]


def test_sentiment_shift(spark, model):
    earlier = spark.createDataFrame([(1, "great", "p1"), (2, "awful", "P1"), (2, "awful", "P1"), (3, "...", "p3")], ROWS)
    later = spark.createDataFrame([(9, "awful", "p1 "), (8, "unknown words", "p2")], ROWS)
    got = {r["product_code"]: tuple(r)[1:] for r in sentiment_shift(earlier, later, model).collect()}
    assert got == {"P1": (2, 1, 1, 1, 0.5), "P2": (0, 0, 1, 0, None)}
    empty = spark.createDataFrame([], ROWS)
    assert sentiment_shift(empty, empty, model).count() == 0


def test_calibration(spark):
    pred = spark.createDataFrame(
        [(1, 1, 0.9), (0, 1, 1.0), (0, 0, 0.5), (1, 1, 0.75)], "label int, prediction int, confidence double")
    got = {(r["band"], r["prediction"]): (r["reviews"], r["accuracy"], round(r["gap"], 9)) for r in E.calibration(pred).collect()}
    assert got == {("Very High", 1): (2, 0.5, 0.45), ("Low", 0): (1, 1.0, -0.5), ("High", 1): (1, 1.0, -0.25)}
