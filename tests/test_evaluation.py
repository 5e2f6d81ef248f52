"""Metrics, confusion matrix and ROC analysis on hand-checked scores and a brute-force check."""

import random

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import evaluation as E

# Seven positives and three negatives with scores; predicted positive above 0.5.
SCORES = [(1, s) for s in (0.95, 0.9, 0.8, 0.7, 0.6, 0.4, 0.2)] + [(0, s) for s in (0.8, 0.3, 0.1)]


@pytest.fixture()
def pred(spark):
    rows = [(label, int(score > 0.5), score) for label, score in SCORES]
    return spark.createDataFrame(rows, "label int, prediction int, p1 double")


def test_confusion_and_metrics(pred):
    cm = {(r["label"], r["prediction"]): r["rows"] for r in E.confusion_matrix(pred).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 2, (1, 1): 5}
    m = E.classification_metrics(pred).first()
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["recall"] == pytest.approx(m["accuracy"])
    assert m["precision"] == pytest.approx(0.733333, abs=1e-6)
    assert m["f1_score"] == pytest.approx(0.709890, abs=1e-6)


def test_report(pred):
    rep = {r["row"]: r for r in E.classification_report(pred, {0: "Negative", 1: "Positive"}).collect()}
    want = {
        "Negative": (0.5, 0.666667, 0.571429, 3), "Positive": (0.833333, 0.714286, 0.769231, 7),
        "macro avg": (0.666667, 0.690476, 0.670330, 10), "weighted avg": (0.733333, 0.7, 0.709890, 10),
    }
    for row, (p, r, f, s) in want.items():
        assert (round(rep[row]["precision"], 6), round(rep[row]["recall"], 6), round(rep[row]["f1_score"], 6),
                rep[row]["support"]) == (p, r, f, s)
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["f1_score"] == pytest.approx(0.7)


def test_auc_and_curve(pred):
    assert E.roc_auc(pred).first()["roc_auc"] == pytest.approx(15.5 / 21)
    curve = [(r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in E.roc_curve(pred).orderBy("point").collect()]
    want = [(float("inf"), 0, 0), (0.95, 0, 1), (0.9, 0, 2), (0.8, 1, 3), (0.4, 1, 6), (0.3, 2, 6), (0.2, 2, 7), (0.1, 3, 7)]
    assert [c[0] for c in curve] == list(range(len(want)))
    for got, (t, fp, tp) in zip(curve, want):
        assert got[1] == t and got[2] == pytest.approx(fp / 3) and got[3] == pytest.approx(tp / 7)


def test_class_never_predicted_and_one_class(spark):
    never = spark.createDataFrame([(0, 1, 0.6), (1, 1, 0.7), (1, 1, 0.9)], "label int, prediction int, p1 double")
    rep = {r["row"]: r for r in E.classification_report(never).collect()}
    assert rep["0"]["precision"] == 0.0 and rep["0"]["recall"] == 0.0
    one = spark.createDataFrame([(1, 1, 0.6), (1, 1, 0.7)], "label int, prediction int, p1 double")
    assert E.roc_auc(one).first()["roc_auc"] is None


def brute_auc(rows):
    pos = [s for label, s in rows if label == 1]
    neg = [s for label, s in rows if label != 1]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_ovr_auc(spark):
    rows = [(-1, [0.8, 0.1, 0.1]), (-1, [0.6, 0.3, 0.1]), (0, [0.2, 0.7, 0.1]), (0, [0.3, 0.3, 0.4]),
            (1, [0.1, 0.2, 0.7]), (1, [0.2, 0.1, 0.7])]
    df = spark.createDataFrame(rows, "label int, probabilities array<double>")
    got = E.roc_auc_ovr(df, [-1, 0, 1]).first()["roc_auc_ovr"]
    per_class = []
    for k, c in enumerate([-1, 0, 1]):
        per_class.append(brute_auc([(int(label == c), p[k]) for label, p in rows]))
    assert got == pytest.approx(sum(per_class) / 3)
    missing = df.filter(F.col("label") != 0)
    assert E.roc_auc_ovr(missing, [-1, 0, 1]).first()["roc_auc_ovr"] is None
