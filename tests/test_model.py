"""Logistic regression fit and scoring, checked against a Newton solution."""

import math

import numpy as np
import pytest

from reviewlens.functions.text import tokenize
from reviewlens.operators import model as M
from reviewlens.operators import tfidf

# Five made-up reviews; "rare" occurs once, so min_df prunes it.
CORPUS = [(1, "good good tea", 1), (2, "good coffee", 1), (3, "bad tea", 0), (4, "bad bad bad coffee tea", 0), (5, "rare", 1)]


@pytest.fixture()
def fitted(spark):
    df = spark.createDataFrame(CORPUS, "id long, cleaned_text string, sentiment int")
    docs = df.select("id", "sentiment", "cleaned_text", tokenize("cleaned_text", ascii_input=True).alias("tokens"))
    vocab = tfidf.fit_vocabulary(docs, "tokens")
    return docs, M.train_logreg(docs, vocab, tol=1e-12, class_names=["Negative", "Positive"])


def test_fit_matches_newton(fitted):
    _, model = fitted
    coef = {r["term_index"]: r["coefficient"] for r in model.coefficients.collect()}
    want = [-0.749307, 0.008898, 0.460876, -0.320562]
    assert [round(coef[i], 5) for i in range(4)] == pytest.approx([round(w, 5) for w in want], abs=2e-5)
    assert model.intercepts[0] == pytest.approx(0.610546, abs=1e-5)


def test_predictions_and_bands(fitted):
    docs, model = fitted
    pred = {r["id"]: r for r in M.with_confidence(M.predict(docs, model)).collect()}
    want = {1: 0.707495, 2: 0.719650, 3: 0.457415, 4: 0.467374, 5: 0.648065}
    for i, p in want.items():
        assert pred[i]["probabilities"][1] == pytest.approx(p, abs=1e-5)
        assert sum(pred[i]["probabilities"]) == pytest.approx(1.0)
        assert pred[i]["prediction"] == int(p > 0.5)
    assert pred[5]["probabilities"][1] == pytest.approx(1 / (1 + math.exp(-model.intercepts[0])))


def test_score_texts_reports_empty_text(spark, fitted):
    _, model = fitted
    texts = spark.createDataFrame([(1, "Good TEA!"), (2, "1234 !!"), (3, None), (4, "unknown words only")],
                                  "id long, text string")
    got = {r["id"]: r for r in M.score_texts(texts, model, with_band=True).collect()}
    assert got[1]["error"] is None and got[1]["sentiment"] in ("Positive", "Negative")
    for i in (2, 3):
        assert got[i]["error"] is not None
        assert got[i]["prediction"] is None and got[i]["p_positive"] is None and got[i]["band"] is None
    assert got[4]["p_positive"] == pytest.approx(1 / (1 + math.exp(-model.intercepts[0])))


def test_one_class_fails_before_fitting(spark):
    df = spark.createDataFrame([(1, "good tea", 1), (2, "good coffee", 1)], "id long, cleaned_text string, sentiment int")
    docs = df.select("id", "sentiment", tokenize("cleaned_text", ascii_input=True).alias("tokens"))
    vocab = tfidf.fit_vocabulary(docs, "tokens", min_df=1)
    with pytest.raises(ValueError, match="two classes"):
        M.train_logreg(docs, vocab)


def newton_solution(vectors, size, c=1.0):
    """Exact optimum of c * sum(w_i * logloss_i) + 0.5 * ||w||^2 (intercept unpenalised)."""
    x = np.zeros((len(vectors), size + 1))
    y = np.array([float(r["sentiment"]) for r in vectors])
    weight = np.ones(len(vectors))
    for i, r in enumerate(vectors):
        x[i, r["features"].indices] = r["features"].values
    x[:, size] = 1.0
    beta = np.zeros(size + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ beta)))
        grad = c * x.T @ (weight * (p - y))
        grad[:size] += beta[:size]
        hess = c * (x.T * (weight * p * (1 - p))) @ x
        hess[np.arange(size), np.arange(size)] += 1
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_fit_matches_newton_on_reviews(spark, sf001):
    from reviewlens.plans.feature_jobs import tokenized_reviews

    docs = tokenized_reviews(spark, sf001)
    vocab = tfidf.fit_vocabulary(docs, "tokens")
    model = M.train_logreg(docs, vocab)
    beta = newton_solution(M.training_vectors(docs, vocab, "id", "tokens", "sentiment").collect(), vocab.size)
    coef = np.zeros(vocab.size)
    for r in model.coefficients.collect():
        coef[r["term_index"]] = r["coefficient"]
    err = np.abs(coef - beta[:-1])
    assert np.all((err <= 1e-5) | (err <= 1e-3 * np.abs(beta[:-1])))
    b_err = abs(model.intercepts[0] - beta[-1])
    assert b_err <= 1e-5 or b_err <= 1e-3 * abs(beta[-1])
    assert model.settings["iterations"] <= 15


def test_multiclass_probabilities_sum_to_one(spark):
    rows = [(i, t, c) for i, (t, c) in enumerate(
        [("bad awful", -1), ("awful bad", -1), ("meh okay", 0), ("okay meh", 0), ("great good", 1), ("good great", 1)] * 3)]
    df = spark.createDataFrame(rows, "id long, cleaned_text string, sentiment int")
    docs = df.select("id", "sentiment", "cleaned_text", tokenize("cleaned_text", ascii_input=True).alias("tokens"))
    vocab = tfidf.fit_vocabulary(docs, "tokens", max_df=1.0)
    model = M.train_logreg(docs, vocab, tol=1e-8)
    assert model.classes == [-1, 0, 1] and model.n_rows == 3
    pred = M.predict(docs, model).collect()
    assert all(sum(r["probabilities"]) == pytest.approx(1.0) for r in pred)
    assert sum(r["prediction"] == r["label"] for r in pred) == len(pred)
