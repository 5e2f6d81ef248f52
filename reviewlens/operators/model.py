"""Logistic regression on TF-IDF features: fitting, scoring and model summaries.

Fitting minimises ``C * sum(log-loss) + 0.5 * ||w||^2`` with an unpenalised
intercept: two classes in few passes with curvature (``logistic``), more
classes with MLlib's L-BFGS (``regParam = 1 / (C * n)``, no standardisation).
Scoring does not go through MLlib:
each row's words are looked up and weighted inside the row, without a shuffle,
so saved models score the same way on batches and streams.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_text, confidence_band, tokenize, word_ngrams
from reviewlens.operators import logistic, row_weights
from reviewlens.operators.tfidf import Vocabulary, bounded_broadcast, row_entries

COEFFICIENT_SCHEMA = "coef_row int, term_index int, coefficient double"
EMPTY_TEXT_ERROR = "text is empty after cleaning"
# Training vectors per task during fitting (sparse rows of a few hundred terms: tens of MB).
VECTORS_PER_TASK = 50_000


@dataclass
class SentimentModel:
    """A vectorizer and a classifier that belong together."""

    vocabulary: Vocabulary
    coefficients: DataFrame
    intercepts: list[float]
    classes: list[int]
    class_names: list[str]
    settings: dict = field(default_factory=dict)
    _lookup: tuple[list[str], list[float], list[list[float]]] | None = None

    @property
    def n_rows(self) -> int:
        return len(self.intercepts)

    def lookup(self) -> tuple[list[str], list[float], list[list[float]]]:
        """Terms in column order, their IDF weights and each coefficient row, read once per model.

        Every task holds them while scoring; their number is the vocabulary's, which
        ``max_features`` bounds.
        """
        if self._lookup is None:
            terms = self.vocabulary.table.select("term_index", "term", "idf").orderBy("term_index").collect()
            place = {r["term_index"]: i for i, r in enumerate(terms)}
            weights = [[0.0] * len(terms) for _ in range(self.n_rows)]
            for r in self.coefficients.select("coef_row", "term_index", "coefficient").collect():
                if r["term_index"] in place:
                    weights[r["coef_row"]][place[r["term_index"]]] = r["coefficient"]
            self._lookup = [r["term"] for r in terms], [r["idf"] for r in terms], weights
        return self._lookup


def model_words(text: F.Column, settings: dict | None) -> F.Column:
    """The words of cleaned text that a model may know: small letters, and n-grams if it has them."""
    low, high = (settings or {}).get("ngram_min") or 1, (settings or {}).get("ngram_max") or 1
    if high > 1:
        return word_ngrams(tokenize(text, ascii_input=True), low, high)
    return F.split(F.lower(text), " ")


def fit_partitions(n_rows: int, cores: int) -> int:
    """Enough partitions to use every core and to keep each one's vectors small."""
    return max(cores, math.ceil(n_rows / VECTORS_PER_TASK))


def rows_per_class(docs: DataFrame, label_col: str) -> dict[int, int]:
    counts = docs.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()
    return {int(r[label_col]): int(r["n"]) for r in counts}


def class_count_check(class_counts: dict) -> None:
    if len(class_counts) < 2:
        raise ValueError(
            f"logistic regression needs at least two classes; the data holds only {sorted(class_counts)}"
        )


def _make_sparse_vector(size, indices, values):
    return SparseVector(size, [] if indices is None else list(indices), [] if values is None else list(values))


# MLlib needs vector rows, and Spark has no column function that builds a sparse
# vector; this small helper does only that, with Arrow batches to and from Python.
_sparse_vector = F.udf(_make_sparse_vector, VectorUDT(), useArrow=True)


def training_vectors(docs: DataFrame, vocab: Vocabulary, key_col: str, terms_col: str, label_col: str) -> DataFrame:
    """One row per input row, copies included: (key, label, features) with L2-normalised TF-IDF vectors."""
    weighted = docs.select(key_col, label_col, row_entries(F.col(terms_col), vocab, named=False).alias("_entries"))
    return weighted.select(
        key_col,
        label_col,
        _sparse_vector(F.lit(vocab.size), F.col("_entries.term_index"), F.col("_entries.tfidf")).alias("features"),
    )


def _fit_two_classes(
    docs: DataFrame, vocab: Vocabulary, terms_col: str, is_second: F.Column, parts: int, c: float, max_iter: int
) -> tuple[list[list[float]], list[float], int]:
    """Coefficient rows, intercepts and passes of a binary fit, for every row of ``docs``."""
    weighted = docs.select(is_second.cast("double").alias("y"), row_entries(F.col(terms_col), vocab, named=False).alias("e"))
    rows = weighted.select("y", "e.term_index", "e.tfidf").repartition(parts).persist()
    order = vocab.table.orderBy(F.col("doc_freq").desc(), "term_index").limit(logistic.CURVED_WEIGHTS)
    frequent = [r["term_index"] for r in order.select("term_index").collect()]
    try:
        weights, intercept, passes = logistic.fit_binary(rows, parts, vocab.size, frequent, c, max_iter)
    finally:
        rows.unpersist()
    return [weights.tolist()], [intercept], passes


def _fit_more_classes(
    vectors: DataFrame, label: F.Column, n_classes: int, parts: int, c: float, n_rows: int, max_iter: int, tol: float
) -> tuple[list[list[float]], list[float], int]:
    """Coefficient rows, intercepts and iterations of a multinomial fit."""
    train = vectors.withColumn("_y", label.cast("double")).repartition(parts).persist()
    lr = LogisticRegression(
        featuresCol="features", labelCol="_y", maxIter=max_iter, tol=tol,
        regParam=1.0 / (c * n_rows), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, family="multinomial",
    )
    try:
        fitted = lr.fit(train)
    finally:
        train.unpersist()
    matrix = fitted.coefficientMatrix.toArray()
    intercepts = [float(v) for v in fitted.interceptVector.toArray()]
    return [matrix[k].tolist() for k in range(n_classes)], intercepts, int(fitted.summary.totalIterations)


def train_logreg(
    docs: DataFrame,
    vocab: Vocabulary,
    key_col: str = "id",
    terms_col: str = "tokens",
    label_col: str = "sentiment",
    c: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-9,
    class_names: list[str] | None = None,
    class_counts: dict[int, int] | None = None,
) -> SentimentModel:
    """Fit L2 logistic regression (binomial for two classes, multinomial for more).

    Fails before fitting when only one class is present.  Classes map to
    0..k-1 in sorted order.  ``class_counts`` (rows per class), when already
    known, saves a counting pass.  ``max_iter`` bounds the passes over the rows;
    ``tol`` is MLlib's tolerance for more than two classes.
    """
    spark = docs.sparkSession
    counts = class_counts or rows_per_class(docs, label_col)
    class_count_check(counts)
    classes = sorted(counts)
    n_rows = sum(counts.values())
    index = F.array_position(F.array(*[F.lit(k) for k in classes]), F.col(label_col)) - 1
    # Every pass runs one task per partition; size partitions by rows, not by the shuffle setting.
    parts = fit_partitions(n_rows, spark.sparkContext.defaultParallelism)
    if len(classes) == 2:
        rows, intercepts, iterations = _fit_two_classes(docs, vocab, terms_col, index, parts, c, max_iter)
    else:
        vectors = training_vectors(docs, vocab, key_col, terms_col, label_col)
        rows, intercepts, iterations = _fit_more_classes(vectors, index, len(classes), parts, c, n_rows, max_iter, tol)
    coefficients = spark.createDataFrame(
        [(k, j, float(w)) for k, row in enumerate(rows) for j, w in enumerate(row)], COEFFICIENT_SCHEMA
    )
    names = class_names or [str(k) for k in classes]
    settings = {**vocab.settings, "c": float(c), "max_iter": int(max_iter), "n_train": int(n_rows),
                "iterations": iterations}
    return SentimentModel(vocab, coefficients, intercepts, classes, names, settings)


def _probabilities(model: SentimentModel) -> tuple[F.Column, F.Column]:
    """(probabilities array, margin of the first row) from the ``_m{k}`` margin columns."""
    if model.n_rows == 1:
        p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_m0")))
        return F.array(F.lit(1.0) - p1, p1), F.col("_m0")
    top = F.greatest(*[F.col(f"_m{k}") for k in range(model.n_rows)])
    exps = [F.exp(F.col(f"_m{k}") - top) for k in range(model.n_rows)]
    total = sum(exps[1:], exps[0])
    return F.array(*[e / total for e in exps]), F.col("_m0")


def score_terms(
    docs: DataFrame,
    model: SentimentModel,
    key_col: str,
    words_col: str,
    carry: list[str] | None = None,
    every_copy: bool = True,
) -> DataFrame:
    """Probabilities and predicted class for every row of ``docs``.

    ``docs`` holds a key, a word array and carried columns.  The result has the
    key, the carried columns, ``prediction`` (a class label) and
    ``probabilities`` (class order).  Without ``every_copy``, rows that share a
    key are copies and yield one row; only the short scored rows are shuffled.
    """
    carry = carry or []
    scored = docs.select(key_col, *carry, row_weights.margins(F.col(words_col), *model.lookup()).alias("_sums"))
    for k in range(model.n_rows):
        scored = scored.withColumn(f"_m{k}", F.lit(model.intercepts[k]) + F.col("_sums")[k])
    probs, m0 = _probabilities(model)
    classes = F.array(*[F.lit(k) for k in model.classes])
    if model.n_rows == 1:
        pred_idx = F.when(m0 > 0, F.lit(1)).otherwise(F.lit(0))
    else:
        pred_idx = F.array_position(F.col("probabilities"), F.array_max("probabilities")).cast("int") - 1
    scored = scored.withColumn("probabilities", probs)
    scored = scored.withColumn("prediction", F.element_at(classes, pred_idx + 1))
    scored = scored.select(key_col, *carry, "prediction", "probabilities")
    return scored if every_copy else scored.dropDuplicates([key_col])


def predict(
    docs: DataFrame,
    model: SentimentModel,
    key_col: str = "id",
    text_col: str = "cleaned_text",
    label_col: str | None = "sentiment",
    carry: list[str] | None = None,
) -> DataFrame:
    """(id, label, prediction, probabilities, carried columns) for every cleaned row, copies included."""
    words = model_words(F.col(text_col), model.settings)
    carry = carry or []
    kept = [label_col, *carry] if label_col else carry
    base = docs.select(key_col, *kept, words.alias("_words"))
    scored = score_terms(base, model, key_col, "_words", kept)
    cols = [key_col]
    if label_col:
        cols.append(F.col(label_col).alias("label"))
    return scored.select(*cols, F.col("prediction").cast("int").alias("prediction"), "probabilities", *carry)


def with_confidence(pred: DataFrame) -> DataFrame:
    """Add ``confidence``: the largest class probability."""
    return pred.withColumn("confidence", F.array_max("probabilities"))


def cleaned_words(
    texts: DataFrame, model: SentimentModel, key_col: str, text_col: str, carry: list[str] | None = None
) -> DataFrame:
    """Raw texts cleaned as the model's settings say: key, carried columns, ``_empty`` and ``_words``."""
    carry, settings = carry or [], model.settings or {}
    cleaned = clean_text(text_col, lowercase=bool(settings.get("lowercase", True)),
                         remove_stop_words=bool(settings.get("remove_stopwords", False)))
    return texts.select(key_col, *carry, cleaned.alias("_cleaned")).select(
        key_col, *carry, (F.col("_cleaned") == "").alias("_empty"),
        model_words(F.col("_cleaned"), settings).alias("_words"),
    )


def score_texts(
    texts: DataFrame,
    model: SentimentModel,
    key_col: str = "id",
    text_col: str = "text",
    carry: list[str] | None = None,
    every_copy: bool = True,
    with_band: bool = False,
) -> DataFrame:
    """Raw text to prediction, sentiment name, confidence and both probabilities.

    Text that cleans to nothing gets a non-null ``error`` and nulls elsewhere;
    text whose words are all unknown scores from the intercept alone.
    """
    carry = carry or []
    base = cleaned_words(texts, model, key_col, text_col, carry)
    scored = score_terms(base, model, key_col, "_words", [*carry, "_empty"], every_copy)
    empty = F.col("_empty")
    names = F.array(*[F.lit(n) for n in model.class_names])
    classes = F.array(*[F.lit(k) for k in model.classes])
    pred_pos = F.array_position(classes, F.col("prediction"))
    p_pos = F.col("probabilities")[len(model.classes) - 1]
    p_neg = F.col("probabilities")[0]
    out = scored.select(
        key_col, *carry,
        F.when(~empty, F.col("prediction")).cast("int").alias("prediction"),
        F.when(~empty, F.element_at(names, pred_pos.cast("int"))).alias("sentiment"),
        F.when(~empty, F.array_max("probabilities")).alias("confidence"),
        F.when(~empty, p_neg).alias("p_negative"),
        F.when(~empty, p_pos).alias("p_positive"),
        F.when(empty, F.lit(EMPTY_TEXT_ERROR)).alias("error"),
    )
    if with_band:
        out = out.withColumn("band", confidence_band("confidence"))
    return out


def coefficient_stats(coefficients: DataFrame, coef_row: int = 0) -> DataFrame:
    """Count, mean/max/min of |w| and the population standard deviation of the signed w."""
    w = coefficients.filter(F.col("coef_row") == coef_row)
    return w.agg(
        F.count(F.lit(1)).alias("n_features"),
        F.avg(F.abs("coefficient")).alias("mean_abs"),
        F.max(F.abs("coefficient")).alias("max_abs"),
        F.min(F.abs("coefficient")).alias("min_abs"),
        F.stddev_pop("coefficient").alias("std"),
    )


def top_coefficients(coefficients: DataFrame, vocabulary: DataFrame, top_n: int = 15, coef_row: int = 0) -> DataFrame:
    """The top_n largest ('positive') and smallest ('negative') weights with their terms.

    No sign filter: with few terms a term can appear in both lists.  Ties by term.
    """
    schema = "direction string, rank int, term string, coefficient double"
    if top_n <= 0:
        return coefficients.sparkSession.createDataFrame([], schema)
    w = coefficients.filter(F.col("coef_row") == coef_row).join(vocabulary.select("term_index", "term"), "term_index")
    parts = []
    for direction, order in (("positive", F.col("coefficient").desc()), ("negative", F.col("coefficient").asc())):
        top = w.orderBy(order, F.col("term").asc()).limit(top_n)
        rank = F.row_number().over(Window.orderBy(order, F.col("term").asc()))
        parts.append(top.select(F.lit(direction).alias("direction"), rank.cast("int").alias("rank"), "term", "coefficient"))
    return parts[0].unionByName(parts[1])


def coefficient_table(model: SentimentModel) -> DataFrame:
    """(coef_row, term_index, term, coefficient, intercept) for every vocabulary term and row."""
    spark = model.coefficients.sparkSession
    intercepts = spark.createDataFrame(list(enumerate(model.intercepts)), "coef_row int, intercept double")
    terms = bounded_broadcast(model.vocabulary.table.select("term_index", "term"), model.vocabulary.size)
    return (
        model.coefficients.join(terms, "term_index")
        .join(F.broadcast(intercepts), "coef_row")
        .select("coef_row", "term_index", "term", "coefficient", "intercept")
    )


# Executors run the Python helpers above without this package installed:
# ship this module's functions by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
