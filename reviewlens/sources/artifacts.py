"""Saving and loading the vectorizer and classifier as tables.

An artifact set is one versioned folder (see ``store``) holding up to three
Parquet tables in the layout of the saved-model tables:

* ``vocabulary``:   term_index, term, doc_freq, term_freq, idf
* ``coefficients``: coef_row, term_index, coefficient
* ``model``:        coef_row, intercept, classes, class_names, settings, saved_at

The completion record is appended after every table is written, so scoring
can never pick up a vocabulary from one training run and weights from another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.model import SentimentModel
from reviewlens.operators.tfidf import Vocabulary
from reviewlens.sources import store

SETTINGS_TYPE = (
    "struct<lowercase:boolean,remove_stopwords:boolean,min_df:double,max_df:double,"
    "max_features:int,c:double,max_iter:int,n_train:bigint,ngram_min:int,ngram_max:int>"
)
MODEL_SCHEMA = (
    f"coef_row int, intercept double, classes array<int>, class_names array<string>, "
    f"settings {SETTINGS_TYPE}, saved_at timestamp"
)
VECTORIZER_SETTINGS = ("min_df", "max_df", "max_features", "lowercase", "ngram_min", "ngram_max")


def model_table(spark: SparkSession, model: SentimentModel) -> DataFrame:
    s = model.settings or {}
    settings = (
        bool(s.get("lowercase", True)), bool(s.get("remove_stopwords", False)),
        float(s.get("min_df", 2.0)), float(s.get("max_df", 0.95)),
        None if s.get("max_features") is None else int(s["max_features"]),
        float(s.get("c", 1.0)), int(s.get("max_iter", 1000)), int(s.get("n_train") or 0),
        int(s.get("ngram_min") or 1), int(s.get("ngram_max") or 1),
    )
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(k, float(b), list(model.classes), list(model.class_names), settings, now)
            for k, b in enumerate(model.intercepts)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def model_from_tables(vocabulary: DataFrame, coefficients: DataFrame, model: DataFrame) -> SentimentModel:
    """Assemble a scoring model from its three tables (intercepts and settings are a few rows)."""
    rows = sorted(model.collect(), key=lambda r: r["coef_row"])
    if not rows:
        raise ValueError("the model table is empty")
    settings = rows[0]["settings"].asDict() if rows[0]["settings"] is not None else {}
    vocab = Vocabulary(
        table=vocabulary.select("term_index", "term", "doc_freq", "term_freq", "idf"),
        n_docs=int(settings.get("n_train") or 0),
        size=_checked_size(vocabulary),
        settings={k: settings.get(k) for k in VECTORIZER_SETTINGS},
    )
    return SentimentModel(
        vocabulary=vocab,
        coefficients=coefficients.select("coef_row", "term_index", "coefficient"),
        intercepts=[float(r["intercept"]) for r in rows],
        classes=[int(c) for c in rows[0]["classes"]],
        class_names=list(rows[0]["class_names"]),
        settings=settings,
    )


def _checked_size(vocabulary: DataFrame) -> int:
    size = vocabulary.count()
    if size == 0:
        raise ValueError("the vocabulary is empty; the vectorizer is not fitted")
    return size


def read_saved_model(spark: SparkSession, tables_dir: str) -> SentimentModel:
    """The model kept as ``saved_vocabulary``, ``saved_coefficients`` and ``saved_model`` tables."""
    base = tables_dir.rstrip("/")
    try:
        vocab = spark.read.parquet(f"{base}/saved_vocabulary.parquet")
        coef = spark.read.parquet(f"{base}/saved_coefficients.parquet")
        model = spark.read.parquet(f"{base}/saved_model.parquet")
    except Exception as exc:
        raise FileNotFoundError(f"a saved model artifact is missing under {tables_dir}") from exc
    return model_from_tables(vocab, coef, model)


def save_artifacts(model: SentimentModel, folder: str) -> str:
    """Write vocabulary, coefficients and settings as one version; the completion record goes last."""
    spark = model.coefficients.sparkSession
    version, path = store.new_version_path(folder)
    model.vocabulary.table.write.parquet(f"{path}/vocabulary")
    model.coefficients.write.parquet(f"{path}/coefficients")
    model_table(spark, model).write.parquet(f"{path}/model")
    store.commit(spark, folder, version, "artifacts")
    return path


def load_artifacts(spark: SparkSession, folder: str, check: bool = True) -> SentimentModel:
    """Load the newest complete artifact set; fails when incomplete or inconsistent."""
    path = store.latest_version(spark, folder, "artifacts")
    vocab = spark.read.parquet(f"{path}/vocabulary")
    coef = spark.read.parquet(f"{path}/coefficients")
    model = spark.read.parquet(f"{path}/model")
    if check:
        orphans = coef.join(vocab, "term_index", "left_anti").limit(1).count()
        if orphans:
            raise ValueError(f"{folder}: coefficients refer to terms missing from the vocabulary")
        rows = model.select("coef_row").distinct().count()
        extra = coef.select("coef_row").distinct().join(model.select("coef_row"), "coef_row", "left_anti").count()
        if rows == 0 or extra:
            raise ValueError(f"{folder}: coefficient rows and model rows do not match")
    return model_from_tables(vocab, coef, model)


def save_classifier(coefficients: DataFrame, model: DataFrame, folder: str) -> str:
    """Write coefficient and intercept tables as one committed version of ``folder``."""
    spark = coefficients.sparkSession
    version, path = store.new_version_path(folder)
    coefficients.write.parquet(f"{path}/coefficients")
    model.write.parquet(f"{path}/model")
    store.commit(spark, folder, version, "classifier")
    return path


def load_classifier(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    path = store.latest_version(spark, folder, "classifier")
    return spark.read.parquet(f"{path}/coefficients"), spark.read.parquet(f"{path}/model")


def save_vectorizer(vocabulary: DataFrame, settings: DataFrame, folder: str) -> str:
    """Write the vocabulary and a one-row settings table as one committed version."""
    spark = vocabulary.sparkSession
    version, path = store.new_version_path(folder)
    vocabulary.write.parquet(f"{path}/vocabulary")
    settings.write.parquet(f"{path}/settings")
    store.commit(spark, folder, version, "vectorizer")
    return path


def load_vectorizer(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    path = store.latest_version(spark, folder, "vectorizer")
    vocab = spark.read.parquet(f"{path}/vocabulary")
    settings = spark.read.parquet(f"{path}/settings")
    return vocab, settings


def vectorizer_settings(model: DataFrame) -> DataFrame:
    """The vectorizer's settings (min_df, max_df, max_features, lowercase) from a model table."""
    return model.orderBy("coef_row").limit(1).select(
        F.col("settings.min_df").cast("double").alias("min_df"),
        F.col("settings.max_df").cast("double").alias("max_df"),
        F.col("settings.max_features").cast("int").alias("max_features"),
        F.col("settings.lowercase").cast("boolean").alias("lowercase"),
    )
