"""Jobs around the classifier: fitting, scoring with the saved model, summaries, persistence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import confidence_band as band_of
from reviewlens.operators import model as M
from reviewlens.operators import tfidf
from reviewlens.plans.feature_jobs import tokenized_reviews
from reviewlens.plans.inputs import cleaned_binary_reviews, review_rows, submissions, table
from reviewlens.session import work_folder
from reviewlens.sources import artifacts


def saved_model(spark: SparkSession, tables_dir: str) -> M.SentimentModel:
    return artifacts.read_saved_model(spark, tables_dir)


def train_logreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all cleaned binary reviews (C = 1) and list the weights per vocabulary term."""
    docs = tokenized_reviews(spark, tables_dir)
    vocab = tfidf.fit_vocabulary(docs, "tokens")
    model = M.train_logreg(docs, vocab, "id", "tokens", "sentiment", c=1.0,
                           class_names=["Negative", "Positive"])
    return M.coefficient_table(model)


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, label, prediction, probabilities) of the cleaned binary reviews under the saved model."""
    return M.predict(cleaned_binary_reviews(spark, tables_dir), saved_model(spark, tables_dir))


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions(spark, tables_dir)


def predict_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.with_confidence(predictions(spark, tables_dir)).select("id", "prediction", "confidence")


def score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = review_rows(spark, tables_dir).select(F.col("review_id").alias("id"), F.col("review_text").alias("text"))
    return M.score_texts(rows, saved_model(spark, tables_dir), "id", "text")


def scored_submissions(spark: SparkSession, tables_dir: str, carry: list[str] | None = None) -> DataFrame:
    """Every distinct submission scored once (copies of a submission are identical)."""
    subs = submissions(spark, tables_dir)
    return M.score_texts(subs, saved_model(spark, tables_dir), "submission_id", "text",
                         carry=carry, every_copy=False)


def confidence_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_submissions(spark, tables_dir).filter(F.col("error").isNull())
    return scored.select("submission_id", "confidence", band_of("confidence").alias("band"))


def coefficient_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.coefficient_stats(table(spark, tables_dir, "saved_coefficients"))


def top_coefficients(spark: SparkSession, tables_dir: str, top_n: int = 15) -> DataFrame:
    coef = table(spark, tables_dir, "saved_coefficients")
    vocab = table(spark, tables_dir, "saved_vocabulary")
    return M.top_coefficients(coef, vocab, top_n)


def classifier_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save coefficients and intercepts (twice, to show replacement), load them back, join on coef_row."""
    folder = folder or work_folder(spark, "classifier")
    coef = table(spark, tables_dir, "saved_coefficients")
    model = table(spark, tables_dir, "saved_model")
    artifacts.save_classifier(coef, model, folder)
    artifacts.save_classifier(coef, model, folder)
    coef_back, model_back = artifacts.load_classifier(spark, folder)
    return coef_back.join(F.broadcast(model_back.select("coef_row", "intercept")), "coef_row").select(
        "coef_row", "term_index", "coefficient", "intercept"
    )


def vectorizer_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save the vocabulary and vectorizer settings, load them back, repeat the settings per term."""
    folder = folder or work_folder(spark, "vectorizer")
    vocab = table(spark, tables_dir, "saved_vocabulary")
    settings = artifacts.vectorizer_settings(table(spark, tables_dir, "saved_model"))
    artifacts.save_vectorizer(vocab, settings, folder)
    artifacts.save_vectorizer(vocab, settings, folder)
    vocab_back, settings_back = artifacts.load_vectorizer(spark, folder)
    return _with_settings(vocab_back, settings_back)


def _with_settings(vocab: DataFrame, settings: DataFrame) -> DataFrame:
    row = settings.first()
    return vocab.select(
        "term_index", "term", "doc_freq", "term_freq", "idf",
        F.lit(row["min_df"]).cast("double").alias("min_df"),
        F.lit(row["max_df"]).cast("double").alias("max_df"),
        F.lit(row["max_features"]).cast("int").alias("max_features"),
    )


def artifacts_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save the three saved-model tables as one artifact set, load and check it, list terms with weights."""
    folder = folder or work_folder(spark, "artifacts")
    model = saved_model(spark, tables_dir)
    artifacts.save_artifacts(model, folder)
    loaded = artifacts.load_artifacts(spark, folder)
    coef0 = loaded.coefficients.filter(F.col("coef_row") == 0).select("term_index", "coefficient")
    return (
        loaded.vocabulary.table.select("term_index", "term", "idf")
        .join(coef0, "term_index", "left")
        .select(
            "term_index", "term", "idf", "coefficient",
            F.lit(loaded.intercepts[0]).cast("double").alias("intercept"),
            F.array(*[F.lit(c) for c in loaded.classes]).cast("array<int>").alias("classes"),
            F.array(*[F.lit(n) for n in loaded.class_names]).cast("array<string>").alias("class_names"),
        )
    )
