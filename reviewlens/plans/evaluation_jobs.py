"""Evaluating the saved model on the cleaned binary reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import evaluation as E
from reviewlens.operators import model as M
from reviewlens.operators.cleaning import preprocess_reviews
from reviewlens.operators.labels import binary_reviews
from reviewlens.plans.inputs import later_review_rows
from reviewlens.plans.model_jobs import predictions, saved_model
from reviewlens.session import ensure_checkpoint_dir, work_folder
from reviewlens.sources import store

CLASS_NAMES = {0: "Negative", 1: "Positive"}


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """label, prediction and p1 = probabilities[1] of every cleaned binary review (copies included)."""
    pred = predictions(spark, tables_dir)
    return pred.select("label", "prediction", F.col("probabilities")[1].alias("p1"))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classification_metrics(scored(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classification_report(scored(spark, tables_dir), CLASS_NAMES)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_matrix(scored(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_auc(scored(spark, tables_dir).persist())


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_curve(scored(spark, tables_dir).persist())


def confidence_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the saved model is right in each confidence band, on reviews that landed later."""
    reviews = preprocess_reviews(binary_reviews(later_review_rows(spark, tables_dir)))
    return E.calibration(M.with_confidence(M.predict(reviews, saved_model(spark, tables_dir))))


def evaluate_predictions(pred: DataFrame, out_folder: str, class_names: dict[int, str] | None = None,
                         binary: bool = True) -> DataFrame:
    """Metric summary of scored rows; writes summary, report, confusion matrix and (binary) ROC curve.

    ``pred`` holds label, prediction and p1.  Null metrics (such as the AUC of
    a one-class set) are left out of the summary.
    """
    cm = E.confusion_matrix(pred)
    metrics = E.metrics_from_confusion(cm)
    counts = E.score_counts(pred).persist() if binary else None
    auc = E.auc_from_counts(counts) if binary else None
    summary = E.metric_rows(metrics, auc)
    store.write_table(summary, f"{out_folder}/summary", "summary")
    store.write_table(E.report_from_confusion(cm, class_names), f"{out_folder}/report", "report")
    store.write_table(cm, f"{out_folder}/confusion_matrix", "confusion_matrix")
    if binary:
        store.write_table(E.curve_from_counts(counts), f"{out_folder}/roc_curve", "roc_curve")
    return store.read_table(pred.sparkSession, f"{out_folder}/summary", "summary")


def evaluate_model(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    folder = out_folder or work_folder(spark, "evaluation")
    ensure_checkpoint_dir(spark)
    # Scored once: the written label, prediction and probability feed every report.
    return evaluate_predictions(scored(spark, tables_dir).checkpoint(), folder, CLASS_NAMES, binary=True)
