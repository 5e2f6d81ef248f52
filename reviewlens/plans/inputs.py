"""Reading the review tables and the derived inputs that several jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.cleaning import preprocess_reviews
from reviewlens.operators.labels import binary_reviews


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "review_rows")


def later_review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews that landed after the saved model was trained."""
    return table(spark, tables_dir, "later_review_rows")


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "review_submissions")


def cleaned_binary_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary reviews with cleaned text, rows that clean to nothing dropped (copies stay)."""
    return preprocess_reviews(binary_reviews(review_rows(spark, tables_dir)))
