"""Streaming jobs over the submission table of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import work_folder
from reviewlens.sources.artifacts import read_saved_model
from reviewlens.streaming import scoring


def _submission_source(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """(folder, file pattern) of the submission table, stored as one file or as a dataset folder."""
    base = f"{tables_dir.rstrip('/')}/review_submissions.parquet"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return base, "*.parquet"
    return tables_dir, "review_submissions.parquet"


def score_review_stream(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Stream the submissions through the saved model until caught up; return the scored rows."""
    model = read_saved_model(spark, tables_dir)
    folder = out_folder or work_folder(spark, "scored-stream")
    stream = scoring.submission_stream(spark, *_submission_source(spark, tables_dir))
    query = scoring.start_scoring(stream, model, f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return scoring.read_scored(spark, f"{folder}/out")


def stream_product_sentiment_counts(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Hourly predicted-sentiment counts per product over the submission stream."""
    model = read_saved_model(spark, tables_dir)
    folder = out_folder or work_folder(spark, "hourly-counts")
    stream = scoring.submission_stream(spark, *_submission_source(spark, tables_dir))
    query = scoring.start_scoring(stream, model, f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return scoring.read_hourly_counts(spark, f"{folder}/out")
