"""Scoring review submissions as a stream, exactly once per submission.

The stream hands each micro-batch to the batch scorer and appends the scored
rows to one table keyed by submission, which merges its small batches.  Nothing is dropped for lateness: a
replayed submission, or a batch that runs again after a failure, appends equal
rows, and readers keep one row per submission.  The model is loaded once when
the query starts, and a missing artifact stops the query before it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.text import confidence_band, product_key
from reviewlens.operators import model as M
from reviewlens.streaming import runs

SCORED_COLUMNS = [
    "submission_id", "submitted_at", "received_at", "prediction", "sentiment", "confidence",
    "p_negative", "p_positive", "band", "error",
]


def submission_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Submission files under ``source_dir`` (matching ``file_glob``) as a stream."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def score_batch(batch: DataFrame, model: M.SentimentModel) -> DataFrame:
    """One scored row per submission of a micro-batch (copies within it are identical)."""
    scored = M.score_texts(
        batch, model, "submission_id", "text",
        carry=["submitted_at", "received_at", "product_code"], every_copy=False,
    )
    return scored.withColumn("band", F.when(F.col("error").isNull(), confidence_band("confidence")))


def hourly_counts(scored: DataFrame) -> DataFrame:
    """Per event-time hour and product: submissions, errors, negatives and positives."""
    return scored.groupBy(
        F.window("submitted_at", "1 hour").start.alias("window_start"),
        product_key("product_code").alias("product_code"),
    ).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.count_if(F.col("error").isNull() & (F.col("prediction") == 0)).alias("negatives"),
        F.count_if(F.col("error").isNull() & (F.col("prediction") == 1)).alias("positives"),
    )


SCORED_SCHEMA = (
    "submission_id bigint, submitted_at timestamp, received_at timestamp, product_code string, prediction int, "
    "sentiment string, confidence double, p_negative double, p_positive double, band string, error string"
)


def start_scoring(stream: DataFrame, model: M.SentimentModel, out_folder: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Score submissions as they land and append them to the table ``out_folder``."""
    model.lookup()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_batch(batch, model).select("product_code", *SCORED_COLUMNS)
        runs.append_batch(scored, out_folder, "submission_id", SCORED_SCHEMA)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scored_submissions(spark: SparkSession, out_folder: str) -> DataFrame:
    """One scored row per submission, with its product; empty before the first batch."""
    return runs.read_rows(spark, out_folder, "submission_id", SCORED_SCHEMA)


def read_scored(spark: SparkSession, out_folder: str) -> DataFrame:
    return scored_submissions(spark, out_folder).select(*SCORED_COLUMNS)


def read_hourly_counts(spark: SparkSession, out_folder: str) -> DataFrame:
    return hourly_counts(scored_submissions(spark, out_folder))
