"""Monitoring the submission feed that the scoring stream reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans.inputs import submissions

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def late_submission_report(spark: SparkSession, tables_dir: str, late_after_hours: float = 1.0) -> DataFrame:
    """Per UTC day of event time: distinct submissions, late arrivals, clock-skewed arrivals, largest delay.

    Helps size the stream's lateness allowance.  Copies of a submission
    collapse in the first (partial) aggregation, so they count once.
    """
    subs = submissions(spark, tables_dir).select("submission_id", "submitted_at", "received_at")
    distinct = subs.groupBy("submission_id", "submitted_at", "received_at").agg(F.count(F.lit(1)).alias("_n"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("submitted_at") / MICROS_PER_DAY).cast("int"))
    return distinct.groupBy(day.alias("event_date")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(delay_us > late_after_hours * MICROS_PER_HOUR).alias("late"),
        F.count_if(delay_us < 0).alias("clock_skew"),
        (F.max(delay_us) / float(MICROS_PER_HOUR)).alias("max_delay_hours"),
    )
