"""Parsing raw review files into landed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans.inputs import table
from reviewlens.session import work_folder
from reviewlens.sources import store, tsv


def review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    try:
        return table(spark, tables_dir, "review_files")
    except Exception as exc:
        raise FileNotFoundError(f"review files are missing under {tables_dir}") from exc


def read_reviews_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records of every review file: path, line_no and the five text fields."""
    return tsv.kept_records(tsv.parse_review_files(review_files(spark, tables_dir)))


def ingest_mixed_encodings(spark: SparkSession, tables_dir: str,
                           encodings: Sequence[str] = ("utf-8", "latin-1")) -> DataFrame:
    """Kept records, each decoded with the first of ``encodings`` that fits all its bytes."""
    records = tsv.parse_review_files(review_files(spark, tables_dir), encodings)
    return tsv.kept_records(records, "encoding")


def ingest_review_tsv(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Parse every file, write kept rows and quarantined (too-wide) records, report per-file counts."""
    folder = out_folder or work_folder(spark, "ingest")
    # Parsed once: the three outputs are taken from the written records.
    store.write_table(tsv.parse_review_files(review_files(spark, tables_dir)), f"{folder}/records", "records")
    records = store.read_table(spark, f"{folder}/records", "records")
    store.write_table(tsv.per_file_counts(records), f"{folder}/file_report", "file_report")
    store.write_table(tsv.kept_records(records), f"{folder}/landed", "landed")
    store.write_table(tsv.skipped_records(records), f"{folder}/quarantine", "quarantine")
    return store.read_table(spark, f"{folder}/file_report", "file_report")
