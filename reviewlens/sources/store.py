"""Versioned folders: replace a table's content without deleting anything.

A folder holds ``versions/<id>/...`` written by Spark and a ``commits`` table
that gets one row per finished version, appended after the data.  Readers
take the newest committed version, so a half-written version (a crash or a
lost executor mid-write) is never visible, and saving again "replaces" the
content by committing a newer version.  Old versions stay on storage; the
library never removes a path it was given.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "commits"
VERSIONS = "versions"


class IncompleteFolderError(FileNotFoundError):
    """The folder is missing or holds no committed version."""


def new_version_path(folder: str) -> tuple[str, str]:
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    return version, f"{folder.rstrip('/')}/{VERSIONS}/{version}"


def commit(spark: SparkSession, folder: str, version: str, kind: str) -> None:
    """Append the completion record of ``version``; written last, after all its data."""
    record = spark.createDataFrame(
        [(version, kind, dt.datetime.now(dt.timezone.utc))],
        "version string, kind string, committed_at timestamp",
    )
    record.coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/{COMMITS}")


def latest_version(spark: SparkSession, folder: str, kind: str | None = None) -> str:
    """Path of the newest committed version; fails when the folder is missing or incomplete."""
    try:
        commits = spark.read.parquet(f"{folder.rstrip('/')}/{COMMITS}")
    except AnalysisException as exc:
        raise IncompleteFolderError(f"{folder}: no committed content (missing or incomplete folder)") from exc
    if kind is not None:
        commits = commits.filter(F.col("kind") == kind)
    row = commits.agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        raise IncompleteFolderError(f"{folder}: no committed {kind or 'content'}")
    return f"{folder.rstrip('/')}/{VERSIONS}/{row['v']}"


def write_table(df: DataFrame, folder: str, kind: str = "table") -> str:
    """Write ``df`` as a new committed version of ``folder``; returns the version path."""
    version, path = new_version_path(folder)
    df.write.parquet(path)
    commit(df.sparkSession, folder, version, kind)
    return path


def read_table(spark: SparkSession, folder: str, kind: str = "table") -> DataFrame:
    """The newest committed version of a table written with ``write_table``."""
    return spark.read.parquet(latest_version(spark, folder, kind))
