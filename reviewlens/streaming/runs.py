"""A table that grows by small batches and stays quick to read.

Each batch becomes a run, a Parquet folder of its own.  When a level holds
enough runs, they are merged into one run of the next level, so the runs to read
grow with the logarithm of the batches and each row is rewritten once a level.
A run's folder name gives its level and the range of batches it covers.  Readers
take finished runs that no other finished run covers, so a crash while a run is
written neither loses nor shows half of it.  Merged runs stay on storage; nothing
is deleted.  One writer at a time may add runs to a folder.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RUNS_PER_LEVEL = 16
NAME = re.compile(r"run-(\d+)-(\d+)-(\d+)")


@dataclass(frozen=True)
class Run:
    """Batches ``first`` to ``last``, after ``level`` merges."""

    level: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"run-{self.level}-{self.first:012d}-{self.last:012d}"

    def covers(self, other: Run) -> bool:
        return self.level > other.level and self.first <= other.first and other.last <= self.last


def list_runs(spark: SparkSession, folder: str, pattern: str = "run-*") -> list[Run]:
    """The runs whose files match ``pattern``, oldest first; none if the folder is missing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    names = {NAME.search(status.getPath().toString()) for status in found}
    return sorted((Run(*map(int, n.groups())) for n in names if n), key=lambda r: (r.first, r.level))


def live_runs(spark: SparkSession, folder: str) -> list[Run]:
    """Finished runs that together hold every finished batch once, oldest first."""
    live: list[Run] = []
    for run in sorted(list_runs(spark, folder, "run-*/_SUCCESS"), key=lambda r: (r.first, -r.level)):
        if not (live and live[-1].covers(run)):
            live.append(run)
    return live


def read_runs(spark: SparkSession, folder: str, runs: list[Run], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{folder.rstrip('/')}/{r.name}" for r in runs])


def read_rows(spark: SparkSession, folder: str, key: str, schema: str) -> DataFrame:
    """One row per key over all finished batches; empty before the first."""
    runs = live_runs(spark, folder)
    return read_runs(spark, folder, runs, schema).dropDuplicates([key]) if runs else spark.createDataFrame([], schema)


def append_batch(batch: DataFrame, folder: str, key: str, schema: str, runs_per_level: int = RUNS_PER_LEVEL) -> None:
    """Add a batch as a new run, then merge each level that is full.

    Rows with the same key must be equal: merging keeps one of them.
    """
    spark = batch.sparkSession
    number = max((r.last for r in list_runs(spark, folder)), default=-1) + 1
    batch.write.parquet(f"{folder.rstrip('/')}/{Run(0, number, number).name}")
    level = 0
    while len(full := [r for r in live_runs(spark, folder) if r.level == level]) >= runs_per_level:
        merged = Run(level + 1, full[0].first, full[-1].last)
        # The rows leave the removal of copies hashed by key, in files sized by adaptive execution.
        rows = read_runs(spark, folder, full, schema).dropDuplicates([key])
        rows.write.mode("append").parquet(f"{folder.rstrip('/')}/{merged.name}")
        level += 1
