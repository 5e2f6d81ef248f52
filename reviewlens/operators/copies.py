"""Rows that are identical copies: work on one, then give every copy its own output row.

Per-key work aggregates copies map-side (their entries are identical, so a
set collapses them), which keeps even a key holding a third of all rows to
one bounded row per task.  Turning the count back into rows is then the only
per-copy work; a key with more than ``CHUNK`` copies is cut into chunks that
are spread over tasks before they are expanded, so no single task emits a
hot key's copies alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 100_000


def expand_copies(df: DataFrame, copies_col: str = "_copies", chunk: int | None = None) -> DataFrame:
    """One output row per copy: each row of ``df`` is repeated ``copies_col`` times.

    Rows become chunks of at most ``chunk`` copies, the chunks are spread over
    tasks by a hash of the row and the chunk number, and each chunk is
    expanded where it lands.  A row with few copies is one chunk, so the cost
    is one shuffle of the rows before expansion.
    """
    chunk = chunk or CHUNK
    copies = F.col(copies_col).cast("long")
    n_chunks = F.floor((copies - 1) / chunk) + 1
    chunked = df.filter(copies > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
    spread = chunked.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    in_chunk = F.least(F.lit(chunk).cast("long"), copies - F.col("_chunk") * chunk).cast("int")
    return spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), in_chunk))).drop("_chunk", "_copy")
