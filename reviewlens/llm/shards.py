"""Sharding by longest-processing-time scheduling, with equal texts kept together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import ensure_checkpoint_dir

ROW_BYTES = 16
PARCELS_PER_SHARD = 256
ROWS_PER_RANKING = 50_000


def schedule(loads: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each parcel (key, size): largest first, always to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(loads, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", parcels_per_shard: int = PARCELS_PER_SHARD) -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot.

    A document's size is its text's UTF-8 bytes plus 16. Equal texts (nulls among themselves) go to
    one shard. Groups larger than a parcel's fair share are scheduled one by one, all others in
    parcels made by a hash of the text; either kind is at most `shards` * `parcels_per_shard` in
    number, whatever the input's size. Slots count up from 0 in each shard without gaps.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parcels = shards * parcels_per_shard
    text = F.col("text")
    rows = docs.select(
        F.col(id_column),
        (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("__group"),
    ).checkpoint()
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()

    # Large groups keep their own hash; the rest share the negative numbers of their parcels.
    parcel = -1 - F.pmod(F.col("__group"), F.lit(parcels))
    large = rows.groupBy("__group").agg(F.sum("size").alias("load")).where(F.col("load") * parcels > total).select("__group", F.lit(True).alias("__large"))
    parted = rows.join(F.broadcast(large), "__group", "left").withColumn("__own", F.coalesce("__large", F.lit(False)))
    parted = parted.withColumn("__parcel", F.when(F.col("__own"), F.col("__group")).otherwise(parcel))
    loads = parted.groupBy("__own", "__parcel").agg(F.sum("size").alias("load")).collect()
    placed = schedule([((r["__own"], r["__parcel"]), r["load"]) for r in loads], shards)
    table = docs.sparkSession.createDataFrame([(own, parcel, shard) for (own, parcel), shard in placed.items()], "__own boolean, __parcel long, shard int")
    settled = parted.join(F.broadcast(table), ["__own", "__parcel"]).select(id_column, "size", "text_crc32", "shard")

    # Rank inside hashed parts of each shard, then add the sizes of the parts before.
    parts = count // ROWS_PER_RANKING + 1
    settled = settled.withColumn("__part", F.pmod(F.xxhash64(id_column, "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = settled.groupBy("shard", "__part").agg(F.count("*").alias("__n")).withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    ranked = settled.withColumn("__rank", F.row_number().over(Window.partitionBy("shard", "__part").orderBy(id_column, "text_crc32")) - 1)
    slotted = ranked.join(starts, ["shard", "__part"]).withColumn("slot", (F.col("__start") + F.col("__rank")).cast("long"))
    return slotted.select(id_column, "size", "text_crc32", "shard", "slot")
