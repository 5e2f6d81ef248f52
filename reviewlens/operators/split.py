"""Seeded train/test splits of labelled rows.

The exact split gives every class the sizes a stratified shuffle split would
(largest-remainder quotas) without ranking or moving rows: test rows are those
whose hashed id is below their class's cut.  The cut is found digit by digit:
a histogram of the hashes' leading digits shows which of them holds the cut,
the next histogram looks at that part alone, and so on.  Only the copies of the
one id at the cut are divided between the sides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.copies import expand_copies

# Bits of a histogram's digit, and of the hashes that rows are ordered by.
DIGIT_BITS, HASH_BITS = 15, 60
MAX_CLASSES = 10_000


@dataclass(frozen=True)
class SplitQuota:
    label: int
    rows: int
    train: int
    test: int


def split_quotas(class_counts: dict[int, int], test_size: float = 0.2) -> list[SplitQuota]:
    """Per-class train and test sizes of a stratified split.

    ``n_test = ceil(test_size * N)``; train quotas are the floors of each
    class's proportional share of ``N - n_test`` plus one unit for the
    classes with the largest fractional parts (ties to the smaller label).
    """
    if not class_counts:
        raise ValueError("cannot split an empty table")
    labels = sorted(class_counts)
    total = sum(class_counts.values())
    small = [lab for lab in labels if class_counts[lab] < 2]
    if small:
        raise ValueError(f"class(es) {small} have fewer than 2 rows; a stratified split needs 2 per class")
    if isinstance(test_size, float) and 0 < test_size < 1:
        n_test = math.ceil(test_size * total)
    else:
        n_test = int(test_size)
    n_train = total - n_test
    if n_train < len(labels) or n_test < len(labels):
        raise ValueError(
            f"train ({n_train}) and test ({n_test}) sides each need at least one row per class ({len(labels)})"
        )
    shares = {lab: divmod(class_counts[lab] * n_train, total) for lab in labels}
    train = {lab: shares[lab][0] for lab in labels}
    missing = n_train - sum(train.values())
    by_remainder = sorted(labels, key=lambda lab: (-shares[lab][1], lab))
    for lab in by_remainder[:missing]:
        train[lab] += 1
    return [SplitQuota(lab, class_counts[lab], train[lab], class_counts[lab] - train[lab]) for lab in labels]


def _order_key(seed: int, id_col: str) -> F.Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def _class_cuts(hashed: DataFrame, quotas: dict[int, int], first: DataFrame) -> dict[int, tuple[int, int]]:
    """Per class: the hash up to which rows are test rows, and how many rows of that hash itself are.

    ``first`` is the histogram (label, digit, n) of the leading digits.
    """
    spark, prefixes = hashed.sparkSession, {}
    done = {label: (0, 0) for label, n in quotas.items() if n == 0}
    histogram, left = first, {label: n for label, n in quotas.items() if n > 0}
    for shift in range(HASH_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        wanted = F.broadcast(spark.createDataFrame(list(left.items()), "_label long, _wanted long"))
        before = F.sum("n").over(Window.partitionBy("_label").orderBy("digit")) - F.col("n")
        straddling = histogram.withColumn("before", before).join(wanted, "_label").where("before < _wanted and before + n >= _wanted")
        left = {}
        for r in straddling.collect():  # one row per class
            prefix = prefixes.get(r["_label"], 0) << DIGIT_BITS | r["digit"]
            rest = r["_wanted"] - r["before"]
            if rest == r["n"]:  # the cut lies between two digits
                done[r["_label"]] = (prefix + 1) << shift, 0
            elif shift == 0:
                done[r["_label"]] = prefix, rest
            else:
                left[r["_label"]], prefixes[r["_label"]] = rest, prefix
        if not left:
            break
        inside = F.broadcast(spark.createDataFrame([(k, prefixes[k]) for k in left], "_label long, _prefix long"))
        here = hashed.join(inside, "_label").where(F.shiftright("_h", shift) == F.col("_prefix"))
        digit = F.shiftright("_h", shift - DIGIT_BITS).bitwiseAND((1 << DIGIT_BITS) - 1)
        histogram = here.groupBy("_label", digit.alias("digit")).agg(F.count(F.lit(1)).alias("n"))
    return done


def stratified_split(
    df: DataFrame,
    label_col: str = "sentiment",
    id_col: str = "id",
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` ('train'/'test') so that per-class sizes equal the stratified quotas."""
    return stratified_split_with_quotas(df, label_col, id_col, test_size, seed)[0]


def stratified_split_with_quotas(
    df: DataFrame,
    label_col: str = "sentiment",
    id_col: str = "id",
    test_size: float = 0.2,
    seed: int = 42,
) -> tuple[DataFrame, list[SplitQuota]]:
    """The split and the per-class quotas it meets (known before any row is placed).

    Membership depends only on the seed and each row's id and label, never on
    row order or partitioning.  Rows sharing an id are identical copies; each
    copy is counted and placed separately.  Reads labels and ids once or twice
    before any row is placed; persist ``df`` first when it is expensive to rebuild.
    """
    spark = df.sparkSession
    key = F.shiftrightunsigned(_order_key(seed, id_col), 64 - HASH_BITS)
    hashed = df.select(F.col(label_col).cast("long").alias("_label"), key.alias("_h"))
    digit = F.shiftright("_h", HASH_BITS - DIGIT_BITS)
    first = hashed.groupBy("_label", digit.alias("digit")).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        counts_rows = first.groupBy("_label").agg(F.sum("n").alias("n")).limit(MAX_CLASSES + 1).collect()
        if len(counts_rows) > MAX_CLASSES:
            raise ValueError(f"more than {MAX_CLASSES} classes; this is not a class label")
        if any(r["_label"] is None for r in counts_rows):
            raise ValueError(f"null values in label column {label_col!r}")
        quotas = split_quotas({int(r["_label"]): int(r["n"]) for r in counts_rows}, test_size)
        cuts = _class_cuts(hashed, {q.label: q.test for q in quotas}, first)
    finally:
        first.unpersist()

    table = spark.createDataFrame([(k, *cut) for k, cut in cuts.items()], "_label long, _cut long, _remaining long")
    placed = df.withColumn("_h", key).join(F.broadcast(table), F.col(label_col) == F.col("_label"))
    helper = ["_h", "_label", "_cut", "_remaining"]
    at_cut = (F.col("_h") == F.col("_cut")) & (F.col("_remaining") > 0)
    split = F.when(F.col("_h") < F.col("_cut"), "test").otherwise("train")
    direct = placed.filter(~at_cut).withColumn("split", split).drop(*helper)
    return direct.unionByName(_split_copies(placed.filter(at_cut), df.columns, label_col, id_col)), quotas


def _split_copies(edge: DataFrame, columns: list[str], label_col: str, id_col: str) -> DataFrame:
    """Divide the rows of each class's hash at the cut: the first ``_remaining`` go to test.

    They are copies of one id (or, rarely, of a few with the same hash), so they
    are counted and expanded again, and even a very large group of copies never
    lands in one task.
    """
    payload = [c for c in columns if c not in (label_col, id_col)]
    per_id = edge.groupBy(label_col, id_col, "_remaining").agg(
        F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in payload]
    )
    before = Window.partitionBy(label_col).orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    per_id = per_id.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    test = F.greatest(F.lit(0), F.least(F.col("_n"), F.col("_remaining") - F.col("_before")))
    sides = F.array(*[F.struct(F.lit(s).alias("split"), n.alias("_copies")) for s, n in (("test", test), ("train", F.col("_n") - test))])
    return expand_copies(per_id.select(*columns, F.inline(sides)), "_copies").drop("_copies")


def approx_stratified_split(
    df: DataFrame,
    id_col: str = "id",
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` by a seeded coin per id, dividing an id's copies by the test share.

    Rows that are equal in all columns are copies, and are counted map-side: pass the id and the
    label, not the text.  An id of n copies gives 0.2 n test rows, rounded up or down by its coin,
    which hashes the seed and the id, so the split is the same on every run.
    """
    unit = F.pmod(_order_key(seed, id_col), F.lit(1 << 53)).cast("double") / float(1 << 53)
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    test = F.floor(F.col("_n") * test_size + unit)
    sides = F.array(*[F.struct(F.lit(s).alias("split"), n.alias("_copies")) for s, n in (("test", test), ("train", F.col("_n") - test))])
    return expand_copies(counted.select(*df.columns, F.inline(sides)), "_copies").drop("_copies")
