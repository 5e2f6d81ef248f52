"""Merged batches hold the same rows in few runs, also after a crash while one was written."""

import os

from reviewlens.streaming import runs

SCHEMA = "id bigint, value string"


def test_a_hundred_batches_are_read_from_few_runs(spark, scratch_dir):
    folder = f"{scratch_dir}/table"
    assert runs.read_rows(spark, folder, "id", SCHEMA).count() == 0
    for i in range(100):
        # Each batch repeats a row of the one before it.
        batch = spark.createDataFrame([(i, f"v{i}"), (i + 1, f"v{i + 1}")], SCHEMA).coalesce(1)
        runs.append_batch(batch, folder, "id", SCHEMA, runs_per_level=5)
    live = runs.live_runs(spark, folder)
    assert [r.level for r in live] == [2, 2, 2, 2] and (live[0].first, live[-1].last) == (0, 99)
    found = runs.read_rows(spark, folder, "id", SCHEMA)
    assert sorted(map(tuple, found.collect())) == [(i, f"v{i}") for i in range(101)]
    assert len(runs.read_runs(spark, folder, live, SCHEMA).inputFiles()) <= 4 * 8


def test_unfinished_runs_are_neither_read_nor_written_into(spark, scratch_dir):
    folder = f"{scratch_dir}/table"
    rows = [spark.createDataFrame([(i, "v")], SCHEMA).coalesce(1) for i in range(4)]
    runs.append_batch(rows[0], folder, "id", SCHEMA, 3)
    # Folders without a completion marker stand for a batch and a merge that crashed.
    os.makedirs(f"{folder}/{runs.Run(0, 1, 1).name}")
    os.makedirs(f"{folder}/{runs.Run(1, 0, 1).name}")
    for batch in rows[1:]:
        runs.append_batch(batch, folder, "id", SCHEMA, 3)
    assert runs.live_runs(spark, folder) == [runs.Run(1, 0, 3), runs.Run(0, 4, 4)]
    assert runs.read_rows(spark, folder, "id", SCHEMA).count() == 4
