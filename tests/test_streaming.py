"""Streaming scores equal batch scores, once per submission, across restarts and replays."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import Window

from reviewlens.operators import model as M
from reviewlens.sources.artifacts import read_saved_model
from reviewlens.streaming import scoring


def land_in_files(spark, sf001, folder, parts):
    subs = spark.read.parquet(f"{sf001}/review_submissions.parquet")
    ordered = subs.withColumn("_n", F.row_number().over(Window.orderBy("received_at", "submission_id")))
    total = subs.count()
    bounds = [round(total * i / parts) for i in range(parts + 1)]
    for i in range(parts):
        chunk = ordered.filter((F.col("_n") > bounds[i]) & (F.col("_n") <= bounds[i + 1])).drop("_n")
        write_one_file(chunk, folder, f"part-{i}.parquet")
    return subs


def write_one_file(df, folder, name):
    """Write ``df`` as the single Parquet file ``folder/name``, as a landing system would."""
    import glob
    import os
    import shutil
    import tempfile

    staging = tempfile.mkdtemp(prefix="reviewlens-stage-")
    df.coalesce(1).write.mode("append").parquet(f"{staging}/data")
    os.makedirs(folder, exist_ok=True)
    shutil.move(glob.glob(f"{staging}/data/part-*.parquet")[0], f"{folder}/{name}")


def as_rows(df):
    return sorted(map(str, df.collect()))


def test_stream_matches_batch_across_restart(spark, sf001, scratch_dir):
    model = read_saved_model(spark, sf001)
    source = f"{scratch_dir}/landing"
    subs = land_in_files(spark, sf001, source, 4)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"

    def run():
        stream = scoring.submission_stream(spark, source, "*.parquet", max_files_per_trigger=1)
        scoring.start_scoring(stream, model, out, ckpt).awaitTermination()

    # The first run sees two files; the rest land later with a replayed copy of early rows.
    import os
    import shutil

    later = f"{scratch_dir}/later"
    os.makedirs(later)
    for i in (2, 3):
        shutil.move(f"{source}/part-{i}.parquet", f"{later}/part-{i}.parquet")
    early = spark.read.parquet(f"{source}/part-0.parquet").limit(5).collect()
    run()
    for i in (2, 3):
        shutil.move(f"{later}/part-{i}.parquet", f"{source}/part-{i}.parquet")
    write_one_file(spark.createDataFrame(early, subs.schema), source, "part-9-replay.parquet")
    run()

    streamed = scoring.read_scored(spark, out)
    distinct_ids = subs.select("submission_id").distinct().count()
    assert streamed.count() == distinct_ids
    assert streamed.select("submission_id").distinct().count() == distinct_ids
    batch = scoring.score_batch(subs, model).select(*scoring.SCORED_COLUMNS)
    assert as_rows(streamed) == as_rows(batch)

    counts = scoring.read_hourly_counts(spark, out)
    want = scoring.hourly_counts(scoring.score_batch(subs, model))
    assert as_rows(counts) == as_rows(want)
    row = counts.agg(F.sum("submissions"), F.sum(F.col("errors") + F.col("negatives") + F.col("positives"))).first()
    assert row[0] == row[1] == distinct_ids


def test_late_submissions_are_scored_after_a_restart(spark, sf001, scratch_dir):
    # Made-up submissions: the second file's arrival times are ten days before the first's.
    model = read_saved_model(spark, sf001)
    source, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = "submission_id long, session_code string, product_code string, submitted_at timestamp, received_at timestamp, text string"
    for name, ids, day in (("a", (1, 2), 20), ("b", (3, 4, 1), 10)):
        when = dt.datetime(2024, 5, day)
        write_one_file(spark.createDataFrame([(i, "s", "B1", when, when, "great product") for i in ids], schema), source, f"{name}.parquet")
        scoring.start_scoring(scoring.submission_stream(spark, source), model, out, ckpt).awaitTermination()
    assert sorted(r["submission_id"] for r in scoring.read_scored(spark, out).collect()) == [1, 2, 3, 4]
    assert scoring.read_hourly_counts(spark, out).agg(F.sum("submissions")).first()[0] == 4


def test_missing_artifact_fails_before_start(spark, scratch_dir):
    import pytest

    with pytest.raises(FileNotFoundError):
        read_saved_model(spark, f"{scratch_dir}/no-tables")


def test_model_scores_only_once_per_key(spark, sf001):
    model = read_saved_model(spark, sf001)
    subs = spark.read.parquet(f"{sf001}/review_submissions.parquet")
    scored = M.score_texts(subs, model, "submission_id", "text", every_copy=False)
    assert scored.count() == subs.select("submission_id").distinct().count()
