"""Versioned tables, artifact sets and CSV split folders."""

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import model_jobs
from reviewlens.sources import artifacts, splits_csv, store


def test_versions_replace_without_deleting(spark, scratch_dir):
    folder = f"{scratch_dir}/t"
    store.write_table(spark.range(3), folder)
    store.write_table(spark.range(5), folder)
    assert store.read_table(spark, folder).count() == 5
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, f"{scratch_dir}/missing")


def test_incomplete_artifact_set_fails(spark, scratch_dir, sf001):
    model = model_jobs.saved_model(spark, sf001)
    folder = f"{scratch_dir}/a"
    version, path = store.new_version_path(folder)
    model.vocabulary.table.write.parquet(f"{path}/vocabulary")
    with pytest.raises(FileNotFoundError):
        artifacts.load_artifacts(spark, folder)
    artifacts.save_artifacts(model, folder)
    loaded = artifacts.load_artifacts(spark, folder)
    assert loaded.intercepts == model.intercepts and loaded.classes == [0, 1]


def test_inconsistent_artifact_set_fails(spark, scratch_dir, sf001):
    model = model_jobs.saved_model(spark, sf001)
    model.vocabulary.table = model.vocabulary.table.filter(F.col("term_index") > 10)
    folder = f"{scratch_dir}/bad"
    artifacts.save_artifacts(model, folder)
    with pytest.raises(ValueError, match="missing from the vocabulary"):
        artifacts.load_artifacts(spark, folder)


def test_roundtrips_are_exact(spark, sf001, scratch_dir):
    coef = spark.read.parquet(f"{sf001}/saved_coefficients.parquet")
    model = spark.read.parquet(f"{sf001}/saved_model.parquet")
    back = model_jobs.classifier_roundtrip(spark, sf001, f"{scratch_dir}/c")
    want = coef.join(model.select("coef_row", "intercept"), "coef_row").select(back.columns)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    vocab = spark.read.parquet(f"{sf001}/saved_vocabulary.parquet")
    vback = model_jobs.vectorizer_roundtrip(spark, sf001, f"{scratch_dir}/v")
    assert vback.select(vocab.columns).exceptAll(vocab).count() == 0
    assert vback.select("max_features").distinct().collect()[0][0] == 5000
    with pytest.raises(FileNotFoundError):
        artifacts.load_classifier(spark, f"{scratch_dir}/nothing-here")


def test_csv_splits_round_trip(spark, scratch_dir):
    # Made-up texts with the characters that break naive CSV files.
    texts = ['a, "quoted" text', "tab\tand\nnewline", "nbsp and emoji 👍", " lead and trail ", "", "x\r\ny"]
    rows = [(i, t, i % 2, f"clean {i}", "train" if i % 3 else "test") for i, t in enumerate(texts)]
    rows.append((99, None, 1, "clean 99", "train"))
    df = spark.createDataFrame(rows, "id long, text string, sentiment int, cleaned_text string, split string")
    splits_csv.write_split_csv(df, f"{scratch_dir}/train", f"{scratch_dir}/test")
    back = splits_csv.read_split_csv(spark, f"{scratch_dir}/train", f"{scratch_dir}/test")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    with pytest.raises(FileNotFoundError, match="test"):
        splits_csv.read_split_csv(spark, f"{scratch_dir}/train", f"{scratch_dir}/nope")


def test_batch_scoring_returns_its_own_rows(spark, sf001, scratch_dir, monkeypatch):
    from reviewlens.plans import scoring_jobs

    write = store.write_table

    def write_then_another_run_commits(df, folder, kind):
        path = write(df, folder, kind)
        write(df.limit(1), folder, kind)
        return path

    monkeypatch.setattr(store, "write_table", write_then_another_run_commits)
    found = scoring_jobs.score_reviews_batch(spark, sf001, f"{scratch_dir}/scored")
    reviews = spark.read.parquet(f"{sf001}/review_rows.parquet").select("review_id").distinct().count()
    assert found.count() == reviews > 1
    assert store.read_table(spark, f"{scratch_dir}/scored", "scored_reviews").count() == 1
