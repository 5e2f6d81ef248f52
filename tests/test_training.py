"""End-to-end training: hold-out metrics obey their laws and the saved artifacts reload and score."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import model as M
from reviewlens.plans import training
from reviewlens.sources import artifacts, store
from tests.conftest import data_root


def metrics(df):
    return {r["metric"]: r["value"] for r in df.collect()}


def test_binary_training_job(spark, sf001, scratch_dir):
    folder = f"{scratch_dir}/binary"
    got = metrics(training.train_sentiment_model(spark, sf001, folder))
    assert set(got) == {"accuracy", "precision", "recall", "f1_score", "roc_auc"}
    assert all(0.0 <= v <= 1.0 for v in got.values())
    assert got["recall"] == pytest.approx(got["accuracy"])
    cm = store.read_table(spark, f"{folder}/evaluation/confusion_matrix", "confusion_matrix")
    counts = {(r["label"], r["prediction"]): r["rows"] for r in cm.collect()}
    test_rows = sum(counts.values())
    majority = max(sum(v for (label, _), v in counts.items() if label == c) for c in (0, 1)) / test_rows
    assert got["roc_auc"] >= 0.8 and got["accuracy"] >= majority
    model = artifacts.load_artifacts(spark, f"{folder}/artifacts")
    assert model.classes == [0, 1] and model.n_rows == 1
    top = store.read_table(spark, f"{folder}/top_coefficients", "top_coefficients")
    assert top.groupBy("direction").count().count() == 2 and top.count() == 30
    vocab = store.read_table(spark, f"{folder}/vocabulary", "vocabulary")
    assert set(vocab.columns) >= {"term_index", "term", "doc_freq", "term_freq", "idf"}
    curve = store.read_table(spark, f"{folder}/evaluation/roc_curve", "roc_curve")
    assert curve.agg(F.max("tpr")).first()[0] == pytest.approx(1.0)


def test_reloaded_model_scores_like_the_fitted_one(spark):
    # Made-up reviews, enough for min_df 2 and a two-class fit.
    rows = [(i, t, s) for i, (t, s) in enumerate(
        [("great sound great price", 1), ("awful sound broke fast", 0), ("great battery", 1),
         ("battery broke awful", 0), ("price great", 1), ("fast broke", 0)] * 3)]
    df = spark.createDataFrame(rows, "id long, cleaned_text string, sentiment int")
    from reviewlens.functions.text import tokenize
    from reviewlens.operators import tfidf
    import tempfile

    docs = df.select("id", "sentiment", "cleaned_text", tokenize("cleaned_text", ascii_input=True).alias("tokens"))
    vocab = tfidf.fit_vocabulary(docs, "tokens", max_df=1.0)
    vocab.settings.update({"lowercase": True, "remove_stopwords": False})
    fitted = M.train_logreg(docs, vocab, class_names=["Negative", "Positive"])
    folder = tempfile.mkdtemp(prefix="reviewlens-model-")
    artifacts.save_artifacts(fitted, folder)
    loaded = artifacts.load_artifacts(spark, folder)
    a = {r["id"]: r["probabilities"][1] for r in M.predict(docs, fitted).collect()}
    b = {r["id"]: r["probabilities"][1] for r in M.predict(docs, loaded).collect()}
    assert a == b


def test_three_class_training_job(spark, sf001, scratch_dir):
    folder = f"{scratch_dir}/three"
    got = metrics(training.train_multiclass_model(spark, sf001, folder))
    assert set(got) == {"accuracy", "precision", "recall", "f1_score", "roc_auc"}
    assert all(0.0 <= v <= 1.0 for v in got.values())
    assert got["recall"] == pytest.approx(got["accuracy"])
    model = artifacts.load_artifacts(spark, f"{folder}/artifacts")
    assert model.classes == [-1, 0, 1] and model.n_rows == 3
    cm = store.read_table(spark, f"{folder}/evaluation/confusion_matrix", "confusion_matrix")
    assert cm.count() == 9
    counts = {}
    for r in cm.collect():
        counts[r["label"]] = counts.get(r["label"], 0) + r["rows"]
    assert got["accuracy"] > max(counts.values()) / sum(counts.values())


def test_training_fails_clearly_on_missing_input(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        training.train_sentiment_model(spark, f"{scratch_dir}/no-tables")


# Made-up reviews; the ids of the first two rows are equal, as in a file loaded twice.
REVIEWS = [(1, "Great sound, great price", "1"), (1, "Great sound, great price", "1")] + [
    (i, text, label) for i, (text, label) in enumerate([
        ("Not good: awful sound", "-1"), ("great battery", "1"), ("battery broke, awful", "-1"), ("price great", "1"),
        ("broke fast", None), ("sound price", "0"), ("12345", "1"), ("great sound", "1"), ("awful sound", "-1"),
    ] * 4, start=2)]


@pytest.fixture()
def small_tables(spark, scratch_dir):
    rows = spark.createDataFrame(REVIEWS, "review_id long, review_text string, label_raw string")
    rows.write.parquet(f"{scratch_dir}/review_rows.parquet")
    texts = [(1, "GREAT sound"), (1, "GREAT sound"), (2, "nothing known"), (3, "?!"), (4, None)]
    spark.createDataFrame(texts, "submission_id long, text string").write.parquet(f"{scratch_dir}/review_submissions.parquet")
    lines = "".join(f"{label or ''}\tp\tr\td\t{text}\n" for _, text, label in REVIEWS).encode()
    files = spark.createDataFrame([("a.tsv", lines), ("b.tsv", lines)], "path string, content binary")
    files.write.parquet(f"{scratch_dir}/review_files.parquet")
    return scratch_dir


def test_word_pairs_survive_saving(spark, small_tables):
    folder = f"{small_tables}/out"
    got = {r["submission_id"]: r for r in training.score_with_ngram_model(spark, small_tables, folder).collect()}
    assert len(got) == 4
    assert (got[1]["known_words"], got[1]["known_pairs"], got[1]["prediction"]) == (2, 1, 1)
    assert (got[2]["known_words"], got[2]["known_pairs"]) == (0, 0) and got[2]["p_positive"] is not None
    assert all(v is None for i in (3, 4) for v in tuple(got[i])[1:])
    model = artifacts.load_artifacts(spark, folder)
    assert (model.settings["ngram_min"], model.settings["ngram_max"]) == (1, 2)
    assert {r["term"] for r in model.vocabulary.table.collect()} >= {"great", "great sound", "awful sound"}


def test_reloaded_scores_cover_every_row(spark, small_tables):
    rows = training.score_with_trained_artifacts(spark, small_tables, f"{small_tables}/out").collect()
    assert sorted(r["id"] for r in rows) == sorted(i for i, _, _ in REVIEWS)
    tested = [r for r in rows if r["holdout_p_positive"] is not None]
    assert len(tested) == 6  # a fifth of the 30 labelled rows that have words
    assert all(r["p_positive"] == pytest.approx(r["holdout_p_positive"], abs=1e-9) for r in tested)
    assert sum(r["error"] is not None for r in rows) == 4 and sum(r["label"] is None for r in rows) == 4


def test_training_from_raw_files_counts_each_stage(spark, small_tables):
    row = training.train_from_review_files(spark, small_tables, f"{small_tables}/out").first()
    assert tuple(row)[:5] == (76, 68, 60, 48, 12)
    assert row["recall"] == pytest.approx(row["accuracy"]) and row["accuracy"] > 0.8


def test_settings_with_equal_cleaning_share_a_split(spark, small_tables):
    compared = {"default": training.TrainingSettings(), "five": training.TrainingSettings(max_features=5, max_df=1.0),
                "cased": training.TrainingSettings(lowercase=False, remove_stopwords=True)}
    folder = f"{small_tables}/out"
    got = {r["setting"]: r for r in training.compare_training_settings(spark, small_tables, folder, compared).collect()}
    assert {r["rows_cleaned"] for r in got.values()} == {30} and got["five"]["vocabulary_size"] == 5
    cased = artifacts.load_artifacts(spark, f"{folder}/cased/artifacts")
    assert cased.settings["lowercase"] is False and cased.settings["remove_stopwords"] is True
    assert "great" in {r["term"] for r in cased.vocabulary.table.collect()}


def test_retrained_model_beside_the_saved_one(spark, scratch_dir):
    tables = str(data_root() / "sf0.001")
    rows = {r["model"]: r for r in training.compare_models_on_later_load(spark, tables, scratch_dir).collect()}
    assert set(rows) == {"saved", "retrained"}
    assert rows["saved"]["test_rows"] == rows["retrained"]["test_rows"] > 0
    assert all(r["recall"] == pytest.approx(r["accuracy"]) and r["roc_auc"] > 0.7 for r in rows.values())
    assert artifacts.load_artifacts(spark, f"{scratch_dir}/artifacts").vocabulary.size <= 5000


def test_training_on_an_empty_table_fails(spark, scratch_dir):
    spark.createDataFrame([], "review_id long, review_text string, label_raw string").write.parquet(
        f"{scratch_dir}/review_rows.parquet")
    with pytest.raises(ValueError, match="empty"):
        training.train_sentiment_model(spark, scratch_dir)
