"""End-to-end training jobs: reviews to a saved model and hold-out metrics.

Steps: label, clean, split (exact stratified quotas), fit the vocabulary and
IDF weights on the training rows only, fit logistic regression, score the test
rows, save the artifact set and write the evaluation tables.  The cleaned
reviews and the hold-out predictions are written once as tables; later steps
read the columns they need, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_text, tokenize, word_ngrams
from reviewlens.operators import evaluation as E
from reviewlens.operators import model as M
from reviewlens.operators import split as S
from reviewlens.operators import tfidf
from reviewlens.operators.cleaning import preprocess_reviews
from reviewlens.operators.labels import binarize_sentiment, binary_reviews, labelled_reviews
from reviewlens.plans.evaluation_jobs import evaluate_predictions
from reviewlens.plans.inputs import later_review_rows, review_rows, submissions
from reviewlens.plans.ingest_jobs import read_reviews_tsv
from reviewlens.plans.model_jobs import saved_model
from reviewlens.session import work_folder
from reviewlens.sources import artifacts, store

BINARY_NAMES = {0: "Negative", 1: "Positive"}
THREE_CLASS_NAMES = {-1: "Negative", 0: "Neutral", 1: "Positive"}
METRICS_SCHEMA = "accuracy double, precision double, recall double, f1_score double, roc_auc double"


@dataclass(frozen=True)
class TrainingSettings:
    """Cleaning, vectorizer, classifier and split settings of one training run."""

    lowercase: bool = True
    remove_stopwords: bool = False
    min_df: float | int = 2
    max_df: float | int = 0.95
    max_features: int | None = 5000
    ngram_range: tuple[int, int] = (1, 1)
    c: float = 1.0
    test_size: float = 0.2
    seed: int = 42
    top_n: int = 15

    def clean(self, reviews: DataFrame) -> DataFrame:
        return preprocess_reviews(reviews, lowercase=self.lowercase, remove_stop_words=self.remove_stopwords)

    def split_key(self) -> tuple:
        """Settings that decide which reviews are left and on which side each one is."""
        return self.lowercase, self.remove_stopwords, self.test_size, self.seed


DEFAULT_SETTINGS = TrainingSettings()
COMPARED_SETTINGS = {
    "default": DEFAULT_SETTINGS,
    "cased_no_stopwords": TrainingSettings(lowercase=False, remove_stopwords=True),
    "small_vocabulary": TrainingSettings(max_features=1000, min_df=5, max_df=0.5),
    "word_pairs": TrainingSettings(ngram_range=(1, 2)),
}


@dataclass
class SplitReviews:
    """Cleaned reviews with their ``split``, and the sizes of both sides per class."""

    reviews: DataFrame
    quotas: list[S.SplitQuota]

    def side(self, name: str) -> DataFrame:
        return self.reviews.filter(F.col("split") == name).drop("split")

    @property
    def train_rows(self) -> int:
        return sum(q.train for q in self.quotas)

    @property
    def test_rows(self) -> int:
        return sum(q.test for q in self.quotas)


def _require_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    try:
        rows = review_rows(spark, tables_dir)
    except Exception as exc:
        raise FileNotFoundError(f"review rows are missing under {tables_dir}") from exc
    if rows.isEmpty():
        raise ValueError(f"review rows under {tables_dir} are empty; nothing to train on")
    return rows


def stored(df: DataFrame, folder: str, kind: str) -> DataFrame:
    """Write ``df`` as a table under ``folder`` and read it back."""
    store.write_table(df, f"{folder}/{kind}", kind)
    return store.read_table(df.sparkSession, f"{folder}/{kind}", kind)


def split_reviews(reviews: DataFrame, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS) -> SplitReviews:
    """Write cleaned reviews (id, sentiment, cleaned_text and more) and split them."""
    kept = stored(reviews, folder, "reviews")
    return SplitReviews(*S.stratified_split_with_quotas(kept, "sentiment", "id", settings.test_size, settings.seed))


def fit_model(
    reviews: DataFrame,
    class_names: dict[int, str],
    settings: TrainingSettings = DEFAULT_SETTINGS,
    class_counts: dict[int, int] | None = None,
) -> M.SentimentModel:
    """Fit vocabulary, weights and classifier on all given cleaned reviews."""
    terms = tokenize("cleaned_text", ascii_input=True)
    if settings.ngram_range != (1, 1):
        terms = word_ngrams(terms, *settings.ngram_range)
    docs = reviews.select("id", "sentiment", terms.alias("terms")).persist()
    try:
        counts = class_counts or M.rows_per_class(docs, "sentiment")
        M.class_count_check(counts)
        vocab = tfidf.fit_vocabulary(docs, "terms", settings.min_df, settings.max_df, settings.max_features,
                                     n_docs=sum(counts.values()))
        vocab.settings.update(lowercase=settings.lowercase, remove_stopwords=settings.remove_stopwords,
                              ngram_min=settings.ngram_range[0], ngram_max=settings.ngram_range[1])
        return M.train_logreg(docs, vocab, "id", "terms", "sentiment", c=settings.c,
                              class_names=[class_names[k] for k in sorted(class_names)], class_counts=counts)
    finally:
        docs.unpersist()


def fit_and_evaluate(
    split: SplitReviews,
    class_names: dict[int, str],
    out_folder: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> tuple[M.SentimentModel, DataFrame]:
    """Train on one side of the split, score the other, save the model and its evaluation.

    Returns the model and the (metric, value) summary over the test rows.  The
    scored test rows are kept as table ``holdout``.
    """
    model = fit_model(split.side("train"), class_names, settings, {q.label: q.train for q in split.quotas})
    test = split.side("test")
    carry = [c for c in test.columns if c not in ("id", "sentiment", "cleaned_text")]
    pred = stored(M.predict(test, model, carry=carry), out_folder, "holdout")
    artifacts.save_artifacts(model, f"{out_folder}/artifacts")
    store.write_table(model.vocabulary.table, f"{out_folder}/vocabulary", "vocabulary")
    store.write_table(M.top_coefficients(model.coefficients, model.vocabulary.table, settings.top_n),
                      f"{out_folder}/top_coefficients", "top_coefficients")
    classes = sorted(class_names)
    binary = len(classes) == 2
    scored = pred.select("label", "prediction", F.col("probabilities")[len(classes) - 1].alias("p1"))
    summary = evaluate_predictions(scored, f"{out_folder}/evaluation", class_names, binary=binary)
    if not binary:
        auc = E.roc_auc_ovr(pred, classes, "label", "probabilities")
        summary = summary.unionByName(auc.select(F.lit("roc_auc").alias("metric"),
                                                 F.col("roc_auc_ovr").alias("value")))
        summary = summary.filter(F.col("value").isNotNull())
        store.write_table(summary, f"{out_folder}/evaluation/summary", "summary")
    return model, summary


def metric_values(summary: DataFrame) -> tuple:
    """The five metrics of a (metric, value) summary in the order of METRICS_SCHEMA; null where absent."""
    found = {r["metric"]: r["value"] for r in summary.collect()}
    return tuple(found.get(name) for name in ("accuracy", "precision", "recall", "f1_score", "roc_auc"))


def train_sentiment_model(spark: SparkSession, tables_dir: str, out_folder: str | None = None,
                          settings: TrainingSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Binary model: neutral rows never reach it; label 1 is positive, anything else negative."""
    rows = _require_rows(spark, tables_dir)
    folder = out_folder or work_folder(spark, "sentiment-model")
    reviews = settings.clean(binary_reviews(rows)).select("id", "sentiment", "cleaned_text")
    _, summary = fit_and_evaluate(split_reviews(reviews, folder, settings), BINARY_NAMES, folder, settings)
    return summary


def three_class_reviews(rows: DataFrame) -> DataFrame:
    """Rows labelled -1, 0 or 1 (after trimming and reading as a number), with cleaned text."""
    labelled = labelled_reviews(rows).filter(F.col("label_value").isin(-1.0, 0.0, 1.0))
    cleaned = preprocess_reviews(labelled.withColumn("sentiment", F.col("label_value").cast("int")))
    return cleaned.select("id", "sentiment", "cleaned_text")


def train_multiclass_model(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Negative / neutral / positive model with multinomial loss; metrics include one-vs-rest AUC."""
    rows = _require_rows(spark, tables_dir)
    folder = out_folder or work_folder(spark, "three-class-model")
    _, summary = fit_and_evaluate(split_reviews(three_class_reviews(rows), folder), THREE_CLASS_NAMES, folder)
    return summary


def train_from_review_files(spark: SparkSession, tables_dir: str, out_folder: str | None = None,
                            settings: TrainingSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Train and evaluate on raw review files; one row with the rows each stage keeps and the metrics.

    A record's id is its file's path and its line, so it is unique and the same in every run.
    """
    folder = out_folder or work_folder(spark, "model-from-files")
    records = read_reviews_tsv(spark, tables_dir).select(
        F.concat_ws("#", "path", "line_no").alias("review_id"), "label_raw", "review_text"
    )
    landed = stored(records, folder, "landed")
    binary = binary_reviews(landed)
    reviews = settings.clean(binary).select("id", "sentiment", "cleaned_text")
    split = split_reviews(reviews, folder, settings)
    model, summary = fit_and_evaluate(split, BINARY_NAMES, folder, settings)
    row = (landed.count(), binary.count(), split.train_rows + split.test_rows, split.train_rows, split.test_rows,
           model.vocabulary.size, *metric_values(summary))
    return spark.createDataFrame(
        [row], "rows_read bigint, rows_binary bigint, rows_cleaned bigint, train_rows bigint, test_rows bigint, "
               f"vocabulary_size int, {METRICS_SCHEMA}")


def compare_training_settings(spark: SparkSession, tables_dir: str, out_folder: str | None = None,
                              compared: dict[str, TrainingSettings] | None = None) -> DataFrame:
    """Train once per named setting; one row each with the row counts and hold-out metrics.

    Settings that clean and split alike share one split.  Each model is saved under its setting's name.
    """
    binary = binary_reviews(_require_rows(spark, tables_dir))
    folder = out_folder or work_folder(spark, "compared-settings")
    splits: dict[tuple, SplitReviews] = {}
    rows = []
    for name, settings in (compared or COMPARED_SETTINGS).items():
        key = settings.split_key()
        if key not in splits:
            reviews = settings.clean(binary).select("id", "sentiment", "cleaned_text")
            splits[key] = split_reviews(reviews, f"{folder}/{name}", settings)
        split = splits[key]
        model, summary = fit_and_evaluate(split, BINARY_NAMES, f"{folder}/{name}", settings)
        rows.append((name, split.train_rows + split.test_rows, split.train_rows, split.test_rows,
                     model.vocabulary.size, *metric_values(summary)))
    return spark.createDataFrame(
        rows, "setting string, rows_cleaned bigint, train_rows bigint, test_rows bigint, vocabulary_size int, "
              f"{METRICS_SCHEMA}")


def score_with_trained_artifacts(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Train, reload the saved model and score every landed row with it, copies included.

    Test rows also carry the probability that the training run gave them; the
    job fails when the reloaded model disagrees with it.
    """
    rows = _require_rows(spark, tables_dir)
    folder = out_folder or work_folder(spark, "trained-and-scored")
    split = split_reviews(preprocess_reviews(binary_reviews(rows)), folder)
    fit_and_evaluate(split, BINARY_NAMES, folder)
    loaded = artifacts.load_artifacts(spark, f"{folder}/artifacts")

    none = F.lit(None).cast("double").alias("holdout_p_positive")
    holdout = store.read_table(spark, f"{folder}/holdout", "holdout")
    tested = holdout.select("id", "text", "label", F.col("probabilities")[1].alias("holdout_p_positive"))
    trained = split.side("train").select("id", "text", F.col("sentiment").alias("label"), none)
    # Rows that the training run never saw: neutral ones and those that clean to nothing.
    neutral = F.col("label_value").eqNullSafe(0)
    unseen = binarize_sentiment(labelled_reviews(rows)).filter(neutral | (F.length(clean_text("text")) == 0)).select(
        "id", "text", F.when(~neutral, F.col("sentiment")).alias("label"), none)
    everything = tested.unionByName(trained).unionByName(unseen)
    scored = stored(M.score_texts(everything, loaded, carry=["label", "holdout_p_positive"]), folder, "scored")
    differs = F.abs(F.col("p_positive") - F.col("holdout_p_positive")) > 1e-9
    if not scored.filter(differs).isEmpty():
        raise ValueError(f"{folder}: the reloaded model scores test rows differently from the trained one")
    return scored.select("id", "label", "holdout_p_positive", "prediction", "sentiment", "confidence",
                         "p_negative", "p_positive", "error")


def compare_models_on_later_load(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Evaluate the saved model and one retrained on all landed reviews on a later labelled load."""
    folder = out_folder or work_folder(spark, "retrained-model")
    later = stored(preprocess_reviews(binary_reviews(later_review_rows(spark, tables_dir))), folder, "later_reviews")
    test_rows = later.count()
    if test_rows == 0:
        raise ValueError(f"the later load under {tables_dir} holds no labelled reviews to compare models on")
    retrained = fit_model(preprocess_reviews(binary_reviews(_require_rows(spark, tables_dir))), BINARY_NAMES)
    artifacts.save_artifacts(retrained, f"{folder}/artifacts")
    rows = []
    for name, model in (("saved", saved_model(spark, tables_dir)), ("retrained", retrained)):
        pred = M.predict(later, model).select("label", "prediction", F.col("probabilities")[1].alias("p1"))
        summary = evaluate_predictions(stored(pred, f"{folder}/{name}", "predictions"), f"{folder}/{name}", BINARY_NAMES)
        rows.append((name, test_rows, *metric_values(summary)))
    return spark.createDataFrame(rows, f"model string, test_rows bigint, {METRICS_SCHEMA}")


def score_with_ngram_model(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Train on words and word pairs, save, reload and score each distinct submission.

    The reloaded model brings its n-gram range.  Beside the score stand the
    numbers of distinct known words and pairs.
    """
    folder = out_folder or work_folder(spark, "ngram-model")
    reviews = preprocess_reviews(binary_reviews(_require_rows(spark, tables_dir)))
    artifacts.save_artifacts(fit_model(reviews, BINARY_NAMES, TrainingSettings(ngram_range=(1, 2))), folder)
    model = artifacts.load_artifacts(spark, folder)
    texts = M.cleaned_words(submissions(spark, tables_dir), model, "submission_id", "text")
    lengths = F.transform(tfidf.row_entries(F.col("_words"), model.vocabulary), lambda e: F.size(F.split(e["term"], " ")))
    texts = texts.withColumn("_lengths", lengths)
    scored = M.score_terms(texts, model, "submission_id", "_words", ["_empty", "_lengths"], every_copy=False)
    filled = ~F.col("_empty")
    return scored.select(
        "submission_id",
        F.when(filled, F.size(F.filter("_lengths", lambda n: n == 1))).alias("known_words"),
        F.when(filled, F.size(F.filter("_lengths", lambda n: n == 2))).alias("known_pairs"),
        F.when(filled, F.col("probabilities")[1]).alias("p_positive"),
        F.when(filled, F.col("prediction")).cast("int").alias("prediction"),
    )
