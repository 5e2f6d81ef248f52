"""TF-IDF jobs over the cleaned binary reviews and the saved vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_text, tokenize, word_ngrams
from reviewlens.operators import tfidf
from reviewlens.plans.inputs import cleaned_binary_reviews, review_rows, submissions, table


def tokenized_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, sentiment, tokens) of the cleaned binary reviews, kept for the several passes of a fit."""
    reviews = cleaned_binary_reviews(spark, tables_dir)
    tokens = tokenize("cleaned_text", ascii_input=True).alias("tokens")
    return reviews.select("id", "sentiment", tokens).persist()


def fitted(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, tfidf.Vocabulary]:
    docs = tokenized_reviews(spark, tables_dir)
    return docs, tfidf.fit_vocabulary(docs, "tokens")


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, vocab = fitted(spark, tables_dir)
    docs.unpersist()
    return vocab.table.select("term_index", "term", "doc_freq", "term_freq")


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, vocab = fitted(spark, tables_dir)
    docs.unpersist()
    return vocab.table.select("term_index", "term", "doc_freq", "idf")


def tfidf_fit_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, vocab = fitted(spark, tables_dir)
    return tfidf.tfidf_long(docs, vocab, "id", "tokens")


def matrix_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, vocab = fitted(spark, tables_dir)
    return tfidf.matrix_stats(docs, vocab, "tokens")


def top_tfidf_terms(spark: SparkSession, tables_dir: str, top_n: int = 20) -> DataFrame:
    docs, vocab = fitted(spark, tables_dir)
    return tfidf.top_tfidf_terms(tfidf.tfidf_long(docs, vocab, "id", "tokens"), vocab.n_docs, top_n)


def fit_vocabulary_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = cleaned_binary_reviews(spark, tables_dir)
    grams = word_ngrams(tokenize("cleaned_text", ascii_input=True), 1, 2)
    docs = reviews.select("id", grams.alias("terms")).persist()
    vocab = tfidf.fit_vocabulary(docs, "terms", many_terms=True)
    docs.unpersist()
    return vocab.table.select(
        "term_index", "term", "doc_freq", "term_freq", (F.size(F.split("term", " "))).cast("int").alias("n")
    )


def saved_vocabulary(spark: SparkSession, tables_dir: str) -> tfidf.Vocabulary:
    return tfidf.vocabulary_from_table(table(spark, tables_dir, "saved_vocabulary"))


def feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf.feature_names(saved_vocabulary(spark, tables_dir))


def tfidf_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of every distinct submission under the frozen saved vocabulary."""
    vocab = saved_vocabulary(spark, tables_dir)
    subs = submissions(spark, tables_dir)
    words = F.filter(F.split(clean_text("text"), " "), lambda w: w != "")
    docs = subs.select(F.col("submission_id"), words.alias("words"))
    # Copies of a submission are identical; each distinct submission is weighted once.
    return tfidf.tfidf_long(docs, vocab, "submission_id", "words", every_copy=False)


def vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each saved term's document share in the landed reviews moved from training.

    Every landed row counts (copies included), cleaned as the model cleans;
    the saved share is the saved doc_freq over the saved model's training rows.
    """
    vocab = saved_vocabulary(spark, tables_dir)
    n_train = int(table(spark, tables_dir, "saved_model").select("settings.n_train").first()[0])
    rows = review_rows(spark, tables_dir).select(F.split(clean_text("review_text"), " ").alias("words")).persist()
    current = tfidf.document_frequencies(rows, vocab, "words")
    saved = vocab.table.select("term_index", "term", "doc_freq")
    return tfidf.drift(saved, current, n_train, rows.count())
