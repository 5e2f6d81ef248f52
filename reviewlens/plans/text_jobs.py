"""Text functions applied to every landed review (one output row per input row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.plans.inputs import review_rows


def _per_row(spark: SparkSession, tables_dir: str, expr, name: str = "text_out") -> DataFrame:
    rows = review_rows(spark, tables_dir)
    return rows.select(F.col("review_id").alias("id"), expr(F.col("review_text")).alias(name))


def strip_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_row(spark, tables_dir, T.strip_html)


def letters_only(spark: SparkSession, tables_dir: str, keep_spaces: bool = True) -> DataFrame:
    return _per_row(spark, tables_dir, lambda c: T.letters_only(c, keep_spaces))


def normalize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_row(spark, tables_dir, T.normalize_whitespace)


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_row(spark, tables_dir, T.remove_stopwords)


def clean_text(spark: SparkSession, tables_dir: str, lowercase: bool = True,
               remove_stop_words: bool = False) -> DataFrame:
    return _per_row(spark, tables_dir, lambda c: T.clean_text(c, lowercase, remove_stop_words), "cleaned")


def strip_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_row(spark, tables_dir, T.strip_accents)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_row(spark, tables_dir, T.tokenize, "tokens")


def word_ngrams(spark: SparkSession, tables_dir: str, lo: int = 1, hi: int = 2) -> DataFrame:
    # Tokens are materialised first: the n-gram lambdas may not call the accent-stripping UDF.
    tokens = tokenize(spark, tables_dir)
    return tokens.select("id", T.word_ngrams("tokens", lo, hi).alias("ngrams"))
