"""Cleaning review text at table level: cleaned column, report and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import WHITESPACE_CLASS, clean_text


def preprocess_reviews(
    df: DataFrame,
    text_col: str = "text",
    lowercase: bool = True,
    remove_stop_words: bool = False,
) -> DataFrame:
    """Add ``cleaned_text`` and drop rows that clean to nothing; other columns stay as they are."""
    expr = clean_text(text_col, lowercase=lowercase, remove_stop_words=remove_stop_words)
    # The filter would otherwise be pushed below the projection with the cleaning
    # expression inlined, cleaning every row twice; a one-element outer generate
    # produces the column once and keeps the filter above it.
    cleaned = df.select("*", F.explode_outer(F.array(expr)).alias("cleaned_text"))
    return cleaned.filter(F.length("cleaned_text") > 0)


def cleaning_report(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows read, rows removed because they clean to nothing, and rows remaining."""
    empty = F.length(clean_text(text_col)) == 0
    counts = df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(empty).alias("rows_removed"))
    return counts.select("rows_read", "rows_removed", (F.col("rows_read") - F.col("rows_removed")).alias("rows_remaining"))


def empty_reason(text_col: str = "text") -> F.Column:
    """Why a text cleans to nothing: 'null', 'blank' (empty or white space only) or 'no_letters'."""
    text = F.col(text_col)
    blank = text.rlike(f"^[{WHITESPACE_CLASS}]*$")
    return F.when(text.isNull(), "null").when(blank, "blank").otherwise("no_letters")


def empty_text_quarantine(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose text cleans to nothing, with the reason, so they are set aside visibly."""
    empty = F.length(clean_text(text_col)) == 0
    return df.filter(empty).withColumn("reason", empty_reason(text_col))
