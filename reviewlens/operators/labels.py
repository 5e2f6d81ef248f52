"""Picking, parsing and binarising review labels, and profiling landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import label_value


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail with a clear message when a named column is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"column(s) {missing} not found; available: {df.columns}")


def select_text_label(
    df: DataFrame,
    text_col: str = "review_text",
    label_col: str = "label_raw",
    id_col: str = "review_id",
) -> DataFrame:
    """Name the id, text and raw label of landed rows, unchanged."""
    require_columns(df, id_col, text_col, label_col)
    return df.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")
    )


def with_label_value(df: DataFrame, raw_col: str = "label_raw", out_col: str = "label_value") -> DataFrame:
    require_columns(df, raw_col)
    return df.withColumn(out_col, label_value(raw_col))


def drop_neutral(df: DataFrame, label_col: str = "label_value") -> DataFrame:
    """Remove rows labelled 0; rows whose label is missing or unreadable stay."""
    return df.filter(~F.col(label_col).eqNullSafe(0))


def binarize_sentiment(df: DataFrame, label_col: str = "label_value", out_col: str = "sentiment") -> DataFrame:
    """1 when the label is exactly 1, otherwise 0 (null, -1, 2 and 5 all give 0)."""
    return df.withColumn(out_col, F.col(label_col).eqNullSafe(1).cast("int"))


def labelled_reviews(rows: DataFrame) -> DataFrame:
    """Landed rows as (id, text, label_value)."""
    require_columns(rows, "review_id", "review_text", "label_raw")
    return rows.select(
        F.col("review_id").alias("id"),
        F.col("review_text").alias("text"),
        label_value("label_raw").alias("label_value"),
    )


def binary_reviews(rows: DataFrame) -> DataFrame:
    """Landed rows with neutral ones dropped and labels made binary: (id, text, sentiment)."""
    kept = drop_neutral(labelled_reviews(rows))
    return binarize_sentiment(kept).select("id", "text", "sentiment")


def extract_features_labels(df: DataFrame, text_col: str, label_col: str, id_col: str = "id") -> DataFrame:
    """Keep the id, text and label columns by name and drop rows missing either value."""
    require_columns(df, id_col, text_col, label_col)
    return df.select(id_col, text_col, label_col).dropna(subset=[text_col, label_col])


def raw_label_profile(rows: DataFrame, raw_col: str = "label_raw") -> DataFrame:
    """Rows per exact raw label value, with how the labelling rules read and treat it.

    The grouping key has few distinct values, so the partial aggregation on
    each task collapses the table before anything is shuffled.
    """
    counts = rows.groupBy(raw_col).agg(F.count(F.lit(1)).alias("rows"))
    value = label_value(raw_col)
    fate = F.when(value == 0, "dropped").when(value == 1, "positive").otherwise("negative")
    return counts.select(
        F.col(raw_col).alias("label_raw"), value.alias("label_value"), fate.alias("fate"), "rows"
    )


def dataset_profile(rows: DataFrame) -> DataFrame:
    """Row count, column count and number of null cells; only nulls count as missing."""
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in rows.columns), F.lit(0).cast("bigint"))
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(rows.columns)).cast("int").alias("columns"),
        null_cells.cast("bigint").alias("missing_cells"),
    )
