"""Jobs over labels and cleaning: selecting, binarising, profiling, splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import cleaning, labels, split
from reviewlens.plans.inputs import cleaned_binary_reviews, review_rows
from reviewlens.session import work_folder
from reviewlens.sources import splits_csv, store


def select_text_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.select_text_label(review_rows(spark, tables_dir))


def drop_neutral(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.drop_neutral(labels.labelled_reviews(review_rows(spark, tables_dir)))


def binarize_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.binary_reviews(review_rows(spark, tables_dir))


def extract_features_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labels.with_label_value(review_rows(spark, tables_dir))
    picked = labels.extract_features_labels(rows, "review_text", "label_value", id_col="review_id")
    return picked.select(F.col("review_id").alias("id"), F.col("review_text").alias("text"), "label_value")


def raw_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.raw_label_profile(review_rows(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.dataset_profile(review_rows(spark, tables_dir))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_report(labels.binary_reviews(review_rows(spark, tables_dir)))


def preprocess_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_binary_reviews(spark, tables_dir)


def empty_text_quarantine(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Binary reviews that clean to nothing, with a reason; also written as a table.

    The quarantine table goes beside the cleaned reviews under ``out_folder``
    (a fresh folder under the shared work root by default).
    """
    binary = labels.binary_reviews(review_rows(spark, tables_dir))
    quarantined = cleaning.empty_text_quarantine(binary)
    folder = out_folder or work_folder(spark, "cleaning")
    store.write_table(quarantined, f"{folder}/quarantine", "quarantine")
    store.write_table(cleaning.preprocess_reviews(binary), f"{folder}/cleaned", "cleaned")
    return store.read_table(spark, f"{folder}/quarantine", "quarantine")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = cleaned_binary_reviews(spark, tables_dir).select("id", "sentiment").persist()
    return split.stratified_split(reviews, "sentiment", "id", 0.2, 42).select("id", "sentiment", "split")


def approx_stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = cleaned_binary_reviews(spark, tables_dir).select("id", "sentiment")
    return split.approx_stratified_split(reviews, "id", 0.2, 42)


def split_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned binary reviews with their exact stratified ``split``."""
    reviews = cleaned_binary_reviews(spark, tables_dir).persist()
    return split.stratified_split(reviews, "sentiment", "id", 0.2, 42)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class overall ('all') and per side of the split."""
    return class_counts(split_reviews(spark, tables_dir))


def class_counts(split_df: DataFrame, label_col: str = "sentiment") -> DataFrame:
    per_side = split_df.groupBy(F.col("split").alias("scope"), F.col(label_col).alias("sentiment")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    overall = per_side.groupBy("sentiment").agg(F.sum("rows").alias("rows")).select(
        F.lit("all").alias("scope"), "sentiment", "rows"
    )
    return per_side.unionByName(overall).select("scope", "sentiment", F.col("rows").cast("bigint"))


def write_processed_splits(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Clean, split and write train/test CSV folders; returns the rows as written."""
    folder = out_folder or work_folder(spark, "processed-splits")
    written = write_splits(split_reviews(spark, tables_dir), folder)
    return written


def write_splits(split_df: DataFrame, folder: str) -> DataFrame:
    """Write the split rows as ``train`` and ``test`` CSV folders and return what was written."""
    rows = split_df.select("id", "text", "sentiment", "cleaned_text", "split").persist()
    splits_csv.write_split_csv(rows, f"{folder}/train", f"{folder}/test")
    return rows
