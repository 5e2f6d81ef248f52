"""Batch scoring with the saved model and the reports built on it."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import confidence_band, label_value, product_key
from reviewlens.operators import model as M
from reviewlens.operators import tfidf
from reviewlens.plans.inputs import later_review_rows, review_rows
from reviewlens.plans.model_jobs import saved_model, scored_submissions
from reviewlens.session import work_folder
from reviewlens.sources import store

SCORED_COLUMNS = ["id", "prediction", "sentiment", "confidence", "p_negative", "p_positive", "band", "error"]


def score_landed_reviews(rows: DataFrame, model: M.SentimentModel, carry: list[str] | None = None) -> DataFrame:
    """Each distinct review_id scored once (its copies are identical), with the confidence band."""
    texts = rows.select(F.col("review_id").alias("id"), F.col("review_text").alias("text"), *(carry or []))
    return M.score_texts(texts, model, "id", "text", carry=carry, every_copy=False, with_band=True)


def score_reviews_batch(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Score all landed reviews, replace the scored-review table (a new committed version) and return it.

    Every folder of tables has a scored-review table of its own.  The rows
    returned are this run's, even if another run commits a version meanwhile.
    """
    model = saved_model(spark, tables_dir)
    scored = score_landed_reviews(review_rows(spark, tables_dir), model).select(*SCORED_COLUMNS)
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    folder = out_folder or work_folder(spark, f"scored-reviews/{source}", fresh=False)
    return spark.read.parquet(store.write_table(scored, folder, "scored_reviews"))


def product_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews, scored, predicted negatives, mean positive probability, labelled classes.

    Scoring aggregates by review id; the per-product aggregation then runs on
    one row per review, and its partial aggregation absorbs hot products.
    """
    rows = review_rows(spark, tables_dir).select(
        "review_id", "review_text",
        product_key("product_code").alias("product_code"),
        label_value("label_raw").alias("label_value"),
    )
    scored = score_landed_reviews(rows, saved_model(spark, tables_dir), carry=["product_code", "label_value"])
    ok = F.col("error").isNull()
    return scored.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(ok).alias("scored"),
        F.count_if(ok & (F.col("prediction") == 0)).alias("predicted_negative"),
        F.avg(F.when(ok, F.col("p_positive"))).alias("mean_p_positive"),
        F.count_if(F.col("label_value") == -1).alias("labelled_negative"),
        F.count_if(F.col("label_value") == 1).alias("labelled_positive"),
    )


def reviewer_sentiment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer code: reviews, scored reviews, predicted negatives and mean positive probability.

    Reviewer codes are skewed (a few write many reviews); each review is
    scored once per review id first, and the per-reviewer aggregation is then
    collapsed map-side before its shuffle.  Null codes form one group.
    """
    rows = review_rows(spark, tables_dir).select(
        "review_id", "review_text", F.trim(F.col("reviewer_code")).alias("reviewer_code")
    )
    scored = score_landed_reviews(rows, saved_model(spark, tables_dir), carry=["reviewer_code"])
    ok = F.col("error").isNull()
    return scored.groupBy("reviewer_code").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(ok).alias("scored"),
        F.count_if(ok & (F.col("prediction") == 0)).alias("predicted_negative"),
        F.avg(F.when(ok, F.col("p_positive"))).alias("mean_p_positive"),
    )


def sentiment_shift(earlier: DataFrame, later: DataFrame, model: M.SentimentModel) -> DataFrame:
    """Per product: scored and negative reviews of two loads, and the change of the negative share.

    Both loads meet in one aggregation, which collapses a hot product's rows before they are shuffled.
    """
    scored = []
    for side, rows in enumerate((earlier, later)):
        keyed = rows.select("review_id", "review_text", product_key("product_code").alias("product_code"))
        scored.append(score_landed_reviews(keyed, model, carry=["product_code"]).filter(F.col("error").isNull())
                      .select("product_code", "prediction", F.lit(side).alias("side")))
    in_side, negative = (lambda side: F.col("side") == side), F.col("prediction") == 0
    counts = scored[0].unionByName(scored[1]).groupBy("product_code").agg(
        F.count_if(in_side(0)).alias("earlier_reviews"), F.count_if(in_side(0) & negative).alias("earlier_negative"),
        F.count_if(in_side(1)).alias("later_reviews"), F.count_if(in_side(1) & negative).alias("later_negative"),
    )
    change = F.try_divide("later_negative", "later_reviews") - F.try_divide("earlier_negative", "earlier_reviews")
    return counts.withColumn("change", change)


def product_sentiment_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's share of negative reviews in the later load against the landed reviews."""
    return sentiment_shift(review_rows(spark, tables_dir), later_review_rows(spark, tables_dir),
                           saved_model(spark, tables_dir))


def complaint_terms(rows: DataFrame, model: M.SentimentModel, top_n: int = 15) -> DataFrame:
    """Per product, the terms whose summed contributions pull its reviews most towards negative.

    A term's contribution to a review is its coefficient times its weight there.
    Weights are never negative, so terms with other coefficients are left out
    before the aggregation; a product then has at most one row per saved term.
    """
    texts = rows.select("review_id", "review_text", product_key("product_code").alias("product_code"))
    words = M.cleaned_words(texts.dropDuplicates(["review_id"]), model, "review_id", "review_text", ["product_code"])
    weights = words.select("product_code", F.inline(tfidf.row_entries(F.col("_words"), model.vocabulary)))
    pulling = model.coefficients.filter((F.col("coef_row") == 0) & (F.col("coefficient") < 0))
    pulling = tfidf.bounded_broadcast(pulling.select("term_index", "coefficient"), model.vocabulary.size)
    sums = weights.join(pulling, "term_index").groupBy("product_code", "term").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(F.col("coefficient") * F.col("tfidf")).alias("contribution")
    )
    order = Window.partitionBy("product_code").orderBy(F.round("contribution", 9), "term")
    ranked = sums.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_n)
    return ranked.select("product_code", "rank", "term", "reviews", "contribution")


def product_complaint_terms(spark: SparkSession, tables_dir: str, top_n: int = 15) -> DataFrame:
    return complaint_terms(review_rows(spark, tables_dir), saved_model(spark, tables_dir), top_n)


def band_counts(scored: DataFrame) -> DataFrame:
    """Submissions per (band, sentiment), errors as band 'Error'; share of all distinct submissions."""
    band = F.when(F.col("error").isNotNull(), F.lit("Error")).otherwise(confidence_band("confidence"))
    sentiment = F.when(F.col("error").isNull(), F.col("sentiment"))
    counts = scored.groupBy(band.alias("band"), sentiment.alias("sentiment")).agg(
        F.count(F.lit(1)).alias("submissions")
    )
    # At most a handful of (band, sentiment) rows: the total is a window over that small table.
    total = F.sum("submissions").over(Window.partitionBy())
    return counts.select("band", "sentiment", F.col("submissions").cast("bigint"),
                         (F.col("submissions") / total).alias("share"))


def confidence_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return band_counts(scored_submissions(spark, tables_dir))
