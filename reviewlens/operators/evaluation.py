"""Classification metrics, confusion matrix and ROC analysis as DataFrames.

Everything starts from a predictions table (true label, predicted label,
positive-class score).  Label-by-label counts form a table of at most
classes x classes rows, so the per-class figures are computed from that small
table.  ROC work groups rows by distinct score first (skewed scores collapse
in the partial aggregation) and takes running sums over score ranges, so no
window ever holds all distinct scores in one task.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import confidence_band
from reviewlens.operators.ordering import running_sums

MAX_CLASSES = 10_000


def confusion_matrix(
    pred: DataFrame,
    label_col: str = "label",
    pred_col: str = "prediction",
    classes: list[int] | None = None,
) -> DataFrame:
    """Rows per (true label, predicted label) over the class grid, empty cells included.

    One pass over the predictions counts the label pairs (partial aggregation
    makes this a per-task hash table of at most classes x classes entries);
    the grid and everything derived from it is then a small local table.
    """
    spark = pred.sparkSession
    pairs = (
        pred.groupBy(F.col(label_col).alias("label"), F.col(pred_col).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .limit(MAX_CLASSES * MAX_CLASSES + 1)
        .collect()
    )
    counts = {(r["label"], r["prediction"]): int(r["rows"]) for r in pairs}
    if classes is None:
        classes = sorted({c for pair in counts for c in pair if c is not None})
    if len(classes) > MAX_CLASSES:
        raise ValueError("too many distinct labels for a confusion matrix")
    grid = [(a, b, counts.get((a, b), 0)) for a, b in itertools.product(classes, classes)]
    return spark.createDataFrame(grid, "label int, prediction int, rows bigint")


def _safe_div(num: F.Column, den: F.Column) -> F.Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def per_class_metrics(cm: DataFrame) -> DataFrame:
    """(class, precision, recall, f1_score, support) from a confusion matrix table."""
    tp = cm.filter(F.col("label") == F.col("prediction")).select(F.col("label").alias("class"), F.col("rows").alias("tp"))
    support = cm.groupBy(F.col("label").alias("class")).agg(F.sum("rows").alias("support"))
    predicted = cm.groupBy(F.col("prediction").alias("class")).agg(F.sum("rows").alias("predicted"))
    joined = support.join(predicted, "class", "full").join(tp, "class", "left").fillna(0, ["support", "predicted", "tp"])
    precision = _safe_div(F.col("tp"), F.col("predicted"))
    recall = _safe_div(F.col("tp"), F.col("support"))
    return (
        joined.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1_score", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
        .select("class", "precision", "recall", "f1_score", F.col("support").cast("bigint").alias("support"), "tp")
    )


def classification_metrics(pred: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 (weighted even for two classes)."""
    return metrics_from_confusion(confusion_matrix(pred, label_col, pred_col))


def metrics_from_confusion(cm: DataFrame) -> DataFrame:
    per = per_class_metrics(cm)
    total = F.sum("support")
    return per.agg(
        _safe_div(F.sum("tp"), total).alias("accuracy"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        _safe_div(F.sum(F.col("f1_score") * F.col("support")), total).alias("f1_score"),
    )


def classification_report(
    pred: DataFrame,
    class_names: dict[int, str] | None = None,
    label_col: str = "label",
    pred_col: str = "prediction",
) -> DataFrame:
    """One row per class (named), then 'accuracy', 'macro avg' and 'weighted avg'."""
    return report_from_confusion(confusion_matrix(pred, label_col, pred_col), class_names)


def report_from_confusion(cm: DataFrame, class_names: dict[int, str] | None = None) -> DataFrame:
    spark = cm.sparkSession
    per = per_class_metrics(cm)
    names = class_names or {}
    mapping = spark.createDataFrame(list(names.items()) or [(0, None)], "class int, name string")
    rows = per.join(F.broadcast(mapping), "class", "left").select(
        F.coalesce(F.col("name"), F.col("class").cast("string")).alias("row"),
        "precision", "recall", "f1_score", "support",
    )
    total = F.sum("support")
    summary = per.agg(
        _safe_div(F.sum("tp"), total).alias("accuracy"),
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1_score").alias("m_f"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), total).alias("w_p"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), total).alias("w_r"),
        _safe_div(F.sum(F.col("f1_score") * F.col("support")), total).alias("w_f"),
        total.cast("bigint").alias("n"),
    )
    null = F.lit(None).cast("double")
    accuracy = summary.select(F.lit("accuracy").alias("row"), null.alias("precision"), null.alias("recall"),
                              F.col("accuracy").alias("f1_score"), F.col("n").alias("support"))
    macro = summary.select(F.lit("macro avg").alias("row"), F.col("m_p").alias("precision"),
                           F.col("m_r").alias("recall"), F.col("m_f").alias("f1_score"), F.col("n").alias("support"))
    weighted = summary.select(F.lit("weighted avg").alias("row"), F.col("w_p").alias("precision"),
                              F.col("w_r").alias("recall"), F.col("w_f").alias("f1_score"), F.col("n").alias("support"))
    return rows.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def calibration(pred: DataFrame) -> DataFrame:
    """Per confidence band and prediction: rows, mean confidence, share that is right, and the gap.

    ``pred`` holds label, prediction and confidence.  A positive gap means that the model is too sure.
    """
    figures = pred.groupBy(confidence_band("confidence").alias("band"), "prediction").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )
    return figures.withColumn("gap", F.col("mean_confidence") - F.col("accuracy"))


def score_counts(pred: DataFrame, label_col: str = "label", score_col: str = "p1", positive: int = 1) -> DataFrame:
    """Positive and negative rows per distinct score; the input of every ROC computation."""
    return _score_counts(pred, label_col, score_col, positive)


def _score_counts(pred: DataFrame, label_col: str, score_col: str, positive: int) -> DataFrame:
    is_pos = F.col(label_col) == F.lit(positive)
    return pred.groupBy(F.col(score_col).alias("score")).agg(
        F.count_if(is_pos).alias("pos"), F.count_if(~is_pos).alias("neg")
    )


def roc_auc(pred: DataFrame, label_col: str = "label", score_col: str = "p1", positive: int = 1) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ranked correctly, ties counting one half.

    Null when only one class is present.
    """
    return auc_from_counts(_score_counts(pred, label_col, score_col, positive).persist())


def auc_from_counts(counts: DataFrame) -> DataFrame:
    """ROC AUC from (score, pos, neg) rows."""
    n_scores = counts.count()
    if n_scores == 0:
        return counts.sparkSession.createDataFrame([(None,)], "roc_auc double")
    cum = running_sums(counts, "score", ["neg"], n_scores)
    credit = F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") * 0.5)
    return cum.agg(
        F.sum(credit).alias("_u"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n")
    ).select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p").cast("double") * F.col("_n")))
        .alias("roc_auc")
    )


def roc_curve(pred: DataFrame, label_col: str = "label", score_col: str = "p1", positive: int = 1) -> DataFrame:
    """Thinned ROC points (point, threshold, fpr, tpr), starting at (+inf, 0, 0).

    Points follow distinct scores in descending order; a point is kept when it
    is first or last or where the second difference of the false or true
    positive count is non-zero.
    """
    return curve_from_counts(_score_counts(pred, label_col, score_col, positive).persist())


def curve_from_counts(counts: DataFrame) -> DataFrame:
    """Thinned ROC points from (score, pos, neg) rows."""
    spark = counts.sparkSession
    stats = counts.agg(F.count(F.lit(1)).alias("n"), F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    n_scores = int(stats["n"])
    schema = "point int, threshold double, fpr double, tpr double"
    if n_scores == 0:
        return spark.createDataFrame([], schema)
    cum = running_sums(counts, "score", ["pos", "neg"], n_scores, descending=True)
    n_pos, n_neg = int(stats["P"]), int(stats["N"])
    order = Window.partitionBy("_bucket").orderBy(F.col("score").desc())
    with_next = cum.withColumn("_next_pos", F.lead("pos").over(order)).withColumn("_next_neg", F.lead("neg").over(order))
    firsts = with_next.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1).select(
        "_bucket", F.col("pos").alias("_fpos"), F.col("neg").alias("_fneg")
    )
    # One row per bucket: the first counts of the following bucket fill each bucket's last lead.
    following = Window.orderBy("_bucket")
    bridge = firsts.select(
        "_bucket", F.lead("_fpos").over(following).alias("_bpos"), F.lead("_fneg").over(following).alias("_bneg")
    )
    filled = with_next.join(F.broadcast(bridge), "_bucket").select(
        "*", F.coalesce("_next_pos", "_bpos").alias("_npos"), F.coalesce("_next_neg", "_bneg").alias("_nneg")
    )
    keep = (
        (F.col("_pos") == 0)
        | F.col("_npos").isNull()
        | (F.col("_npos") != F.col("pos"))
        | (F.col("_nneg") != F.col("neg"))
    )
    kept = filled.filter(keep).select("score", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp")).persist()
    n_kept = kept.count()
    numbered = running_sums(kept.withColumn("_one", F.lit(1)), "score", ["_one"], n_kept, descending=True, prefix="n_")
    points = numbered.select(
        F.col("n__one").cast("int").alias("point"),
        F.col("score").cast("double").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.lit(float(n_neg))).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.lit(float(n_pos))).alias("tpr"),
    )
    origin = spark.createDataFrame([(0, float("inf"), 0.0, 0.0)], schema)
    return origin.unionByName(points)


def roc_auc_ovr(
    pred: DataFrame,
    classes: list[int],
    label_col: str = "label",
    scores_col: str = "probabilities",
) -> DataFrame:
    """One-vs-rest AUC per class, weighted by class support; null when a class is absent."""
    spark = pred.sparkSession
    base = pred.select(label_col, scores_col).persist()
    support = {int(r[label_col]): int(r["n"]) for r in
               base.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect() if r[label_col] is not None}
    if len(support) < 2 or any(support.get(c, 0) == 0 for c in classes):
        return spark.createDataFrame([(None,)], "roc_auc_ovr double")
    total, weighted = 0, 0.0
    for k, c in enumerate(classes):
        scored = base.select(F.col(label_col), F.col(scores_col)[k].alias("_s"))
        auc = roc_auc(scored, label_col, "_s", positive=c).first()["roc_auc"]
        if auc is None:
            return spark.createDataFrame([(None,)], "roc_auc_ovr double")
        weighted += auc * support[c]
        total += support[c]
    base.unpersist()
    return spark.createDataFrame([(weighted / total,)], "roc_auc_ovr double")


def metric_rows(metrics: DataFrame, auc: DataFrame | None = None) -> DataFrame:
    """Unpivot one-row metric tables to (metric, value), leaving out null metrics."""
    cols = ["accuracy", "precision", "recall", "f1_score"]
    long = metrics.unpivot([], cols, "metric", "value")
    if auc is not None:
        long = long.unionByName(auc.select(F.lit("roc_auc").alias("metric"), F.col(auc.columns[0]).alias("value")))
    return long.filter(F.col("value").isNotNull())
