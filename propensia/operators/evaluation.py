"""Hold-out evaluation: confusion counts, ratios, exact AUC and ROC points."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from propensia.functions.expressions import ratio_or_zero
from propensia.operators.ranking import fill_across, rank_in_buckets, sums_below, value_splits, _bucket_columns

CELLS = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]


def confusion_counts(rows: DataFrame, target_col: str = "target", prediction_col: str = "prediction") -> DataFrame:
    """Four rows ``(actual, predicted, cell, rows)``; empty cells appear with 0 (one aggregation + stack)."""
    t, p = F.col(target_col), F.col(prediction_col)
    agg = rows.agg(*[F.count_if((t == a) & (p == b)).alias(name) for a, b, name in CELLS])
    stack = "stack(4, " + ", ".join(f"{a}, {b}, '{name}', {name}" for a, b, name in CELLS) + ") as (actual, predicted, cell, rows)"
    return agg.selectExpr(stack).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), "cell", F.col("rows").cast("long")
    )


def confusion_pct(counts: DataFrame) -> DataFrame:
    """Each confusion cell as a percentage of its actual class (0 for an absent class)."""
    from pyspark.sql import Window

    per_class = F.sum("rows").over(Window.partitionBy("actual"))
    return counts.select("actual", "predicted", ratio_or_zero(F.col("rows") * 100.0, per_class).alias("pct"))


def classification_metrics(rows: DataFrame, target_col: str = "target", prediction_col: str = "prediction", split_col: str = "split") -> DataFrame:
    """Precision, recall and balanced accuracy per split from one grouped aggregation."""
    t, p = F.col(target_col), F.col(prediction_col)
    per = rows.groupBy(split_col).agg(
        F.count_if((t == 1) & (p == 1)).alias("tp"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 0) & (p == 0)).alias("tn"),
    )
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    classes = F.when(pos > 0, 1).otherwise(0) + F.when(neg > 0, 1).otherwise(0)
    recall0 = ratio_or_zero(F.col("tn"), neg)
    recall1 = ratio_or_zero(F.col("tp"), pos)
    balanced = ratio_or_zero(
        F.when(pos > 0, recall1).otherwise(0.0) + F.when(neg > 0, recall0).otherwise(0.0), classes
    )
    metrics = per.select(
        split_col,
        ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        recall1.alias("recall"),
        balanced.alias("balanced_accuracy"),
    )
    return metrics.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.concat(F.lit(m + "_"), F.col(split_col)).alias("metric"), F.col(m).alias("value"))
                    for m in ("precision", "recall", "balanced_accuracy")
                ]
            )
        ).alias("m")
    ).select("m.metric", "m.value")


def _score_counts(rows: DataFrame, score: F.Column, positive: F.Column, group_cols: list[str]) -> DataFrame:
    return rows.groupBy(*group_cols, score.alias("_s")).agg(
        F.count_if(positive).alias("_pos"), F.count_if(~positive).alias("_neg")
    )


def roc_auc(rows: DataFrame, score_col: str = "score", target_col: str = "target", split_col: str = "split") -> DataFrame:
    """Exact AUC per split: ``Σ_s pos_s (neg_below_s + neg_s / 2) / (P N)``; NULL with one class.

    Rows are first collapsed to one row per (split, distinct score); the
    negatives below each score come from a bucketed running sum.
    """
    counts = _score_counts(rows.filter(F.col(score_col).isNotNull()), F.col(score_col), F.col(target_col) == 1, [split_col])
    below = sums_below(counts, "_s", {"_neg": "_neg_below"}, (split_col,))
    return below.groupBy(split_col).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_num"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    ).select(
        split_col,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / (F.col("_P") * F.col("_N"))).alias("auc"),
    )


def _curve_points(counts: DataFrame, curve: str) -> DataFrame:
    """Points (threshold, fpr, tpr) of one curve from per-threshold counts (one row per distinct threshold)."""
    totals = counts.agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N")).first()
    P, N = int(totals["P"] or 0), int(totals["N"] or 0)
    # Running sums of rows strictly below each threshold, then "at or above" = total - below.
    both = sums_below(counts, "_s", {"_pos": "_pb", "_neg": "_nb"})
    spark = counts.sparkSession
    origin = spark.createDataFrame([(curve, None, 0.0, 0.0)], "curve string, threshold double, fpr double, tpr double")
    pts = both.select(
        F.lit(curve).alias("curve"),
        F.col("_s").alias("threshold"),
        (F.lit(N) - F.col("_nb")) / F.lit(N) if N else F.lit(None).cast("double"),
        (F.lit(P) - F.col("_pb")) / F.lit(P) if P else F.lit(None).cast("double"),
    ).toDF("curve", "threshold", "fpr", "tpr")
    return origin.unionByName(pts)


def roc_curve(rows: DataFrame, score_col: str = "score", target_col: str = "target") -> DataFrame:
    """ROC points for class 1, class 0 (score ``1 - s``), the pooled micro curve and the macro average.

    Each curve starts at (0, 0) with a NULL threshold and has one point per
    distinct threshold ``t``: the shares of negatives and positives scoring
    ``>= t``.  The macro curve averages both class TPRs, each interpolated
    linearly on the union of their FPRs (highest TPR at a repeated FPR).
    Points are numbered from 0 by ascending fpr, then tpr.
    """
    # The other curves follow from the counts of each distinct score.
    c1 = _score_counts(rows.filter(F.col(score_col).isNotNull()), F.col(score_col), F.col(target_col) == 1, []).persist()
    flipped = c1.select((F.lit(1.0) - F.col("_s")).alias("_s"), F.col("_neg").alias("_pos"), F.col("_pos").alias("_neg"))
    c0, cm = (
        counts.groupBy("_s").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")).persist()
        for counts in (flipped, c1.unionByName(flipped))
    )
    class1 = _curve_points(c1, "class_1")
    class0 = _curve_points(c0, "class_0")
    micro = _curve_points(cm, "micro")
    macro = _macro_points(class0, class1)
    curves = class1.unionByName(class0).unionByName(micro).unionByName(macro)
    # Along a ROC curve fpr and tpr never decrease, so ordering by (fpr, tpr)
    # is ordering by their sum, which is distinct per point: rank that sum
    # per curve with the bucketed ranker.
    keyed = curves.withColumn("_key", F.col("fpr") + F.col("tpr")).persist()
    n = keyed.count()
    for counts in (c1, c0, cm):
        counts.unpersist()
    splits = value_splits(keyed, "_key", n)
    bucketed = _bucket_columns(keyed, "_key", "curve", splits, n)
    ranked = rank_in_buckets(bucketed, ["curve"], ["_vb", "_vs"], [F.col("_key")], rank_col="_point")
    return ranked.select("curve", F.col("_point").cast("int").alias("point"), "threshold", "fpr", "tpr")


def _macro_points(class0: DataFrame, class1: DataFrame) -> DataFrame:
    g0 = class0.groupBy("fpr").agg(F.max("tpr").alias("t0"))
    g1 = class1.groupBy("fpr").agg(F.max("tpr").alias("t1"))
    grid = g0.join(g1, "fpr", "full_outer").filter(F.col("fpr").isNotNull())
    n = grid.count()
    grid = grid.withColumn("p0", F.when(F.col("t0").isNotNull(), F.struct(F.col("fpr").alias("x"), F.col("t0").alias("y"))))
    grid = grid.withColumn("p1", F.when(F.col("t1").isNotNull(), F.struct(F.col("fpr").alias("x"), F.col("t1").alias("y"))))
    fwd = fill_across(grid, "fpr", ["p0", "p1"], n, "forward")
    both = fill_across(fwd, "fpr", ["p0", "p1"], n, "backward")

    def interp(t: str, p: str) -> F.Column:
        prev, nxt = F.col(p + "_prev"), F.col(p + "_next")
        lin = prev["y"] + (F.col("fpr") - prev["x"]) * (nxt["y"] - prev["y"]) / (nxt["x"] - prev["x"])
        return F.coalesce(F.col(t), F.when(prev.isNotNull() & nxt.isNotNull(), lin), prev["y"], nxt["y"])

    return both.select(
        F.lit("macro").alias("curve"),
        F.lit(None).cast("double").alias("threshold"),
        "fpr",
        ((interp("t0", "p0") + interp("t1", "p1")) / 2.0).alias("tpr"),
    )


def training_metrics(rows: DataFrame, split_col: str = "split") -> DataFrame:
    """The hold-out record of a training run as ``(metric, value)`` rows.

    balanced_accuracy, auc, precision and recall suffixed ``_train`` and
    ``_test``, then the four test confusion counts.
    """
    ratios = classification_metrics(rows, split_col=split_col)
    aucs = roc_auc(rows, split_col=split_col).select(
        F.concat(F.lit("auc_"), F.col(split_col)).alias("metric"), F.col("auc").alias("value")
    )
    names = {"tp": "true_positive", "tn": "true_negative", "fp": "false_positive", "fn": "false_negative"}
    cell_name = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    counts = confusion_counts(rows.filter(F.col(split_col) == "test")).select(
        cell_name[F.col("cell")].alias("metric"), F.col("rows").cast("double").alias("value")
    )
    return ratios.unionByName(aucs).unionByName(counts)
