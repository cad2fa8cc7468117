"""Seeded stratified train/test split by hashed quota."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, functions as F

from propensia.config import DEFAULT_SPLIT_SEED, DEFAULT_TEST_RATIO
from propensia.functions.expressions import hashed_key
from propensia.operators.ranking import rank_by_hash


def class_quotas(class_counts: dict[int, int], test_ratio: float) -> dict[int, int]:
    """Test rows per class: ``ceil(ratio n)`` in total, shared by largest remainder (ties to class 0)."""
    ratio = Fraction(str(test_ratio))
    if not 0 < ratio < 1:
        raise ValueError("test_ratio must lie strictly between 0 and 1")
    for cls, cnt in class_counts.items():
        if cnt < 2:
            raise ValueError(f"Class {cls} has {cnt} row(s); a stratified split needs at least two")
    n = sum(class_counts.values())
    total = math.ceil(ratio * n)
    exact = {c: ratio * k for c, k in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    labelled: DataFrame,
    test_ratio: float = DEFAULT_TEST_RATIO,
    seed: int = DEFAULT_SPLIT_SEED,
    id_col: str = "individual_id",
    target_col: str = "target",
    folds: int | None = None,
) -> DataFrame:
    """Add ``split`` ('train'/'test') keeping each class's share.

    Within a class rows are ordered by ``(md5('<seed>:' || id), id)`` and the
    first quota rows are test.  The order is a pure function of the id, so the
    split does not depend on partitioning or row order.  With ``folds``, train
    rows also get a stratified ``fold`` in 0..folds-1 (round robin in the same
    hashed order).
    """
    counts = {int(r[target_col]): int(r["count"]) for r in labelled.groupBy(target_col).count().collect()}
    if set(counts) - {0, 1}:
        raise ValueError(f"Target must be 0/1, found classes {sorted(counts)}")
    quotas = class_quotas(counts, test_ratio)
    n = sum(counts.values())
    keyed = labelled.withColumn("_h", hashed_key(id_col, seed))
    ranked = rank_by_hash(keyed, [target_col], "_h", id_col, n, rank_col="_r")
    quota = F.lit(0)
    for cls, q in quotas.items():
        quota = F.when(F.col(target_col) == cls, F.lit(q)).otherwise(quota)
    is_test = F.col("_r") < quota
    out = ranked.withColumn("split", F.when(is_test, "test").otherwise("train"))
    if folds:
        out = out.withColumn(
            "fold", F.when(is_test, F.lit(None)).otherwise(((F.col("_r") - quota) % folds).cast("int"))
        )
    return out.drop("_h", "_r")


def split_summary(split: DataFrame, target_col: str = "target") -> DataFrame:
    """Rows, positives and target rate for train, test and all rows (one rollup)."""
    return (
        split.rollup("split")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(target_col).cast("long")).alias("positives"))
        .select(
            F.coalesce(F.col("split"), F.lit("all")).alias("split"),
            F.col("rows").cast("long"),
            F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
            (F.col("positives") / F.col("rows")).alias("target_rate"),
        )
    )


def split_by_time(
    labelled: DataFrame, time_col: str, first_test: str, folds: int, seed: int = DEFAULT_SPLIT_SEED, id_col: str = "individual_id", target_col: str = "target"
) -> DataFrame:
    """Rows from ``first_test`` on are 'test', earlier ones 'train' with a stratified ``fold``.

    Folds are dealt round robin in each class by ``(md5('<seed>:' || id), id)``, which no test row
    can change.  A row without a time is left out.
    """
    timed = labelled.filter(F.col(time_col).isNotNull())
    train = timed.filter(F.col(time_col) < first_test).withColumn("_h", hashed_key(id_col, seed))
    ranked = rank_by_hash(train, [target_col], "_h", id_col, train.count(), rank_col="_r")
    dealt = ranked.select(*labelled.columns, F.lit("train").alias("split"), (F.col("_r") % folds).cast("int").alias("fold"))
    later = timed.filter(F.col(time_col) >= first_test)
    return dealt.unionByName(later.select("*", F.lit("test").alias("split"), F.lit(None).cast("int").alias("fold")))
