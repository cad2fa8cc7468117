"""Fill values for missing features, fitted on training rows only.

Mean (default), exact median, approximate median and mode.  Every fit is a
single aggregation (plus a bucketed rank for the exact median); only one
number per feature reaches the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F

from propensia.operators.ranking import rank_in_buckets, value_splits


def fit_means(df: DataFrame, features: list[str]) -> dict[str, tuple[int, float | None]]:
    """``feature -> (non-null count, mean of non-null values)`` for double columns.

    Rounding never takes a mean past the values, so a filled constant stays constant.
    """
    if not features:
        return {}
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.count(c).alias(f"n{i}"), F.greatest(F.min(c), F.least(F.max(c), F.avg(c))).alias(f"m{i}")]
    row = df.agg(*aggs).first()
    return {c: (int(row[f"n{i}"]), row[f"m{i}"]) for i, c in enumerate(features)}


def fit_approx_medians(df: DataFrame, features: list[str], accuracy: int = 10_000) -> dict[str, tuple[int, float | None]]:
    """Approximate medians with bounded memory (``percentile_approx``); each is an observed value."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.count(c).alias(f"n{i}"), F.percentile_approx(c, 0.5, accuracy).alias(f"q{i}")]
    row = df.agg(*aggs).first()
    return {c: (int(row[f"n{i}"]), row[f"q{i}"]) for i, c in enumerate(features)}


def fit_exact_medians(df: DataFrame, features: list[str]) -> dict[str, tuple[int, float | None]]:
    """Exact medians (mean of the two middle values for an even count) without one big buffer.

    Values are bucketed per feature by approximate quantiles (on the wide
    table), collapsed to ``(feature, bucket, value, count)`` with map-side
    partial aggregation, and ranked by a bucketed running count; only the
    one or two middle values per feature are collected.
    """
    counts = fit_means(df, features)
    n_max = max([n for n, _ in counts.values()] + [1])
    splits = {c: value_splits(df, c, counts[c][0]) for c in features if counts[c][0] > 0}
    bucketed = df.select(*features)
    multi = {c: s for c, s in splits.items() if s}
    if multi:
        cols = list(multi)
        bucketed = Bucketizer(
            splitsArray=[[-float("inf"), *multi[c], float("inf")] for c in cols],
            inputCols=cols,
            outputCols=[f"_b_{c}" for c in cols],
            handleInvalid="keep",
        ).transform(bucketed)
    pairs = [
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"),
                 (F.col(f"_b_{c}") if c in multi else F.lit(0.0)).alias("bucket"))
        for c in features
    ]
    long = bucketed.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").filter(F.col("value").isNotNull())
    distinct = long.groupBy("feature", "bucket", "value").agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_in_buckets(distinct, ["feature"], ["bucket"], [F.col("value")], rank_col="_start", weight_col="_n")
    conditions = []
    for c in features:
        n = counts[c][0]
        if n == 0:
            continue
        lo, hi = (n - 1) // 2, n // 2
        conditions.append(
            (F.col("feature") == c)
            & (((F.col("_start") <= lo) & (F.col("_start") + F.col("_n") > lo)) | ((F.col("_start") <= hi) & (F.col("_start") + F.col("_n") > hi)))
        )
    picked: dict[str, list[tuple[int, float]]] = {}
    if conditions:
        cond = conditions[0]
        for c in conditions[1:]:
            cond = cond | c
        for r in ranked.filter(cond).select("feature", "_start", "_n", "value").collect():
            picked.setdefault(r["feature"], []).append((int(r["_start"]), int(r["_n"]), float(r["value"])))
    out = {}
    for c in features:
        n = counts[c][0]
        if n == 0:
            out[c] = (0, None)
            continue
        lo, hi = (n - 1) // 2, n // 2

        def at(pos: int) -> float:
            for start, cnt, v in picked[c]:
                if start <= pos < start + cnt:
                    return v
            raise RuntimeError("median position not found")

        out[c] = (n, (at(lo) + at(hi)) / 2.0)
    del n_max
    return out


def fit_modes(df: DataFrame, features: list[str], numeric: set[str]) -> dict[str, object]:
    """Most frequent non-null value per feature; ties go to the smallest (number or code point).

    One grouped count over ``(feature, value)`` and a top-1 window that Spark
    limits per group before its shuffle.
    """
    from pyspark.sql import Window

    out: dict[str, object] = {c: None for c in features}
    for kind, cols in (("number", [c for c in features if c in numeric]), ("text", [c for c in features if c not in numeric])):
        if not cols:
            continue
        value_type = "double" if kind == "number" else "string"
        pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value")) for c in cols]
        long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").filter(F.col("value").isNotNull())
        counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy("feature").orderBy(F.desc("n"), F.asc("value"))
        for r in counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1").collect():
            out[r["feature"]] = r["value"]
    return out


def apply_fill(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace NULLs of the given columns by their fill values; other columns pass through."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in fills else F.col(c) for c in df.columns]
    )
