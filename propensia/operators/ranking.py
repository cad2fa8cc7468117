"""Exact global ranks, quantile edges and deciles without a single-task window.

A window with no partition key sends every row to one task.  Instead rows
are cut into ordered buckets, each bucket is counted, the few bucket totals
become offsets, and the window runs per bucket:

1. buckets are contiguous ranges of the sort order: a hash prefix for hashed
   orders, or approximate-quantile ranges of the value for value orders;
2. rows equal to a bucket's lower bound are further split by a hash prefix
   of their id, so one value held by a third of all rows still spreads over
   many tasks (ties are ordered by that hash anyway);
3. a rank is ``offset(bucket) + position within bucket``.

The offset table has one row per non-empty bucket and its size is bounded by
construction, so it is broadcast.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, functions as F

from propensia.config import N_DECILES
from propensia.functions.expressions import hashed_key

ROWS_PER_BUCKET = 200_000


def _prefix_length(n: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hex digits of a hash prefix giving buckets of at most ``rows_per_bucket`` rows."""
    length = 1
    while 16**length * rows_per_bucket < n:
        length += 1
    return length


def rank_in_buckets(
    df: DataFrame,
    group_cols: list[str],
    bucket_cols: list[str],
    order_cols: list[Column],
    rank_col: str = "rank",
    weight_col: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in ``order_cols`` order within ``group_cols``.

    ``bucket_cols`` must be non-null and must order rows consistently with
    ``order_cols`` (every row of an earlier bucket sorts before every row of a
    later one).  With ``weight_col``, the position counts preceding weight
    instead of preceding rows.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    counts = df.groupBy(*group_cols, *bucket_cols).agg(F.sum(weight).alias("_bucket_total"))
    before = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy(*bucket_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group_cols, *bucket_cols, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*group_cols, *bucket_cols).orderBy(*order_cols)
    if weight_col:
        position = F.sum(weight).over(within.rowsBetween(Window.unboundedPreceding, -1))
        position = F.coalesce(position, F.lit(0))
    else:
        position = F.row_number().over(within) - 1
    return (
        df.join(offsets, on=[*group_cols, *bucket_cols], how="inner")
        .withColumn(rank_col, (F.col("_offset") + position).cast("long"))
        .drop("_offset")
    )


def rank_by_hash(df: DataFrame, group_cols: list[str], hash_col: str, id_col: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rank rows within groups by ``(hash, id)``; buckets are hash prefixes."""
    length = _prefix_length(n)
    bucketed = df.withColumn("_hb", F.substring(F.col(hash_col), 1, length))
    out = rank_in_buckets(
        bucketed, group_cols, ["_hb"], [F.col(hash_col), F.col(id_col)], rank_col=rank_col
    )
    return out.drop("_hb")


def value_splits(df: DataFrame, value_col: str, n: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> list[float]:
    """Strictly increasing approximate-quantile split points of a value column."""
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.approxQuantile(value_col, probs, 1.0 / (4 * buckets))
    return sorted({float(q) for q in qs if q is not None and not math.isnan(q)})


def _bucket_columns(df: DataFrame, value_col: str, id_col: str, splits: list[float], n: int) -> DataFrame:
    """Add ``_vb`` (value range index) and ``_vs`` (hash sub-bucket for rows on the range's lower bound)."""
    if not splits:
        return df.withColumn("_vb", F.lit(0.0)).withColumn("_vs", F.lit(""))
    edges = [-math.inf, *splits, math.inf]
    bucketed = Bucketizer(splits=edges, inputCol=value_col, outputCol="_vb").transform(df)
    lower = F.element_at(F.array(*[F.lit(float(e)) for e in edges]), F.col("_vb").cast("int") + 1)
    sub = F.when(F.col(value_col) == lower, F.substring(hashed_key(id_col), 1, _prefix_length(n))).otherwise(F.lit("z"))
    return bucketed.withColumn("_vs", sub)


def rank_by_value(df: DataFrame, value_col: str, id_col: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rank non-null values by ``(value, md5(id), id)`` over the whole table.

    ``n`` is the number of rows (used only to size the buckets).
    """
    splits = value_splits(df, value_col, n)
    bucketed = _bucket_columns(df, value_col, id_col, splits, n)
    out = rank_in_buckets(
        bucketed,
        [],
        ["_vb", "_vs"],
        [F.col(value_col), hashed_key(id_col), F.col(id_col)],
        rank_col=rank_col,
    )
    return out.drop("_vb", "_vs")


def sums_below(counts: DataFrame, value_col: str, weight_cols: dict[str, str], group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add, under the names in ``weight_cols``, the sums of weights of the group's smaller values.

    A value may occur once in a group.  Few rows need no buckets, and so no join with their offsets.
    """
    splits = value_splits(counts, value_col, counts.count())
    keys = [*group_cols, "_bucket"] if splits else [*group_cols]

    def running(window, sums: dict[str, str]) -> list[Column]:
        before = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(weight).over(before), F.lit(0)).alias(name) for weight, name in sums.items()]

    if not splits:
        return counts.select("*", *running(Window.partitionBy(*keys).orderBy(value_col), weight_cols))
    bucketed = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol=value_col, outputCol="_bucket").transform(counts)
    totals = bucketed.groupBy(*keys).agg(*[F.sum(weight).alias(weight) for weight in weight_cols])
    offsets = totals.select(*keys, *running(Window.partitionBy(*group_cols).orderBy("_bucket"), {w: f"_before_{w}" for w in weight_cols}))
    within = bucketed.select("*", *running(Window.partitionBy(*keys).orderBy(value_col), {w: f"_within_{w}" for w in weight_cols}))
    return within.join(offsets, keys).select(
        *counts.columns, *[(F.col(f"_before_{weight}") + F.col(f"_within_{weight}")).alias(name) for weight, name in weight_cols.items()]
    )


def values_at_ranks(df: DataFrame, value_col: str, ranks: list[int]) -> dict[int, float]:
    """The non-null values at some 0-based ranks in ascending order.  Only distinct values are ranked."""
    counts = df.groupBy(F.col(value_col).cast("double").alias("_s")).agg(F.count(F.lit(1)).alias("_rows"))
    below = sums_below(counts, "_s", {"_rows": "_below"})
    wanted = F.exists(F.array(*map(F.lit, ranks)), lambda r: (r >= F.col("_below")) & (r < F.col("_below") + F.col("_rows")))
    found = below.filter(wanted).select("_s", "_below", "_rows").collect()
    return {r: row["_s"] for row in found for r in ranks if row["_below"] <= r < row["_below"] + row["_rows"]}


# ---------------------------------------------------------------- deciles

def edge_positions(n: int, bins: int = N_DECILES) -> list[tuple[int, int, Fraction]]:
    """For each edge i, the two ranks around ``p = i (n-1) / bins`` and the exact fraction of p."""
    out = []
    for i in range(bins + 1):
        p = Fraction(i * (n - 1), bins)
        lo = math.floor(p)
        hi = math.ceil(p)
        out.append((lo, hi, p - lo))
    return out


def interpolate_edges(values_at: dict[int, float], n: int, bins: int = N_DECILES) -> list[float]:
    """Linearly interpolated quantile edges ``s[lo] + frac (s[hi] - s[lo])``."""
    edges = []
    for lo, hi, frac in edge_positions(n, bins):
        a, b = values_at[lo], values_at[hi]
        edges.append(a + float(frac) * (b - a) if frac else a)
    return edges


def decile_from_edges(score: Column, edges: list[float]) -> Column:
    """``1 + #{inner edges strictly below score}``: bins closed on the right, the first holding the minimum."""
    d = F.lit(1)
    for e in edges[1:-1]:
        d = d + F.when(score > F.lit(float(e)), 1).otherwise(0)
    return d


def decile_from_rank(rank: Column, n: int, bins: int = N_DECILES) -> Column:
    """Even bins from a 0-based rank: ``max(1, (bins r + n - 2) div (n - 1))``, 1 for a single row."""
    if n <= 1:
        return F.lit(1)
    return F.greatest(F.lit(1), F.floor((F.lit(bins) * rank + F.lit(n - 2)) / F.lit(n - 1)).cast("int"))


class DecileResult:
    """Deciles of a scored table plus the edges and whether the ranked rule was used."""

    def __init__(self, table: DataFrame, edges: list[float] | None, n: int, tied: bool):
        self.table = table
        self.edges = edges
        self.n = n
        self.tied = tied


def assign_deciles(
    scored: DataFrame,
    id_col: str,
    score_col: str = "score",
    top_decile: int = 10,
    bins: int = N_DECILES,
) -> DecileResult:
    """Cut scores into equal-frequency bins from the table's own quantiles.

    Edges are the linearly interpolated quantiles of the non-null scores, found
    from the number of rows of each distinct score.  If two edges coincide, rows
    are ranked by ``(score, md5(id), id)`` and split evenly by rank.
    ``top_decile=10`` gives the best scores 10; 1 reverses the numbering.  NULL
    scores get a NULL decile.  The scored input is persisted so that edges and
    bins read the same values; every step is deterministic, so a lost partition
    is recomputed identically.
    """
    if top_decile not in (1, bins):
        raise ValueError(f"top_decile must be 1 or {bins}")
    from pyspark import StorageLevel

    base = scored.persist(StorageLevel.MEMORY_AND_DISK)
    valid = base.filter(F.col(score_col).isNotNull())
    n = valid.count()
    if n == 0:
        out = base.withColumn("decile", F.lit(None).cast("int"))
        return DecileResult(out, None, 0, False)
    positions = sorted({p for lo, hi, _ in edge_positions(n, bins) for p in (lo, hi)})
    edges = interpolate_edges(values_at_ranks(valid, score_col, positions), n, bins)
    tied = any(edges[i] == edges[i + 1] for i in range(bins))

    def numbered(decile: Column) -> Column:
        return (F.lit(bins + 1) - decile if top_decile == 1 else decile).cast("int")

    if tied:
        ranked = rank_by_value(valid, score_col, id_col, n, rank_col="_rank")
        out = ranked.withColumn("decile", numbered(decile_from_rank(F.col("_rank"), n, bins))).drop("_rank")
        out = out.unionByName(base.filter(F.col(score_col).isNull()).withColumn("decile", F.lit(None).cast("int")))
    else:
        out = base.withColumn("decile", F.when(F.col(score_col).isNotNull(), numbered(decile_from_edges(F.col(score_col), edges))))
    return DecileResult(out, edges, n, tied)


def decile_summary(result: DecileResult, bins: int = N_DECILES, count_name: str = "households") -> DataFrame:
    """One row per decile with its lower and upper edge and the number of scores in it."""
    spark = result.table.sparkSession
    counts = result.table.filter(F.col("decile").isNotNull()).groupBy("decile").agg(
        F.count(F.lit(1)).alias(count_name)
    )
    edges = result.edges or [None] * (bins + 1)
    frame = spark.createDataFrame(
        [(k, edges[k - 1], edges[k]) for k in range(1, bins + 1)],
        "decile int, lower_edge double, upper_edge double",
    )
    return frame.join(counts, "decile", "left").select(
        "decile", "lower_edge", "upper_edge", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
    )


def approx_decile_edges(scored: DataFrame, score_col: str = "score", relative_error: float = 0.001, bins: int = N_DECILES) -> DataFrame:
    """Approximate decile upper edges in one bounded pass, plus the bin counts they imply."""
    probs = [k / bins for k in range(1, bins)]
    qs = scored.approxQuantile(score_col, probs, relative_error)
    top = scored.agg(F.max(score_col)).first()[0]
    edges = []
    prev = -math.inf
    for q in [*qs, top]:
        q = max(prev, float(q))
        edges.append(q)
        prev = q
    lower = [-math.inf] + edges[:-1]
    decile = decile_from_edges(F.col(score_col), [lower[0], *edges])
    counts = (
        scored.filter(F.col(score_col).isNotNull())
        .groupBy(decile.alias("decile"))
        .agg(F.count(F.lit(1)).alias("individuals"))
    )
    spark = scored.sparkSession
    frame = spark.createDataFrame([(k, edges[k - 1]) for k in range(1, bins + 1)], "decile int, upper_edge double")
    return frame.join(counts, "decile", "left").select(
        "decile", "upper_edge", F.coalesce("individuals", F.lit(0)).cast("long").alias("individuals")
    )


def fill_across(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    n: int,
    direction: str = "forward",
) -> DataFrame:
    """For each row, the nearest earlier (``forward``) or later (``backward``) non-null value of each column.

    Runs per value-range bucket; each bucket's last (or first) non-null value
    is carried into later (or earlier) buckets through a bounded per-bucket
    table, so no window spans the whole table.  ``order_col`` must be unique.
    Adds ``<col>_prev`` or ``<col>_next`` columns.
    """
    suffix = "_prev" if direction == "forward" else "_next"
    splits = value_splits(df, order_col, n)
    if splits:
        edges = [-math.inf, *splits, math.inf]
        b = Bucketizer(splits=edges, inputCol=order_col, outputCol="_fb").transform(df)
    else:
        b = df.withColumn("_fb", F.lit(0.0))
    forward = direction == "forward"

    def bucket_edge(c):
        known = F.when(F.col(c).isNotNull(), F.col(order_col))
        return F.max_by(c, known) if forward else F.min_by(c, known)

    def nearest(c: str, window, order: str) -> Column:
        # Later rows come first going backward: a frame that ends at the last row would be read anew for each row.
        ordered = window.orderBy(F.col(order).asc() if forward else F.col(order).desc())
        return F.last(c, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))

    per_bucket = b.groupBy("_fb").agg(*[bucket_edge(c).alias(c) for c in value_cols])
    carry = per_bucket.select("_fb", *[nearest(c, Window.partitionBy(), "_fb").alias(f"_carry_{c}") for c in value_cols])
    out = b.select("*", *[nearest(c, Window.partitionBy("_fb"), order_col).alias(f"_in_{c}") for c in value_cols]).join(
        F.broadcast(carry), "_fb", "left"
    )
    return out.select(
        *df.columns,
        *[F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(c + suffix) for c in value_cols],
    )
