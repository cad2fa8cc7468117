"""Redundancy and relevance of features: correlations, VIF, ANOVA F and top-k selection."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from propensia.functions.expressions import col

DEPENDENCE_TOLERANCE = 1e-9
SMALLEST_EIGENVALUE = 1e-14
MAX_MATRIX_FEATURES = 2000


def _check_width(features: list[str]) -> None:
    if len(features) > MAX_MATRIX_FEATURES:
        raise ValueError(f"{len(features)} features exceed the {MAX_MATRIX_FEATURES} a feature-by-feature matrix allows")


def cross_products(df: DataFrame, features: list[str], centred: bool = True) -> tuple[np.ndarray, np.ndarray, int]:
    """``(S, means, n)`` where ``S[i, j] = Σ (x_i - m_i)(x_j - m_j)`` (or raw ``Σ x_i x_j``).

    Means come first, then each task multiplies its Arrow batches as matrices, which keeps the sums
    accurate when means are large.  Tasks hand on one row of sums for each feature, so what is
    shuffled and what reaches the driver depends on the number of features alone.  Null counts as the mean.
    """
    _check_width(features)
    p = len(features)
    if not p:
        return np.zeros((0, 0)), np.zeros(0), df.count()
    columns = [col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)]
    rows = df.select(*columns)
    first = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in range(p)]).first()
    means = np.array([first[f"m{i}"] or 0.0 for i in range(p)], dtype=float)
    shift = means if centred else np.zeros(p)

    def multiply(batches):
        total = np.zeros((p, p))
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1) - shift
            x = np.where(np.isnan(x), means - shift, x)
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(p), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "sums"])

    def combine(parts):
        return pa.table({"i": parts["i"][:1], "sums": pa.array([np.sum([part.values.to_numpy() for part in parts["sums"]], axis=0)], pa.list_(pa.float64()))})

    schema = "i int, sums array<double>"
    S = np.zeros((p, p))
    for row in rows.mapInArrow(multiply, schema).groupBy("i").applyInArrow(combine, schema).collect():
        S[row["i"]] = row["sums"]
    return (S + S.T) / 2, means, int(first["n"])


def normalise(S: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit-diagonal version of a cross-product matrix; constant columns give NaN rows."""
    d = np.sqrt(np.diag(S))
    with np.errstate(divide="ignore", invalid="ignore"):
        R = S / np.outer(d, d)
    zero = d == 0
    R[zero, :] = np.nan
    R[:, zero] = np.nan
    np.fill_diagonal(R, np.where(zero, np.nan, 1.0))
    return R, zero


def correlation_matrix(df: DataFrame, features: list[str]) -> np.ndarray:
    S, _, _ = cross_products(df, features, centred=True)
    R, _ = normalise(S)
    return np.clip(R, -1.0, 1.0)


def spread_inverse(R: np.ndarray) -> np.ndarray:
    """Inverse of a unit-diagonal matrix; exact dependence gives huge entries where it matters instead of an error."""
    values, vectors = np.linalg.eigh(R)
    return (vectors / np.maximum(values, SMALLEST_EIGENVALUE)) @ vectors.T


def vif_from_inverse(inverse: np.ndarray) -> np.ndarray:
    """``1 / (1 - R²)`` is the inverse's diagonal; with ``1 - R² <= 1e-9`` a feature is exactly dependent: +infinity."""
    diagonal = np.diag(inverse)
    return np.where(diagonal * DEPENDENCE_TOLERANCE >= 1, math.inf, np.maximum(diagonal, 1.0))


def vif_scores(df: DataFrame, features: list[str], centred: bool = True) -> dict[str, float]:
    """Variance inflation factor per feature (centred with intercept, or from the normalised Gram)."""
    S, _, _ = cross_products(df, features, centred=centred)
    R, zero = normalise(S)
    keep = [i for i in range(len(features)) if not zero[i]]
    v = vif_from_inverse(spread_inverse(R[np.ix_(keep, keep)]))
    out = {features[i]: float("nan") for i in range(len(features)) if zero[i]}
    out.update({features[i]: float(v[k]) for k, i in enumerate(keep)})
    return out


def drop_multicollinear(df: DataFrame, features: list[str], threshold: float = 10.0, centred: bool = True) -> tuple[list[str], list[tuple[int, str, float]]]:
    """Drop the feature with the largest VIF while it exceeds ``threshold`` (later feature on ties).

    One pass over the rows builds the cross-product matrix.  Taking a feature out of it changes the
    inverse by one product of vectors, so no new one is needed; only exact dependence, in which such a
    change would lose all digits, has the rest inverted anew.  Returns the survivors and the drop log
    ``(step, feature, vif)``.
    """
    S, _, _ = cross_products(df, features, centred=centred)
    R, zero = normalise(S)
    remaining = [i for i in range(len(features)) if not zero[i]]
    log: list[tuple[int, str, float]] = []
    inverse = spread_inverse(R[np.ix_(remaining, remaining)])
    while len(remaining) > 1:
        v = vif_from_inverse(inverse)
        top = max(range(len(remaining)), key=lambda k: (v[k], k))
        if not v[top] > threshold:
            break
        log.append((len(log) + 1, features[remaining[top]], float(v[top])))
        remaining.pop(top)
        if math.isinf(v[top]):
            inverse = spread_inverse(R[np.ix_(remaining, remaining)])
        else:
            row, rest = inverse[top], np.arange(len(v)) != top
            inverse = (inverse - np.outer(row, row) / row[top])[np.ix_(rest, rest)]
    kept = [features[i] for i in range(len(features)) if i in remaining or zero[i]]
    return kept, log


def anova_f(df: DataFrame, features: list[str], target_col: str = "target") -> dict[str, float | None]:
    """One-way ANOVA F per feature between target classes.

    ``F = SSB / (SSW / (n - k))`` from per-class counts, means and population
    variances (one grouped aggregation).  NULL when undefined, as for a constant
    feature (judged by its extremes, since means are rounded), +infinity when SSW = 0
    and SSB > 0.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(features):
        aggs += [F.avg(c).alias(f"m{i}"), F.var_pop(c).alias(f"v{i}"), F.min(c).alias(f"l{i}"), F.max(c).alias(f"h{i}")]
    groups = df.groupBy(target_col).agg(*aggs).collect()
    n = sum(int(g["_n"]) for g in groups)
    k = len(groups)
    out: dict[str, float | None] = {}
    for i, c in enumerate(features):
        total = sum(int(g["_n"]) * (g[f"m{i}"] or 0.0) for g in groups) / n if n else 0.0
        ssb = sum(int(g["_n"]) * ((g[f"m{i}"] or 0.0) - total) ** 2 for g in groups)
        ssw = sum(int(g["_n"]) * (g[f"v{i}"] or 0.0) for g in groups)
        ends = {g[f"{end}{i}"] for g in groups for end in "lh"} - {None}
        if n - k <= 0 or len(ends) < 2:
            out[c] = None
        elif ssw == 0:
            out[c] = math.inf if ssb > 0 else None
        else:
            out[c] = ssb / (ssw / (n - k))
    return out


def select_k_best(features: list[str], scores: dict[str, float | None], k: int) -> list[str]:
    """The ``k`` highest scores (undefined last, later feature on ties), in input order."""
    order = sorted(
        range(len(features)),
        key=lambda i: (scores[features[i]] is not None, scores[features[i]] if scores[features[i]] is not None else 0.0, i),
        reverse=True,
    )
    chosen = set(order[: max(0, k)])
    return [f for i, f in enumerate(features) if i in chosen]
