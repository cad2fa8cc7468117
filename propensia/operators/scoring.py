"""Scoring: class-1 probability or direct prediction, household roll-up."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from propensia.config import check_problem_type
from propensia.functions.rule_model import RuleModel


def score_with_rule(df: DataFrame, rule: RuleModel, keep: list[str], problem_type: str = "classification") -> DataFrame:
    """Score rows with a hand-set rule: probability (default) or hard prediction as ``score``."""
    check_problem_type(problem_type)
    score = rule.score() if problem_type == "classification" else rule.prediction().cast("double")
    return df.select(*keep, score.alias("score"))


def probability_of_positive(predictions: DataFrame, probability_col: str = "probability") -> F.Column:
    """Class-1 probability from an MLlib probability vector."""
    return vector_to_array(F.col(probability_col)).getItem(1)


def household_max(scored: DataFrame, household_col: str = "household_id", score_col: str = "score") -> DataFrame:
    """Highest member score per household: NULL households dropped, NULL/NaN scores skipped.

    A plain hash aggregation with map-side partial maxima, so a household
    holding a large share of all rows still shuffles one row per task.
    """
    s = F.col(score_col)
    clean = F.when(~F.isnan(s), s)
    return (
        scored.filter(F.col(household_col).isNotNull())
        .groupBy(household_col)
        .agg(F.max(clean).alias(score_col), F.count(F.lit(1)).alias("members"))
    )


def decile_changes(before: DataFrame, after: DataFrame, key: str = "household_id") -> DataFrame:
    """``key, decile_before, decile_after`` where two runs differ; null where a run lacks the key.

    Each run holds a key once.  One whose decile is null is still present in its run.
    """
    old = before.select(key, F.col("decile").alias("decile_before"), F.lit(True).alias("_before"))
    new = after.select(key, F.col("decile").alias("decile_after"), F.lit(True).alias("_after"))
    both = old.join(new, key, "full_outer")
    same = F.col("_before").eqNullSafe(F.col("_after")) & F.col("decile_before").eqNullSafe(F.col("decile_after"))
    return both.filter(~same).select(key, "decile_before", "decile_after")
