"""Survey targets: label answers, resolve one class per respondent, join to features."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from propensia.sources.control import TargetDefinition
from propensia.sources.survey import dedupe_survey_responses


def label_responses(survey: DataFrame, target: TargetDefinition, country: str | None = None) -> DataFrame:
    """One row per submission whose answer is listed: ``response_id, individual_id, target``.

    Matching is exact (case, spaces and Unicode form count); NULL and unlisted
    answers are dropped; ``country`` filters on the stored value.
    """
    rows = survey if country is None else survey.filter(F.col("country") == country)
    labelled = rows.select(
        "response_id", "individual_id", target.label(F.col(target.variable_name)).alias("target")
    ).filter(F.col("target").isNotNull())
    return dedupe_survey_responses(labelled)


def respondent_targets(survey: DataFrame, target: TargetDefinition, country: str) -> DataFrame:
    """One row per respondent whose labelled answers all fall in one class.

    Repeated deliveries carry the same answer, so they need no separate
    de-duplication here: the per-individual min/max aggregation (partially
    aggregated before the shuffle) is already insensitive to them.
    """
    labels = (
        survey.filter((F.col("country") == country) & F.col("individual_id").isNotNull())
        .select("individual_id", target.label(F.col(target.variable_name)).alias("target"))
        .filter(F.col("target").isNotNull())
    )
    return (
        labels.groupBy("individual_id")
        .agg(F.min("target").alias("_lo"), F.max("target").alias("_hi"))
        .filter(F.col("_lo") == F.col("_hi"))
        .select("individual_id", F.col("_lo").cast("int").alias("target"))
    )


def respondent_waves(survey: DataFrame, target: TargetDefinition, country: str) -> DataFrame:
    """The latest wave, as text, in which each respondent gave a listed answer."""
    listed = (F.col("country") == country) & F.col("individual_id").isNotNull() & target.label(F.col(target.variable_name)).isNotNull()
    return survey.filter(listed).groupBy("individual_id").agg(F.max("wave").alias("wave"))


def join_survey_targets(features: DataFrame, targets: DataFrame, id_col: str = "individual_id") -> DataFrame:
    """Inner join of respondent targets onto curated features by exact id."""
    return features.join(targets, on=id_col, how="inner")


def quarantine_reasons(
    survey: DataFrame, base: DataFrame, target: TargetDefinition, country: str
) -> DataFrame:
    """Submissions of a country that yield no training label, with the first reason that applies.

    Reasons in order: ``null_id``, ``unknown_id`` (no current customer of the
    country has exactly this id), ``unlisted_answer`` and ``conflict`` (the
    individual answered in both classes).
    """
    rows = dedupe_survey_responses(survey.filter(F.col("country") == country)).select(
        "response_id", "individual_id", target.label(F.col(target.variable_name)).alias("target")
    )
    known = base.select(F.col("individual_id").alias("_known_id"))
    conflicts = (
        rows.filter(F.col("target").isNotNull() & F.col("individual_id").isNotNull())
        .groupBy("individual_id")
        .agg((F.min("target") != F.max("target")).alias("_conflict"))
    )
    joined = rows.join(known, rows["individual_id"] == known["_known_id"], "left").join(
        conflicts, "individual_id", "left"
    )
    reason = (
        F.when(F.col("individual_id").isNull(), "null_id")
        .when(F.col("_known_id").isNull(), "unknown_id")
        .when(F.col("target").isNull(), "unlisted_answer")
        .when(F.col("_conflict"), "conflict")
    )
    return joined.select("response_id", "individual_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def survey_answer_profile(survey: DataFrame, definitions: list[TargetDefinition]) -> DataFrame:
    """Per target question, every distinct answer text with its count and listed polarity."""
    questions = sorted({d.variable_name for d in definitions})
    deduped = dedupe_survey_responses(survey.select("response_id", *questions))
    counts = (
        deduped.unpivot("response_id", questions, "variable_name", "answer")
        .groupBy("variable_name", "answer")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    frames = []
    for d in definitions:
        polarity = (
            F.when(F.col("answer").isin(list(d.positive)), F.lit("positive"))
            .when(F.col("answer").isin(list(d.negative)), F.lit("negative"))
            .cast("string")
        )
        frames.append(
            counts.filter(F.col("variable_name") == d.variable_name).select(
                F.lit(d.name).alias("target_name"), "answer", F.col("n").cast("long"), polarity.alias("polarity")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def survey_coverage(current: DataFrame, survey: DataFrame) -> DataFrame:
    """Share of current customers per country who answered at least once."""
    answered = (
        survey.filter(F.col("individual_id").isNotNull())
        .select("individual_id")
        .distinct()
        .withColumn("_answered", F.lit(True))
    )
    return (
        current.select(F.lower(F.trim("country")).alias("country"), "individual_id")
        .join(answered, "individual_id", "left")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("_answered").alias("respondents"),
        )
        .withColumn("share", F.col("respondents") / F.col("customers"))
    )
