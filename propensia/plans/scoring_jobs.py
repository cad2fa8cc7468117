"""Scoring jobs: score the whole customer base, roll up to households, cut deciles.

The standard engagement rule stands in for a trained model wherever a job
takes "the model" as input; it is saved and loaded like any fitted model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from propensia.functions.rule_model import ENGAGEMENT_RULE, RuleModel
from propensia.operators.model import PropensityModel
from propensia.operators.ranking import (
    approx_decile_edges as approx_edges,
    assign_deciles as cut_deciles,
    decile_summary,
)
from propensia.operators.scoring import household_max as roll_up
from propensia.operators.stages import RuleScorer
from propensia.plans import inputs
from propensia.session import scratch_path
from propensia.sources.customers import current_customers


def rule_propensity_model(customers: DataFrame, rule: RuleModel = ENGAGEMENT_RULE) -> PropensityModel:
    """Wrap a hand-set rule as a saveable propensity model over the customer schema."""
    keep = ["individual_id", "household_id", *rule.features]
    schema = StructType([customers.schema[c] for c in dict.fromkeys(keep)])
    return PropensityModel(PipelineModel(stages=[RuleScorer.of(rule)]), schema, features=rule.features)


def saved_rule_model(spark: SparkSession, customers: DataFrame) -> PropensityModel:
    """Save the rule model to the shared folder and load it back, as a scoring job would."""
    path = scratch_path(spark, "rule-model")
    rule_propensity_model(customers).save(path)
    return PropensityModel.load(spark, path)


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current customer of every country with the rule's score."""
    cur = inputs.current(spark, data_dir)
    return cur.select("individual_id", "household_id", ENGAGEMENT_RULE.score().alias("score"))


def score_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of every current customer."""
    cur = inputs.current(spark, data_dir)
    model = rule_propensity_model(cur)
    return model.score(cur).select("individual_id", "household_id", "score")


def score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard prediction of every current customer: 1 when the probability is strictly above one half."""
    cur = inputs.current(spark, data_dir)
    model = rule_propensity_model(cur)
    return model.transform(cur).select("individual_id", F.col("prediction").cast("int").alias("prediction"))


def household_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best member score and member count per household."""
    return roll_up(rule_scores(spark, data_dir)).select("household_id", "score", F.col("members").cast("long"))


def score_customer_versions(versions: DataFrame) -> DataFrame:
    """Households of any customer versions, scored by each individual's latest one, with deciles."""
    current = current_customers(versions)
    return rule_propensity_model(current).predict(current, by_household=True)


def score_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole scoring job from a saved model: household maximum and deciles (10 best)."""
    cur = inputs.current(spark, data_dir)
    model = saved_rule_model(spark, cur)
    return model.predict(cur, by_household=True)


def score_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score and decile per current customer."""
    cur = inputs.current(spark, data_dir)
    model = saved_rule_model(spark, cur)
    return model.predict(cur, by_household=False)


def score_households_regression_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household deciles of the model's direct 0/1 prediction (the ranked rule breaks the ties)."""
    cur = inputs.current(spark, data_dir)
    model = saved_rule_model(spark, cur)
    return model.predict(cur, by_household=True, problem_type="regression")


def assign_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile edges and household counts of the household score table."""
    households = roll_up(rule_scores(spark, data_dir)).drop("members")
    return decile_summary(cut_deciles(households, "household_id"), count_name="households")


def assign_deciles_tied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of scores rounded to one decimal: many ties, so bins come from the hashed rank."""
    scores = rule_scores(spark, data_dir).select("individual_id", F.round("score", 1).alias("score"))
    return cut_deciles(scores, "individual_id").table.select("individual_id", "score", "decile")


def deciles_lowest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual deciles in both numberings: 10 best, and the original order where 10 is lowest."""
    scores = rule_scores(spark, data_dir).select("individual_id", "score")
    out = cut_deciles(scores, "individual_id").table
    return out.select("individual_id", "decile", (F.lit(11) - F.col("decile")).cast("int").alias("decile_lowest_first"))


def approx_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate individual decile edges in one bounded pass, with bin counts."""
    return approx_edges(rule_scores(spark, data_dir).select("score"))


def outreach_top_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current member of the households in the best decile, with household and own score."""
    members = rule_scores(spark, data_dir).persist()
    households = roll_up(members).drop("members")
    top = cut_deciles(households, "household_id").table.filter(F.col("decile") == 10)
    return members.join(
        top.select("household_id", F.col("score").alias("household_score")), "household_id", "inner"
    ).select("household_id", "individual_id", "household_score", F.col("score").alias("member_score"))


def decile_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive answer rate and lift of labelled respondents per individual decile."""
    scores = rule_scores(spark, data_dir).select("individual_id", "score")
    deciles = cut_deciles(scores, "individual_id").table.select("individual_id", "decile")
    labelled = inputs.labelled_table(spark, data_dir, "no", "product_interest", features=[]).select("individual_id", "target")
    joined = labelled.join(deciles, "individual_id", "inner")
    per = joined.groupBy("decile").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("target").cast("long").alias("positives")
    )
    overall = joined.agg((F.sum("target") / F.count(F.lit(1))).alias("overall")).first()["overall"]
    frame = spark.range(1, 11).select(F.col("id").cast("int").alias("decile"))
    out = frame.join(per, "decile", "left").withColumn("overall", F.lit(overall).cast("double"))
    rate = F.try_divide(F.col("positives").cast("double"), F.col("respondents").cast("double"))
    return out.select(
        "decile",
        F.coalesce("respondents", F.lit(0)).cast("long").alias("respondents"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        rate.alias("rate"),
        F.try_divide(rate, F.col("overall")).alias("lift"),
    )


def publish_household_scores(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write household scores as a folder partitioned by decile (overwrite), return the table read back."""
    from propensia.sources.sinks import write_scores

    target = path or scratch_path(spark, "household-scores")
    write_scores(score_households(spark, data_dir), target)
    return spark.read.parquet(target).select("household_id", "score", F.col("decile").cast("int"))


# Reference SQL (DuckDB, tables as views under their own names): the
# engagement rule over every customer's latest version.
RULE_SCORES_SQL = """
with cur as (
  select * from customer_features
  qualify row_number() over (partition by individual_id order by updated_at desc) = 1
)
select individual_id, household_id,
       -0.5 + 0.3 * ln(1 + coalesce(n_orders, 0)) + 0.25 * coalesce(n_support_contacts, 0)
            - 0.01 * coalesce(age, 45) as margin,
       round(1 / (1 + exp(-margin)), 6) as score
from cur
"""

SCORE_PROBABILITY_SQL = f"""
select individual_id, household_id, score from ({RULE_SCORES_SQL})
"""

SCORE_PREDICTION_SQL = f"""
select individual_id, case when margin > 0 then 1 else 0 end as prediction from ({RULE_SCORES_SQL})
"""

HOUSEHOLD_MAX_SQL = f"""
select household_id, max(score) as score, count(*) as members
from ({RULE_SCORES_SQL}) where household_id is not null group by household_id
"""
