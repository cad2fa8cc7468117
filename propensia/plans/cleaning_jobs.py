"""Data-cleaning jobs: base tables, survey targets, quality reports and the split.

Each job takes ``(spark, data_dir)`` plus its parameters and returns a
DataFrame; jobs that must leave a table behind write it to the shared
checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from propensia.config import check_country
from propensia.operators.features import conform_schema as cast_to_schema, curate_features as narrow
from propensia.operators.incremental import read_rows, upsert_rows
from propensia.operators.split import split_summary as summarise_split
from propensia.operators.targets import (
    label_responses as label_answers,
    quarantine_reasons,
    survey_answer_profile as answer_profile,
    survey_coverage as coverage,
)
from propensia.plans import inputs
from propensia.session import scratch_path, table
from propensia.sources.control import target_definition, target_names
from propensia.sources.customers import current_rows
from propensia.sources.survey import dedupe_survey_responses as dedupe
from propensia.sources.versioned import read_version


def load_base_table(spark: SparkSession, data_dir: str, country: str = "no") -> DataFrame:
    """Current version of every individual of one country, country normalised, NaN as null."""
    check_country(country)
    return inputs.base_table(spark, data_dir, country)


def curate_features(
    spark: SparkSession, data_dir: str, country: str = "no", features: list[str] | None = None
) -> DataFrame:
    """Country base table narrowed to both ids and a curated list (an explicit list wins)."""
    settings = check_country(country)
    feats = features if features is not None else inputs.list_features(spark, data_dir, settings.default_feature_list)
    return narrow(inputs.base_table(spark, data_dir, settings.code), feats)


def label_responses(
    spark: SparkSession, data_dir: str, country: str = "no", target_name: str = "product_interest_local"
) -> DataFrame:
    """One row per submission of a country whose answer is listed for the target, with its class."""
    code = check_country(country).code
    return label_answers(inputs.survey(spark, data_dir), inputs.target(spark, data_dir, target_name), code)


def join_survey_targets(
    spark: SparkSession,
    data_dir: str,
    country: str = "se",
    target_name: str = "campaign_yes",
    list_name: str = "no_minimal",
) -> DataFrame:
    """Respondents with a consistent class joined to their curated current features."""
    return inputs.labelled_table(spark, data_dir, country, target_name, list_name=list_name)


def build_labelled_table(
    spark: SparkSession,
    data_dir: str,
    country: str = "no",
    target_name: str = "product_interest",
    list_name: str = "no_minimal",
    path: str | None = None,
) -> DataFrame:
    """The labelled table of training, written to ``path`` (a fresh shared folder by default) and read back."""
    labelled = inputs.labelled_table(spark, data_dir, country, target_name, list_name=list_name)
    target = path or scratch_path(spark, "labelled")
    labelled.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dedupe_survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey submissions with repeated deliveries removed, nothing else filtered."""
    return dedupe(inputs.survey(spark, data_dir))


def quarantine_survey_rows(
    spark: SparkSession,
    data_dir: str,
    country: str = "no",
    target_name: str = "product_interest",
    path: str | None = None,
) -> DataFrame:
    """Submissions of a country that give no label, with the first reason; written and read back."""
    code = check_country(country).code
    rows = quarantine_reasons(
        inputs.survey(spark, data_dir),
        inputs.base_table(spark, data_dir, code),
        inputs.target(spark, data_dir, target_name),
        code,
    )
    target = path or scratch_path(spark, "quarantine")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def survey_answer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct answer text per target question with its count and listed polarity."""
    defs = table(spark, data_dir, "target_definitions")
    definitions = [target_definition(defs, name) for name in target_names(defs)]
    return answer_profile(inputs.survey(spark, data_dir), definitions)


def survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current customers per country who answered the survey at least once."""
    return coverage(inputs.current(spark, data_dir), inputs.survey(spark, data_dir))


def stratified_split(
    spark: SparkSession, data_dir: str, country: str = "no", target_name: str = "product_interest"
) -> DataFrame:
    """Seeded stratified 80/20 split of the labelled table: individual_id, target, split."""
    return inputs.split_table(spark, data_dir, country, target_name, features=[]).select(
        "individual_id", "target", "split"
    )


def split_summary(
    spark: SparkSession, data_dir: str, country: str = "no", target_name: str = "product_interest"
) -> DataFrame:
    """Rows, positives and target rate of the train set, the test set and all rows."""
    return summarise_split(inputs.split_table(spark, data_dir, country, target_name, features=[]))


# Declared schema of a survey export used by the schema check: column name and
# type, in order.
SURVEY_DECLARED_SCHEMA = [
    ("response_id", "bigint"),
    ("individual_id", "string"),
    ("satisfaction", "int"),
    ("submitted_at", "timestamp"),
]


def conform_schema(
    spark: SparkSession, data_dir: str, declared: list[tuple[str, str]] | None = None, path: str | None = None
) -> DataFrame:
    """Write the survey cast to its declared schema, failed values as null, and report each column.

    The report counts non-null inputs and values that fail the cast, copies included.
    """
    cast, report = cast_to_schema(inputs.survey(spark, data_dir), declared or SURVEY_DECLARED_SCHEMA)
    cast.write.mode("overwrite").parquet(path or scratch_path(spark, "conformed-survey"))
    return report


def merge_into_table(
    spark: SparkSession, path: str, updates: DataFrame, key: str = "individual_id", version: str = "updated_at"
) -> DataFrame:
    """Merge row versions into the table under ``path`` and return the result; the first batch creates it.

    A stored row gives way only to a later version, and new keys are inserted, so copies and a repeat of
    the same batch change nothing.  The new state replaces the old one in one step.
    """
    latest = current_rows(updates, key, version)
    if read_version(spark, path) is not None:
        stored = read_rows(spark, path).select(key, F.col(version).alias("_stored"))
        newer = F.col("_stored").isNull() | (F.col(version) > F.col("_stored"))
        latest = latest.join(stored, key, "left").filter(newer).drop("_stored")
    upsert_rows(spark, path, latest, [key])
    return read_rows(spark, path)


# Reference SQL (DuckDB, tables as views under their own names).

# Repeated deliveries are exact copies: any one row per response id.
DEDUPE_SURVEY_RESPONSES_SQL = """
select * from survey_responses qualify row_number() over (partition by response_id) = 1
"""

# Current customers per normalised country and how many ever answered.
SURVEY_COVERAGE_SQL = """
with cur as (
  select * from customer_features
  qualify row_number() over (partition by individual_id order by updated_at desc) = 1
)
select lower(trim(country)) as country, count(*) as customers,
       count(*) filter (where individual_id in (select individual_id from survey_responses
                                                where individual_id is not null)) as respondents,
       respondents / customers as share
from cur group by 1
"""

# The labelled 'no'/product_interest table with its hashed stratified split
# (a common prefix: follow it with the final select).
LABELLED_SPLIT_SQL = """
with cur as (
  select * from customer_features
  qualify row_number() over (partition by individual_id order by updated_at desc) = 1
), ans as (
  select answer, case when polarity = 'positive' then 1 else 0 end as cls
  from target_definitions where target_name = 'product_interest'
), sv as (
  select distinct response_id, individual_id, product_interest
  from survey_responses where country = 'no' and individual_id is not null
), lab as (
  select c.individual_id, any_value(c.n_orders) as n_orders,
         any_value(c.n_support_contacts) as n_support_contacts, any_value(c.age) as age,
         min(a.cls) as target
  from sv join ans a on sv.product_interest = a.answer
  join cur c on c.individual_id = sv.individual_id and lower(trim(c.country)) = 'no'
  group by c.individual_id having min(a.cls) = max(a.cls)
), cnt as (
  select target, count(*) as n, n // 5 as fl, n % 5 as rem from lab group by target
), quota as (
  select target, fl + case when row_number() over (order by rem desc, target)
      <= (select ceil(sum(n) / 5.0) - sum(fl) from cnt) then 1 else 0 end as q
  from cnt
), split as (
  select lab.*, case when row_number() over (partition by lab.target
      order by md5('42:' || lab.individual_id), lab.individual_id) <= quota.q then 'test' else 'train' end as split
  from lab join quota using (target)
)
"""

STRATIFIED_SPLIT_SQL = LABELLED_SPLIT_SQL + """
select individual_id, target, split from split
"""

SPLIT_SUMMARY_SQL = LABELLED_SPLIT_SQL + """
select split, count(*) as rows, sum(target) as positives, sum(target) / count(*) as target_rate
from split group by split
union all
select 'all', count(*), sum(target), sum(target) / count(*) from split
"""
