"""Shared inputs of the jobs: base tables, labelled respondents and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensia.config import DEFAULT_SPLIT_SEED, DEFAULT_TEST_RATIO, check_country
from propensia.operators.features import curate_features
from propensia.operators.split import stratified_split
from propensia.operators.targets import join_survey_targets, respondent_targets
from propensia.session import table
from propensia.sources.control import feature_list, target_definition
from propensia.sources.customers import current_customers, load_base_table


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "customer_features")


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "survey_responses")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every customer, all countries."""
    return current_customers(customers(spark, data_dir))


def base_table(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    return load_base_table(customers(spark, data_dir), country)


def list_features(spark: SparkSession, data_dir: str, list_name: str) -> list[str]:
    return feature_list(table(spark, data_dir, "feature_lists"), list_name)


def target(spark: SparkSession, data_dir: str, target_name: str):
    return target_definition(table(spark, data_dir, "target_definitions"), target_name)


def labelled_table(
    spark: SparkSession,
    data_dir: str,
    country: str,
    target_name: str,
    list_name: str | None = None,
    features: list[str] | None = None,
) -> DataFrame:
    """Current customers of a country with curated features and the survey target.

    One row per respondent whose exact-match answers fall in one class; ids
    must match a current customer of the country exactly.
    """
    settings = check_country(country)
    feats = features if features is not None else list_features(spark, data_dir, list_name or settings.default_feature_list)
    curated = curate_features(base_table(spark, data_dir, settings.code), feats)
    targets = respondent_targets(survey(spark, data_dir), target(spark, data_dir, target_name), settings.code)
    return join_survey_targets(curated, targets)


def split_table(
    spark: SparkSession,
    data_dir: str,
    country: str = "no",
    target_name: str = "product_interest",
    list_name: str | None = None,
    features: list[str] | None = None,
    test_ratio: float = DEFAULT_TEST_RATIO,
    seed: int = DEFAULT_SPLIT_SEED,
    folds: int | None = None,
) -> DataFrame:
    """The labelled table with its hashed stratified ``split`` (persisted: it feeds many steps)."""
    labelled = labelled_table(spark, data_dir, country, target_name, list_name, features).persist()
    return stratified_split(labelled, test_ratio, seed, folds=folds).persist()
