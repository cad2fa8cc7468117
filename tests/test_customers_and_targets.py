"""Current customer versions, survey labels and the split on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propensia.operators.split import class_quotas, stratified_split
from propensia.operators.targets import respondent_targets
from propensia.sources.control import TargetDefinition
from propensia.sources.customers import current_customers, load_base_table

T0 = dt.datetime(2026, 1, 1)
CUSTOMER_SCHEMA = "individual_id string, household_id string, country string, n_orders long, spend double, updated_at timestamp"


def customers(spark):
    rows = [
        ("a", "h1", " NO ", 1, 1.0, T0),
        ("a", "h1", "no", 5, float("nan"), T0 + dt.timedelta(days=2)),
        ("a", "h1", "no", 5, float("nan"), T0 + dt.timedelta(days=2)),  # an exact copy
        ("b", None, "se", 2, 2.0, T0),
        ("c", "h2", "No", None, None, T0),
        (None, "h3", "no", 1, 1.0, T0),
    ]
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def test_current_customers_keep_latest_and_null_nan(spark):
    got = {r["individual_id"]: r for r in current_customers(customers(spark)).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"]["n_orders"] == 5 and got["a"]["spend"] is None


def test_base_table_normalises_country(spark):
    got = load_base_table(customers(spark), "NO").select("individual_id", "country").collect()
    assert sorted((r[0], r[1]) for r in got) == [("a", "no"), ("c", "no")]


def test_unsupported_country_raises(spark):
    with pytest.raises(ValueError):
        load_base_table(customers(spark), "dk")
    with pytest.raises(ValueError):
        load_base_table(customers(spark), " no")


def test_respondent_targets_exact_answers_and_conflicts(spark):
    target = TargetDefinition("interest", "answer", ("Yes",), ("No",))
    rows = [
        (1, "a", "no", "Yes"),
        (1, "a", "no", "Yes"),  # repeated delivery
        (2, "b", "no", "No"),
        (3, "b", "no", "Yes"),  # conflicting answer drops b
        (4, "c", "no", "yes"),  # case counts: unlisted
        (5, "d", "se", "Yes"),  # other country
        (6, None, "no", "Yes"),
        (7, "e", "no", "No"),
    ]
    survey = spark.createDataFrame(rows, "response_id long, individual_id string, country string, answer string")
    got = sorted(tuple(r) for r in respondent_targets(survey, target, "no").collect())
    assert got == [("a", 1), ("e", 0)]


def test_class_quotas_largest_remainder():
    assert class_quotas({0: 7, 1: 3}, 0.2) == {0: 1, 1: 1}
    assert class_quotas({0: 10, 1: 10}, 0.2) == {0: 2, 1: 2}
    assert sum(class_quotas({0: 13, 1: 4}, 0.2).values()) == 4
    with pytest.raises(ValueError):
        class_quotas({0: 1, 1: 5}, 0.2)


def test_split_is_stratified_and_independent_of_partitioning(spark):
    rows = [(f"id{i}", int(i % 4 == 0)) for i in range(203)]
    df = spark.createDataFrame(rows, "individual_id string, target int")
    one = {r["individual_id"]: r["split"] for r in stratified_split(df.coalesce(1)).collect()}
    many = {r["individual_id"]: r["split"] for r in stratified_split(df.repartition(7)).collect()}
    assert one == many and len(one) == 203
    quotas = class_quotas({0: 152, 1: 51}, 0.2)
    tests = [i for i, s in one.items() if s == "test"]
    assert len(tests) == sum(quotas.values())
    positives = sum(1 for i in tests if int(i[2:]) % 4 == 0)
    assert positives == quotas[1]


def test_split_with_folds_assigns_train_rows_only(spark):
    df = spark.createDataFrame([(f"id{i}", i % 2) for i in range(50)], "individual_id string, target int")
    out = stratified_split(df, folds=3)
    assert out.filter((F.col("split") == "test") & F.col("fold").isNotNull()).count() == 0
    assert {r[0] for r in out.filter(F.col("split") == "train").select("fold").distinct().collect()} == {0, 1, 2}
