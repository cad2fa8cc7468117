"""Bucketed upserts and incremental household rescoring against a full recomputation."""

import pytest
import datetime as dt

from pyspark.sql import functions as F

from propensia.functions.rule_model import ENGAGEMENT_RULE
from propensia.operators.incremental import (
    household_scores,
    households_of,
    merge_customer_versions,
    read_rows,
    score_members,
    upsert_rows,
)

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "individual_id string, household_id string, updated_at timestamp, n_orders long, n_support_contacts long, age int"


def rows_to_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def full_recompute(spark, rows):
    return {r[0]: r[1] for r in households_of(score_members(rows_to_df(spark, rows), ENGAGEMENT_RULE)).collect()}


def table(spark, path):
    return {r[0]: r[1] for r in household_scores(spark, path).collect()}


def test_merge_matches_full_recompute(spark, scratch):
    initial = [
        ("a", "h1", T0, 10, 3, 30),
        ("b", "h1", T0, 0, 0, 80),
        ("c", "h2", T0, 1, 0, None),
        ("d", "h3", T0, 2, 1, 40),
        ("e", None, T0, 9, 9, 20),
    ]
    later = [
        ("a", "h1", T0 + dt.timedelta(days=1), 0, 0, 90),  # a correction lowers h1's best score
        ("c", "h4", T0 + dt.timedelta(days=1), 1, 0, None),  # c moves: h2 is left empty
        ("d", "h3", T0 - dt.timedelta(days=1), 50, 50, 1),  # older than the stored version: ignored
        ("f", "h3", T0 + dt.timedelta(days=1), None, None, None),  # a new member
        ("f", "h3", T0 + dt.timedelta(days=1), None, None, None),  # and its copy
    ]
    households = scratch("households")
    assert merge_customer_versions(spark, rows_to_df(spark, initial), ENGAGEMENT_RULE, households, n_buckets=4) == 5
    assert table(spark, households) == full_recompute(spark, initial)
    changed = merge_customer_versions(spark, rows_to_df(spark, later), ENGAGEMENT_RULE, households)
    assert changed == 3
    expected = full_recompute(spark, initial + later)
    assert "h2" not in expected
    assert table(spark, households) == expected
    again = merge_customer_versions(spark, rows_to_df(spark, later), ENGAGEMENT_RULE, households)
    assert again == 0 and table(spark, households) == expected


def test_emptied_bucket_is_cleared(spark, scratch):
    households = scratch("households")
    merge_customer_versions(spark, rows_to_df(spark, [("a", "h1", T0, 1, 1, 30)]), ENGAGEMENT_RULE, households, n_buckets=64)
    merge_customer_versions(
        spark, rows_to_df(spark, [("a", None, T0 + dt.timedelta(days=1), 1, 1, 30)]), ENGAGEMENT_RULE, households
    )
    assert table(spark, households) == {}


def test_upsert_rows_replaces_and_inserts(spark, scratch):
    path = scratch("counts")
    first = spark.createDataFrame([("w1", "web", 1), ("w1", "app", 2)], "wave string, channel string, n long")
    upsert_rows(spark, path, first, ["wave", "channel"], n_buckets=3)
    update = spark.createDataFrame([("w1", "web", 5), ("w2", "web", 1)], "wave string, channel string, n long")
    upsert_rows(spark, path, update, ["wave", "channel"], n_buckets=3)
    upsert_rows(spark, path, update, ["wave", "channel"], n_buckets=3)
    got = sorted(tuple(r) for r in read_rows(spark, path).select("wave", "channel", "n").collect())
    assert got == [("w1", "app", 2), ("w1", "web", 5), ("w2", "web", 1)]


def test_member_scores_follow_the_rule(spark):
    df = rows_to_df(spark, [("a", "h", T0, None, None, None)])
    score = score_members(df, ENGAGEMENT_RULE).first()["score"]
    import math

    assert score == round(1 / (1 + math.exp(-(-0.5 - 0.45))), 6)
    assert score_members(df, ENGAGEMENT_RULE).filter(F.col("score").isNull()).count() == 0


def test_failed_read_leaves_the_table_alone(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    path = scratch("kept")
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(8)], "k string, n int")
    upsert_rows(spark, path, rows, ["k"], n_buckets=3)

    def fail(self, *paths, **options):
        raise OSError("storage timed out")

    monkeypatch.setattr(DataFrameReader, "parquet", fail)
    with pytest.raises(OSError):
        upsert_rows(spark, path, rows.limit(1), ["k"], n_buckets=3)
    monkeypatch.undo()
    assert read_rows(spark, path).count() == 8


@pytest.mark.parametrize("step", ["members", "households", "publish"])
def test_a_stop_at_any_point_leaves_the_version_before(spark, scratch, monkeypatch, step):
    from propensia.sources.versioned import Change

    path, later = scratch("households"), T0 + dt.timedelta(days=1)
    first, second = [("a", "h1", T0, 1, 1, 30), ("b", "h2", T0, 5, 1, 30)], [("a", "h2", later, 9, 9, 30)]
    merge_customer_versions(spark, rows_to_df(spark, first), ENGAGEMENT_RULE, path)
    write, publish = Change.write, Change.publish

    def stop(self, name, *rest):
        if name == step:
            raise OSError("stopped")
        return write(self, name, *rest)

    monkeypatch.setattr(Change, "write", stop)
    if step == "publish":
        monkeypatch.setattr(Change, "publish", lambda self, *rest: stop(self, step))
    with pytest.raises(OSError):
        merge_customer_versions(spark, rows_to_df(spark, second), ENGAGEMENT_RULE, path)
    assert table(spark, path) == full_recompute(spark, first)
    monkeypatch.setattr(Change, "write", write)
    monkeypatch.setattr(Change, "publish", publish)
    merge_customer_versions(spark, rows_to_df(spark, second), ENGAGEMENT_RULE, path)
    assert table(spark, path) == full_recompute(spark, first + second)


def test_buckets_split_as_the_table_grows(spark, scratch, monkeypatch):
    from propensia.sources import versioned

    monkeypatch.setattr(versioned, "ROWS_PER_BUCKET", 10)
    path, rows, counts = scratch("grown"), [], []
    for k in range(5):
        # Half of all members share one household.
        new = [(f"i{k}-{i}", "hot" if i % 2 else f"h{i}", T0, i, k, 30) for i in range(20)]
        merge_customer_versions(spark, rows_to_df(spark, new), ENGAGEMENT_RULE, path)
        rows += new
        counts.append(versioned.read_version(spark, path).buckets)
        assert table(spark, path) == full_recompute(spark, rows)
    assert counts == sorted(counts) and counts[-1] == 8
    assert versioned.read_version(spark, path).number == 5
