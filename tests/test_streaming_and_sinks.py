"""Streaming jobs equal their batch result across a restart; resumable publishing."""

import datetime as dt

from pyspark.sql import functions as F

from propensia.functions.rule_model import ENGAGEMENT_RULE
from propensia.operators.incremental import households_of, score_members
from propensia.sources.control import TargetDefinition
from propensia.sources.sinks import publish_in_parts, read_published
from propensia.streaming import jobs

T0 = dt.datetime(2026, 3, 1)
SURVEY_SCHEMA = "response_id long, individual_id string, country string, wave string, channel string, received_at timestamp, answer string"
TARGET = TargetDefinition("interest", "answer", ("Yes", "Maybe"), ("No",))


def survey_batches():
    first = [
        (1, "a", "no", "w1", "web", T0, "Yes"),
        (2, "b", "no", "w1", "app", T0, "No"),
        (3, "x", "no", "w1", "web", T0, "Yes"),  # not a customer
        (4, "c", "se", "w1", "web", T0, "Yes"),  # another country
    ]
    second = [
        (1, "a", "no", "w1", "web", T0, "Yes"),  # repeated delivery
        (5, "b", "no", "w2", "web", T0 + dt.timedelta(days=9), "Maybe"),  # a later conflicting answer
        (6, "d", "no", "w1", "app", T0 - dt.timedelta(days=3), "no"),  # late, and an unlisted answer
        (7, "e", "no", "w2", "app", T0 + dt.timedelta(days=9), "Maybe"),
    ]
    return first, second


def replay(spark, scratch, batches, schema, run):
    folder = scratch("arrivals")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        run(folder)


def test_labelled_responses_stream_equals_batch(spark, scratch):
    ids = spark.createDataFrame([(i,) for i in "abcde"], "individual_id string")
    paths = jobs.StreamPaths(scratch("labelled"), scratch("labelled-ckpt"))
    schema = spark.createDataFrame([], SURVEY_SCHEMA).schema

    def run(folder):
        stream = jobs.read_stream(spark, folder, schema, files_per_trigger=1)
        jobs.run_labelled_responses(stream, ids, TARGET, "no", paths, n_buckets=4)

    replay(spark, scratch, survey_batches(), SURVEY_SCHEMA, run)
    got = sorted(tuple(r) for r in jobs.labelled_table(spark, paths.output).collect())
    assert got == [("a", 1), ("e", 1)]


def test_wave_counts_stream_counts_repeats_once(spark, scratch):
    paths = jobs.StreamPaths(scratch("waves"), scratch("waves-ckpt"))
    schema = spark.createDataFrame([], SURVEY_SCHEMA).schema

    def run(folder):
        jobs.run_wave_counts(jobs.read_stream(spark, folder, schema), TARGET, paths, n_buckets=2)

    replay(spark, scratch, survey_batches(), SURVEY_SCHEMA, run)
    got = sorted(tuple(r) for r in jobs.wave_counts_table(spark, paths.output).collect())
    assert got == [("w1", "app", 2, 1), ("w1", "web", 3, 3), ("w2", "app", 1, 1), ("w2", "web", 1, 1)]


def test_household_stream_retracts_superseded_scores(spark, scratch):
    schema = "individual_id string, household_id string, updated_at timestamp, n_orders long, n_support_contacts long, age int"
    first = [("a", "h1", T0, 30, 4, 20), ("b", "h1", T0, 0, 0, 70), ("c", "h2", T0, 2, 0, 30)]
    second = [("a", "h1", T0 + dt.timedelta(days=1), 0, 0, 90), ("c", "h3", T0 + dt.timedelta(days=1), 2, 0, 30), ("a", "h1", T0, 30, 4, 20)]
    paths = jobs.StreamPaths(scratch("h"), scratch("ckpt"))
    spark_schema = spark.createDataFrame([], schema).schema

    def run(folder):
        stream = jobs.read_stream(spark, folder, spark_schema, files_per_trigger=1)
        jobs.run_household_scores(stream, ENGAGEMENT_RULE, paths, n_buckets=4)

    replay(spark, scratch, [first, second], schema, run)
    got = {r[0]: r[1] for r in jobs.household_table(spark, paths.output).collect()}
    everything = spark.createDataFrame(first + second, schema)
    want = {r[0]: r[1] for r in households_of(score_members(everything, ENGAGEMENT_RULE)).collect()}
    assert got == want and set(got) == {"h1", "h3"}


def test_publish_in_parts_resumes_without_duplicates(spark, scratch):
    df = spark.range(500).select(F.col("id").cast("string").alias("household_id"), (F.col("id") / 500).alias("score"))
    path = scratch("published")
    first = publish_in_parts(df, path, "household_id", n_parts=8, max_parts=3)
    assert len(first) == 3
    torn = next(k for k in range(8) if k not in first)
    df.limit(2).write.mode("overwrite").parquet(f"{path}/part={torn}")  # rows of a part cut short
    rest = publish_in_parts(df, path, "household_id", n_parts=8)
    assert sorted(first + rest) == list(range(8))
    assert publish_in_parts(df, path, "household_id", n_parts=8) == []
    out = read_published(spark, path)
    assert out.count() == 500 and out.select("household_id").distinct().count() == 500
