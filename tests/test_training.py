"""Training rows are read by few tasks, and a search ranks each held-out score once."""

import threading

import numpy as np

from propensia.operators import training
from propensia.plans import training_jobs


def test_rows_in_many_small_partitions_are_read_by_few_tasks(spark, monkeypatch):
    rows = spark.range(1000).repartition(40).persist()
    assert training.in_few_tasks(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(training, "ROWS_PER_TASK", 300)
    few = training.in_few_tasks(rows)
    assert few.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in few.collect()) == list(range(1000))


def test_search_prefers_the_candidate_that_learns_and_leaves_nothing_cached(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=300)
    rows = [(float(v), int(v + draw.normal() > 0), k % 3) for k, v in enumerate(x)]
    train = spark.createDataFrame(rows, "x double, target int, fold int")
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    idle, able = training.cross_validate(train, ["x"], [training.LogisticCandidate(100.0, 1.0), training.LogisticCandidate(0.001, 0.0)])
    assert idle == 0.5 and able > 0.7
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= before


def test_small_jobs_have_no_more_tasks_than_cores(spark, monkeypatch):
    rows = spark.range(1000).repartition(40).persist()
    monkeypatch.setattr(training, "ROWS_PER_TASK", 10)
    assert training.in_few_tasks(rows).rdd.getNumPartitions() == min(40, spark.sparkContext.defaultParallelism)


def test_models_of_several_targets_are_trained_at_the_same_time():
    both = threading.Barrier(2, timeout=30)
    assert training_jobs._rows_of_runs(lambda name: (name, both.wait() >= 0), ["b", "a"]) == [("b", True), ("a", True)]
