"""Records of training runs, and training on earlier waves."""

import json
import os

import pytest
from pyspark.sql import functions as F

from propensia.operators.model import PropensityModel
from propensia.plans import inputs, training_jobs
from propensia.session import table
from propensia.sources.run_records import read_record, record_run, recorded_runs


def test_a_stopped_run_stays_invisible_and_others_unchanged(spark, scratch):
    path = scratch("records")
    one, two = (spark.createDataFrame([(k,)], "x int") for k in (1, 2))
    with pytest.raises(ValueError):
        read_record(spark, path, "a")
    record_run(spark, path, "first", {"a": one, "b": two})
    broken = one.select(F.raise_error(F.lit("stopped")).cast("int").alias("x"))
    with pytest.raises(Exception, match="stopped"):
        record_run(spark, path, "second", {"a": two, "b": broken})
    assert recorded_runs(spark, path) == ["first"]
    assert [tuple(r) for r in read_record(spark, path, "a").collect()] == [(1, "first")]
    with pytest.raises(ValueError):
        read_record(spark, path, "a", ["second"])
    with pytest.raises(ValueError):
        record_run(spark, path, "first", {"a": two})
    record_run(spark, path, "second", {"a": two, "b": two})
    assert {tuple(r) for r in read_record(spark, path, "a").collect()} == {(1, "first"), (2, "second")}


def test_the_whole_record_of_a_training_run(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(training_jobs.train_model, "__defaults__", tuple(1 if d == training_jobs.N_TRIALS else d for d in training_jobs.train_model.__defaults__))
    path = scratch("runs")
    values = training_jobs.record_training_run(spark, small_dir, path)
    (run_id,) = recorded_runs(spark, path)
    rows = values.collect()
    people = {(r.individual_id, r.split, r.target, r.score, r.prediction) for r in rows}
    assert {r.run_id for r in rows} == {run_id} and len(rows) == len(people) * len({r.feature for r in rows})
    assert all(r.prediction == int(r.score > 0.5) for r in rows)
    metrics = {r.metric: r.value for r in read_record(spark, path, "metrics").collect()}
    (tn, fp), (fn, tp) = json.loads(read_record(spark, path, "confusion").first().confusion_matrix)
    test = [(target, prediction) for _, split, target, _, prediction in people if split == "test"]
    assert [tn, fp, fn, tp] == [test.count(c) for c in ((0, 0), (0, 1), (1, 0), (1, 1))] and len(metrics) == 12
    assert metrics["true_positive"] == tp and metrics["recall_test"] == tp / (tp + fn)
    assert {r.curve for r in read_record(spark, path, "roc").select("curve").distinct().collect()} == {"class_0", "class_1", "macro", "micro"}
    assert read_record(spark, path, "explanations").count() == len({r.feature for r in rows})
    saved = PropensityModel.load(spark, {r.parameter: r.value for r in read_record(spark, path, "parameters").collect()}["model_path"])
    customers = inputs.current(spark, small_dir)
    scores = {r.individual_id: r.score for r in saved.score(customers).collect()}
    assert all(scores[name] == pytest.approx(score) for name, _, _, score, _ in people)
    with pytest.raises(ValueError, match="lacks columns"):
        saved.predict(customers.drop(saved.raw_schema.fieldNames()[-1]))


def test_later_waves_do_not_change_the_model(spark, small_dir, scratch):
    changed = scratch("changed")
    for name in ("customer_features", "feature_lists", "target_definitions"):
        table(spark, small_dir, name).write.parquet(os.path.join(changed, f"{name}.parquet"))
    survey = table(spark, small_dir, "survey_responses")
    # Made-up answers: whoever is interested in a late wave now says the opposite.
    late = (F.col("wave") >= "2026-06") & F.col("product_interest").isin("Interested", "Very interested")
    answer = F.when(late, "Not interested").otherwise(F.col("product_interest"))
    survey.withColumn("product_interest", answer).write.parquet(os.path.join(changed, "survey_responses.parquet"))
    found = []
    for folder in (small_dir, changed):
        run, later = training_jobs.train_on_earlier_waves(spark, folder, "no", "product_interest", "2026-06", folds=2, n_trials=1)
        train = {r.individual_id: r.score for r in run.rows.filter("split = 'train'").collect()}
        waves = later.groupBy("individual_id").agg(F.count("*").alias("n"), F.min("wave").alias("wave")).collect()
        assert waves and all(r.n == 1 and r.wave >= "2026-06" for r in waves)
        found.append(train)
    assert found[0] and found[0] == pytest.approx(found[1])
