"""Feature drift against sorted comparisons in plain Python, and changes between two runs."""

import math
import random

import pytest

from propensia.operators.drift import feature_drift
from propensia.operators.scoring import decile_changes


def plain_drift(train, everyone, textual):
    kept = [[v for v in group if v is not None and v == v] for group in (train, everyone)]
    nulls = [1 - len(k) / len(g) if g else None for k, g in zip(kept, (train, everyone), strict=True)]
    if not all(kept):
        return *nulls, None, None
    shares = [lambda v, k=k: sum(x == v for x in k) / len(k) for k in kept]
    if textual:
        values = set(kept[0] + kept[1])
        unseen = sum(v not in kept[0] for v in kept[1]) / len(kept[1])
        return *nulls, sum(abs(shares[0](v) - shares[1](v)) for v in values) / 2, unseen
    return *nulls, max(abs(sum(x <= v for x in kept[0]) / len(kept[0]) - sum(x <= v for x in kept[1]) / len(kept[1])) for v in kept[0] + kept[1]), None


@pytest.mark.parametrize("rows_per_bucket", [200_000, 20])
def test_drift_equals_a_sorted_comparison(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr("propensia.operators.ranking.value_splits.__defaults__", (rows_per_bucket,))
    draw, rows = random.Random(4), []
    for _ in range(400):
        train = draw.random() < 0.3
        number = draw.choice([None, math.nan, draw.gauss(train, 1), 0.5])
        rows.append((train, number, draw.choice([None, 1, 2, 2, 3 + train]), draw.choice([None, "a", "A", "a ", "b"] + ["c"] * (not train)), draw.choice([True, None, train]), None, None if train else 1.0, [1]))
    names = ["number", "tied", "words", "flag", "empty", "only_others", "nested"]
    frame = spark.createDataFrame(rows, "in_train boolean, number double, tied int, words string, flag boolean, empty double, only_others double, nested array<int>")
    got = {r.feature: tuple(r)[1:] for r in feature_drift(frame, names).collect()}
    scaled = {r.feature: r.distance for r in feature_drift(frame.selectExpr("in_train", "number * 1000 - 5 as number"), ["number"]).collect()}
    assert set(got) == set(names) and math.isclose(scaled["number"], got["number"][2])
    for i, name in enumerate(names[:-1], 1):
        want = plain_drift([r[i] for r in rows if r[0]], [r[i] for r in rows], name == "words")
        assert all((a is None and b is None) or math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got[name], want, strict=True)), name
    assert got["nested"] == (0.0, 0.0, None, None)


def test_drift_without_training_rows(spark):
    frame = spark.createDataFrame([(False, 1.0, "a")], "in_train boolean, x double, y string")
    assert {tuple(r) for r in feature_drift(frame, ["x", "y"]).collect()} == {("x", None, 0.0, None, None), ("y", None, 0.0, None, 1.0)}


def test_decile_changes_tell_moved_new_and_vanished_households(spark):
    before = spark.createDataFrame([("a", 1), ("b", 2), ("gone", 3), ("null", None), ("was null", None)], "household_id string, decile int")
    after = spark.createDataFrame([("a", 1), ("b", 5), ("new", 4), ("null", None), ("was null", 2)], "household_id string, decile int")
    assert {tuple(r) for r in decile_changes(before, after).collect()} == {("b", 2, 5), ("gone", 3, None), ("new", None, 4), ("was null", None, 2)}
    assert decile_changes(after, after).count() == 0
