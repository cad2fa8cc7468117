"""Hold-out metrics, ROC curves and logistic fits against plain computations on small made-up tables."""

from collections import defaultdict

import numpy as np
import pytest

from propensia.operators import evaluation, training

#: Split, target, score; scores tie within and across classes.
ROWS = [("test", int(t), float(s)) for t, s in zip([1, 0, 1, 1, 0, 0, 1, 0, 0, 1], [0.9, 0.9, 0.75, 0.5, 0.5, 0.5, 0.25, 0.25, 0.125, 0.125], strict=True)]
ROWS += [("train", 1, 0.5), ("train", 1, 0.25), ("only_zero", 0, 0.75)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame([(split, t, s, int(s > 0.5)) for split, t, s in ROWS], "split string, target int, score double, prediction int")


def test_auc_is_the_share_of_pairs_in_order(scored):
    got = {r["split"]: r["auc"] for r in evaluation.roc_auc(scored).collect()}
    test = [(t, s) for split, t, s in ROWS if split == "test"]
    pairs = [(a > b) + (a == b) / 2 for t, a in test if t for u, b in test if not u]
    assert got == {"test": pytest.approx(np.mean(pairs)), "train": None, "only_zero": None}


def test_confusion_counts_shares_and_ratios(scored):
    counts = evaluation.confusion_counts(scored.where("split = 'test'"))
    assert {r["cell"]: r["rows"] for r in counts.collect()} == {"tn": 4, "fp": 1, "fn": 3, "tp": 2}
    shares = {(r["actual"], r["predicted"]): r["pct"] for r in evaluation.confusion_pct(counts).collect()}
    assert shares == pytest.approx({(0, 0): 80, (0, 1): 20, (1, 0): 60, (1, 1): 40})
    got = {r["metric"]: r["value"] for r in evaluation.classification_metrics(scored).collect()}
    assert got["precision_test"] == pytest.approx(2 / 3) and got["recall_test"] == pytest.approx(0.4)
    assert got["balanced_accuracy_test"] == pytest.approx(0.6)
    assert (got["precision_train"], got["recall_train"], got["balanced_accuracy_train"]) == (0, 0, 0)
    assert (got["precision_only_zero"], got["balanced_accuracy_only_zero"]) == (0, 0)


def curve(pairs):
    """Points of (score, is positive) pairs: one for each distinct threshold, after the origin."""
    yes, no = sum(p for _, p in pairs), sum(not p for _, p in pairs)
    points = [(None, 0.0, 0.0)]
    for t in sorted({s for s, _ in pairs}, reverse=True):
        points.append((t, sum(s >= t and not p for s, p in pairs) / no, sum(s >= t and p for s, p in pairs) / yes))
    return points


def test_every_roc_curve_equals_its_definition(scored):
    got = defaultdict(dict)
    for r in evaluation.roc_curve(scored.where("split = 'test'")).collect():
        got[r["curve"]][r["point"]] = (r["threshold"], r["fpr"], r["tpr"])
    test = [(s, t == 1) for split, t, s in ROWS if split == "test"]
    other = [(1 - s, not t) for s, t in test]
    want = {"class_1": curve(test), "class_0": curve(other), "micro": curve(test + other)}
    places = sorted({f for name in ("class_0", "class_1") for _, f, _ in want[name]})
    heights = []
    for name in ("class_0", "class_1"):
        top = {}
        for _, f, t in want[name]:
            top[f] = max(t, top.get(f, 0))
        heights.append(np.interp(places, list(top), list(top.values())))
    want["macro"] = [(None, f, t) for f, t in zip(places, np.mean(heights, axis=0), strict=True)]
    assert got.keys() == want.keys()
    for name, points in want.items():
        assert sorted(got[name]) == list(range(len(points)))
        for k, (threshold, fpr, tpr) in enumerate(points):
            assert got[name][k][0] == (None if threshold is None else pytest.approx(threshold))
            assert got[name][k][1:] == pytest.approx((fpr, tpr))


def test_logistic_fit_equals_newton_steps(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(300, 2)) * [1, 5]
    y = (draw.random(300) < 1 / (1 + np.exp(-(0.5 + x @ [1.0, -0.3])))).astype(int)
    C, design, w = 0.1, np.column_stack([np.ones(300), x]), np.zeros(3)
    penalty = np.diag([0.0, 1.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ w))
        w -= np.linalg.solve(C * (design.T * (p * (1 - p))) @ design + penalty, C * design.T @ (p - y) + penalty @ w)
    rows = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y, strict=True)], "a double, b double, target int")
    terms = dict(training.logistic_terms(training.fit_logistic_c(rows, ["a", "b"], C=C), ["a", "b"]))
    assert [terms["intercept"], terms["a"], terms["b"]] == pytest.approx(w.tolist(), abs=1e-5)
