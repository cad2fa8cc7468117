"""Variance inflation of features against least squares, and dropping of redundant ones."""

import math
import time

import numpy as np
import pytest

from propensia.operators.selection import correlation_matrix, drop_multicollinear, vif_scores


def plain_vif(x, j, centred=True):
    others = np.delete(x, j, axis=1)
    if centred:
        others = np.column_stack([others, np.ones(len(x))])
    fit = others @ np.linalg.lstsq(others, x[:, j], rcond=None)[0]
    total = ((x[:, j] - (x[:, j].mean() if centred else 0)) ** 2).sum()
    rest = ((x[:, j] - fit) ** 2).sum() / total
    return math.inf if rest <= 1e-9 else 1 / rest


def features(spark, x):
    names = [f"f{j}" for j in range(x.shape[1])]
    return spark.createDataFrame([tuple(map(float, row)) for row in x], names).repartition(3), names


@pytest.fixture(scope="module")
def values():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(200, 6)) * [1, 1000, 0.01, 1, 1, 1] + [0, 1e5, 0, 3, 0, 0]
    return np.column_stack([x, x[:, 0] + 0.1 * x[:, 3], x[:, 4] - x[:, 5], x[:, 1] + 900 * draw.normal(size=200)])


@pytest.mark.parametrize("centred", [True, False])
def test_vif_equals_least_squares(spark, values, centred):
    frame, names = features(spark, values)
    got = vif_scores(frame, names, centred)
    assert [got[n] for n in names] == pytest.approx([plain_vif(values, j, centred) for j in range(len(names))], rel=1e-6)
    assert np.allclose(correlation_matrix(frame, names), np.corrcoef(values.T))


def test_redundant_features_go_one_by_one(spark, values):
    frame, names = features(spark, values)
    left, log = list(range(len(names))), []
    while True:
        scores = [plain_vif(values[:, left], k) for k in range(len(left))]
        top = max(range(len(left)), key=lambda k: (scores[k], k))
        if scores[top] <= 1.5:
            break
        log.append((names[left.pop(top)], scores[top]))
    kept, got = drop_multicollinear(frame, names, 1.5)
    assert kept == [names[i] for i in left] and [g[1] for g in got] == [name for name, _ in log] and len(log) > 2
    assert [g[2] for g in got] == pytest.approx([score for _, score in log], rel=1e-6)


def test_constant_and_lone_features(spark):
    frame, names = features(spark, np.column_stack([np.arange(5), np.ones(5)]))
    scores = vif_scores(frame, names)
    assert scores["f0"] == 1 and math.isnan(scores["f1"]) and drop_multicollinear(frame, names) == (names, [])


def test_many_features_finish_soon(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(600, 200))
    frame, names = features(spark, np.column_stack([x, x[:, :60] + x[:, 60:120], x[:, :40] + 0.1 * draw.normal(size=(600, 40))]))
    frame.cache().count()
    start = time.monotonic()
    kept, log = drop_multicollinear(frame, names)
    assert len(names) == 300 and len(log) >= 100 and sum(math.isinf(v) for _, _, v in log) == 60
    assert time.monotonic() - start < 60
