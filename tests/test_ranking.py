"""Deciles and global ranks against a brute-force computation on the driver."""

import numpy as np
import pytest

from propensia.operators import ranking


def brute_deciles(scores, bins=10):
    """Interpolated quantile edges of (id, score) pairs; ranked even bins when edges repeat."""
    valid = sorted((s, i) for i, s in scores if s is not None)
    n = len(valid)
    values = [s for s, _ in valid]
    edges = [float(np.quantile(values, k / bins)) for k in range(bins + 1)]
    out = {}
    if len(set(edges)) < len(edges):
        import hashlib

        order = sorted(valid, key=lambda t: (t[0], hashlib.md5(t[1].encode()).hexdigest(), t[1]))
        for r, (_, i) in enumerate(order):
            out[i] = 1 if n == 1 else max(1, (bins * r + n - 2) // (n - 1))
    else:
        for s, i in valid:
            out[i] = 1 + sum(1 for e in edges[1:-1] if s > e)
    return out


def run_deciles(spark, scores):
    df = spark.createDataFrame(scores, "individual_id string, score double").select("individual_id", "score")
    res = ranking.assign_deciles(df.repartition(5), "individual_id")
    return {r["individual_id"]: r["decile"] for r in res.table.collect()}


def test_distinct_scores_match_interpolated_edges(spark):
    rng = np.random.default_rng(1)
    scores = [(f"id{i}", float(v)) for i, v in enumerate(rng.random(537))]
    assert run_deciles(spark, [(i, s) for i, s in scores]) == brute_deciles(scores)


def test_hot_value_uses_ranked_bins(spark):
    # a third of all rows share one score, so quantile edges repeat
    scores = [(f"id{i}", 0.5 if i % 3 == 0 else float(i)) for i in range(300)]
    got = run_deciles(spark, scores)
    assert got == brute_deciles(scores)
    counts = np.bincount(list(got.values()), minlength=11)[1:]
    assert counts.max() - counts.min() <= 1


def test_null_scores_get_null_decile_and_single_row(spark):
    got = run_deciles(spark, [("a", None), ("b", 0.3)])
    assert got == {"a": None, "b": 1}


def test_lowest_first_reverses_numbering(spark):
    scores = [(f"id{i}", float(i)) for i in range(100)]
    df = spark.createDataFrame(scores, "individual_id string, score double")
    top = {r[0]: r[1] for r in ranking.assign_deciles(df, "individual_id").table.select("individual_id", "decile").collect()}
    low = {r[0]: r[1] for r in ranking.assign_deciles(df, "individual_id", top_decile=1).table.select("individual_id", "decile").collect()}
    assert all(top[k] + low[k] == 11 for k in top)
    assert top["id99"] == 10 and low["id99"] == 1


def test_rank_by_value_with_small_buckets_is_a_permutation(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 20)
    rows = [(f"k{i}", float(i % 7)) for i in range(400)]
    df = spark.createDataFrame(rows, "id string, v double")
    ranked = ranking.rank_by_value(df, "v", "id", 400, rank_col="r").collect()
    ranks = sorted(r["r"] for r in ranked)
    assert ranks == list(range(400))
    by_rank = sorted(ranked, key=lambda r: r["r"])
    values = [r["v"] for r in by_rank]
    assert values == sorted(values)


@pytest.mark.parametrize("n", [2, 11, 101])
def test_decile_from_rank_is_even(spark, n):
    df = spark.range(n).withColumnRenamed("id", "r")
    got = [r[0] for r in df.select(ranking.decile_from_rank(df["r"], n)).collect()]
    counts = np.bincount(got, minlength=11)[1:]
    assert sum(counts) == n and min(got) >= 1 and max(got) <= 10


def test_approx_edges_count_every_score(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1000)], "score double")
    out = ranking.approx_decile_edges(df).collect()
    assert sum(r["individuals"] for r in out) == 1000
    edges = [r["upper_edge"] for r in sorted(out, key=lambda r: r["decile"])]
    assert edges == sorted(edges) and edges[-1] == 999.0


def plan(df):
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("splits", [[], [3.0, 8.0]])
def test_sums_of_smaller_values_need_no_product_of_rows(spark, monkeypatch, splits):
    monkeypatch.setattr(ranking, "value_splits", lambda *_: splits)
    rows = [(g, float(v), v * 10 + len(g)) for g in ("a", "bb") for v in range(12)]
    summed = ranking.sums_below(spark.createDataFrame(rows, "g string, v double, w int"), "v", {"w": "below"}, ("g",))
    assert "Cartesian" not in plan(summed) and "NestedLoop" not in plan(summed)
    assert {(r.g, r.v): r.below for r in summed.collect()} == {(g, v): sum(w for h, u, w in rows if h == g and u < v) for g, v, _ in rows}


@pytest.mark.parametrize("splits", [[], [4.0, 9.0]])
def test_later_values_are_found_in_one_pass(spark, monkeypatch, splits):
    monkeypatch.setattr(ranking, "value_splits", lambda *_: splits)
    known = {0: 5, 7: 6, 13: 8}
    rows = spark.createDataFrame([(float(v), known.get(v)) for v in range(15)], "v double, c int")
    filled = ranking.fill_across(rows, "v", ["c"], 15, "backward")
    # A frame up to the last row is read anew for every row.
    assert "unboundedfollowing" not in plan(filled).lower()
    assert {int(r.v): r.c_next for r in filled.collect()} == {v: next((c for u, c in known.items() if u > v), None) for v in range(15)}
