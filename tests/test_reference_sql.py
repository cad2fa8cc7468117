"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from propensia.plans import cleaning_jobs, explanation_jobs, scoring_jobs

TABLES = ["customer_features", "survey_responses", "feature_lists", "target_definitions"]

CASES = [
    (scoring_jobs.score_probability, scoring_jobs.SCORE_PROBABILITY_SQL, ["individual_id"]),
    (scoring_jobs.score_prediction, scoring_jobs.SCORE_PREDICTION_SQL, ["individual_id"]),
    (scoring_jobs.household_max, scoring_jobs.HOUSEHOLD_MAX_SQL, ["household_id"]),
    (cleaning_jobs.dedupe_survey_responses, cleaning_jobs.DEDUPE_SURVEY_RESPONSES_SQL, ["response_id"]),
    (cleaning_jobs.survey_coverage, cleaning_jobs.SURVEY_COVERAGE_SQL, ["country"]),
    (cleaning_jobs.stratified_split, cleaning_jobs.STRATIFIED_SPLIT_SQL, ["individual_id"]),
    (cleaning_jobs.split_summary, cleaning_jobs.SPLIT_SUMMARY_SQL, ["split"]),
    (explanation_jobs.shap_values, explanation_jobs.SHAP_VALUES_SQL, ["individual_id", "feature"]),
    (explanation_jobs.shap_values_margin, explanation_jobs.SHAP_VALUES_MARGIN_SQL, ["individual_id", "feature"]),
]


def same(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (b is None or (isinstance(b, float) and math.isnan(b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return str(a) == str(b)


def compare(spark, data_dir, job, sql, keys):
    got = job(spark, data_dir)
    columns = got.columns
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(data_dir, t)}.parquet')")
    want = {tuple(str(r[c]) for c in keys): r for r in con.execute(sql).df().to_dict("records")}
    rows = got.collect()
    assert len(rows) == len(want)
    for row in rows:
        ref = want[tuple(str(row[c]) for c in keys)]
        for c in columns:
            value = ref[c]
            if hasattr(value, "item"):
                value = value.item()
            if hasattr(value, "to_pydatetime"):
                value = value.to_pydatetime().replace(tzinfo=None)
                assert row[c].replace(tzinfo=None) == value, c
                continue
            assert same(row[c], value), (c, row[c], value)


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, sql, keys):
    compare(spark, small_dir, job, sql, keys)


@pytest.mark.parametrize("job, sql, keys", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql, keys):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    compare(spark, odd, job, sql, keys)
