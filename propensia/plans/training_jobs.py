"""Training jobs: labelled table, split, preprocessing, search, fit, evaluation, saved model.

``train_model`` is the whole training run.  It validates its parameters
before reading any data, writes the labelled table to the shared folder (so
every later step reads a fixed snapshot rather than recomputing the survey
join), fits preprocessing on training rows only, searches hyperparameters by
stratified cross-validation, fits the final model, evaluates train and test
rows, saves the model with its raw input schema and writes the row-level
evaluation record under one run id.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from propensia.config import (
    DEFAULT_N_FEATURES,
    DEFAULT_SPLIT_SEED,
    DEFAULT_TEST_RATIO,
    DEFAULT_VIF_THRESHOLD,
    check_country,
    check_model_type,
)
from propensia.functions.expressions import col
from propensia.functions.rule_model import ENGAGEMENT_RULE
from propensia.operators import evaluation, imputation, shapley, training
from propensia.operators.features import numeric_features, to_double_features
from propensia.operators.model import PropensityModel
from propensia.operators.preprocessing import Preprocessing, fit_preprocessing
from propensia.operators.split import split_by_time, stratified_split
from propensia.operators.targets import respondent_waves
from propensia.operators.tree_shapley import explain_trees
from propensia.plans import inputs
from propensia.session import scratch_path, table
from propensia.sources.control import target_names
from propensia.sources.run_records import read_record, record_run
from propensia.sources.sinks import write_evaluation

IDS = ("individual_id", "household_id")
N_TRIALS = 8
N_FOLDS = 3
RUNS_AT_A_TIME = 4

# The three activity counts of the plain logistic fits.
ACTIVITY_FEATURES = ["n_orders", "n_open", "n_support_contacts"]


@dataclass
class TrainingRun:
    """Everything a training run leaves behind."""

    run_id: str
    output_dir: str
    model: PropensityModel
    model_path: str
    preprocessing: Preprocessing
    split: DataFrame
    rows: DataFrame
    metrics: DataFrame
    trials: DataFrame


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _store_prepared(preprocessing: Preprocessing, rows: DataFrame, path: str) -> DataFrame:
    """Model inputs of ``rows``, stored, so that the many jobs of a search carry no trace of how they were made."""
    keep = [c for c in ("individual_id", "split", "fold", "target") if c in rows.columns]
    prepared = preprocessing.model.transform(rows).select(*keep, *[col(f) for f in preprocessing.features])
    return training.in_few_tasks(_write_read(prepared, path))


def trials_table(spark: SparkSession, candidates: list, mean_aucs: list[float | None]) -> DataFrame:
    best = training.best_trial(mean_aucs)
    rows = []
    for i, (cand, auc) in enumerate(zip(candidates, mean_aucs)):
        rows.append((i + 1, *asdict(cand).values(), auc, i == best))
    if isinstance(candidates[0], training.LogisticCandidate):
        schema = "trial int, reg_param double, elastic_net_param double, mean_auc double, best boolean"
    else:
        schema = "trial int, max_depth int, max_iter int, step_size double, subsampling_rate double, mean_auc double, best boolean"
    return spark.createDataFrame(rows, schema)


def train_model(
    spark: SparkSession,
    data_dir: str,
    country: str = "no",
    target_name: str = "product_interest",
    list_name: str | None = None,
    model_type: str = "lr",
    test_ratio: float = DEFAULT_TEST_RATIO,
    vif_threshold: float = DEFAULT_VIF_THRESHOLD,
    n_features: int = DEFAULT_N_FEATURES,
    n_trials: int = N_TRIALS,
    folds: int = N_FOLDS,
    seed: int = DEFAULT_SPLIT_SEED,
    output_dir: str | None = None,
    run_id: str | None = None,
    split: DataFrame | None = None,
    preprocessing: Preprocessing | None = None,
) -> TrainingRun:
    """The whole training run; see the module docstring.

    ``split`` and ``preprocessing`` may be passed in to train another model
    family on exactly the same rows and fitted features.
    """
    settings = check_country(country)
    check_model_type(model_type)
    run_id = run_id or uuid.uuid4().hex
    out = output_dir or scratch_path(spark, f"training-{run_id}")
    features = inputs.list_features(spark, data_dir, list_name or settings.default_feature_list)

    if split is None:
        labelled = inputs.labelled_table(spark, data_dir, settings.code, target_name, features=features)
        labelled = _write_read(labelled, f"{out}/labelled")
        split = stratified_split(labelled, test_ratio, seed, folds=folds).persist(StorageLevel.MEMORY_AND_DISK)
        split = training.in_few_tasks(split)
    train = split.filter(F.col("split") == "train")
    if preprocessing is None:
        preprocessing = fit_preprocessing(train, features, IDS, vif_threshold=vif_threshold, n_features=n_features)
    if not preprocessing.features:
        raise ValueError("Preprocessing kept no feature; nothing to train on")

    prepared = _store_prepared(preprocessing, split, f"{out}/prepared").persist(StorageLevel.MEMORY_AND_DISK)
    prepared_train = prepared.filter(F.col("split") == "train")
    feats = preprocessing.features

    candidates = (training.logistic_candidates if model_type == "lr" else training.boosted_candidates)(n_trials, seed)
    mean_aucs = training.cross_validate(prepared_train, feats, candidates, folds, seed=seed)
    trials = _write_read(trials_table(spark, candidates, mean_aucs), f"{out}/trials")
    best = candidates[training.best_trial(mean_aucs)]

    final = training.fit_candidate(prepared_train, feats, best, seed)
    rows = training.scored(final, prepared, ["individual_id", "split", F.col("target").cast("int").alias("target")])
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    metrics = evaluation.training_metrics(rows).persist()

    raw_schema = StructType([split.schema[c] for c in [*IDS, *[f for f in features if f not in IDS]]])
    model = PropensityModel(PipelineModel(stages=[*preprocessing.model.stages, *final.stages]), raw_schema, features=feats)
    model_path = f"{out}/model"
    model.save(model_path)

    params = {"country": settings.code, "target": target_name, "model_type": model_type, **asdict(best)}
    confusion = evaluation.confusion_counts(rows.filter(F.col("split") == "test"))
    write_evaluation(rows, metrics, confusion, params, f"{out}/evaluation", run_id)
    return TrainingRun(run_id, out, model, model_path, preprocessing, split, rows, metrics, trials)


# ---------------------------------------------------------------- plain fits

def filled_split(spark: SparkSession, data_dir: str, features: list[str], country: str = "no", target_name: str = "product_interest") -> DataFrame:
    """Labelled split with ``features`` as doubles, nulls replaced by their train means."""
    split = inputs.split_table(spark, data_dir, country, target_name, features=features)
    numeric = numeric_features(split, features)
    frame = to_double_features(split, numeric, ["individual_id", "split", "target"])
    fits = imputation.fit_means(frame.filter(F.col("split") == "train"), numeric)
    fills = {c: float(m) for c, (n, m) in fits.items() if n > 0}
    return frame.select(
        "individual_id", "split", "target", *[F.coalesce(F.col(c), F.lit(fills.get(c))).alias(c) for c in numeric]
    ).persist(StorageLevel.MEMORY_AND_DISK)


def _logistic_terms(spark: SparkSession, data_dir: str, C: float, penalty: str) -> DataFrame:
    frame = filled_split(spark, data_dir, ACTIVITY_FEATURES)
    model = training.fit_logistic_c(frame.filter(F.col("split") == "train"), ACTIVITY_FEATURES, C=C, penalty=penalty)
    return spark.createDataFrame(training.logistic_terms(model, ACTIVITY_FEATURES), "term string, coefficient double")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression with C = 1 on the activity counts: intercept and coefficients."""
    return _logistic_terms(spark, data_dir, 1.0, "l2")


def train_logistic_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 (sparse) logistic regression with C = 0.01 on the activity counts."""
    return _logistic_terms(spark, data_dir, 0.01, "l1")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (20 trees, depth 3, step 0.1) on the numeric list features; class-1 probability per labelled row."""
    settings = check_country("no")
    listed = inputs.list_features(spark, data_dir, settings.default_feature_list)
    frame = filled_split(spark, data_dir, listed)
    feats = [c for c in frame.columns if c not in ("individual_id", "split", "target")]
    model = training.fit_boosted(frame.filter(F.col("split") == "train"), feats, max_depth=3, max_iter=20, step_size=0.1)
    return training.scored(model, frame, ["individual_id", "split"]).select(
        "individual_id", "split", F.col("score").alias("probability")
    )


def _search(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    settings = check_country("no")
    features = inputs.list_features(spark, data_dir, settings.default_feature_list)
    split = training.in_few_tasks(inputs.split_table(spark, data_dir, settings.code, "product_interest", features=features, folds=N_FOLDS))
    train = split.filter(F.col("split") == "train")
    chain = fit_preprocessing(train, features, IDS)
    prepared = _store_prepared(chain, train, scratch_path(spark, "prepared"))
    candidates = (training.logistic_candidates if model_type == "lr" else training.boosted_candidates)(N_TRIALS, DEFAULT_SPLIT_SEED)
    return trials_table(spark, candidates, training.cross_validate(prepared, chain.features, candidates, N_FOLDS))


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight seeded logistic-regression candidates scored by 3-fold stratified mean AUC."""
    return _search(spark, data_dir, "lr")


def tune_boosted_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight seeded boosted-tree candidates scored by 3-fold stratified mean AUC."""
    return _search(spark, data_dir, "xgb")


# ---------------------------------------------------------------- whole runs

def train_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole logistic-regression training run; returns its metrics table."""
    return train_model(spark, data_dir, model_type="lr").metrics


def train_boosted_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole boosted-tree training run; returns its metrics table."""
    return train_model(spark, data_dir, model_type="xgb").metrics


def score_with_trained_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Household scores and deciles of all current customers from a saved trained model.

    Nothing is fitted on the scored rows.  Without ``model_path``, the standard training run first
    trains and saves a model, which is then loaded like any other.
    """
    path = model_path or train_model(spark, data_dir).model_path
    return PropensityModel.load(spark, path).predict(inputs.current(spark, data_dir), by_household=True)


def train_and_score_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on respondents, then score every current customer by household from the saved model."""
    return score_with_trained_model(spark, data_dir)


def prepared_features(run: TrainingRun) -> DataFrame:
    """All labelled rows as the model of a run receives them, with its score and prediction."""
    rows = run.model.pipeline.transform(run.split)
    score, prediction = F.col("probability_1").alias("score"), F.col("prediction").cast("int").alias("prediction")
    return rows.select("individual_id", "split", F.col("target").cast("int").alias("target"), score, prediction, *[col(f) for f in run.model.features])


def explain_run(run: TrainingRun) -> DataFrame:
    """Shapley attributions of a trained model's hard prediction for its test rows, for either family."""
    rows, features = prepared_features(run), run.model.features
    train, test = (rows.filter(F.col("split") == part) for part in ("train", "test"))
    fitted = next(s for s in run.model.pipeline.stages if isinstance(s, (GBTClassificationModel, LogisticRegressionModel)))
    if isinstance(fitted, GBTClassificationModel):
        return explain_trees(test, train, fitted, features)
    model = shapley.AdditiveModel.of_logistic(features, fitted.coefficients.toArray().tolist(), fitted.intercept, [0.0] * len(features))
    method = "exact" if len(features) <= shapley.MAX_EXACT_FEATURES else "sampled"
    return shapley.explain(test, model, shapley.background_sample(train, model), method=method)


def shap_values_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and attribute their hard prediction for every test row to its features."""
    return explain_run(train_model(spark, data_dir, model_type="xgb"))


def record_training_run(spark: SparkSession, data_dir: str, path: str | None = None, model_type: str = "lr") -> DataFrame:
    """Train a model and keep everything about it under ``path`` and one run id; returns its feature values.

    The record holds the tables ``features`` (one row for each labelled individual and feature),
    ``metrics``, ``parameters``, ``confusion`` (test counts as JSON), ``roc`` and ``explanations``.
    They appear together once the last is written, and the run's model lies in ``models/<run id>``.
    """
    path, run_id = path or scratch_path(spark, "runs"), uuid.uuid4().hex
    run = train_model(spark, data_dir, model_type=model_type, run_id=run_id)
    run.model.save(f"{path}/models/{run_id}")
    rows = prepared_features(run).persist(StorageLevel.MEMORY_AND_DISK)
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), col(f).cast("double").alias("value")) for f in run.model.features])).alias("v")
    test = rows.filter(F.col("split") == "test")
    cells = {r["cell"]: r["rows"] for r in evaluation.confusion_counts(test).collect()}
    matrix = json.dumps([[cells["tn"], cells["fp"]], [cells["fn"], cells["tp"]]])
    chosen = run.trials.filter("best").select(F.explode(F.map_from_entries(F.array(*[
        F.struct(F.lit(c), F.col(c).cast("string")) for c in run.trials.columns if c not in ("trial", "best")
    ]))).alias("parameter", "value"))
    record_run(spark, path, run_id, {
        "features": rows.select("individual_id", "split", "target", values, "score", "prediction").select("individual_id", "split", "target", "v.*", "score", "prediction"),
        "metrics": run.metrics,
        "parameters": chosen.unionByName(spark.createDataFrame([("model_type", model_type), ("model_path", f"{path}/models/{run_id}")], "parameter string, value string")),
        "confusion": spark.createDataFrame([(matrix,)], "confusion_matrix string"),
        "roc": evaluation.roc_curve(test),
        "explanations": shapley.summary(explain_run(run).persist(StorageLevel.MEMORY_AND_DISK)),
    })
    rows.unpersist()
    return read_record(spark, path, "features", [run_id]).select("run_id", "individual_id", "split", "target", "feature", "value", "score", "prediction")


def train_on_earlier_waves(
    spark: SparkSession, data_dir: str, country: str, target_name: str, first_test_wave: str, folds: int = N_FOLDS, **settings
) -> tuple[TrainingRun, DataFrame]:
    """Train on respondents before a survey wave; returns the run and the scored rows of later ones.

    Everyone counts in the latest wave in which they gave a listed answer.  Preprocessing and tuning
    see earlier waves alone.
    """
    waves = respondent_waves(inputs.survey(spark, data_dir), inputs.target(spark, data_dir, target_name), country)
    labelled = inputs.labelled_table(spark, data_dir, country, target_name).join(waves, "individual_id")
    written = _write_read(labelled, scratch_path(spark, "labelled-by-wave"))
    split = training.in_few_tasks(split_by_time(written, "wave", first_test_wave, folds).persist(StorageLevel.MEMORY_AND_DISK))
    run = train_model(spark, data_dir, country, target_name, split=split, folds=folds, **settings)
    later = run.rows.filter(F.col("split") == "test").join(written.select("individual_id", "wave"), "individual_id")
    return run, later


def validate_on_later_waves(
    spark: SparkSession, data_dir: str, country: str = "no", target_name: str = "product_interest", first_test_wave: str = "2026-06"
) -> DataFrame:
    """Respondents, positives, mean score and AUC of each later survey wave for a model of the earlier ones."""
    _, later = train_on_earlier_waves(spark, data_dir, check_country(country).code, target_name, first_test_wave)
    per_wave = later.groupBy("wave").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("target").cast("long").alias("positives"), F.avg("score").alias("mean_score")
    )
    return per_wave.join(evaluation.roc_auc(later, split_col="wave"), "wave", "left")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every current customer from the trained model and from its saved copy."""
    run = train_model(spark, data_dir)
    fresh = spark.newSession()
    loaded = PropensityModel.load(fresh, run.model_path)
    cur = inputs.current(spark, data_dir)
    before = run.model.score(cur).select("individual_id", F.col("score").alias("score_before"))
    after = loaded.score(cur).select("individual_id", F.col("score").alias("score_after"))
    return before.join(after, "individual_id", "inner")


def write_evaluation_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Evaluation record of the engagement rule on the labelled split, read back from the written rows."""
    from propensia.plans.evaluation_jobs import rule_scored_split

    run_id = uuid.uuid4().hex
    out = output_dir or scratch_path(spark, "evaluation")
    rows = rule_scored_split(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    metrics = evaluation.training_metrics(rows)
    confusion = evaluation.confusion_counts(rows.filter(F.col("split") == "test"))
    write_evaluation(rows, metrics, confusion, {"model": ENGAGEMENT_RULE.to_json()}, out, run_id)
    written = spark.read.parquet(f"{out}/rows").filter(F.col("run_id") == run_id)
    return written.select("run_id", "individual_id", "split", "target", "score", "prediction")


def compare_model_families(spark: SparkSession, data_dir: str, families: tuple[str, ...] = ("lr", "xgb")) -> DataFrame:
    """Both families on the same split and fitted preprocessing: test rows, train/test AUC, test balanced accuracy."""
    for family in families:
        check_model_type(family)
    first = train_model(spark, data_dir, model_type=families[0])
    runs = [first] + [
        train_model(spark, data_dir, model_type=f, split=first.split, preprocessing=first.preprocessing, output_dir=first.output_dir + f"-{f}")
        for f in families[1:]
    ]
    out = None
    for family, run in zip(families, runs):
        m = run.metrics.groupBy().pivot("metric", ["auc_train", "auc_test", "balanced_accuracy_test", "true_positive", "true_negative", "false_positive", "false_negative"]).agg(F.first("value"))
        row = m.select(
            F.lit(family).alias("family"),
            (F.col("true_positive") + F.col("true_negative") + F.col("false_positive") + F.col("false_negative")).cast("long").alias("test_rows"),
            "auc_train",
            "auc_test",
            "balanced_accuracy_test",
        )
        out = row if out is None else out.unionByName(row)
    return out


def _auc_test(run: TrainingRun) -> float | None:
    row = run.metrics.filter(F.col("metric") == "auc_test").first()
    return None if row is None else row["value"]


def _rows_of_runs(train: Callable[[str], tuple], choices: list[str]) -> list[tuple]:
    """``train`` for each choice.  Runs share the cluster, as one alone often waits for a single short job."""
    with ThreadPoolExecutor(max_workers=RUNS_AT_A_TIME) as pool:
        return list(pool.map(train, choices))


def train_per_target_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One logistic model per target definition on the Norwegian customers; hold-out AUC of each."""
    def train(name: str) -> tuple:
        run = train_model(spark, data_dir, "no", name)
        stats = run.split.agg(
            F.count(F.lit(1)).alias("labelled_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
            F.sum(F.col("target").cast("long")).alias("positives"),
        ).first()
        return name, stats["labelled_rows"], stats["test_rows"], stats["positives"], _auc_test(run)

    rows = _rows_of_runs(train, target_names(table(spark, data_dir, "target_definitions")))
    return spark.createDataFrame(
        rows, "target_name string, labelled_rows bigint, test_rows bigint, positives bigint, auc_test double"
    )


def train_per_country_models(spark: SparkSession, data_dir: str, countries: tuple[str, ...] = ("se", "no")) -> DataFrame:
    """One logistic model per supported country with its default feature list."""
    def train(country: str) -> tuple:
        run = train_model(spark, data_dir, country, "product_interest")
        stats = run.split.agg(
            F.count(F.lit(1)).alias("labelled_rows"), F.count_if(F.col("split") == "test").alias("test_rows")
        ).first()
        return check_country(country).code, stats["labelled_rows"], stats["test_rows"], len(run.preprocessing.features), _auc_test(run)

    return spark.createDataFrame(
        _rows_of_runs(train, list(countries)), "country string, labelled_rows bigint, test_rows bigint, features_kept int, auc_test double"
    )
