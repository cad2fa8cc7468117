"""Preprocessing jobs: encoders, fill values, redundancy and relevance of features.

Every statistic is fitted on the training rows of the hashed stratified split
and reaches the driver only as one number (or one small vector) per feature.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from propensia.config import DEFAULT_MAX_LEVELS, DEFAULT_N_FEATURES, DEFAULT_VIF_THRESHOLD, check_country
from propensia.operators import imputation, selection
from propensia.operators.features import clean_report, curate_features, excluded_type, numeric_features, reset_names, text_features, to_double_features
from propensia.operators.model import PropensityModel
from propensia.operators.preprocessing import fit_levels, fit_preprocessing
from propensia.plans import inputs
from propensia.session import scratch_path

IDS = ("individual_id", "household_id")


def train_rows(
    spark: SparkSession, data_dir: str, country: str = "no", target_name: str = "product_interest", list_name: str | None = None
) -> tuple[DataFrame, list[str]]:
    """Training rows with their curated features, and the feature list (repeats once)."""
    settings = check_country(country)
    features = inputs.list_features(spark, data_dir, list_name or settings.default_feature_list)
    split = inputs.split_table(spark, data_dir, settings.code, target_name, features=features)
    return split.filter(F.col("split") == "train"), features


def numeric_train(
    spark: SparkSession, data_dir: str, country: str = "no", target_name: str = "product_interest", list_name: str | None = None
) -> tuple[DataFrame, list[str]]:
    """Training rows with the list's numeric features as doubles (booleans 1/0, NaN as null)."""
    train, features = train_rows(spark, data_dir, country, target_name, list_name)
    numeric = numeric_features(train, features)
    frame = to_double_features(train, numeric, ["individual_id", "target"]).persist(StorageLevel.MEMORY_AND_DISK)
    return frame, numeric


def mean_filled_train(
    spark: SparkSession,
    data_dir: str,
    country: str,
    target_name: str = "product_interest",
    list_name: str | None = None,
    drop_constant: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Numeric training features with nulls replaced by their train means; all-null features removed.

    With ``drop_constant`` the features the cleaning step would drop as
    constant are removed too, as they are before the redundancy check.
    """
    frame, numeric = numeric_train(spark, data_dir, country, target_name, list_name)
    fits = imputation.fit_means(frame, numeric)
    fills = {c: float(m) for c, (n, m) in fits.items() if n > 0}
    kept = [c for c in numeric if c in fills]
    if drop_constant:
        report = clean_report(frame, kept, ("individual_id",))
        kept = [c for c, ok, _ in report if ok]
    filled = frame.select("individual_id", "target", *[F.coalesce(F.col(c), F.lit(fills[c])).alias(c) for c in kept])
    return filled.persist(StorageLevel.MEMORY_AND_DISK), kept


def _fit_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- encoding and names

def encode_categoricals(spark: SparkSession, data_dir: str, max_levels: int = DEFAULT_MAX_LEVELS) -> DataFrame:
    """Kept one-hot levels of the text features with their train counts and encoded names."""
    train, features = train_rows(spark, data_dir)
    text = text_features(train, features)
    levels = fit_levels(train, text, max_levels)
    return _fit_table(
        spark,
        [(c, lv, n, f"{c}_{lv}") for c, lv, n in levels],
        "column_name string, level string, train_count bigint, encoded_name string",
    )


def reset_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain unique names for step-prefixed feature names built from the current customers' levels."""
    cur = inputs.current(spark, data_dir)
    names: list[str] = []
    for c in ("segment", "preferred_channel"):
        values = [r[0] for r in cur.select(c).filter(F.col(c).isNotNull()).distinct().orderBy(c).collect()]
        names += [f"cat__{c}_{v}" for v in values]
    names += ["num__age", "num__n_orders", "num__N_ORDERS", "imputer__spend (raw)"]
    reset = reset_names(names)
    return _fit_table(
        spark,
        [(i + 1, a, b) for i, (a, b) in enumerate(zip(names, reset))],
        "position int, original string, reset string",
    )


def clean_dataset(spark: SparkSession, data_dir: str, country: str = "se") -> DataFrame:
    """Which columns of the curated country table stay model features, and why the others do not."""
    settings = check_country(country)
    features = inputs.list_features(spark, data_dir, settings.default_feature_list)
    table = curate_features(inputs.base_table(spark, data_dir, settings.code), features)
    report = clean_report(table, [c for c in table.columns if c not in IDS], IDS)
    return _fit_table(spark, report, "column_name string, kept boolean, reason string")


# ---------------------------------------------------------------- imputation

def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fill value per numeric feature from training rows; all-null features are dropped."""
    frame, numeric = numeric_train(spark, data_dir)
    fits = imputation.fit_means(frame, numeric)
    rows = [(c, n, (float(m) if n > 0 else None), n == 0) for c, (n, m) in ((c, fits[c]) for c in numeric)]
    return _fit_table(spark, rows, "feature string, non_null_train bigint, fill_value double, dropped boolean")


def impute_median_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fill value per numeric feature from training rows."""
    frame, numeric = numeric_train(spark, data_dir)
    fits = imputation.fit_exact_medians(frame, numeric)
    rows = [(c, fits[c][0], fits[c][1] if fits[c][0] > 0 else None) for c in numeric]
    return _fit_table(spark, rows, "feature string, non_null_train bigint, fill_value double")


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median fill value per numeric feature in one bounded-memory pass."""
    frame, numeric = numeric_train(spark, data_dir)
    fits = imputation.fit_approx_medians(frame, numeric)
    rows = [(c, fits[c][0], fits[c][1] if fits[c][0] > 0 else None) for c in numeric]
    return _fit_table(spark, rows, "feature string, non_null_train bigint, fill_value double")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent train value per feature (text or number), smallest on ties."""
    train, features = train_rows(spark, data_dir)
    types = {f.name: f.dataType for f in train.schema.fields}
    usable = [c for c in features if c not in IDS and not excluded_type(types[c])]
    numeric = set(numeric_features(train, usable))
    frame = to_double_features(train, sorted(numeric), [c for c in usable if c not in numeric])
    modes = imputation.fit_modes(frame, usable, numeric)
    rows = [(c, None if c in numeric else modes[c], modes[c] if c in numeric else None) for c in usable]
    return _fit_table(spark, rows, "feature string, fill_text string, fill_number double")


def apply_imputation(spark: SparkSession, data_dir: str, country: str = "no") -> DataFrame:
    """Train-fitted mean fills replayed on every current customer of the country."""
    frame, numeric = numeric_train(spark, data_dir, country)
    fits = imputation.fit_means(frame, numeric)
    fills = {c: float(m) for c, (n, m) in fits.items() if n > 0}
    kept = [c for c in numeric if c in fills]
    base = to_double_features(inputs.base_table(spark, data_dir, country), kept, ["individual_id"])
    return imputation.apply_fill(base, fills)


# ---------------------------------------------------------------- redundancy and relevance

def feature_correlation_matrix(spark: SparkSession, data_dir: str, country: str = "se") -> DataFrame:
    """Pearson correlation of every ordered pair of numeric training features."""
    frame, feats = mean_filled_train(spark, data_dir, country, drop_constant=True)
    R = selection.correlation_matrix(frame, feats)
    rows = [
        (a, b, None if math.isnan(R[i, j]) else float(R[i, j]))
        for i, a in enumerate(feats)
        for j, b in enumerate(feats)
    ]
    return _fit_table(spark, rows, "feature_a string, feature_b string, corr double")


def vif_scores(spark: SparkSession, data_dir: str, country: str = "se", centred: bool = True) -> DataFrame:
    """Variance inflation factor of each numeric training feature."""
    frame, feats = mean_filled_train(spark, data_dir, country, drop_constant=True)
    scores = selection.vif_scores(frame, feats, centred=centred)
    return _fit_table(
        spark, [(c, None if math.isnan(scores[c]) else scores[c]) for c in feats], "feature string, vif double"
    )


def vif_uncentered(spark: SparkSession, data_dir: str, country: str = "se") -> DataFrame:
    """Uncentred variance inflation factors from the normalised Gram matrix."""
    return vif_scores(spark, data_dir, country, centred=False)


def drop_multicollinear(
    spark: SparkSession, data_dir: str, country: str = "se", threshold: float = DEFAULT_VIF_THRESHOLD
) -> DataFrame:
    """Log of features dropped one by one while the largest VIF exceeds the threshold."""
    frame, feats = mean_filled_train(spark, data_dir, country, drop_constant=True)
    _, log = selection.drop_multicollinear(frame, feats, threshold)
    return _fit_table(spark, log, "step int, feature string, vif double")


def anova_f_scores(spark: SparkSession, data_dir: str, country: str = "no") -> DataFrame:
    """One-way ANOVA F of each numeric training feature between the two classes."""
    frame, feats = mean_filled_train(spark, data_dir, country)
    scores = selection.anova_f(frame, feats)
    return _fit_table(spark, [(c, scores[c]) for c in feats], "feature string, f double")


def select_k_best(spark: SparkSession, data_dir: str, country: str = "no", k: int = 3) -> DataFrame:
    """The k training features with the highest ANOVA F, in input order."""
    frame, feats = mean_filled_train(spark, data_dir, country)
    scores = selection.anova_f(frame, feats)
    kept = selection.select_k_best(feats, scores, k)
    return _fit_table(spark, [(c, i + 1, scores[c]) for i, c in enumerate(kept)], "feature string, position int, f double")


# ---------------------------------------------------------------- whole chain

def fitted_chain(
    spark: SparkSession,
    data_dir: str,
    country: str = "no",
    target_name: str = "product_interest",
    list_name: str | None = None,
    vif_threshold: float = DEFAULT_VIF_THRESHOLD,
    n_features: int = DEFAULT_N_FEATURES,
):
    """Fit the preprocessing chain on training rows; returns the chain and the split table."""
    settings = check_country(country)
    features = inputs.list_features(spark, data_dir, list_name or settings.default_feature_list)
    split = inputs.split_table(spark, data_dir, settings.code, target_name, features=features)
    train = split.filter(F.col("split") == "train")
    chain = fit_preprocessing(train, features, IDS, vif_threshold=vif_threshold, n_features=n_features)
    return chain, split


def preprocess_fit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the chain on training rows, save it with the raw input schema, and list its final features as saved.

    Only fitted statistics are stored, no training rows.  ``PropensityModel.load`` reads the chain back.
    """
    chain, split = fitted_chain(spark, data_dir)
    raw = StructType([f for f in split.schema if f.name not in ("target", "split")])
    target = path or scratch_path(spark, "preprocessing")
    PropensityModel(chain.model, raw, features=chain.features).save(target)
    saved = PropensityModel.load(spark, target)
    return _fit_table(spark, [(i + 1, f) for i, f in enumerate(saved.features)], "position int, feature string")


def preprocess_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted chain replayed on every current customer, long form: one row per id and feature."""
    chain, _ = fitted_chain(spark, data_dir)
    cur = inputs.current(spark, data_dir)
    wide = chain.model.transform(cur)
    return wide.unpivot("individual_id", chain.features, "feature", "value").select(
        "individual_id", "feature", F.col("value").cast("double")
    )
