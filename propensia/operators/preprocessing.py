"""The preprocessing chain as saveable ``pyspark.ml`` stages.

encode text → reset names → impute → reset names → clean → drop redundant
(VIF) → keep the k best (ANOVA F).  Every step is fitted on training rows and
stores only statistics (vocabularies, fill values, feature lists) as JSON
params, so ``PipelineModel.save`` / ``load`` work and no training row is ever
stored.  Ids pass through every step untouched and no row is dropped.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark import StorageLevel, keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from propensia.config import DEFAULT_MAX_LEVELS, DEFAULT_N_FEATURES, DEFAULT_VIF_THRESHOLD
from propensia.functions.expressions import as_double, col, is_numeric_type
from propensia.operators import imputation, selection
from propensia.operators.features import clean_report, excluded_type, reset_names


class _JsonStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted step whose state is one JSON document."""

    state = Param(Params._dummy(), "state", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, state: str | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    @classmethod
    def of(cls, **state):
        return cls(state=json.dumps(state))

    @property
    def stats(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    @property
    def output_features(self) -> list[str]:
        return list(self.stats["output_features"])


class CategoricalEncoderModel(_JsonStage):
    """One 0/1 column per training level of each text feature, in place; numbers become doubles.

    NULL and unseen values give all zeros.  Booleans become 1/0; NaN becomes NULL.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.stats
        vocab: dict[str, list[str]] = s["vocabulary"]
        inputs: list[str] = s["input_features"]
        types = {f.name: f.dataType for f in dataset.schema.fields}
        new_cols = []
        for c in inputs:
            if c in vocab:
                for level, name in zip(vocab[c], s["level_names"][c], strict=True):
                    new_cols.append(F.when(col(c) == F.lit(level), 1.0).otherwise(0.0).alias(name))
            elif c in types and is_numeric_type(types[c]):
                new_cols.append(as_double(c, types[c]).alias(c))
        passthrough = [col(c) for c in dataset.columns if c not in inputs]
        return dataset.select(*passthrough, *new_cols)


def fit_encoder(train: DataFrame, features: list[str], max_levels: int = DEFAULT_MAX_LEVELS) -> CategoricalEncoderModel:
    """Vocabularies of the text features: the ``max_levels`` most frequent non-null training values.

    One grouped count over ``(column, level)``; the top-k window is limited
    per group before the shuffle.  Levels are stored in alphabetical order.
    """
    types = {f.name: f.dataType for f in train.schema.fields}
    inputs = [c for c in features if not excluded_type(types[c])]
    text = [c for c in inputs if isinstance(types[c], StringType)]
    levels = fit_levels(train, text, max_levels)
    vocab = {c: sorted(r[1] for r in levels if r[0] == c) for c in text}
    taken = {c.lower() for c in train.columns if c not in text}
    names = {c: [_free_name(f"{c}_{level}", taken) for level in vocab[c]] for c in text}
    outputs: list[str] = []
    for c in inputs:
        if c in vocab:
            outputs += names[c]
        elif is_numeric_type(types[c]):
            outputs.append(c)
    return CategoricalEncoderModel.of(vocabulary=vocab, level_names=names, input_features=inputs, output_features=outputs)


def _free_name(name: str, taken: set[str]) -> str:
    """``name``, numbered if a column in ``taken`` differs from it only in letter case."""
    free, k = name, 1
    while free.lower() in taken:
        k += 1
        free = f"{name}_{k}"
    taken.add(free.lower())
    return free


def fit_levels(train: DataFrame, text: list[str], max_levels: int = DEFAULT_MAX_LEVELS) -> list[tuple[str, str, int]]:
    """``(column, level, train_count)`` of the kept levels: most frequent first, ties alphabetical."""
    if not text:
        return []
    pairs = [F.struct(F.lit(c).alias("column_name"), col(c).alias("level")) for c in text]
    long = train.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").filter(F.col("level").isNotNull())
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("train_count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("train_count"), F.asc("level"))
    rows = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_levels).collect()
    return [(r["column_name"], r["level"], int(r["train_count"])) for r in rows]


class ColumnNameResetterModel(_JsonStage):
    """Rename feature columns to plain unique identifiers; no step of the chain adds a prefix to strip."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mapping: dict[str, str] = dict(self.stats["mapping"])
        return dataset.select(*[col(c).alias(mapping.get(c, c)) for c in dataset.columns])


def fit_name_reset(features: list[str]) -> ColumnNameResetterModel:
    new = reset_names(features, prefixed=False)
    return ColumnNameResetterModel.of(mapping=[[a, b] for a, b in zip(features, new)], output_features=new)


class ImputerModel(_JsonStage):
    """Replace NULL features with training fill values; all-NULL training features are dropped."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills: dict[str, float] = self.stats["fills"]
        return dataset.select(
            *[F.coalesce(col(c), F.lit(float(fills[c]))).alias(c) if c in fills else col(c) for c in dataset.columns]
        )


def fit_imputer(train: DataFrame, features: list[str], strategy: str = "mean", constant: float = 0.0) -> ImputerModel:
    """Fill values from training rows: ``mean``, ``median`` (approximate), ``median_exact``, ``mode`` or ``constant``."""
    if strategy == "mean":
        stats = imputation.fit_means(train, features)
    elif strategy == "median":
        stats = imputation.fit_approx_medians(train, features)
    elif strategy == "median_exact":
        stats = imputation.fit_exact_medians(train, features)
    elif strategy == "mode":
        modes = imputation.fit_modes(train, features, set(features))
        counts = imputation.fit_means(train, features)
        stats = {c: (counts[c][0], modes[c]) for c in features}
    elif strategy == "constant":
        counts = imputation.fit_means(train, features)
        stats = {c: (counts[c][0], constant) for c in features}
    else:
        raise ValueError(f"Unknown imputation strategy {strategy!r}")
    fills = {c: float(v) for c, (n, v) in stats.items() if n > 0 and v is not None}
    outputs = [c for c in features if c in fills]
    return ImputerModel.of(fills=fills, non_null={c: stats[c][0] for c in features}, output_features=outputs)


class FeatureListModel(_JsonStage):
    """A step that only narrows the feature list (cleaning, redundancy drop, selection)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset


def fit_cleaner(train: DataFrame, features: list[str], ids: tuple[str, ...]) -> FeatureListModel:
    report = clean_report(train, features, ids)
    kept = [c for c, ok, _ in report if ok and c in features]
    return FeatureListModel.of(step="clean", report=report, output_features=kept)


def fit_redundancy_dropper(train: DataFrame, features: list[str], threshold: float = DEFAULT_VIF_THRESHOLD) -> FeatureListModel:
    kept, log = selection.drop_multicollinear(train, features, threshold)
    return FeatureListModel.of(step="vif", threshold=threshold, dropped=log, output_features=kept)


def fit_k_best(train: DataFrame, features: list[str], k: int = DEFAULT_N_FEATURES, target_col: str = "target") -> FeatureListModel:
    scores = selection.anova_f(train, features, target_col)
    kept = selection.select_k_best(features, scores, k)
    return FeatureListModel.of(step="k_best", k=k, scores={c: (None if v is None else float(v)) for c, v in scores.items()}, output_features=kept)


@dataclass
class Preprocessing:
    """A fitted chain: the stages as one ``PipelineModel`` and the final feature list."""

    model: PipelineModel
    features: list[str]
    steps: dict = field(default_factory=dict)


def fit_preprocessing(
    train: DataFrame,
    features: list[str],
    ids: tuple[str, ...] = ("individual_id", "household_id"),
    target_col: str = "target",
    vif_threshold: float = DEFAULT_VIF_THRESHOLD,
    n_features: int = DEFAULT_N_FEATURES,
    max_levels: int = DEFAULT_MAX_LEVELS,
    impute_strategy: str = "mean",
) -> Preprocessing:
    """Fit every step on the training rows, each on the previous step's output."""
    feats = [f for f in dict.fromkeys(features) if f not in ids]
    encoder = fit_encoder(train, feats, max_levels)
    reset1 = fit_name_reset(encoder.output_features)
    frame = reset1.transform(encoder.transform(train.select(*ids, *feats, target_col)))
    imputer = fit_imputer(frame, reset1.output_features, impute_strategy)
    reset2 = fit_name_reset(imputer.output_features)
    frame = reset2.transform(imputer.transform(frame)).persist(StorageLevel.MEMORY_AND_DISK)
    cleaner = fit_cleaner(frame, reset2.output_features, ids)
    dropper = fit_redundancy_dropper(frame, cleaner.output_features, vif_threshold)
    best = fit_k_best(frame, dropper.output_features, n_features, target_col)
    frame.unpersist()
    stages = [encoder, reset1, imputer, reset2, cleaner, dropper, best]
    return Preprocessing(
        PipelineModel(stages=stages),
        best.output_features,
        {"encoder": encoder.stats, "imputer": imputer.stats, "clean": cleaner.stats, "vif": dropper.stats, "k_best": best.stats},
    )
