"""Model fitting: logistic regression, gradient-boosted trees and seeded search.

Every fit is an MLlib estimator, so the work runs on the executors
(tree-aggregated gradients for logistic regression, distributed histogram
splits for the boosted trees) and only coefficients or trees reach the
driver.  A fitted classifier is returned as a ``PipelineModel`` that adds
``probability_1`` (class-1 probability) and ``prediction`` to its input.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, functions as F

from propensia.operators import evaluation
from propensia.functions.expressions import col
from propensia.operators.stages import ClassProbability

FEATURES_COL = "_features"
LR_PENALTIES = ("l2", "l1")
#: Rows that a task reads at least, and those beyond which there are more tasks than cores.
ROWS_PER_TASK, MAX_ROWS_PER_TASK = 100_000, 1_000_000


def assembler(features: list[str]) -> VectorAssembler:
    """Feature vector of ``features``; a NULL value becomes NaN instead of dropping the row."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="keep")


def in_few_tasks(rows: DataFrame) -> DataFrame:
    """The same rows, read by one task for about every ``ROWS_PER_TASK`` of them, or one a core if that is fewer.

    A search runs thousands of short jobs over its training rows, which take as long as their tasks
    take to start if the rows lie in many small partitions.  ``rows`` should be persisted or stored.
    """
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(count // MAX_ROWS_PER_TASK, min(count // ROWS_PER_TASK, cores - 1)) + 1)


def _fit(train: DataFrame, features: list[str], estimator) -> PipelineModel:
    pipeline = Pipeline(stages=[assembler(features), estimator, ClassProbability(probabilityCol="probability")])
    return pipeline.fit(train)


def logistic_regression(
    reg_param: float,
    elastic_net_param: float,
    target_col: str = "target",
    standardization: bool = True,
    max_iter: int = 200,
    tol: float = 1e-8,
) -> LogisticRegression:
    """MLlib logistic regression; the exact ``C`` form tightens ``max_iter`` and ``tol``."""
    return LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol=target_col,
        family="binomial",
        fitIntercept=True,
        regParam=float(reg_param),
        elasticNetParam=float(elastic_net_param),
        standardization=standardization,
        maxIter=max_iter,
        tol=tol,
    )


def fit_logistic_c(
    train: DataFrame, features: list[str], C: float = 1.0, penalty: str = "l2", target_col: str = "target"
) -> PipelineModel:
    """Logistic regression in the ``C`` form: minimise ``P(w) + C · Σ log-loss`` with unscaled features.

    ``P`` is ``½‖w‖²`` (l2) or ``‖w‖₁`` (l1); the intercept is not penalised.
    MLlib minimises ``(1/n) Σ log-loss + λ P(w)``, the same problem divided
    by ``C n``, so ``λ = 1 / (C n)``.
    """
    if penalty not in LR_PENALTIES:
        raise ValueError(f"Unsupported penalty {penalty!r}; choose one of {list(LR_PENALTIES)}")
    if C <= 0:
        raise ValueError("C must be positive")
    n = train.count()
    if n == 0:
        raise ValueError("No training rows")
    estimator = logistic_regression(
        1.0 / (C * n), 1.0 if penalty == "l1" else 0.0, target_col, standardization=False, max_iter=1000, tol=1e-12
    )
    return _fit(_labelled(train, features, target_col), features, estimator)


def fit_logistic(
    train: DataFrame, features: list[str], reg_param: float, elastic_net_param: float, target_col: str = "target"
) -> PipelineModel:
    """Elastic-net logistic regression in MLlib's own parametrisation (the tuned family)."""
    return _fit(_labelled(train, features, target_col), features, logistic_regression(reg_param, elastic_net_param, target_col))


def logistic_terms(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """``('intercept', b)`` then ``(feature, w)`` in feature order."""
    lr = model.stages[1]
    return [("intercept", float(lr.intercept))] + [(f, float(w)) for f, w in zip(features, lr.coefficients.toArray())]


def fit_boosted(
    train: DataFrame,
    features: list[str],
    max_depth: int = 3,
    max_iter: int = 20,
    step_size: float = 0.1,
    subsampling_rate: float = 1.0,
    seed: int = 42,
    target_col: str = "target",
) -> PipelineModel:
    """Gradient-boosted trees with log-loss; class-1 probability ``σ(2 F(x))`` from MLlib."""
    estimator = GBTClassifier(
        featuresCol=FEATURES_COL,
        labelCol=target_col,
        lossType="logistic",
        maxDepth=int(max_depth),
        maxIter=int(max_iter),
        stepSize=float(step_size),
        subsamplingRate=float(subsampling_rate),
        featureSubsetStrategy="all",
        seed=int(seed),
    )
    return _fit(_labelled(train, features, target_col), features, estimator)


def _labelled(train: DataFrame, features: list[str], target_col: str) -> DataFrame:
    return train.select(*[col(c) for c in features], F.col(target_col).cast("double").alias(target_col))


def scored(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``score`` (class-1 probability) and integer ``prediction``."""
    out = model.transform(rows)
    return out.select(*keep, F.col("probability_1").alias("score"), F.col("prediction").cast("int").alias("prediction"))


# ---------------------------------------------------------------- seeded search

@dataclass(frozen=True)
class LogisticCandidate:
    reg_param: float
    elastic_net_param: float


@dataclass(frozen=True)
class BoostedCandidate:
    max_depth: int
    max_iter: int
    step_size: float
    subsampling_rate: float


def logistic_candidates(n: int = 8, seed: int = 42) -> list[LogisticCandidate]:
    """``reg_param`` log-uniform in [1e-4, 1], ``elastic_net_param`` from {0, 0.5, 1}."""
    rng = np.random.default_rng(seed)
    return [
        LogisticCandidate(float(10 ** rng.uniform(-4.0, 0.0)), float(rng.choice([0.0, 0.5, 1.0])))
        for _ in range(n)
    ]


def boosted_candidates(n: int = 8, seed: int = 42) -> list[BoostedCandidate]:
    """Depth 2-6, 10-50 trees, step log-uniform in [0.03, 0.3], row share uniform in [0.6, 1]."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        out.append(
            BoostedCandidate(
                int(rng.integers(2, 7)),
                int(rng.integers(10, 51)),
                float(math.exp(rng.uniform(math.log(0.03), math.log(0.3)))),
                float(rng.uniform(0.6, 1.0)),
            )
        )
    return out


def _passes(candidate) -> int:
    """Passes over the rows that a fit of boosted trees takes; other fits count alike."""
    return candidate.max_depth * candidate.max_iter if isinstance(candidate, BoostedCandidate) else 1


def fit_candidate(train: DataFrame, features: list[str], candidate, seed: int = 42) -> PipelineModel:
    if isinstance(candidate, LogisticCandidate):
        return fit_logistic(train, features, candidate.reg_param, candidate.elastic_net_param)
    return fit_boosted(train, features, seed=seed, **asdict(candidate))


def cross_validate(
    train: DataFrame,
    features: list[str],
    candidates: list,
    folds: int = 3,
    fold_col: str = "fold",
    seed: int = 42,
    parallelism: int | None = None,
) -> list[float | None]:
    """Mean held-out AUC of each candidate over the same stratified folds.

    Fits run concurrently as separate Spark jobs, ``parallelism`` or one a core at a time and the
    longest first, each of which keeps its held-out scores; all are then ranked in one distributed AUC aggregation keyed by
    (candidate, fold), which reads them several times.
    """
    frame = train.select(*[col(c) for c in features], F.col("target").cast("int").alias("target"), F.col(fold_col)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    tasks = [(i, k) for i in range(len(candidates)) for k in range(folds)]

    def run(task):
        i, k = task
        model = fit_candidate(frame.filter(F.col(fold_col) != k), features, candidates[i], seed)
        held = frame.filter(F.col(fold_col) == k)
        part = scored(model, held, ["target"]).select(F.lit(f"{i}:{k}").alias("_eval"), "score", "target").persist(StorageLevel.MEMORY_AND_DISK)
        part.count()
        return part

    tasks.sort(key=lambda task: _passes(candidates[task[0]]), reverse=True)
    with ThreadPoolExecutor(max_workers=parallelism or train.sparkSession.sparkContext.defaultParallelism) as pool:
        parts = list(pool.map(run, tasks))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    aucs = evaluation.roc_auc(union, split_col="_eval").collect()
    per: dict[int, list[float]] = {}
    for r in aucs:
        i = int(r["_eval"].split(":")[0])
        if r["auc"] is not None:
            per.setdefault(i, []).append(float(r["auc"]))
    for part in (*parts, frame):
        part.unpersist()
    return [float(np.mean(per[i])) if len(per.get(i, [])) == folds else None for i in range(len(candidates))]


def best_trial(mean_aucs: list[float | None]) -> int:
    """Index of the highest mean AUC, the lowest index on ties (NULL never wins over a value)."""
    best = None
    for i, v in enumerate(mean_aucs):
        if v is not None and (best is None or v > mean_aucs[best]):
            best = i
    return 0 if best is None else best
