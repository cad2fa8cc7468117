"""Writers for score tables and evaluation records."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, functions as F

from propensia.session import table_exists


def write_scores(scores: DataFrame, path: str, partition_col: str = "decile") -> None:
    """Publish a score table as Parquet partitioned by decile; a rerun replaces the folder.

    Dynamic partition overwrite is off, so a rerun never leaves stale deciles.  Rows of one
    decile meet in few files, and large deciles are split over several tasks.
    """
    (
        scores.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_evaluation(
    rows: DataFrame,
    metrics: DataFrame,
    confusion: DataFrame,
    params: dict,
    path: str,
    run_id: str,
) -> None:
    """Write one run's evaluation record under ``path``.

    * ``rows/run_id=<id>``: row-level split, target, score and prediction;
    * ``metrics/run_id=<id>``: one row per metric;
    * ``params/run_id=<id>``: hyperparameters as a string map;
    * ``confusion/run_id=<id>``: the test confusion matrix as JSON ``[[tn, fp], [fn, tp]]``.

    Each run replaces only its own ``run_id`` partition.
    """
    spark = rows.sparkSession
    (
        rows.withColumn("run_id", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(f"{path}/rows")
    )
    (
        metrics.withColumn("run_id", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(f"{path}/metrics")
    )
    spark.createDataFrame([(run_id, {k: str(v) for k, v in params.items()})], "run_id string, params map<string,string>").write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{path}/params")
    cells = {r["cell"]: int(r["rows"]) for r in confusion.collect()}
    matrix = [[cells.get("tn", 0), cells.get("fp", 0)], [cells.get("fn", 0), cells.get("tp", 0)]]
    spark.createDataFrame([(run_id, json.dumps(matrix))], "run_id string, confusion_matrix string").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{path}/confusion/run_id={run_id}")


PART_COL = "part"
COMMITS = "_commits"


def committed_parts(spark, path: str) -> set[int]:
    """Parts of a resumable table whose write has completed (none if the table is new)."""
    if not table_exists(spark, f"{path}/{COMMITS}"):
        return set()
    log = spark.read.parquet(f"{path}/{COMMITS}")
    return {int(r[0]) for r in log.select(PART_COL).distinct().collect()}


def publish_in_parts(
    scores: DataFrame, path: str, key: str, n_parts: int = 16, max_parts: int | None = None
) -> list[int]:
    """Write ``scores`` as ``n_parts`` hash parts of ``key``, resuming after a stop.

    Each part is one Spark job writing ``<path>/part=<k>``; only after it
    finishes is ``k`` appended to the ``_commits`` log.  A rerun with the
    same input skips committed parts and rewrites (overwrites) any part
    whose write was cut short, so every row lands exactly once.  The input
    must be deterministic (scores and deciles recomputed by a rerun are the
    same); it is persisted for the run so parts read one computation.
    ``max_parts`` bounds how many parts this run writes.  Returns the parts
    written by this run.
    """
    from pyspark import StorageLevel

    spark = scores.sparkSession
    done = committed_parts(spark, path)
    todo = [k for k in range(n_parts) if k not in done]
    if max_parts is not None:
        todo = todo[:max_parts]
    if not todo:
        return []
    keyed = scores.withColumn(PART_COL, F.pmod(F.xxhash64(F.col(key)), F.lit(n_parts)).cast("int"))
    keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    try:
        for k in todo:
            keyed.filter(F.col(PART_COL) == k).drop(PART_COL).write.mode("overwrite").parquet(f"{path}/{PART_COL}={k}")
            spark.createDataFrame([(k,)], f"{PART_COL} int").write.mode("append").parquet(f"{path}/{COMMITS}")
            written.append(k)
    finally:
        keyed.unpersist()
    return written


def read_published(spark, path: str) -> DataFrame:
    """The committed parts of a resumable table, without the part column."""
    parts = sorted(committed_parts(spark, path))
    if not parts:
        raise ValueError(f"No committed part under {path!r}")
    return spark.read.option("basePath", path).parquet(*[f"{path}/{PART_COL}={k}" for k in parts]).drop(PART_COL)
