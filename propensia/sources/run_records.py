"""Records of runs: several tables that become visible together.

Each table of a record is a Parquet folder with one partition for each run.  A run writes its own
partitions and, after the last of them, a small marker file under ``_runs``.  Readers only see runs
that have a marker, so a stopped run leaves nothing to be seen, and no run touches another's files.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from propensia.session import file_system

MARKERS = "_runs"


def recorded_runs(spark: SparkSession, path: str) -> list[str]:
    """Ids of all complete runs under ``path``, in order."""
    system, folder = file_system(spark, f"{path}/{MARKERS}")
    names = [s.getPath().getName() for s in system.listStatus(folder)] if system.exists(folder) else []
    return sorted(name.removesuffix(".json") for name in names if name.endswith(".json"))


def record_run(spark: SparkSession, path: str, run_id: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` as the record of ``run_id``; all of them appear at once.

    A run id that is already complete raises an error.  What a stopped attempt under the same id has
    written is replaced.
    """
    if run_id in recorded_runs(spark, path):
        raise ValueError(f"Run {run_id!r} is already recorded under {path!r}")
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{path}/{name}/run_id={run_id}")
    # Written under another name first: a marker is either there as a whole or not at all.
    system, draft = file_system(spark, f"{path}/{MARKERS}/.{run_id}")
    _, marker = file_system(spark, f"{path}/{MARKERS}/{run_id}.json")
    stream = system.create(draft, True)
    stream.write(json.dumps({"run_id": run_id, "tables": sorted(tables)}).encode())
    stream.close()
    if not system.rename(draft, marker):
        raise OSError(f"The record of run {run_id!r} could not be completed")


def read_record(spark: SparkSession, path: str, name: str, run_ids: list[str] | None = None) -> DataFrame:
    """Table ``name`` of the given complete runs (all by default), with its ``run_id``."""
    complete = recorded_runs(spark, path)
    chosen = complete if run_ids is None else run_ids
    missing = set(chosen) - set(complete)
    if missing or not chosen:
        raise ValueError(f"No complete record of {sorted(missing) or 'any run'} under {path!r}")
    parts = spark.read.option("basePath", f"{path}/{name}").parquet(*[f"{path}/{name}/run_id={run}" for run in chosen])
    return parts.withColumn("run_id", F.col("run_id").cast("string"))
