"""Keyed upserts, and household scores that follow the latest customer versions.

Results are kept in versioned tables (``sources.versioned``): a merge rebuilds only the buckets that
its changes fall in, and takes effect in one step.

Household scores are two tables that switch together, both cut into buckets by household (an
individual without one is placed by its own id):

* members: ``individual_id, household_id, updated_at, score``;
* households: ``household_id, score`` (maximum member score).

A batch of customer versions rescores only the individuals whose version is newer than the stored
one; both the old and the new household of each are recomputed from the members of their buckets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from propensia.functions.rule_model import RuleModel
from propensia.session import bounded_collect
from propensia.sources.customers import current_rows
from propensia.sources.versioned import BUCKET_COL, Change, bucket_count, bucket_of, read_table, read_version

MEMBERS, HOUSEHOLDS = "members", "households"
MEMBER_COLUMNS = ["individual_id", "household_id", "updated_at", "score"]


def _touched(df: DataFrame, column: Column, buckets: int) -> list[int]:
    """The distinct bucket numbers of ``df`` (at most ``buckets`` of them)."""
    rows = bounded_collect(df.select(column.alias("b")).filter("b is not null").distinct(), buckets, "touched buckets")
    return sorted(int(r["b"]) for r in rows)


def upsert_rows(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], n_buckets: int | None = None) -> None:
    """Replace the rows of ``path`` whose ``keys`` appear in ``rows`` and insert the others.

    ``rows`` must hold one row per key.  Creates the table on first use, with ``n_buckets`` or as many
    as its size asks for; a table that outgrows its buckets is cut into more by the next merge.
    Replaying the same ``rows`` leaves the same table.
    """
    new = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        before = read_version(spark, path)
        if before is None:
            buckets = n_buckets or bucket_count(new.count())
            change = Change(spark, path, buckets)
            change.write("rows", new, bucket_of(*keys, buckets=buckets))
            change.publish(None)
            return
        old = read_table(spark, path, version=before)
        buckets = max(before.buckets, bucket_count(old.count()))
        touched = None
        if buckets == before.buckets:
            touched = _touched(new, bucket_of(*keys, buckets=buckets), buckets)
            if not touched:
                return
            old = read_table(spark, path, version=before, buckets=touched)
        kept = old.drop(BUCKET_COL).join(new.select(*keys), keys, "left_anti")
        change = Change(spark, path, buckets)
        change.write("rows", kept.select(*new.columns).unionByName(new), bucket_of(*keys, buckets=buckets))
        change.publish(before, touched)
    finally:
        new.unpersist()


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a table kept by ``upsert_rows``."""
    return read_table(spark, path).drop(BUCKET_COL)


# ---------------------------------------------------------------- household scores

def score_members(versions: DataFrame, model: RuleModel) -> DataFrame:
    """Latest version per individual with its model score: the members table's rows."""
    latest = current_rows(versions.filter(F.col("individual_id").isNotNull()).select("individual_id", "household_id", "updated_at", *model.features))
    return latest.select("individual_id", "household_id", "updated_at", model.score().alias("score"))


def households_of(members: DataFrame) -> DataFrame:
    """Maximum member score per non-NULL household (NULL and NaN scores skipped)."""
    s = F.col("score")
    return (
        members.filter(F.col("household_id").isNotNull())
        .groupBy("household_id")
        .agg(F.max(F.when(~F.isnan(s), s)).alias("score"))
    )


def household_scores(spark: SparkSession, path: str) -> DataFrame:
    """``household_id, score`` in the latest version."""
    return read_table(spark, path, HOUSEHOLDS).select("household_id", "score")


def merge_customer_versions(spark: SparkSession, versions: DataFrame, model: RuleModel, path: str, n_buckets: int | None = None) -> int:
    """Merge a batch of customer versions into the member and household tables under ``path``.

    The first batch creates them, with ``n_buckets`` or as many buckets as its size asks for.  Later
    ones rescore only individuals whose batch version is newer than the stored one, or who are new.
    The buckets of their old and new households are rebuilt, so a lowered score or a move to another
    household is reflected and a household left empty disappears.  Returns the number of rescored
    individuals.
    """
    batch = score_members(versions, model)
    before = read_version(spark, path)
    placed = F.coalesce(F.col("household_id"), F.col("individual_id"))
    changed = batch
    if before is not None:
        stored = read_table(spark, path, MEMBERS, before)
        previous = stored.select("individual_id", F.col("updated_at").alias("_old_at"), F.col(BUCKET_COL).alias("_old_bucket"))
        newer = F.col("_old_at").isNull() | (F.col("updated_at") > F.col("_old_at"))
        changed = batch.join(previous, "individual_id", "left").filter(newer)
    changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count, touched, members = changed.count(), None, changed.select(*MEMBER_COLUMNS)
        if before is None:
            buckets = n_buckets or bucket_count(count)
        elif not count:
            return 0
        else:
            buckets = max(before.buckets, bucket_count(stored.count()))
            if buckets == before.buckets:
                both = F.explode(F.array(bucket_of(placed, buckets=buckets), "_old_bucket"))
                touched = _touched(changed, both, buckets)
                stored = read_table(spark, path, MEMBERS, before, touched)
            kept = stored.select(*MEMBER_COLUMNS).join(changed.select("individual_id"), "individual_id", "left_anti")
            members = kept.unionByName(members)
        change = Change(spark, path, buckets)
        written = change.write(MEMBERS, members, bucket_of(placed, buckets=buckets))
        change.write(HOUSEHOLDS, households_of(written), bucket_of("household_id", buckets=buckets))
        change.publish(before, touched)
        return count
    finally:
        changed.unpersist()
