"""Streaming jobs over arriving survey submissions and customer feature versions.

Every job reads a folder of Parquet files as a stream (files are picked up
in arrival order), keeps its result in a versioned Parquet table through
``foreachBatch`` upserts and records its progress in a checkpoint folder:
a restarted job resumes after the last committed micro-batch, and a
micro-batch that is replayed after a failure rewrites the same rows, so no
input row is lost or counted twice.

* ``labelled_responses`` keeps one row per respondent with its target.  The
  per-individual state is the smallest and largest class seen, which a
  repeated delivery cannot change; a later answer in the other class makes
  them differ and removes the respondent.
* ``wave_response_counts`` counts submissions per wave and channel with
  repeated deliveries removed by response id; there is no watermark, so a
  late submission still counts in its own wave.
* ``quarantine`` reports submissions that give no label.  The state of each
  respondent keeps the ids of accepted submissions, so that a later answer in
  the other class brings them all into the report.
* ``household_scores`` merges each micro-batch of customer versions into the
  member and household tables, rescoring only changed individuals and
  retracting superseded member scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from propensia.functions.rule_model import RuleModel
from propensia.operators.incremental import household_scores, merge_customer_versions, read_rows, upsert_rows
from propensia.session import table_exists
from propensia.sources.control import TargetDefinition


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its result table(s) and its checkpoint."""

    output: str
    checkpoint: str


def read_stream(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` (oldest first)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def _run(query_writer, available_now: bool) -> None:
    """Start a stream; with ``available_now`` process everything present and stop."""
    if available_now:
        query = query_writer.trigger(availableNow=True).start()
    else:
        query = query_writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- survey targets

def labelled_responses_stream(survey: DataFrame, customer_ids: DataFrame, target: TargetDefinition, country: str) -> DataFrame:
    """Per respondent, the smallest and largest class of their listed answers.

    ``survey`` is the submission stream; ``customer_ids`` the static ids of
    the country's current customers (exact match).  The aggregation's state
    has one row per respondent.
    """
    labels = (
        survey.filter((F.col("country") == country) & F.col("individual_id").isNotNull())
        .select("individual_id", target.label(F.col(target.variable_name)).alias("target"))
        .filter(F.col("target").isNotNull())
        .join(customer_ids, "individual_id", "inner")
    )
    return labels.groupBy("individual_id").agg(F.min("target").alias("lowest"), F.max("target").alias("highest"))


def run_labelled_responses(
    survey: DataFrame,
    customer_ids: DataFrame,
    target: TargetDefinition,
    country: str,
    paths: StreamPaths,
    n_buckets: int | None = None,
    available_now: bool = True,
) -> None:
    """Maintain the respondent class table at ``paths.output``."""
    spark = survey.sparkSession
    state = labelled_responses_stream(survey, customer_ids, target, country)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_rows(spark, paths.output, batch, ["individual_id"], n_buckets)

    writer = state.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    _run(writer, available_now)


def labelled_table(spark: SparkSession, output: str) -> DataFrame:
    """Respondents whose answers all fall in one class, with that class."""
    rows = read_rows(spark, output)
    return rows.filter(F.col("lowest") == F.col("highest")).select("individual_id", F.col("lowest").cast("int").alias("target"))


# ---------------------------------------------------------------- quarantine

QUARANTINE_SCHEMA = "response_id bigint, individual_id string, reason string"


def quarantine_stream(survey: DataFrame, customer_ids: DataFrame, target: TargetDefinition, country: str) -> DataFrame:
    """Submissions without a label, each with the first reason that applies.

    What is wrong with a submission by itself never changes, so it forms a group of its own; an id
    that very many of them share (or none at all) therefore stays spread over all tasks.  The others
    are grouped by respondent, and are all reported once their classes differ.
    """
    known = customer_ids.select(F.col("individual_id").alias("known_id"))
    rows = survey.filter(F.col("country") == country).join(known, F.col("individual_id") == F.col("known_id"), "left")
    label = target.label(F.col(target.variable_name))
    reason = (
        F.when(F.col("individual_id").isNull(), "null_id")
        .when(F.col("known_id").isNull(), "unknown_id")
        .when(label.isNull(), "unlisted_answer")
    )
    judged = rows.select("response_id", "individual_id", reason.alias("reason"), label.alias("target"))
    alone = F.when(F.col("reason").isNotNull(), F.col("response_id")).alias("alone")
    groups = judged.groupBy("individual_id", "reason", alone).agg(
        F.min("target").alias("lowest"), F.max("target").alias("highest"), F.collect_set("response_id").alias("responses")
    )
    rejected = groups.filter(F.col("reason").isNotNull() | (F.col("lowest") < F.col("highest")))
    return rejected.select(F.explode("responses").alias("response_id"), "individual_id", F.coalesce("reason", F.lit("conflict")).alias("reason"))


def run_quarantine(
    survey: DataFrame, customer_ids: DataFrame, target: TargetDefinition, country: str, paths: StreamPaths, available_now: bool = True
) -> None:
    """Keep the quarantine report at ``paths.output`` current; each micro-batch replaces only its own folder."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")

    rejected = quarantine_stream(survey, customer_ids, target, country)
    _run(rejected.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(append), available_now)


def quarantine_table(spark: SparkSession, output: str) -> DataFrame:
    """The report so far.  A respondent's submissions are written again with each new one, and count once."""
    if not table_exists(spark, output):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(output).select("response_id", "individual_id", "reason").dropDuplicates(["response_id"])


# ---------------------------------------------------------------- wave counts

def wave_counts_stream(survey: DataFrame, target: TargetDefinition) -> DataFrame:
    """Distinct submissions and labelled submissions per wave and channel."""
    labelled = target.label(F.col(target.variable_name)).isNotNull().cast("long")
    return (
        survey.dropDuplicates(["response_id"])
        .groupBy("wave", "channel")
        .agg(F.count(F.lit(1)).alias("responses"), F.sum(labelled).alias("labelled"))
    )


def run_wave_counts(
    survey: DataFrame, target: TargetDefinition, paths: StreamPaths, n_buckets: int | None = None, available_now: bool = True
) -> None:
    """Maintain the per-wave, per-channel counts table at ``paths.output``."""
    spark = survey.sparkSession
    counts = wave_counts_stream(survey, target)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_rows(spark, paths.output, batch, ["wave", "channel"], n_buckets)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    _run(writer, available_now)


def wave_counts_table(spark: SparkSession, output: str) -> DataFrame:
    return read_rows(spark, output).select(
        "wave", "channel", F.col("responses").cast("long"), F.col("labelled").cast("long")
    )


# ---------------------------------------------------------------- household scores

def run_household_scores(
    versions: DataFrame, model: RuleModel, paths: StreamPaths, n_buckets: int | None = None, available_now: bool = True
) -> None:
    """Keep the household scores at ``paths.output`` current as customer versions stream in.

    Each micro-batch rescores only individuals with a newer version.
    """
    spark = versions.sparkSession

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_customer_versions(spark, batch, model, paths.output, n_buckets)

    writer = versions.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    _run(writer, available_now)


def household_table(spark: SparkSession, output: str) -> DataFrame:
    return household_scores(spark, output)
