"""How differently features are distributed among two groups of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, TimestampType

from propensia.functions.expressions import as_double, col, is_numeric_type
from propensia.operators.ranking import rank_in_buckets, value_splits

SCHEMA = "feature string, train_null_share double, customer_null_share double, distance double, unseen_share double"


def comparable(kind: DataType) -> bool:
    return is_numeric_type(kind) or isinstance(kind, (StringType, BooleanType, TimestampType))


def _long_form(rows: DataFrame, features: list[str], in_train: str) -> DataFrame:
    """One row per row and feature: its value as number or as text, both null for a null value."""
    types = {f.name: f.dataType for f in rows.schema.fields}

    def entry(feature: str) -> Column:
        kind, number, text = types[feature], F.lit(None).cast("double"), F.lit(None).cast("string")
        if isinstance(kind, (StringType, BooleanType)):
            text = col(feature).cast("string")
        elif is_numeric_type(kind):
            number = as_double(feature, kind)
        elif isinstance(kind, TimestampType):
            number = col(feature).cast("double")
        else:
            text = F.when(col(feature).isNotNull(), "")
        return F.struct(F.lit(feature).alias("feature"), number.alias("number"), text.alias("text"))

    entries = F.explode(F.array(*[entry(f) for f in features])).alias("e")
    return rows.select(F.col(in_train).alias("in_train"), entries).select("in_train", "e.*")


def feature_drift(rows: DataFrame, features: list[str], in_train: str = "in_train") -> DataFrame:
    """Compare each feature of the rows marked ``in_train`` with its values in all rows.

    ``distance`` lies between 0 and 1.  For numbers and timestamps it is the largest gap, at any value,
    between the groups' shares of values up to there; for text and booleans half the sum of the gaps
    between the shares of each value.  It is null if a group has no values.  ``unseen_share`` is the
    share of all text values that no training row has.  Nested columns only get shares of nulls.

    Equal values are counted before the shuffle, for all features at once.  Shares up to a value are
    summed in ranges of values, so a feature with very many values is spread over many tasks.
    """
    if not features:
        return rows.sparkSession.createDataFrame([], SCHEMA)
    train = F.count_if("in_train").alias("train")
    counted = _long_form(rows, features, in_train).groupBy("feature", "number", "text").agg(train, F.count(F.lit(1)).alias("all"))
    counted = counted.persist()
    filled = counted.where("number is not null or text is not null")
    totals = filled.groupBy("feature").agg(F.sum("train").alias("train_values"), F.sum("all").alias("all_values"))

    numbers = filled.where("number is not null").withColumnRenamed("number", "value")
    splits = value_splits(numbers, "value", numbers.count())
    bucket = F.size(F.filter(F.array(*[F.lit(s) for s in splits]), lambda s: s < F.col("value"))) if splits else F.lit(0)
    placed = numbers.withColumn("bucket", bucket)
    for name in ("train", "all"):
        placed = rank_in_buckets(placed, ["feature"], ["bucket"], [F.col("value")], f"{name}_before", name)
    up_to = [(F.col(f"{n}_before") + F.col(n)) / F.nullif(F.col(f"{n}_values"), F.lit(0)) for n in ("train", "all")]
    gaps = placed.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(F.abs(up_to[0] - up_to[1])).alias("distance"))

    shares = [F.col(n) / F.nullif(F.col(f"{n}_values"), F.lit(0)) for n in ("train", "all")]
    texts = filled.where("text is not null").join(F.broadcast(totals), "feature").groupBy("feature").agg(
        (F.sum(F.abs(shares[0] - shares[1])) / 2).alias("distance"), F.sum(F.when(F.col("train") == 0, shares[1]).otherwise(0.0)).alias("unseen_share")
    )
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    textual = F.col("feature").isin([f for f in features if isinstance(kinds[f], StringType)])
    distances = gaps.withColumn("unseen_share", F.lit(None).cast("double")).unionByName(texts)
    empty = F.col("number").isNull() & F.col("text").isNull()
    nested = F.col("feature").isin([f for f in features if not comparable(kinds[f])])
    nulls = counted.groupBy("feature").agg(
        *[F.try_divide(F.sum(F.when(empty, F.col(n)).otherwise(0)), F.sum(n)).alias(f"{group}_null_share") for n, group in (("train", "train"), ("all", "customer"))]
    )
    return nulls.join(F.broadcast(distances), "feature", "left").select(
        "feature", "train_null_share", "customer_null_share", F.when(~nested, F.col("distance")).alias("distance"), F.when(textual, F.col("unseen_share")).alias("unseen_share")
    )
