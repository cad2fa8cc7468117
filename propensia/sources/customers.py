"""Customer feature export: current versions and per-country base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, FloatType

from propensia.config import check_country


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in floating-point columns (all of them by default)."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    targets = floating if columns is None else floating.intersection(columns)
    return df.select(
        *[
            F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def current_rows(customers: DataFrame, key: str = "individual_id", version: str = "updated_at") -> DataFrame:
    """Keep each individual's latest version.

    ``row_number() = 1`` per key in descending version order.  Spark plans
    this as a group limit on both sides of the shuffle, so repeated
    deliveries and hot keys collapse to one row per task before the
    exchange, and, unlike packing the row into an aggregate, it lets column
    pruning reach the scan: a caller that uses four columns reads four.
    Rows equal in key and version are copies, so whichever of them is kept
    is the same row.
    """
    latest = Window.partitionBy(key).orderBy(F.col(version).desc())
    return customers.withColumn("_version_rank", F.row_number().over(latest)).filter(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def normalised_country() -> F.Column:
    return F.lower(F.trim(F.col("country")))


def load_base_table(customers: DataFrame, country: str) -> DataFrame:
    """Initialise the customer table for one country.

    The country is validated first; then the current version of every
    individual is kept, rows whose trimmed, lower-cased country matches are
    selected, ``country`` is normalised and NaN becomes NULL.
    """
    code = check_country(country).code
    current = current_rows(customers.filter(F.col("individual_id").isNotNull()))
    base = current.filter(normalised_country() == F.lit(code))
    base = base.withColumn("country", F.lit(code))
    return nan_to_null(base)


def current_customers(customers: DataFrame) -> DataFrame:
    """Current version of every customer of every country, NaN as NULL."""
    return nan_to_null(current_rows(customers.filter(F.col("individual_id").isNotNull())))
