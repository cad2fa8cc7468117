"""Feature curation, schema checks and per-column feature statistics."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    DateType,
    _parse_datatype_string,
)

from propensia.functions.expressions import as_double, is_numeric_type


def curate_features(base: DataFrame, features: list[str], ids: tuple[str, ...] = ("individual_id", "household_id")) -> DataFrame:
    """Keep both ids and the curated features in list order; unknown names raise."""
    unknown = [f for f in features if f not in base.columns]
    if unknown:
        raise ValueError(f"Feature list names columns the table lacks: {unknown}")
    ordered: list[str] = []
    for name in list(ids) + list(features):
        if name not in ordered:
            ordered.append(name)
    return base.select(*ordered)


def is_model_input(data_type: DataType) -> bool:
    """Numeric, boolean and text columns can feed the model; nested and temporal ones cannot."""
    return is_numeric_type(data_type) or isinstance(data_type, StringType)


def excluded_type(data_type: DataType) -> bool:
    return isinstance(
        data_type, (ArrayType, MapType, StructType, TimestampType, TimestampNTZType, DateType)
    )


def numeric_features(df: DataFrame, features: list[str]) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [f for f in features if is_numeric_type(types[f])]


def text_features(df: DataFrame, features: list[str]) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [f for f in features if isinstance(types[f], StringType)]


def to_double_features(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Project ``keep`` columns plus numeric ``features`` as doubles (booleans 1/0, NaN as NULL)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*keep, *[as_double(c, types[c]).alias(c) for c in features])


# ---------------------------------------------------------------- name reset

_NON_WORD = re.compile(r"[^A-Za-z0-9_]")


def reset_names(names: list[str], prefixed: bool = True) -> list[str]:
    """Plain, unique identifiers for step-prefixed feature names.

    Strip text up to and including the first ``__`` (if ``prefixed``), replace every character
    outside ``[A-Za-z0-9_]`` with ``_`` and number case-insensitive repeats
    ``_2``, ``_3`` … in input order.
    """
    out: list[str] = []
    seen: set[str] = set()
    counts: dict[str, int] = {}
    for name in names:
        base = name.split("__", 1)[1] if prefixed and "__" in name else name
        base = _NON_WORD.sub("_", base)
        key = base.lower()
        candidate = base
        if key in seen:
            k = counts.get(key, 1)
            while True:
                k += 1
                candidate = f"{base}_{k}"
                if candidate.lower() not in seen:
                    break
            counts[key] = k
        seen.add(candidate.lower())
        out.append(candidate)
    return out


# ---------------------------------------------------------------- cleaning

def clean_report(df: DataFrame, features: list[str], ids: tuple[str, ...] = ("individual_id", "household_id")) -> list[tuple[str, bool, str | None]]:
    """Decide per column whether it stays a model feature.

    One aggregation computes min and max of every numeric column; a column
    whose non-null values hold at most one distinct value is constant.  Ids
    and non-numeric columns are reported, never dropped from the table.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(dict.fromkeys(list(ids) + list(features)))
    numeric = [c for c in cols if c not in ids and is_numeric_type(types[c])]
    stats = {}
    if numeric:
        aggs = []
        for i, c in enumerate(numeric):
            x = as_double(c, types[c])
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        row = df.agg(*aggs).first()
        stats = {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(numeric)}
    report = []
    for c in cols:
        if c in ids:
            report.append((c, False, "id"))
        elif c not in stats:
            report.append((c, False, "non_numeric"))
        else:
            lo, hi = stats[c]
            if hi is None or lo == hi:
                report.append((c, False, "constant"))
            else:
                report.append((c, True, None))
    return report


# ---------------------------------------------------------------- schema

def parse_type(text: str) -> DataType:
    return _parse_datatype_string(text)


def conform_schema(df: DataFrame, declared: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to a declared schema; return the cast table and per-column failure counts.

    A declared column missing from the table raises; undeclared columns are
    dropped.  A value fails when it is non-null and its cast is NULL; failed
    values become NULL.  Counts come from one aggregation.
    """
    missing = [c for c, _ in declared if c not in df.columns]
    if missing:
        raise ValueError(f"Table lacks declared columns: {missing}")
    cast_cols = []
    for name, type_text in declared:
        t = parse_type(type_text)
        src = F.col(name)
        if isinstance(df.schema[name].dataType, StringType) and not isinstance(t, StringType):
            src = F.trim(src)
        cast_cols.append(src.try_cast(t).alias(name))
    cast = df.select(*cast_cols)
    aggs = []
    for i, (name, type_text) in enumerate(declared):
        t = parse_type(type_text)
        src = F.col(name)
        casted = (F.trim(src) if isinstance(df.schema[name].dataType, StringType) and not isinstance(t, StringType) else src).try_cast(t)
        aggs += [
            F.count(src).alias(f"nn{i}"),
            F.count_if(src.isNotNull() & casted.isNull()).alias(f"ff{i}"),
        ]
    row = df.agg(*aggs).first()
    spark = df.sparkSession
    report = spark.createDataFrame(
        [(name, type_text, int(row[f"nn{i}"]), int(row[f"ff{i}"])) for i, (name, type_text) in enumerate(declared)],
        "column_name string, declared_type string, non_null bigint, failed bigint",
    )
    return cast, report
