"""Small control tables: curated feature lists and target definitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from propensia.config import MAX_CONTROL_ROWS
from propensia.session import bounded_collect


def feature_list(feature_lists: DataFrame, list_name: str) -> list[str]:
    """Feature names of one curated list in position order, repeats kept once."""
    rows = bounded_collect(
        feature_lists.filter(F.col("list_name") == list_name).select("position", "feature").distinct(),
        MAX_CONTROL_ROWS,
        f"feature list {list_name!r}",
    )
    if not rows:
        raise ValueError(f"Unknown or empty feature list {list_name!r}")
    names: list[str] = []
    for row in sorted(rows, key=lambda r: r["position"]):
        if row["feature"] not in names:
            names.append(row["feature"])
    return names


def read_feature_file(spark, path: str, sep: str = ",") -> list[str]:
    """Feature names from a one-column CSV list with header ``feature``."""
    df = spark.read.csv(path, header=True, sep=sep, inferSchema=False)
    if "feature" not in df.columns:
        raise ValueError(f"Feature file {path!r} has no 'feature' column")
    rows = bounded_collect(df.select("feature"), MAX_CONTROL_ROWS, f"feature file {path!r}")
    names: list[str] = []
    for row in rows:
        if row["feature"] is not None and row["feature"] not in names:
            names.append(row["feature"])
    return names


@dataclass(frozen=True)
class TargetDefinition:
    """Which survey question defines a target and which answers are class 1 and 0."""

    name: str
    variable_name: str
    positive: tuple[str, ...]
    negative: tuple[str, ...]

    def __post_init__(self):
        if not self.positive or not self.negative:
            raise ValueError(f"Target {self.name!r} needs non-empty positive and negative answer lists")
        overlap = set(self.positive) & set(self.negative)
        if overlap:
            raise ValueError(f"Target {self.name!r} lists answers as both classes: {sorted(overlap)}")

    def label(self, answer: F.Column) -> F.Column:
        """1 for a positive answer, 0 for a negative one, NULL otherwise (exact match)."""
        return (
            F.when(answer.isin(list(self.positive)), F.lit(1))
            .when(answer.isin(list(self.negative)), F.lit(0))
            .cast("int")
        )


def target_names(target_definitions: DataFrame) -> list[str]:
    rows = bounded_collect(
        target_definitions.select("target_name").distinct(), MAX_CONTROL_ROWS, "target definitions"
    )
    return sorted(r["target_name"] for r in rows)


def target_definition(target_definitions: DataFrame, target_name: str) -> TargetDefinition:
    """Read one target's question and answer lists from the definitions table."""
    rows = bounded_collect(
        target_definitions.filter(F.col("target_name") == target_name)
        .select("variable_name", "answer", "polarity")
        .distinct(),
        MAX_CONTROL_ROWS,
        f"target definition {target_name!r}",
    )
    if not rows:
        raise ValueError(f"Unknown target {target_name!r}")
    variables = {r["variable_name"] for r in rows}
    if len(variables) != 1:
        raise ValueError(f"Target {target_name!r} names several survey columns: {sorted(variables)}")
    positive = tuple(sorted(r["answer"] for r in rows if r["polarity"] == "positive"))
    negative = tuple(sorted(r["answer"] for r in rows if r["polarity"] == "negative"))
    return TargetDefinition(target_name, variables.pop(), positive, negative)
