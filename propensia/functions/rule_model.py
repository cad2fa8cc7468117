"""A hand-set logistic scoring rule, usable wherever a fitted model is expected.

Campaign teams often score with a fixed rule before a model is trained, or
to compare a model against.  The rule is a logistic function of a linear
margin over (optionally log-transformed) features with per-feature fill
values, rounded to a fixed number of decimals.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, functions as F


@dataclass(frozen=True)
class Term:
    feature: str
    weight: float
    fill: float = 0.0
    transform: str = "identity"  # or "log1p"

    def value(self) -> Column:
        x = F.coalesce(F.col(self.feature).cast("double"), F.lit(float(self.fill)))
        if self.transform == "log1p":
            return F.log(F.lit(1.0) + x)
        if self.transform != "identity":
            raise ValueError(f"Unknown transform {self.transform!r}")
        return x

    def contribution(self) -> Column:
        return F.lit(float(self.weight)) * self.value()


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    terms: tuple[Term, ...]
    decimals: int = 6

    @property
    def features(self) -> list[str]:
        return [t.feature for t in self.terms]

    def margin(self) -> Column:
        m = F.lit(float(self.intercept))
        for t in self.terms:
            m = m + t.contribution()
        return m

    def probability(self) -> Column:
        """Unrounded probability of class 1."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def score(self) -> Column:
        return F.round(self.probability(), self.decimals)

    def prediction(self) -> Column:
        """Hard label: 1 when the unrounded probability is strictly above one half."""
        return F.when(self.margin() > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")

    def to_json(self) -> str:
        return json.dumps(
            {
                "intercept": self.intercept,
                "decimals": self.decimals,
                "terms": [t.__dict__ for t in self.terms],
            }
        )

    @staticmethod
    def from_json(text: str) -> "RuleModel":
        d = json.loads(text)
        return RuleModel(d["intercept"], tuple(Term(**t) for t in d["terms"]), d["decimals"])


# The standard engagement rule: orders (log scale) and support contacts raise
# the propensity, age lowers it; missing counts are 0 and a missing age is 45.
ENGAGEMENT_RULE = RuleModel(
    intercept=-0.5,
    terms=(
        Term("n_orders", 0.3, 0.0, "log1p"),
        Term("n_support_contacts", 0.25, 0.0),
        Term("age", -0.01, 45.0),
    ),
    decimals=6,
)
