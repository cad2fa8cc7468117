"""A fitted propensity model: raw input schema plus a saveable pipeline.

``predict`` follows the scoring job: conform the raw table to the stored
schema, replay preprocessing, score (class-1 probability or the direct
prediction), optionally keep the best member per household, and cut the
result into deciles.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from propensia.config import check_problem_type
from propensia.operators.ranking import assign_deciles
from propensia.operators.scoring import household_max
from propensia.operators.stages import PREDICTION, PROBABILITY


class PropensityModel:
    def __init__(
        self,
        pipeline: PipelineModel,
        raw_schema: StructType,
        id_col: str = "individual_id",
        household_col: str = "household_id",
        features: list[str] | None = None,
    ):
        self.pipeline = pipeline
        self.raw_schema = raw_schema
        self.id_col = id_col
        self.household_col = household_col
        self.features = list(features or [])

    # ------------------------------------------------------------ persistence
    def save(self, path: str) -> None:
        """Write the pipeline and a JSON metadata file (raw schema, ids, features); overwrites."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark = SparkSession.active()
        meta = json.dumps(
            {
                "raw_schema": self.raw_schema.jsonValue(),
                "id_col": self.id_col,
                "household_col": self.household_col,
                "features": self.features,
            }
        )
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PropensityModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        return PropensityModel(
            PipelineModel.load(f"{path}/pipeline"),
            StructType.fromJson(meta["raw_schema"]),
            meta["id_col"],
            meta["household_col"],
            meta["features"],
        )

    # ------------------------------------------------------------ scoring
    def conform(self, df: DataFrame) -> DataFrame:
        """Select the stored raw columns, cast to their stored types; a missing column raises."""
        missing = [f.name for f in self.raw_schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"Scoring table lacks columns the model was trained on: {missing}")
        return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in self.raw_schema.fields])

    def transform(self, df: DataFrame) -> DataFrame:
        """Rows with ids plus ``probability_1`` and ``prediction``."""
        return self.pipeline.transform(self.conform(df))

    def score(self, df: DataFrame, problem_type: str = "classification") -> DataFrame:
        check_problem_type(problem_type)
        scored = self.transform(df)
        value = F.col(PROBABILITY) if problem_type == "classification" else F.col(PREDICTION).cast("double")
        return scored.select(self.id_col, self.household_col, value.alias("score"))

    def predict(
        self,
        df: DataFrame,
        by_household: bool = True,
        problem_type: str = "classification",
        top_decile: int = 10,
    ) -> DataFrame:
        """``(household_id or individual_id, score, decile)`` for every row of ``df``."""
        check_problem_type(problem_type)
        for c in (self.id_col, self.household_col):
            if c not in df.columns:
                raise ValueError(f"Scoring needs both id columns; {c!r} is missing")
        scored = self.score(df, problem_type)
        key = self.household_col if by_household else self.id_col
        if by_household:
            scored = household_max(scored, self.household_col).drop("members")
        else:
            scored = scored.select(self.id_col, F.when(~F.isnan("score"), F.col("score")).alias("score"))
        result = assign_deciles(scored, key, "score", top_decile=top_decile)
        return result.table.select(key, "score", "decile")
