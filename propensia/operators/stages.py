"""Saveable pipeline stages for scoring: a hand-set rule and probability extraction."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, functions as F

from propensia.functions.rule_model import RuleModel

PROBABILITY = "probability_1"
PREDICTION = "prediction"


class RuleScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Score with a hand-set logistic rule: adds ``probability_1`` and ``prediction``."""

    rule = Param(Params._dummy(), "rule", "rule model as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, rule: str | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    @classmethod
    def of(cls, model: RuleModel) -> "RuleScorer":
        return cls(rule=model.to_json())

    def model(self) -> RuleModel:
        return RuleModel.from_json(self.getOrDefault(self.rule))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m = self.model()
        return dataset.withColumn(PROBABILITY, m.score()).withColumn(PREDICTION, m.prediction().cast("double"))


class ClassProbability(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Class-1 probability from an MLlib ``probability`` vector as a plain double column."""

    probabilityCol = Param(Params._dummy(), "probabilityCol", "probability vector column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, probabilityCol: str = "probability"):
        super().__init__()
        self._setDefault(probabilityCol="probability")
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.probabilityCol)
        return dataset.withColumn(PROBABILITY, vector_to_array(F.col(col)).getItem(1))
