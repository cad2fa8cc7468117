"""Explanation jobs: Shapley attributions of test rows and their summary.

The explained rows are the test rows of the labelled split (country 'no',
target ``product_interest``); the background is the first 100 training rows
in the seeded hash order, so the explanation does not depend on how the
data is partitioned.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from propensia.config import DEFAULT_SPLIT_SEED
from propensia.functions.rule_model import ENGAGEMENT_RULE
from propensia.operators import imputation, training
from propensia.operators.features import numeric_features, to_double_features
from propensia.operators.shapley import AdditiveModel, background_sample, explain, summary
from propensia.plans import inputs
from propensia.plans.cleaning_jobs import LABELLED_SPLIT_SQL


def _rule_attributions(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    model = AdditiveModel.of_rule(ENGAGEMENT_RULE, output)
    split = inputs.split_table(spark, data_dir, "no", "product_interest", features=list(model.features))
    background = background_sample(split.filter(F.col("split") == "train"), model, seed=DEFAULT_SPLIT_SEED)
    return explain(split.filter(F.col("split") == "test"), model, background)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact attributions of the engagement rule's hard label for every test row."""
    return _rule_attributions(spark, data_dir, "label")


def shap_values_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact attributions of the engagement rule's margin for every test row."""
    return _rule_attributions(spark, data_dir, "margin")


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature ranking and spread of the hard-label attributions (the beeswarm table)."""
    attributions = shap_values(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return summary(attributions)


def shap_values_many_features(spark: SparkSession, data_dir: str, output: str = "label") -> DataFrame:
    """Sampled attributions of a logistic regression over every numeric feature of the default list.

    The 'no' list has more than ten numeric features, so coalitions are
    sampled through seeded permutations.  Nulls are filled with training
    means, the model is fitted on training rows (C = 1, l2) and the test
    rows are explained against the hashed 100-row background.
    """
    listed = inputs.list_features(spark, data_dir, "no_default")
    split = inputs.split_table(spark, data_dir, "no", "product_interest", features=listed)
    numeric = numeric_features(split, listed)
    frame = to_double_features(split, numeric, ["individual_id", "split", "target"])
    fits = imputation.fit_means(frame.filter(F.col("split") == "train"), numeric)
    features = [c for c in numeric if fits[c][0] > 0]
    fills = [float(fits[c][1]) for c in features]
    filled = frame.select(
        "individual_id", "split", "target", *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in zip(features, fills)]
    ).persist(StorageLevel.MEMORY_AND_DISK)
    train = filled.filter(F.col("split") == "train")
    fitted = training.fit_logistic_c(train, features, C=1.0, penalty="l2")
    lr = next(s for s in fitted.stages if isinstance(s, LogisticRegressionModel))
    model = AdditiveModel.of_logistic(features, lr.coefficients.toArray().tolist(), lr.intercept, fills, output)
    background = background_sample(train, model, seed=DEFAULT_SPLIT_SEED)
    return explain(filled.filter(F.col("split") == "test"), model, background, seed=DEFAULT_SPLIT_SEED, method="sampled")


# Reference SQL (DuckDB, tables as views under their own names): the labelled
# split of cleaning_jobs, the hashed 100-row background and the exact
# attributions by brute force over every coalition, test row and background row.
_SHAP_SQL = """, x as (
  select individual_id, coalesce(n_orders, 0)::double as x1,
         coalesce(n_support_contacts, 0)::double as x2, coalesce(age, 45)::double as x3, split
  from split
), bg as (
  select * from x where split = 'train' order by md5('42:' || individual_id), individual_id limit 100
), subsets as (
  select * from (values (false), (true)) a(s1), (values (false), (true)) b(s2), (values (false), (true)) c(s3)
), v as (
  select t.individual_id, s1, s2, s3, avg({output}) as v
  from (select * from x where split = 'test') t, bg, subsets,
       lateral (select case when s1 then t.x1 else bg.x1 end as h1,
                       case when s2 then t.x2 else bg.x2 end as h2,
                       case when s3 then t.x3 else bg.x3 end as h3),
       lateral (select -0.5 + 0.3 * ln(1 + h1) + 0.25 * h2 - 0.01 * h3 as margin)
  group by all
), w as (
  select s, case s when 0 then 1 / 3.0 when 1 then 1 / 6.0 else 1 / 3.0 end as w from range(3) r(s)
), phi as (
  select a.individual_id, 'n_orders' as feature,
         sum(w.w * (b.v - a.v)) as shap
  from v a join v b on a.individual_id = b.individual_id and b.s1 and not a.s1 and a.s2 = b.s2 and a.s3 = b.s3
  join w on w.s = a.s2::int + a.s3::int group by all
  union all
  select a.individual_id, 'n_support_contacts', sum(w.w * (b.v - a.v))
  from v a join v b on a.individual_id = b.individual_id and b.s2 and not a.s2 and a.s1 = b.s1 and a.s3 = b.s3
  join w on w.s = a.s1::int + a.s3::int group by all
  union all
  select a.individual_id, 'age', sum(w.w * (b.v - a.v))
  from v a join v b on a.individual_id = b.individual_id and b.s3 and not a.s3 and a.s1 = b.s1 and a.s2 = b.s2
  join w on w.s = a.s1::int + a.s2::int group by all
)
select phi.individual_id, phi.feature,
       case phi.feature when 'n_orders' then x.x1 when 'n_support_contacts' then x.x2 else x.x3 end as value,
       phi.shap
from phi join x using (individual_id)
"""

SHAP_VALUES_SQL = LABELLED_SPLIT_SQL + _SHAP_SQL.format(output="case when margin > 0 then 1.0 else 0.0 end")
SHAP_VALUES_MARGIN_SQL = LABELLED_SPLIT_SQL + _SHAP_SQL.format(output="margin")
