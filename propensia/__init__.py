"""Spark-native survey propensity modelling.

Joins survey answers to a customer feature table, prepares and selects
features, trains logistic-regression or boosted-tree models with MLlib and
scores the whole customer base into individual or household deciles.  Every
row-level step is a Spark DataFrame job; only small fitted statistics
(vocabularies, fill values, a feature-by-feature matrix, bucket offsets)
ever reach the driver.
"""

__all__ = ["config"]
