"""Survey files keep empty answers apart from missing ones; F statistics of odd features."""

import numpy as np
import pytest

from propensia.operators.selection import anova_f
from propensia.sources.survey import NO_TEXT, read_survey


def test_survey_round_trip(spark, scratch):
    # Answers made up for this test, with what delimited files often get wrong.
    rows = [("007", ""), ("1", None), ("2", " outer "), ("3", 'a "quoted" one'), ("4", "two\nlines"), ("5", "a\tb")]
    path = scratch("survey") + ".txt"
    spark.createDataFrame(rows, "id string, answer string").coalesce(1).write.csv(
        path, sep="\t", header=True, quoteAll=True, escape='"', nullValue=NO_TEXT, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    assert sorted(map(tuple, read_survey(spark, path).collect()), key=str) == sorted(rows, key=str)


def test_constant_feature_has_no_f_statistic(spark):
    df = spark.createDataFrame([(12.34, float(i), i % 2) for i in range(30)], "constant double, rising double, target int")
    found = anova_f(df, ["constant", "rising"])
    x, y = np.arange(15) * 2.0, np.arange(15) * 2.0 + 1
    between = 15 * ((x.mean() - 14.5) ** 2 + (y.mean() - 14.5) ** 2)
    assert found["constant"] is None
    assert found["rising"] == pytest.approx(between / ((15 * (x.var() + y.var())) / 28))
