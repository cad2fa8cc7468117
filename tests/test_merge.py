"""Merging later row versions into a stored table."""

from propensia.plans.cleaning_jobs import merge_into_table


def test_only_later_versions_win(spark, scratch):
    path, schema = scratch("customers"), "individual_id string, updated_at int, x string"

    def merge(*rows):
        return sorted(tuple(r) for r in merge_into_table(spark, path, spark.createDataFrame(rows, schema)).collect())

    assert merge(("a", 1, "old"), ("a", 2, "new"), ("b", 5, "b")) == [("a", 2, "new"), ("b", 5, "b")]
    later = (("a", 1, "late arrival"), ("b", 6, "newer"), ("b", 6, "newer"), ("c", 1, "c"))
    assert merge(*later) == merge(*later) == [("a", 2, "new"), ("b", 6, "newer"), ("c", 1, "c")]
