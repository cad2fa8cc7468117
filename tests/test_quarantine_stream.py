"""The streamed quarantine report equals the batch one in any order of arrival.  All answers are made up."""

import random

import pytest

from propensia.operators.targets import quarantine_reasons
from propensia.sources.control import TargetDefinition
from propensia.streaming import jobs

TARGET = TargetDefinition("t", "answer", ("yes",), ("no",))
SCHEMA = "response_id long, individual_id string, country string, answer string"


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_a_restart_give_the_batch_result(spark, scratch, seed):
    draw = random.Random(seed)
    rows = [(i, draw.choice([None, "stranger", *"abcdefgh"]), draw.choice(["no", "no", "se"]), draw.choice(["yes", "yes", "no", "?", None])) for i in range(60)]
    rows += draw.sample(rows, 15)
    draw.shuffle(rows)
    customers = spark.createDataFrame([(c,) for c in "abcdefghij"], "individual_id string")
    folder, paths = scratch("arrivals"), jobs.StreamPaths(scratch("report"), scratch("progress"))
    assert jobs.quarantine_table(spark, paths.output).count() == 0
    for first in range(0, len(rows), 25):
        spark.createDataFrame(rows[first : first + 25], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        # Each run is a restart from the progress of the one before.
        jobs.run_quarantine(jobs.read_stream(spark, folder, spark.read.parquet(folder).schema, 1), customers, TARGET, "no", paths)
        arrived = spark.createDataFrame(rows[: first + 25], SCHEMA)
        want = {tuple(r) for r in quarantine_reasons(arrived, customers, TARGET, "no").collect()}
        got = [tuple(r) for r in jobs.quarantine_table(spark, paths.output).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert {"null_id", "unknown_id", "unlisted_answer", "conflict"} == {r[2] for r in got}
