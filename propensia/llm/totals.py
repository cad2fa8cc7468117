"""Sums of numeric vectors that tasks hold, combined over the cluster in two levels."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Schema of the rows that tasks emit: which vector, who emits it, and its packed values.
BLOCK_SCHEMA = "block int, part int, packed binary"
BLOCK_TYPES = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("packed", pa.binary())])
BLOCK = 1 << 16


def pack_blocks(values: np.ndarray, part: int) -> Iterator[dict]:
    """Cut a vector into compressed blocks, one row each."""
    for k in range(0, len(values), BLOCK):
        yield {"block": k // BLOCK, "part": part, "packed": zlib.compress(values[k : k + BLOCK].tobytes(), 1)}


def sum_blocks(rows: DataFrame, kind: str, parts: int) -> np.ndarray:
    """Add up blocks of equal number and return the whole vector.

    ``rows`` follow BLOCK_SCHEMA, ``kind`` is the numpy type of the values and ``parts``
    the number of emitting tasks.  The first level adds about sqrt(parts) blocks in one
    group, the second as many sums, so no group grows with the number of tasks alone.
    """
    groups = max(1, math.isqrt(parts))

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = None
        for packed in frame["packed"]:
            values = np.frombuffer(zlib.decompress(packed), kind)
            total = values.copy() if total is None else total + values
        return pd.DataFrame({"block": frame["block"].iloc[:1], "part": [0], "packed": [zlib.compress(total.tobytes(), 1)]})

    first = rows.withColumn("part", F.col("part") % groups).groupBy("block", "part").applyInPandas(add, BLOCK_SCHEMA)
    found = first.groupBy("block").applyInPandas(add, BLOCK_SCHEMA).collect()
    return np.concatenate([np.frombuffer(zlib.decompress(r.packed), kind) for r in sorted(found, key=lambda r: r.block)] or [np.zeros(0, kind)])
