"""Shards by rendezvous hashing: a record's shard depends on its key and the shards alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time.
ROWS_PER_RUN = 250_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the record with this key.

    Each shard draws an exponential waiting time from the key and its own number, scaled
    by its weight; the shortest wins.  A shard holds records in proportion to its weight,
    and adding one takes records only into the new shard.  Null keys count as one key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("Every shard needs a positive weight")

    def wait(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + 1) / F.lit(float(1 << 53))
        return F.struct((-F.log(draw) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))

    waits = [wait(i, w) for i, w in enumerate(weights)]
    return (F.least(*waits) if len(waits) > 1 else waits[0])["shard"]


def assign_shards(records: DataFrame, key_col: str = "doc_id", text_col: str = "text", weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """Put every record into a shard and give it a place there.

    Returns ``<key_col>, size, text_crc32, law, shard, slot, grown_shard``: the UTF-8 bytes
    of the text plus one, its unsigned CRC-32, the law ``key``, the shard, a gapless place
    in the shard from 0, and the shard if one more of weight 1 were added.  A null text has
    no bytes.  Records of equal key share a shard and take places next to each other; their
    order among themselves follows size and checksum.  An empty table gives no rows.
    """
    key, text = F.col(key_col), F.coalesce(F.col(text_col), F.lit(""))
    runs = max(8, records.count() // (ROWS_PER_RUN * len(weights)) + 1)
    placed = records.select(
        key.alias("key"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, 1.0]).alias("grown_shard"),
        F.pmod(F.xxhash64(key), F.lit(runs)).cast("int").alias("run"),
    )
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("shard", "run").orderBy("key", "size", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(own) - 1)
        .join(starts, ["shard", "run"])
        .select(F.col("key").alias(key_col), "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")
    )
