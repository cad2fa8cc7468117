"""Removal of boilerplate lines: lines that many distinct sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.llm.text import materialise, narrowed

#: Registers of a sketch, as a power of two; its standard error is about 1.04 / sqrt(2 ** 10).
SKETCH_BITS = 10
#: Estimates this close to the threshold, as a share of it, are counted exactly.
MARGIN = 0.2


def hashed_lines(docs: DataFrame, id_col: str, text_col: str, site_col: str, min_length: int) -> DataFrame:
    """``id, site, place, line``: the hash of every line that is long enough, without outer spaces and case."""
    line = F.lower(F.trim("line"))
    return (
        docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"), F.posexplode(F.split(text_col, "\n")).alias("place", "line"))
        .where(F.length(F.trim("line")) >= min_length)
        .select("id", "site", "place", F.xxhash64(line).alias("line"))
    )


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line, first``: lines on at least ``min_sites`` distinct sites, and the first place that has each.

    A line that occurs fewer times than that can't be on so many sites, so only the others
    get a HyperLogLog sketch of their sites.  Where its estimate is near the threshold, the
    sites are counted exactly.
    """
    often = lines.groupBy("line").count().where(F.col("count") >= min_sites)
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    sketched = narrowed(lines, "line", often).groupBy("line").agg(F.count("*").alias("count"), sketch.alias("sites"), F.min(F.struct("id", "place")).alias("first"))
    sketched = materialise(sketched.where(F.col("count") >= min_sites), "line-sites")
    low, high = min_sites * (1 - MARGIN), min_sites * (1 + MARGIN)
    near = sketched.where(F.col("sites").between(low, high))
    exact = narrowed(lines, "line", near).where("site is not null").select("line", "site").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    return sketched.where(F.col("sites") > high).select("line", "first").unionByName(near.join(exact.select("line"), "line").select("line", "first"))


def remove_widespread_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 10, min_length: int = 12) -> DataFrame:
    """Take boilerplate lines out of every text but the one that has them first.

    Returns the columns of ``docs`` with the text replaced.  Lines are compared without outer
    spaces and letter case; those under ``min_length`` characters always stay, since short ones
    repeat by chance.  The copy with the smallest id (then the earliest line) stays, so no text
    is lost from the whole table.  A null text stays null; a null site is no site.  Ids must not
    repeat with different texts.
    """
    lines = materialise(hashed_lines(docs, id_col, text_col, site_col, min_length), "lines")
    gone = (
        lines.join(widespread_lines(lines, min_sites), "line")
        .where(F.struct("id", "place") != F.col("first"))
        .groupBy("id")
        .agg(F.collect_set("place").alias("places"))
        .alias("gone")
    )
    own, places = F.col(f"docs.`{text_col}`"), F.col("gone.places")
    rest = F.array_join(F.filter(F.split(own, "\n"), lambda line, place: ~F.array_contains(places, place)), "\n")
    text = F.when(places.isNull(), own).otherwise(rest).alias(text_col)
    return docs.alias("docs").join(gone, F.col(f"docs.`{id_col}`") == F.col("gone.id"), "left").select(*(text if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns))
