"""Documents that share most of their word n-grams, found by a prefix-filtered similarity join.

Two sets whose Jaccard similarity reaches the threshold share an n-gram among the few that
come first in any order both agree on.  With rare n-grams first, few unrelated documents
meet there.  Copies that meet in a crowded n-gram are linked through one central document;
only what is still unconnected after that is compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from propensia.llm.components import connected_components
from propensia.llm.text import materialise, mix, narrowed, slices, split_words, windows_by_text
from propensia.llm.totals import BLOCK_SCHEMA, pack_blocks, sum_blocks

#: Counters that estimate how many documents hold an n-gram; they only set the order.
COUNTERS = 1 << 22
#: Ranges of hashes whose counts bound how much two sets differ.
RANGES = 16


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams."""
    for _, held in slices(column):
        found = split_words(held)
        yield from map(np.unique, windows_by_text(found.hashes, found.bounds, n))


def prefix_length(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many first n-grams of a set must hold one of any similar set's."""
    return size - (size * percent + 99) // 100 + 1


def _profiles(docs: DataFrame, n: int) -> DataFrame:
    """Per document its set's size, fingerprint and range counts; per task its n-gram counters."""
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL("size long, mark1 long, mark2 long, ranges array<int>, " + BLOCK_SCHEMA).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, kinds = np.zeros(COUNTERS, np.uint32), to_arrow_schema(schema)
        for batch in batches:
            rows, waiting = [], [np.zeros(0, np.uint64)]
            for found in ngram_sets(batch.column(1), n):
                marks = (int(mix(found ^ np.uint64(salt)).sum().view(np.int64)) for salt in (0, 0xA5A5A5A5A5A5A5A5))
                rows.append((len(found), *marks, np.bincount(found >> np.uint64(60), minlength=RANGES)))
                waiting.append(found & np.uint64(COUNTERS - 1))
                if len(waiting) == 1000:
                    np.add.at(counters, np.concatenate(waiting), np.uint32(1))
                    waiting = [np.zeros(0, np.uint64)]
            np.add.at(counters, np.concatenate(waiting), np.uint32(1))
            columns = [batch.column(0), *map(list, zip(*rows, strict=True)), *[[None] * len(rows)] * 3] if rows else [[]] * len(kinds)
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, k.type) for c, k in zip(columns, kinds, strict=True)], schema=kinds)
        for row in pack_blocks(counters, TaskContext.get().partitionId()):
            yield pa.RecordBatch.from_pylist([row], schema=kinds)

    return docs.mapInArrow(run, schema)


def _prefixes(docs: DataFrame, n: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``id, prefix``: the first n-grams of each document, rare ones first."""
    schema = T.StructType([docs.schema["id"], T.StructField("prefix", T.ArrayType(T.LongType()))])
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, level = to_arrow_schema(schema), shared.value
        for batch in batches:
            out = []
            for found in ngram_sets(batch.column(1), n):
                order = (level[found & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
                count = prefix_length(len(found), percent) if len(found) else 0
                if 0 < count < len(order):
                    order = np.partition(order, count - 1)[:count]
                out.append(np.sort(order).view(np.int64))
            ends = np.cumsum([0, *map(len, out)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out) if out else np.zeros(0, np.int64)))
            yield pa.record_batch([batch.column(0), lists.cast(kinds.field(1).type)], schema=kinds)

    return docs.mapInArrow(run, schema)


def _can_match(percent: int, size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Length and positional filters for two sets whose first common n-gram has these places."""
    shorter, longer = F.least(size_a, size_b), F.greatest(size_a, size_b)
    rest = F.least(size_a - place_a, size_b - place_b)
    return (shorter * 100 >= longer * percent) & (rest * (100 + percent) >= (size_a + size_b) * percent)


def _verified(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, n: int, percent: int) -> DataFrame:
    """Of distinct pairs ``a, b``, those whose sets are similar enough; each is compared once.

    Texts travel to the pairs, not their sets of hashes, which take up thrice the space when compressed.
    """

    def side(name: str) -> DataFrame:
        return profiles.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("ranges").alias(f"ranges_{name}"))

    apart = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda x, y: x + y)
    likely = pairs.join(side("a"), "a").join(side("b"), "b").where(apart * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)).select("a", "b")
    likely = materialise(likely, "likely-pairs")
    texts = narrowed(docs, "id", likely.select(F.explode(F.array("a", "b")).alias("id")))
    both = likely.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(ngram_sets(batch.column(2), n), ngram_sets(batch.column(3), n), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    return both.mapInArrow(run, likely.schema)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``<id_col>, n_shingles, component_id`` for every row: the size of its set and the
    smallest id that it reaches over links.  Words lie between ASCII white space, A-Z in lower
    case; a text with fewer than ``n`` words is one n-gram, and one without words (or null)
    has none and links with nothing.  Ids must be unique.

    Equal sets are joined first, so copies count once.  Every link between different sets is
    honoured: pairs are left out only if a filter rules them out or both are connected already.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiled = materialise(_profiles(docs, n), "ngram-profiles")
    profiles = profiled.where("block is null").select("id", "size", "mark1", "mark2", "ranges")
    counts = sum_blocks(profiled.where("block is not null").select("block", "part", "packed"), "uint32", profiled.where("block = 0").count())
    levels = np.ceil(np.log2(counts.astype(np.float64) + 1)).astype(np.uint8) if len(counts) else np.zeros(COUNTERS, np.uint8)

    same = ["size", "mark1", "mark2"]
    first = profiles.where("size > 0").groupBy(*same).agg(F.min("id").alias("first"))
    alike = materialise(profiles.where("size > 0").select("id", *same).join(first, same).select("id", "first"), "equal-sets")
    chosen = materialise(profiles.join(alike.where("id = first").select("id"), "id").select("id", "size", "ranges"), "distinct-sets")

    entries = _prefixes(docs, n, percent, levels).join(chosen.select("id", "size"), "id").select("id", "size", F.posexplode("prefix").alias("place", "gram"))
    entries = materialise(entries, "ngram-prefixes")
    entries = narrowed(entries, "gram", entries.groupBy("gram").count().where("count > 1"))

    # Where only two documents share an n-gram, sums tell each about the other.
    holders = entries.groupBy("gram").agg(F.count("*").alias("holders"), F.sum("size").alias("sizes"), F.sum("place").alias("places"), F.min(F.struct("place", "size", "id")).alias("centre"))
    size, place = F.col("size"), F.col("place")
    useful = (F.col("holders") > 2) | ((F.col("holders") == 2) & _can_match(percent, size, place, F.col("sizes") - size, F.col("places") - place))
    entries = materialise(entries.join(holders, "gram").where(useful).select("gram", "id", "size", "place", "centre"), "shared-prefixes")

    # One central document for each, so that there are no more pairs than documents.
    near = entries.where((F.col("id") != F.col("centre.id")) & _can_match(percent, size, place, F.col("centre.size"), F.col("centre.place")))
    near = near.groupBy("id").agg(F.min("centre").alias("centre"))
    tried = materialise(near.groupBy(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).agg(F.min("centre.id").alias("hub")), "central-pairs")
    links = materialise(_verified(tried.select("a", "b"), docs, chosen, n, percent), "central-links")

    hubs = links.join(tried, ["a", "b"]).select(F.explode(F.array("a", "b")).alias("node"), "hub").groupBy("node").agg(F.max(F.col("node") == F.col("hub")).alias("is_hub"), F.min("hub").alias("hub"))
    groups = hubs.select("node", F.when(F.col("is_hub"), F.col("node")).otherwise(F.col("hub")).alias("group"))
    known = entries.join(groups, F.col("id") == F.col("node"), "left").select("gram", "id", "size", "place", F.coalesce("group", "id").alias("group"))
    known = materialise(known, "grouped-prefixes")
    main = known.groupBy("gram").agg(F.min(F.struct("place", "size", "id", "group")).alias("centre")).select("gram", F.col("centre.group").alias("main"))
    outside = known.join(main, "gram").where("group != main").select(*[F.col(c).alias(f"{c}_a") for c in known.columns], "main")
    x, y = outside, known
    rest = (
        x.join(
            y,
            (F.col("gram_a") == F.col("gram"))
            & (F.col("group_a") != F.col("group"))
            & ((F.col("group") == F.col("main")) | (F.col("id_a") < F.col("id")))
            & _can_match(percent, F.col("size_a"), F.col("place_a"), F.col("size"), F.col("place")),
        )
        .select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b"))
        .distinct()
        .join(tried.select("a", "b"), ["a", "b"], "left_anti")
    )
    more = _verified(rest, docs, chosen, n, percent)
    groups = connected_components(links.unionByName(more))

    found = alike.join(groups, F.col("first") == F.col("node"), "left").select(F.col("id").alias("member"), F.coalesce("component", "first").alias("component"))
    return profiles.join(found, F.col("id") == F.col("member"), "left").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Rows of ``docs`` without near-duplicates: the smallest id of each group stays.  Columns don't change."""
    gone = similar_groups(docs, id_col, text_col, n, percent).where(F.col("component_id") != F.col(id_col)).select(id_col)
    return docs.join(gone, id_col, "left_anti")
