"""Benchmark questions in documents, also with other numbers, names or units put in.

Texts become templates: numbers, names and units turn into typed placeholders.  Windows of
template words are looked up in the benchmark by a hash join.  A run of matching windows
counts only if each value of the question stands for one value of the document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from propensia.llm.text import Words, materialise, slices, split_words, window_hashes

#: Words of measure that count as units.
UNITS = (
    "% $ cm centimetre centimetres dollar dollars euro euros foot feet g gram grams h hour hours inch inches"
    " kg kilogram kilograms kilometre kilometres km l litre litres m metre metres mg mile miles minute minutes ml mm"
    " month months ounce ounces percent pound pounds second seconds ton tons week weeks yard yards year years"
)
#: Bytes that are part of a word: letters, digits, all of UTF-8 beyond ASCII, and signs used as units.
BETWEEN_WORDS = ~np.array([chr(b).isalnum() or b >= 128 or chr(b) in "%$" for b in range(256)])
UNIT_HASHES = np.sort(split_words([UNITS.encode()], BETWEEN_WORDS).hashes)
CODES = np.arange(256)
DIGITS, CAPITALS, SMALL = np.isin(CODES, list(b"0123456789")), (CODES >= 65) & (CODES <= 90), ((CODES >= 97) & (CODES <= 122)) | (CODES >= 128)
SENTENCE_ENDS = np.isin(CODES, list(b".!?:"))
#: What stands for a number, a unit and a name in a template.
PLACEHOLDERS = np.array([1, 2, 3], np.uint64)
#: Bits of the filter that tells a task which windows the benchmark may hold.
FILTER_BITS = 1 << 24


def template(words: Words) -> np.ndarray:
    """Word hashes with placeholders for numbers, units and names.

    A word that begins with a digit is a number.  A capital followed by a small letter makes
    a name, but not at the start of a text or sentence, where any word has one.
    """
    if not len(words.starts):
        return words.hashes
    first, second = words.data[words.starts], words.data[np.minimum(words.starts + 1, len(words.data) - 1)]
    ended = np.cumsum(SENTENCE_ENDS[words.data], dtype=np.int32)
    opens = np.diff(ended[words.starts], prepend=-1) > 0
    opens[words.bounds[:-1][words.bounds[:-1] < len(opens)]] = True
    at = np.minimum(np.searchsorted(UNIT_HASHES, words.hashes), len(UNIT_HASHES) - 1)
    name = CAPITALS[first] & SMALL[second] & (words.ends - words.starts > 1) & ~opens
    out = np.where(name, PLACEHOLDERS[2], words.hashes)
    out[UNIT_HASHES[at] == words.hashes] = PLACEHOLDERS[1]
    out[DIGITS[first]] = PLACEHOLDERS[0]
    return out


def _windows(rows: DataFrame, width: int, wanted: np.ndarray | None = None, shorter: Sequence[int] = ()) -> DataFrame:
    """``id, place, window, slots, size, exact`` for windows of ``width`` words and of each ``shorter`` size.

    A window is one of template words if at least half of them are plain, else an exact one of
    the words themselves.

    ``slots`` holds the hashes of the values under the placeholders.  With ``wanted``, only
    windows whose bit is set come back; otherwise all do, and a text of fewer words is one window.
    """
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("place int, window long, slots array<long>, size int, exact boolean").fields])
    shared = None if wanted is None else rows.sparkSession.sparkContext.broadcast(wanted)

    def found_in(held: list[bytes], first_row: int) -> Iterator[tuple[int, int, int, list[int], int, bool]]:
        words = split_words(held, BETWEEN_WORDS)
        kinds = template(words)
        covered = np.concatenate([[0], np.cumsum(kinds <= PLACEHOLDERS[-1])])
        spans = [(size, 0, len(kinds)) for size in (width, *shorter)]
        if shared is None:
            spans += [(last - first, first, last) for first, last in pairwise(words.bounds.tolist()) if 0 < last - first < width]
        for size, first, last in spans:
            start = np.arange(first, last - size + 1)
            exact = 2 * (covered[start + size] - covered[start]) > size
            windows = np.where(exact, ~window_hashes(words.hashes[first:last], size), window_hashes(kinds[first:last], size))
            at = np.arange(len(windows))
            if shared is not None:
                bits = (windows & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                at = at[(shared.value[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1 == 1]
            text = np.searchsorted(words.bounds, start[at], "right") - 1
            fits = start[at] + size <= words.bounds[text + 1]
            for i, k in zip(at[fits].tolist(), text[fits].tolist(), strict=True):
                j = first + i
                values = words.hashes[j : j + size][kinds[j : j + size] <= PLACEHOLDERS[-1]]
                yield first_row + k, j - int(words.bounds[k]), int(windows[i].view(np.int64)), values.view(np.int64).tolist(), size, bool(exact[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        for batch in batches:
            for first_row, held in slices(batch.column(1)):
                rows = list(found_in(held, first_row))
                if rows:
                    at, *columns = zip(*rows, strict=True)
                    yield pa.record_batch([batch.column(0).take(pa.array(at)), *(pa.array(c, k.type) for c, k in zip(columns, list(kinds)[1:], strict=True))], schema=kinds)

    return rows.select("id", "text").mapInArrow(run, schema)


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", width: int = 8, min_share: float = 0.5
) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other values in it.

    Returns ``<id_col>, <item_col>, share, same_values`` with one row per document and item:
    the share of the item's template windows that the document holds, at least ``min_share``,
    and whether all values agree too.  Windows in which over half of the words are placeholders
    say too little and don't count, unless an item has no others: then they count where the
    document has the same values.  Items with fewer than ``width`` words are one window, which is
    looked for at every place of a document.
    Matches at one distance between document and item form a run; a run in which one value
    stands for two others doesn't count.  Null or empty texts match nothing; repeated items
    are reported each.  No match gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = materialise(_windows(benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")), width), "benchmark-windows")
    items = items.join(items.groupBy("id").agg(F.min("exact").alias("exact")), ["id", "exact"])
    shorter = [r[0] for r in items.where(F.col("size") < width).select("size").distinct().collect()]
    used = np.zeros(FILTER_BITS, bool)
    used[[r[0] for r in items.select(F.col("window").bitwiseAND(FILTER_BITS - 1).alias("bit")).distinct().toLocalIterator()]] = True
    items = items.select(F.col("id").alias("item"), F.col("place").alias("item_place"), F.col("window"), F.col("slots").alias("item_slots"))
    sizes = items.groupBy("item").agg(F.countDistinct("item_place").alias("windows"))
    shared = _windows(docs, width, np.packbits(used), shorter).select("id", "place", "window", "slots").join(items, "window")
    runs = (
        shared.withColumn("pair", F.explode_outer(F.arrays_zip("slots", "item_slots")))
        .groupBy("id", "item", (F.col("place") - F.col("item_place")).alias("distance"))
        .agg(
            F.collect_set("item_place").alias("places"),
            F.countDistinct("pair").alias("pairs"),
            F.countDistinct("pair.slots").alias("values"),
            F.countDistinct("pair.item_slots").alias("item_values"),
            F.coalesce(F.bool_and(F.col("pair.slots") == F.col("pair.item_slots")), F.lit(True)).alias("same"),
        )
        .where("pairs = values and pairs = item_values")
    )
    return (
        runs.withColumn("item_place", F.explode("places"))
        .groupBy("id", "item")
        .agg(F.countDistinct("item_place").alias("found"), F.bool_and("same").alias("same_values"))
        .join(sizes, "item")
        .where(F.col("found") >= F.col("windows") * min_share)
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (F.col("found") / F.col("windows")).alias("share"), "same_values")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item.  Columns don't change."""
    return docs.join(benchmark_leaks(docs, benchmark, id_col, text_col).select(id_col), id_col, "left_anti")
