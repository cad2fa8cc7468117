"""Sequences of fixed length filled with whole documents by a grouping genetic algorithm.

Documents become pieces of at most one sequence.  Full pieces need no packing; the others are
dealt into blocks.  Several islands evolve packings of each block on their own, then their
best ones migrate to a last island that goes on from them.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from propensia.llm.text import materialise, slices

#: Pieces that one island packs, and how the evolution runs.
BLOCK, ISLANDS, POPULATION, GENERATIONS = 4096, 2, 5, 12
#: How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The one token that stands for its whole name, numbered after all others.
END_OF_TEXT = "<|endoftext|>"

Packing = tuple[list[list[int]], list[int]]


@functools.lru_cache(maxsize=1)
def load_encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of ``byte_bpe_50k`` in the tokenizer folder."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def cut_pieces(docs: DataFrame, id_col: str, text_col: str, capacity: int, folder: str | None = None) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` for the pieces of every document, each closed by id 0.

    Only documents over ``capacity`` ids are cut; their first piece takes what is left over
    after full ones.  The name of the end token in a text becomes that token.
    """
    schema = T.StructType([docs.select(F.col(id_col).alias("id")).schema["id"], *T.StructType.fromDDL("piece int, start long, length long, ids_crc32 long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, kinds = load_encoder(folder or os.environ["TOKENIZER_DIR"]), to_arrow_schema(schema)
        for batch in batches:
            for first_row, texts in slices(batch.column(1)):
                rows = []
                for row, text in enumerate(texts, first_row):
                    ids = np.append(encoder.encode_to_numpy(text.decode("utf-8", "replace"), allowed_special="all"), 0).astype("<u4")
                    count = -(-len(ids) // capacity)
                    cuts = [0, *range(len(ids) - (count - 1) * capacity, len(ids) + 1, capacity)]
                    rows += [(row, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                at, *columns = zip(*rows, strict=True)
                yield pa.record_batch([batch.column(0).take(pa.array(at)), *(pa.array(c, k.type) for c, k in zip(columns, list(kinds)[1:], strict=True))], schema=kinds)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def best_fit(items: list[int], sizes: list[int], packing: Packing, capacity: int) -> Packing:
    """Put each item, in order, into the bin that it fills best, or else into a new one."""
    bins, free = packing
    shelves: dict[int, list[int]] = {}
    held = 0  # bit f is set if some bin has exactly f free
    for b, f in enumerate(free):
        shelves.setdefault(f, []).append(b)
        held |= 1 << f
    for item in items:
        fits = held >> sizes[item]
        if fits:
            f = sizes[item] + (fits & -fits).bit_length() - 1
            b = shelves[f].pop()
            if not shelves[f]:
                held &= ~(1 << f)
        else:
            b, f = len(bins), capacity
            bins.append([])
            free.append(0)
        f -= sizes[item]
        bins[b].append(item)
        free[b] = f
        shelves.setdefault(f, []).append(b)
        held |= 1 << f
    return packing


def worth(packing: Packing) -> tuple[int, int]:
    """Fewer bins are better; then bins that leave their space in one place."""
    return len(packing[0]), -sum(f * f for f in packing[1])


def cross(one: Packing, other: Packing, sizes: list[int], capacity: int, draw: np.random.Generator) -> Packing:
    """Inject well-filled bins of ``one`` into ``other`` and best-fit what they displace."""
    order = sorted(range(len(one[0])), key=one[1].__getitem__)[: max(1, len(one[0]) * 3 // 4)]
    chosen = [b for b, take in zip(order, draw.random(len(order)) < 0.5, strict=True) if take]
    taken = {item for b in chosen for item in one[0][b]}
    bins, free, loose = [list(one[0][b]) for b in chosen], [one[1][b] for b in chosen], []
    for items, f in zip(*other, strict=True):
        if taken.isdisjoint(items) and f <= capacity // 50:
            bins.append(list(items))
            free.append(f)
        else:
            loose += [item for item in items if item not in taken]
    return best_fit(sorted(loose, key=sizes.__getitem__, reverse=True), sizes, (bins, free), capacity)


def evolve(sizes: list[int], capacity: int, seed: int, guests: list[Packing] = ()) -> Packing:
    """The best packing after some generations, or as soon as no packing can have fewer bins."""
    draw, least = np.random.default_rng(seed), -(-sum(sizes) // capacity)
    people = list(guests)
    while len(people) < POPULATION:
        noise = draw.normal(1, 0.02 * len(people), len(sizes))
        people.append(best_fit(np.argsort(-np.array(sizes) * noise, kind="stable").tolist(), sizes, ([], []), capacity))
    for _ in range(GENERATIONS):
        people.sort(key=worth)
        if len(people[0][0]) <= least:
            break
        a, b = draw.choice(POPULATION, 2, replace=False)
        people[-1] = cross(people[a], people[b], sizes, capacity, draw)
    return min(people, key=worth)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, folder: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``<id_col>, piece, start, length, ids_crc32, sequence_id, offset``.
    A null or empty text is one end token.  ``folder`` holds the tokenizer files and defaults to
    the environment variable TOKENIZER_DIR of each Python process.  Repeated rows are packed each.
    """
    pieces = materialise(cut_pieces(docs, id_col, text_col, capacity, folder).withColumn("row", F.monotonically_increasing_id()), "pieces")
    parts = pieces.where(F.col("length") < capacity)
    blocks = parts.count() // BLOCK + 1
    dealt = parts.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    names = dealt.columns
    schema = dealt.withColumns({"bin": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "island": F.lit(0)}).schema

    def placed(table: pa.Table, packing: Packing, sizes: list[int], island: int) -> pa.Table:
        bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for b, items in enumerate(packing[0]):
            ends = np.cumsum([sizes[i] for i in items])
            bins[items], offsets[items] = b, ends - [sizes[i] for i in items]
        columns = {"bin": bins, "offset": offsets, "island": np.full(len(sizes), island, np.int32)}
        return pa.table({**{c: table[c] for c in names}, **columns})

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        sizes, island = table["length"].to_pylist(), key[1].as_py()
        return placed(table, evolve(sizes, capacity, island), sizes, island)

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by([("island", "ascending"), ("row", "ascending")])
        count = len(table) // ISLANDS
        sizes, guests = table["length"][:count].to_pylist(), []
        for k in range(ISLANDS):
            bins: list[list[int]] = [[] for _ in range(count)]
            for item, b in enumerate(table["bin"][k * count : (k + 1) * count].to_pylist()):
                bins[b].append(item)
            bins = [b for b in bins if b]
            guests.append((bins, [capacity - sum(sizes[i] for i in b) for b in bins]))
        return placed(table[:count], evolve(sizes, capacity, ISLANDS, guests), sizes, ISLANDS)

    own = F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island")
    islands = dealt.select(*names, own).groupBy("block", "island").applyInArrow(settle, schema)
    packed = islands.groupBy("block").applyInArrow(meet, schema)
    columns = [F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32"]
    whole = pieces.where(F.col("length") == capacity).select(*columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.select(*columns, (F.col("block") * (1 << 32) + F.col("bin")).alias("sequence_id"), "offset").unionByName(whole)
