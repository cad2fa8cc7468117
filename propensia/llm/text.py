"""Words of many texts at once, as stable 64-bit hashes, and scratch tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensia.session import scratch_path

#: Bytes of text that are taken apart at a time; a longer text is taken whole.
SLICE = 1 << 22
#: Bytes hashed at a time; a longer word is hashed whole.
HASHED = 1 << 18
#: Rows of 64 bits in the broadcast filter of keys.
FILTER_WORDS = 1 << 18
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrowed(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` may occur in the same column of ``keys``; few others slip through.

    Each key sets a bit in a table of at most FILTER_WORDS rows, which is small enough to
    broadcast however many keys there are.  No row has to be shuffled to leave the others out.
    """

    def place(of: DataFrame) -> tuple[Column, Column]:
        slot = F.xxhash64(of[column]).bitwiseAND(FILTER_WORDS * 64 - 1)
        return F.shiftright(slot, 6).alias("filter_word"), slot.bitwiseAND(63).cast("int")

    word, bit = place(keys)
    words = keys.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("filter_bits"))
    word, bit = place(rows)
    held = F.call_function("shiftrightunsigned", words["filter_bits"], bit).bitwiseAND(F.lit(1)) == 1
    return rows.join(F.broadcast(words), (word == words["filter_word"]) & held, "left_semi")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A value for each byte, the same for A-Z and a-z.
BYTE_VALUES = mix(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1))
#: Words are what lies between these bytes.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass
class Words:
    """The words of some texts: hashes, where they lie in ``data``, and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % (1 << 64), np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial of each word's byte values, from sums over all bytes up to its two ends."""
    out, first = np.empty(len(starts), np.uint64), 0
    up, down = _powers(FACTOR, HASHED), _powers(INVERSE, HASHED)
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASHED - 1, "right")))
        base, size = starts[first], int(ends[last - 1] - starts[first])
        if size > len(up):
            up, down = _powers.__wrapped__(FACTOR, size), _powers.__wrapped__(INVERSE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[base : base + size]] * up[:size], out=sums[1:])
        at = starts[first:last] - base
        out[first:last] = (sums[ends[first:last] - base] - sums[at]) * down[at]
        first = last
    return mix(out)


def split_words(texts: list[bytes], separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words of all texts together, A-Z taken as a-z.  ``separators`` marks the bytes between them."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, _hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def slices(column: pa.Array, size: int = SLICE) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of a string column as UTF-8 in slices of bounded size, each with its first row; null is empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, [text or b"" for text in column[first:last].cast(pa.large_binary()).to_pylist()]
        first = last


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, in order."""
    count = max(0, len(hashes) - width + 1)
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = out * np.uint64(FACTOR) + hashes[i : i + count]
    return mix(out)


def windows_by_text(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Window hashes of each text; one with fewer words than ``width`` is a single window."""
    every = window_hashes(hashes, width)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        count = last - first
        yield every[first : last - width + 1] if count >= width else window_hashes(hashes[first:last], count) if count else every[:0]
