"""Stretches of words that repeat with a period, found in a suffix array.

A run is a longest stretch of words that is its own copy some words further on, at least
twice as long as that period.  The last square (a word sequence said twice) of every run
branches: what follows its second half differs from what follows its first.  Such squares lie
between the two sides of an interval of the suffix array whose common beginning is as long as
one half, so it is enough to look up the suffixes of the smaller side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from propensia.llm.text import slices

#: Suffixes that are looked up at a time.
STEP = 1 << 20


def number_words(texts: list[list[bytes]]) -> np.ndarray:
    """A number for every word of all texts in a row; no two texts share a number."""
    numbers: list[int] = []
    first = 0
    for words in texts:
        seen: dict[bytes, int] = {}
        numbers += [seen.setdefault(word, first + len(seen)) for word in words]
        first += len(seen)
    return np.array(numbers, np.int64)


def rank_beginnings(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    Equal beginnings have equal ranks.  Only suffixes that still share theirs are sorted again.
    """
    count = len(words)
    members, groups, reach = np.arange(count), words, 0
    ranks, levels = np.zeros(count, np.int64), []
    while True:
        order = np.argsort(groups, kind="stable")
        members, groups = members[order], groups[order]
        old = ranks[members]
        at = np.arange(len(members))
        new_old = np.diff(old, prepend=-1) != 0
        new = np.diff(groups, prepend=-1) != 0
        ranks[members] = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_old, at, 0))
        levels.append(ranks.astype(np.int32))
        alone = new & np.append(new[1:], True)
        members = members[~alone]
        if not len(members):
            return levels
        reach = max(1, reach * 2)
        after = members + reach
        groups = ranks[members] * (count + 1) + np.where(after < count, ranks[np.minimum(after, count - 1)] + 1, 0)


def common_words(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``one`` and ``other`` have in common."""
    shared, last = np.zeros(len(one), np.int64), len(levels[0]) - 1
    for k in range(len(levels) - 1, -1, -1):
        a, b = one + shared, other + shared
        inside = np.maximum(a, b) <= last
        same = inside & (levels[k][np.minimum(a, last)] == levels[k][np.minimum(b, last)])
        shared[same] += 1 << k
    return shared


def nearest_lower(values: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each value, the last place before it that isn't higher and the first after it that is lower."""
    before, after, waiting = [-1] * len(values), [len(values)] * len(values), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            after[waiting.pop()] = i
        if waiting:
            before[i] = waiting[-1]
        waiting.append(i)
    return np.array(before), np.array(after)


def branching_squares(levels: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and half lengths of squares that branch, for halves of ``least`` words or more."""
    place = levels[-1].astype(np.int64)
    count = len(place)
    suffixes = np.empty(count, np.int64)
    suffixes[place] = np.arange(count)
    coarse = levels[min(len(levels) - 1, least.bit_length() - 1)][suffixes]
    near = np.flatnonzero(coarse[1:] == coarse[:-1]) + 1
    shared = np.zeros(count + 1, np.int64)
    shared[near] = common_words(levels, suffixes[near - 1], suffixes[near])
    shared[shared < least] = 0
    near = np.flatnonzero(shared)
    if not len(near):
        return near, near
    around = np.unique(np.concatenate([near - 1, near, near + 1]))
    before, after = nearest_lower(shared[around].tolist())
    inner = np.flatnonzero(shared[around])
    low, middle, high, depth = around[before[inner]], around[inner], around[after[inner]], shared[around[inner]]
    left = middle - low <= high - middle
    first, size = np.where(left, low, middle), np.where(left, middle - low, high - middle)
    other_low, other_high = np.where(left, middle, low), np.where(left, high, middle)
    total, starts, halves, done = np.cumsum(size), [], [], 0
    while done < len(size):
        until = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + STEP, "right")))
        part = np.repeat(np.arange(done, until), size[done:until])
        within = np.arange(len(part)) - np.repeat(total[done:until] - size[done:until] - total[done] + size[done], size[done:until])
        suffix, half = suffixes[first[part] + within], depth[part]
        for partner, start in ((suffix + half, suffix), (suffix - half, suffix - half)):
            at = place[np.clip(partner, 0, count - 1)]
            found = (partner >= 0) & (partner < count) & (at >= other_low[part]) & (at < other_high[part])
            starts.append(start[found])
            halves.append(half[found])
        done = until
    return np.concatenate(starts), np.concatenate(halves)


def find_runs(words: np.ndarray, shortest: int) -> np.ndarray:
    """``start, length, period`` of all runs of ``shortest`` words or more, by start, then period.

    A run of n words holds a square whose half is a multiple of its period and over n / 4 long, so
    shorter halves are left out.  Squares are turned to the left while the word before them allows it;
    all those of one run then cover the same words.
    """
    if len(words) < max(2, shortest):
        return np.zeros((0, 3), np.int64)
    levels, least = rank_beginnings(words), max(1, shortest // 4 + 1)
    start, half = branching_squares(levels, least)
    end = start + 2 * half
    for k in range(len(levels) - 1, -1, -1):
        back = start - (1 << k)
        same = (back >= 0) & (levels[k][np.maximum(back, 0)] == levels[k][np.maximum(back, 0) + half])
        start = np.where(same, back, start)
    order = np.lexsort((half, end, start))
    start, end, period = start[order], end[order], half[order]
    kept = ((np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)) & (end - start >= shortest)
    start, end, period = start[kept], end[kept], period[kept]
    for q in range(least - 1, 0, -1):
        changes = np.append(0, np.cumsum(words[q:] != words[:-q]))
        period = np.where(changes[end - q] == changes[start], q, period)
    return np.stack([start, end - start, period], 1)[np.lexsort((period, start))]


def collapse_runs(docs: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, runs, collapsed``: the periodic runs of each text, and the text with each said once.

    Words are what lies between ASCII white space, compared exactly.  ``runs`` holds start, length
    and smallest period of every run of at least ``shortest`` words, numbered from 0.  ``collapsed``
    joins by single spaces the words that no run contains after its first period.  Null and blank
    texts have no runs and collapse to an empty text.  Each row is handled by itself, so repeated
    ids, further columns and any order of rows do no harm; memory grows with the longest text alone.
    """
    runs = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    schema = T.StructType([docs.select(F.col(id_col)).schema[0], *T.StructType.fromDDL(runs).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        for batch in batches:
            for first_row, texts in slices(batch.column(1)):
                split = [text.split() for text in texts]
                bounds = np.cumsum([0, *map(len, split)])
                found = find_runs(number_words(split), shortest)
                repeats = np.zeros(bounds[-1] + 1, np.int64)
                np.add.at(repeats, found[:, 0] + found[:, 2], 1)
                np.add.at(repeats, found[:, 0] + found[:, 1], -1)
                kept = np.cumsum(repeats) == 0
                owner = np.searchsorted(bounds, found[:, 0], "right") - 1
                found[:, 0] -= bounds[owner]
                cuts = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
                fields = [pa.array(column) for column in found.T]
                collapsed = []
                for words, a, b in zip(split, bounds, bounds[1:], strict=False):
                    left = words if kept[a:b].all() else [words[i] for i in np.flatnonzero(kept[a:b])]
                    collapsed.append(b" ".join(left))
                spans = pa.StructArray.from_arrays(fields, fields=list(kinds.field(1).type.value_type))
                yield pa.record_batch(
                    [batch.column(0).slice(first_row, len(split)), pa.ListArray.from_arrays(pa.array(cuts), spans, type=kinds.field(1).type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    schema=kinds,
                )

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
