"""Log-probabilities of texts from a log-bilinear word model trained by noise-contrastive estimation.

The model predicts a token from a weighted sum of the vectors of the tokens before it.  It
tells apart the most frequent words and, for all others, classes of words with the same last
two bytes.  Within a class, the same sum decides at each branch of a binary tree of words.  Words
too rare for a leaf of their own share one, in which they are as probable as they are frequent.
Counts cover every training text.  Each task trains on its own texts from a common start, and the results are
averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from propensia.llm.text import Words, materialise, slices, split_words
from propensia.llm.totals import BLOCK_SCHEMA, BLOCK_TYPES, pack_blocks, sum_blocks

#: Hash and class of the token that ends every text.
END, END_CLASS = 0, 1 << 16
#: Words that every task knows: so many, or so many times the root of the number of distinct words
#: if that is more.  Rarer ones are looked up by a join.
HEAD_WORDS, HEAD_GROWTH = 1 << 17, 200
#: Outcomes that the model tells apart: frequent words, then classes of the others.
WORD_OUTCOMES, CLASS_OUTCOMES = 160, 96
#: Tokens before a token that predict it, and the length of their vectors.
CONTEXT, SIZE = 8, 16
#: Noise words for each batch of tokens, and the rate of learning.
NOISE, BATCH, RATE = 64, 512, 0.1
#: What the squared slopes of branches begin with: rarely visited ones stay close to plain frequency.
CAUTION = 1e-2
SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int32)
OUTCOMES = WORD_OUTCOMES + CLASS_OUTCOMES


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each token, end tokens put in, and where each text begins."""
    last = SMALL[words.data[words.ends - 1]]
    before = np.where(words.ends - words.starts > 1, SMALL[words.data[np.maximum(words.ends - 2, 0)]], 0)
    ends = words.bounds[1:]
    return np.insert(words.hashes, ends, END), np.insert(before * 256 + last, ends, END_CLASS), words.bounds + np.arange(len(words.bounds))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, class, n`` for every distinct token of the ``text`` column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                hashes, classes, _ = tokens(split_words(texts))
                found, at, n = np.unique(hashes, return_index=True, return_counts=True)
                held = np.concatenate([held, [found.view(np.int64), classes[at], n]], axis=1)
                if held.shape[1] > 1 << 21:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["word", "class", "n"])
                    held = held[:, :0]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["word", "class", "n"])

    return docs.select("text").mapInArrow(run, "word long, class long, n long").groupBy("word").agg(F.max("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class WordTrees:
    """A binary tree for each group of leaves, as the branches above each leaf."""

    paths: np.ndarray  # numbers of branches from 1, negative where the leaf is on the left
    bounds: np.ndarray  # of each leaf's part of the paths
    bias: np.ndarray  # of branches: log odds of the right side by weight alone

    @classmethod
    def grow(cls, groups: np.ndarray, weights: np.ndarray) -> WordTrees:
        """Halve each group by weight until every leaf is alone, so that heavy leaves have short paths."""
        order = np.lexsort((-weights, groups))
        total = np.concatenate([[0], np.cumsum(weights[order])])
        edges = np.flatnonzero(np.diff(groups[order], prepend=-1, append=-1))
        low, high, count = edges[:-1], edges[1:], 0
        leaves, paths, bias = [order[:0]], [order[:0]], [total[:0]]
        while (wide := high - low > 1).any():
            low, high = low[wide], high[wide]
            middle = np.clip(np.searchsorted(total, (total[low] + total[high]) / 2), low + 1, high - 1)
            branch, at = spans(low, high)
            leaves.append(order[at])
            paths.append(np.where(at >= middle[branch], 1, -1) * (count + 1 + branch))
            bias.append(np.log((total[high] - total[middle]) / (total[middle] - total[low])))
            low, high, count = np.concatenate([low, middle]), np.concatenate([middle, high]), count + len(low)
        leaf = np.concatenate(leaves)
        order = np.argsort(leaf, kind="stable")
        return cls(np.concatenate(paths)[order].astype(np.int32), np.searchsorted(leaf[order], np.arange(len(groups) + 1)), np.concatenate(bias))

    def above(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each branch above each of the leaves: which of them, the branch, and the side as -1 or 1."""
        row, at = spans(self.bounds[leaves], self.bounds[leaves + 1])
        return row, np.abs(self.paths[at]) - 1, np.sign(self.paths[at]).astype(np.float32)

    def by_depth(self, leaves: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray, np.ndarray]:
        """The leaves from long to short paths, and the branches above them level by level.

        Returns that order, how many leaves have a branch at each depth, and the branches and sides
        as in ``above``.  Those of one depth belong to the first leaves, so no index is needed.
        """
        low = self.bounds[leaves]
        sizes = self.bounds[leaves + 1] - low
        order = np.argsort(-sizes)
        low, counts = low[order], (len(leaves) - np.cumsum(np.bincount(sizes))[:-1]).tolist()
        paths = self.paths[np.concatenate([low[:0], *(low[:n] + depth for depth, n in enumerate(counts))])]
        return order, counts, np.abs(paths) - 1, np.sign(paths).astype(np.float32)


def spans(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from each ``low`` up to its ``high``, after the index of the pair."""
    sizes = high - low
    row = np.repeat(np.arange(len(low)), sizes)
    return row, np.arange(len(row)) + (low - np.cumsum(sizes) + sizes)[row]


@dataclass
class Vocabulary:
    """What tasks know about words: frequent ones with counts, and totals of the classes."""

    n_tokens: int
    n_words: int
    hashes: np.ndarray  # of frequent words, sorted
    counts: np.ndarray
    outcomes: np.ndarray  # of frequent words: their own or their class's
    leaves: np.ndarray  # of frequent words; the first leaves are for the other words of each outcome
    trees: WordTrees
    class_outcomes: np.ndarray  # by class
    known_logs: list[float]  # by outcome: log10 of the share of known words in its first leaf over their tokens
    unseen_logs: list[float]  # by outcome: log10 of the share of unseen words in its first leaf
    odds: np.ndarray  # of outcomes in the training texts

    def base_logs(self) -> np.ndarray:
        """log10 of the smoothed share of each frequent word in all tokens."""
        return np.log10((self.counts + 0.1) / (self.n_tokens + 0.1 * (self.n_words + 1)))

    def find(self, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Index among the frequent words, whether it is one, the outcome and the leaf, for each token."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        frequent = self.hashes[at] == hashes
        outcomes = np.where(frequent, self.outcomes[at], self.class_outcomes[classes])
        return at, frequent, outcomes, np.where(frequent, self.leaves[at], outcomes)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather the frequent words and class totals from the counts of all words.

    What comes to the driver grows at most with the root of the number of words: the frequent
    ones, 65,537 classes, and a histogram of counts on a logarithmic scale that tells how frequent
    a word must be.
    """
    step = F.floor(F.log2("n") * 16).cast("int")
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    room, least = max(HEAD_WORDS, HEAD_GROWTH * math.isqrt(sum(row["count"] for row in sizes))), 1 << 30
    for row in sizes:
        room -= row["count"]
        if room < 0:
            break
        least = row.step
    head = counts.where(step >= least).toPandas()
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words"), F.sum((F.col("n") == 1).cast("long")).alias("once")).toPandas()
    n_tokens, n_words = int(by_class["n"].sum()), int(by_class["words"].sum())

    head["hash"] = head["word"].to_numpy(np.int64).view(np.uint64)
    top = head.sort_values(["n", "hash"], ascending=[False, True]).head(WORD_OUTCOMES)
    totals = np.zeros((3, END_CLASS + 1))
    totals[:, by_class["class"]] = by_class[["n", "words", "once"]].to_numpy().T
    np.subtract.at(totals[0], top["class"].to_numpy(np.int64), top["n"].to_numpy())
    np.subtract.at(totals[2], top["class"].to_numpy(np.int64), (top["n"] == 1).to_numpy())
    class_outcomes = np.full(END_CLASS + 1, OUTCOMES - 1)
    class_outcomes[np.argsort(-totals[0], kind="stable")[: CLASS_OUTCOMES - 1]] = np.arange(WORD_OUTCOMES, OUTCOMES - 1)

    rest, once = np.bincount(class_outcomes, totals[0], OUTCOMES), np.bincount(class_outcomes, totals[2], OUTCOMES)
    unseen = np.where(rest > 0, np.clip((once + 0.5) / (rest + 1), 1e-12, 0.5), 1.0)
    head = head.sort_values("hash")
    outcomes, n = class_outcomes[head["class"].to_numpy(np.int64)], head["n"].to_numpy(np.float64)
    hashes = head["hash"].to_numpy()
    places = np.searchsorted(hashes, top["hash"].to_numpy())
    outcomes[places] = np.arange(len(top))
    inner = np.ones(len(head), bool)
    inner[places] = False
    leaves = np.where(inner, OUTCOMES - 1 + np.cumsum(inner), outcomes)
    others = np.maximum(rest - np.bincount(outcomes[inner], n[inner], OUTCOMES), 0) * (1 - unseen) + np.where(rest > 0, rest * unseen, 1.0)
    trees = WordTrees.grow(np.concatenate([np.arange(OUTCOMES), outcomes[inner]]), np.concatenate([others, n[inner] * (1 - unseen[outcomes[inner]])]))
    known_logs = np.log10(np.where(rest > 0, (1 - unseen) / others, 1.0))
    unseen_logs = np.log10(np.where(rest > 0, rest * unseen / others, 1.0))
    odds = rest + 0.5
    odds[: len(top)] += top["n"].to_numpy()
    return Vocabulary(n_tokens, n_words, hashes, n, outcomes, leaves, trees, class_outcomes, known_logs.tolist(), unseen_logs.tolist(), odds / odds.sum())


@dataclass
class WordModel:
    """Vectors of context tokens and of outcomes, weights by distance, a bias for each outcome, and branches.

    The last column of ``branches`` is their bias.
    """

    context: np.ndarray
    weights: np.ndarray
    outcomes: np.ndarray
    bias: np.ndarray
    branches: np.ndarray

    @classmethod
    def start(cls, known: Vocabulary) -> WordModel:
        draw = np.random.default_rng(3)
        parts = [draw.normal(0, 0.3, (OUTCOMES + 1, SIZE)), np.full((CONTEXT, SIZE), 0.5), draw.normal(0, 0.1, (OUTCOMES, SIZE)), np.log(known.odds)]
        branches = np.column_stack([np.zeros((len(known.trees.bias), SIZE)), known.trees.bias])
        return cls(*(p.astype(np.float32) for p in [*parts, branches]))

    def parts(self) -> list[np.ndarray]:
        """All but the branches."""
        return [self.context, self.weights, self.outcomes, self.bias]

    def pack(self, start: WordModel, seen: int, visits: np.ndarray) -> np.ndarray:
        """Values to add up over tasks: parts by tokens seen, and what branches learnt by their visits.

        What branches learnt is rounded to 12 binary digits, which makes it a third smaller to send.
        """
        learnt = np.ascontiguousarray((self.branches - start.branches) * visits[:, None], np.float32)
        learnt = ((learnt.view(np.uint32) + np.uint32(1 << 11)) & np.uint32(0xFFFFF000)).view(np.float32)
        return np.concatenate([*(p.ravel() * np.float32(seen) for p in self.parts()), [seen], learnt.ravel(), visits]).astype(np.float32)

    def average(self, total: np.ndarray) -> WordModel:
        """The mean of packed models that all began as this one."""
        cuts = np.cumsum([*(p.size for p in self.parts()), 1, self.branches.size])
        *parts, seen, learnt, visits = np.split(total, cuts)
        means = [(p / seen).reshape(own.shape) for p, own in zip(parts, self.parts(), strict=True)]
        return WordModel(*means, self.branches + learnt.reshape(self.branches.shape) / np.maximum(visits, 1)[:, None])

    def log_odds(self, outcomes: np.ndarray, leaves: np.ndarray, trees: WordTrees, starts: np.ndarray) -> np.ndarray:
        """log10 probability of each token's leaf after the tokens before it, normalised over all leaves."""
        tables = [(self.context * w).astype(np.float32) for w in self.weights]
        tables = [np.column_stack([t, np.full(len(t), d == 0, np.float32)]) for d, t in enumerate(tables)]
        vectors, out = np.vstack([self.outcomes.T, self.bias]).astype(np.float32), np.empty(len(outcomes))
        limit = np.sqrt((vectors**2).sum(axis=0).max()) * sum(np.sqrt((t**2).sum(axis=1).max()) for t in tables)
        room, ones = np.empty((512, OUTCOMES), np.float32), np.ones(OUTCOMES, np.float32)
        padded, places = pad(outcomes, starts)
        for k in range(0, len(outcomes), len(room)):
            at = places[k : k + len(room)]
            sums = tables[0].take(padded[at - 1], axis=0)
            for d in range(1, CONTEXT):
                sums += tables[d].take(padded[at - 1 - d], axis=0)
            scores = np.matmul(sums, vectors, out=room[: len(at)])
            if limit > 80:  # else no exponential can overflow
                scores -= scores.max(axis=1, keepdims=True)
            own = scores[np.arange(len(at)), padded[at]].astype(np.float64)
            row, branch, side = trees.above(leaves[k : k + len(room)])
            turns = np.logaddexp(0, -side * np.einsum("ij,ij->i", sums.take(row, axis=0), self.branches.take(branch, axis=0)))
            out[k : k + len(room)] = own - np.log(np.exp(scores, out=scores) @ ones) - np.bincount(row, turns, len(at))
        return out / np.log(10)


def pad(outcomes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outcomes with room ahead of each text, filled by an outcome of its own, and where each token went."""
    ahead = np.repeat(np.arange(1, len(starts)), np.diff(starts)) * CONTEXT
    places = np.arange(len(outcomes)) + ahead
    padded = np.full(len(outcomes) + CONTEXT * (len(starts) - 1), OUTCOMES)
    padded[places] = outcomes
    return padded, places


def sure(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += 1
    x *= np.float32(0.5)
    return x


def add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of ``total`` that ``at`` names, two numbers at a time as a complex one."""
    pairs = total.shape[1] // 2
    places = (at[:, None] * pairs + np.arange(pairs)).ravel()
    np.add.at(total.view(np.complex64).ravel(), places, rows.view(np.complex64).ravel())


def with_steps(branches: np.ndarray) -> np.ndarray:
    """Branches as ``contrast`` takes them, not visited yet."""
    none = np.zeros((len(branches), 1), np.float32)
    return np.column_stack([branches, none, np.full_like(branches, CAUTION), none])


def contrast(model: WordModel, steps: list[np.ndarray], target: np.ndarray, around: np.ndarray, noise: np.ndarray, shift: np.ndarray, above: tuple[list[int], np.ndarray, np.ndarray], branches: np.ndarray) -> None:
    """One AdaGrad step that tells true tokens from noise words, and sides of branches.

    ``around`` has a row for each distance, ``shift`` the log of how often each outcome is expected among the
    noise, and ``above`` the branches above the tokens' leaves by depth.  A row of ``branches`` has all that
    a step reads and changes: the branch itself, a zero, its squared slopes so far and its visits.
    """
    nearby = model.context.take(around, axis=0)
    sums = np.einsum("dij,dj->ij", nearby, model.weights)
    own, near, bias = model.outcomes.take(target, axis=0), model.outcomes.take(noise, axis=0), model.bias - shift
    true = 1 - sure(np.einsum("ij,ij->i", sums, own) + bias[target])
    false = -sure(sums @ near.T + bias[noise])
    to_sums = true[:, None] * own + false @ near
    counts, branch, side = above
    if counts:
        ahead = np.zeros((len(sums), SIZE + 2), np.float32)
        ahead[:, :SIZE], ahead[:, SIZE] = sums, 1
        order = np.argsort(branch)
        ranked = branch[order]
        first = np.flatnonzero(np.diff(ranked, prepend=-1))
        found, times, place = ranked[first], np.diff(first, append=len(order)), np.empty(len(order), np.int64)
        place[order] = np.repeat(np.arange(len(found)), times)
        held = branches.take(found, axis=0)
        values, step = held[:, : SIZE + 2], held[:, SIZE + 2 :]
        slopes, vectors = np.concatenate([ahead[:n] for n in counts]), values.take(place, axis=0)
        wrong = (side * sure(-side * np.einsum("ij,ij->i", slopes, vectors)))[:, None]
        slopes *= wrong
        vectors *= wrong
        for n, last in zip(counts, np.cumsum(counts).tolist(), strict=True):
            to_sums[:n] += vectors[last - n : last, :SIZE]
        slope = np.add.reduceat(slopes.take(order, axis=0).view(np.complex64), first, axis=0).view(np.float32)
        slope /= len(target)
        step += slope * slope
        step[:, -1] += times
        slope *= np.float32(RATE)
        slope /= np.sqrt(step + np.float32(1e-8))
        values += slope
        branches[found] = held
    by_key, to_outcomes = np.zeros((CONTEXT * (OUTCOMES + 1), SIZE), np.float32), np.zeros((OUTCOMES, SIZE), np.float32)
    add_rows(by_key, (around + np.arange(CONTEXT)[:, None] * (OUTCOMES + 1)).ravel(), np.tile(to_sums, (CONTEXT, 1)))
    to_context = np.einsum("dij,dj->ij", by_key.reshape(CONTEXT, -1, SIZE), model.weights)
    add_rows(to_outcomes, target, true[:, None] * sums)
    add_rows(to_outcomes, noise, false.T @ sums)
    to_bias = (np.bincount(target, true, OUTCOMES) + np.bincount(noise, false.sum(axis=0), OUTCOMES)).astype(np.float32)
    slopes = [to_context, np.einsum("dij,ij->dj", nearby, to_sums), to_outcomes, to_bias]
    for part, slope, step in zip(model.parts(), slopes, steps, strict=True):
        slope /= len(target)
        step += slope**2
        part += RATE * slope / np.sqrt(step + 1e-8)


def fit_word_model(docs: DataFrame, vocabulary: Vocabulary) -> WordModel:
    """Train in every task on every token of its part, then average by the number of tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = shared.value, TaskContext.get().partitionId()
        model, draw, seen = WordModel.start(known), np.random.default_rng(part), 0
        shift, steps = np.log(NOISE * known.odds).astype(np.float32), [np.full_like(p, 1e-4) for p in model.parts()]
        branches = with_steps(model.branches)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                hashes, classes, starts = tokens(split_words(texts))
                outcomes, leaves = known.find(hashes, classes)[2:]
                padded, places = pad(outcomes, starts)
                chosen = draw.permutation(len(places))
                for k in range(0, len(chosen), BATCH):
                    drawn = chosen[k : k + BATCH]
                    order, *above = known.trees.by_depth(leaves[drawn])
                    at = places[drawn[order]]
                    contrast(model, steps, padded[at], padded[at - 1 - np.arange(CONTEXT)[:, None]], draw.choice(OUTCOMES, NOISE, p=known.odds), shift, above, branches)
                seen += len(chosen)
        model.branches, visits = branches[:, : SIZE + 1], branches[:, -1]
        if seen:
            yield from (pa.RecordBatch.from_pylist([row], schema=BLOCK_TYPES) for row in pack_blocks(model.pack(WordModel.start(known), seen, visits), part))

    rows = materialise(docs.select("text").mapInArrow(run, BLOCK_SCHEMA), "word-models")
    total, start = sum_blocks(rows, "float32", rows.select("part").distinct().count()), WordModel.start(vocabulary)
    return start.average(total) if len(total) else start


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` with a model learnt from ``training`` (a table with the same columns).

    Returns ``<id_col>, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are the
    words between ASCII white space, A-Z in lower case, and one end per text; a null text has
    the end only.  ``base_score`` sums log10((c + 0.1) / (N + 0.1 (V + 1))) over tokens, and
    ``score`` is the model's log10 probability, in which all unseen words of a class are one
    outcome.  Ids must be unique.  Without any training row all tokens are one unseen outcome, which is sure.
    """
    learnt = training.select(F.col(text_col).alias("text"))
    counts = materialise(count_words(learnt), "word-counts")
    vocabulary = build_vocabulary(counts)
    if not len(vocabulary.hashes):
        words = F.size(F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
        none, sure = F.lit(0).cast("long"), F.lit(0.0)
        return docs.select(id_col, (words + 1).cast("long").alias("n_tokens"), none.alias("n_known"), none.alias("train_tokens"), sure.alias("base_score"), sure.alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, fit_word_model(learnt, vocabulary)))
    schema = T.StructType([docs.select(F.col(id_col).alias("id")).schema["id"], *T.StructType.fromDDL("n_tokens long, n_known long, base_score double, score double, rare array<struct<word long, outcome int, times int>>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, model), kinds = shared.value, to_arrow_schema(schema)
        base_logs = known.base_logs()
        for batch in batches:
            for first_row, texts in slices(batch.column(1)):
                hashes, classes, starts = tokens(split_words(texts))
                at, frequent, outcomes, leaves = known.find(hashes, classes)
                logs = model.log_odds(outcomes, leaves, known.trees, starts)
                base = np.where(frequent, base_logs[at], 0)
                sums = [np.add.reduceat(x, starts[:-1]) for x in (frequent.astype(np.int64), base, logs)]
                row = np.repeat(np.arange(len(texts)), np.diff(starts))[~frequent]
                order = np.lexsort((hashes[~frequent], row))
                row, word, outcome = row[order], hashes[~frequent][order], outcomes[~frequent][order]
                new = np.flatnonzero(np.diff(row, prepend=-1) | (np.diff(word, prepend=np.uint64(0)) != 0))
                rare = pa.StructArray.from_arrays([pa.array(word[new].view(np.int64)), pa.array(outcome[new].astype(np.int32)), pa.array(np.diff(new, append=len(row)).astype(np.int32))], fields=list(kinds.field("rare").type.value_type))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[new], np.arange(len(texts) + 1)).astype(np.int32)), rare)
                yield pa.record_batch([batch.column(0)[first_row : first_row + len(texts)], pa.array(np.diff(starts)), *map(pa.array, sums), lists.cast(kinds.field("rare").type)], schema=kinds)

    scored = materialise(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema), "word-scores")
    total, words = float(vocabulary.n_tokens), vocabulary.n_words
    c = F.coalesce("n", F.lit(0))

    def by_outcome(logs: list[float]) -> Column:
        return F.get(F.array(*map(F.lit, logs)), F.col("outcome"))

    rare = (
        scored.select("id", F.inline("rare"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy(F.col("id").alias("rare_id"))
        .agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
            F.sum(F.col("times") * F.log10((c + 0.1) / (total + 0.1 * (words + 1)))).alias("base"),
            F.sum(F.col("times") * F.when(F.col("n").isNull(), by_outcome(vocabulary.unseen_logs)).otherwise(by_outcome(vocabulary.known_logs) + F.log10("n"))).alias("logs"),
        )
    )
    return scored.join(rare, F.col("id") == F.col("rare_id"), "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("logs", F.lit(0.0))).alias("score"),
    )
