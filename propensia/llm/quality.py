"""Quality of documents by co-training two classifiers that see different things.

One sees the words of a text, the other what is known about the page: source, language, and
the shape of its lines and signs.  In each round both label the documents they are surest
about for each other.  In the end their calibrated scores are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from propensia.llm.text import mix, slices, split_words

#: Labelled documents learnt from, and others that the classifiers may label for each other.
LABELLED, UNLABELLED = 12_000, 6_000
#: Features of each view, as a power of two for words.
WORD_BITS, PAGE_BINS = 18, 1 << 12
ROUNDS, SHARE, STEPS = 3, 0.15, 40
#: Documents added to each word's count, split like the classes, so that rare words say little.
SMOOTHING = 30
#: Words are letters and digits; signs between them belong to the page's shape.
NO_WORD = ~np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
LINE, CAPITAL, DIGIT, SPACE = (np.isin(np.arange(256), list(x)) for x in (b"\n", bytes(range(65, 91)), b"0123456789", b" \t\r\n"))

Sparse = tuple[np.ndarray, np.ndarray]


def word_features(texts: list[bytes]) -> Sparse:
    """Each text's distinct hashed words, and where each text's begin."""
    found = split_words(texts, NO_WORD)
    rows = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    both = np.unique((rows << WORD_BITS) | (found.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    return (both & ((1 << WORD_BITS) - 1)).astype(np.int32), np.searchsorted(both >> WORD_BITS, np.arange(len(texts) + 1))


def page_features(texts: list[bytes], pages: list[list[str]]) -> Sparse:
    """Bins of what the page says about itself and of the shares of kinds of signs, one column each."""
    data, sizes = np.frombuffer(b"".join(texts) + b" ", np.uint8), np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)

    def share(of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(of[data])])
        return (total[ends] - total[ends - sizes]) / np.maximum(sizes, 1)

    shares = [share(k) for k in (LINE, CAPITAL, DIGIT, SPACE, NO_WORD & ~SPACE)]
    columns = [np.log2(sizes + 1).astype(int), *((20 * np.sqrt(s)).astype(int) for s in shares)]
    said = np.array([[zlib.crc32(part.encode()) for part in page] for page in pages], np.uint64)
    bins = [mix(np.uint64(1 + k) * np.uint64(1 << 32) + c.astype(np.uint64)) for k, c in enumerate(columns)]
    every = np.column_stack([*bins, *(mix(said[:, k] + np.uint64(k)) for k in range(said.shape[1]))]) % np.uint64(PAGE_BINS)
    return every.astype(np.int32).ravel(), np.arange(len(texts) + 1) * every.shape[1]


@dataclass
class View:
    """A logistic classifier over sparse 0/1 features, with a calibration of its scores.

    If ``by_contrast``, features count by the square of their log ratio between the classes.
    A few telling words then outweigh the many others of a long text.
    """

    weights: np.ndarray
    by_contrast: bool = False
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, features: Sparse) -> np.ndarray:
        columns, starts = features
        sums = np.concatenate([[0], np.cumsum(self.weights[columns], dtype=np.float64)])
        return (sums[starts[1:]] - sums[starts[:-1]]) / np.sqrt(np.maximum(np.diff(starts), 1)) + self.bias

    def score(self, features: Sparse) -> np.ndarray:
        return self.slope * self.raw(features) + self.shift

    def learn(self, features: Sparse, truth: np.ndarray, sure: np.ndarray) -> None:
        """AdaGrad steps on all rows with weight ``sure``, both classes weighing the same."""
        columns, starts = features
        rows, scale = np.repeat(np.arange(len(truth), dtype=np.int32), np.diff(starts)), 1 / np.sqrt(np.maximum(np.diff(starts), 1))
        value = self._contrast(columns, rows, truth, sure) if self.by_contrast else np.ones(len(self.weights))
        sure = sure * np.where(truth == 1, 0.5 / max(sure[truth == 1].sum(), 1e-9), 0.5 / max(sure[truth == 0].sum(), 1e-9))
        own, self.bias = np.full(len(value), float(self.by_contrast)), 0.0
        steps, bias_steps = np.full(len(value), 1e-12), 1e-12
        for _ in range(STEPS):
            self.weights = (own * value).astype(np.float32)
            wrong = sure * (truth - sigmoid(self.raw(features)))
            slope = np.bincount(columns, (wrong * scale)[rows], len(value)) * value - 1e-6 * own
            steps += slope**2
            bias_steps += wrong.sum() ** 2
            own += 0.5 * slope / np.sqrt(steps)
            self.bias += 0.5 * wrong.sum() / np.sqrt(bias_steps)
        self.weights = (own * value).astype(np.float32)

    def _contrast(self, columns: np.ndarray, rows: np.ndarray, truth: np.ndarray, sure: np.ndarray) -> np.ndarray:
        """Squared log ratio of each feature's shares of both classes, with its sign."""
        logs, total = [], max(sure.sum(), 1e-9)
        for kind in (0, 1):
            held = sure * (truth == kind)
            size = max(held.sum(), 1e-9)
            logs.append(np.log((np.bincount(columns, held[rows], len(self.weights)) + SMOOTHING * size / total) / size))
        ratio = logs[1] - logs[0]
        return ratio * np.abs(ratio)

    def calibrate(self, raw: np.ndarray, truth: np.ndarray) -> None:
        """Platt scaling by Newton steps on scores of rows that weren't learnt from."""
        x, w = np.column_stack([raw, np.ones_like(raw)]), np.array([1.0, 0.0])
        for _ in range(25):
            p = sigmoid(x @ w)
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2
            w = w + np.linalg.solve(curve, x.T @ (truth - p) - 1e-2 * (w - [1, 0]))
        self.slope, self.shift = max(float(w[0]), 0.0), float(w[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def take(features: Sparse, rows: np.ndarray) -> Sparse:
    columns, starts = features
    sizes = np.diff(starts)[rows]
    ends = np.cumsum(sizes)
    return columns[np.repeat(starts[rows] - ends + sizes, sizes) + np.arange(sizes.sum())], np.concatenate([[0], ends])


@dataclass
class QualityModel:
    """Both views and the share of good documents among the labelled ones."""

    words: View
    page: View
    good: float

    def probability(self, texts: list[bytes], pages: list[list[str]]) -> np.ndarray:
        """Both views' evidence added up, with the common share of good documents counted once."""
        return sigmoid(self.words.score(word_features(texts)) + self.page.score(page_features(texts, pages)) - np.log(self.good / (1 - self.good)))


def joined(parts: list[bytes]) -> Sparse:
    """Packed features of single documents as those of all together."""
    return np.frombuffer(b"".join(parts), np.int32), np.cumsum([0, *(len(p) // 4 for p in parts)])


def co_train(features: list[Sparse], labels: list[int | None]) -> QualityModel:
    """Learn from labelled documents; the views label the others (None) for each other over rounds."""
    views = [View(np.zeros(1 << WORD_BITS, np.float32), by_contrast=True), View(np.zeros(PAGE_BINS, np.float32))]
    given = np.array([-1 if x is None else x for x in labels])
    known = np.flatnonzero(given >= 0)
    checked = known[::4]
    truths = [np.where(np.isin(np.arange(len(given)), checked), -1, given) for _ in views]
    good = float(np.clip(given[known].mean(), 0.01, 0.99))
    for _ in range(ROUNDS + 1):
        for view, own, truth in zip(views, features, truths, strict=True):
            rows = np.flatnonzero(truth >= 0)
            view.learn(take(own, rows), truth[rows], np.where(given[rows] >= 0, 1.0, 0.3))
            view.calibrate(view.raw(take(own, checked)), given[checked])
        for k, (view, own) in enumerate(zip(views, features, strict=True)):
            open_rows = np.flatnonzero((given < 0) & (truths[1 - k] < 0))
            p = sigmoid(view.score(take(own, open_rows)))
            count = int(SHARE * len(open_rows))
            for value, order in ((1, np.argsort(-p)), (0, np.argsort(p))):
                chosen = order[: max(1, int(count * (good if value else 1 - good)))]
                sure = chosen[(p[chosen] if value else 1 - p[chosen]) > 0.95]
                truths[1 - k][open_rows[sure]] = value
    return QualityModel(*views, good)


def _page(columns: tuple[str, ...]) -> Column:
    return F.array(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns)).cast("array<string>")


def _packed_features(docs: DataFrame) -> DataFrame:
    """``id, good, words, page``: each document's features of both views, computed where its text lies."""
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL("good int, words binary, page binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                here = batch.slice(first, len(texts))
                views = word_features(texts), page_features(texts, here.column(2).to_pylist())
                packed = [pa.array([columns[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary()) for columns, starts in views]
                yield pa.record_batch([here.column(0), here.column(3), *packed], schema=kinds)

    return docs.select("id", "text", "page", "good").mapInArrow(run, schema)


def fit_quality_model(docs: DataFrame, labels: DataFrame, good: Column, id_col: str = "doc_id", text_col: str = "text", page_cols: tuple[str, ...] = ("source", "lang"), unlabelled: int = UNLABELLED) -> QualityModel | None:
    """Train on at most LABELLED rows with a label and ``unlabelled`` without, chosen by a hash of the id.
    Their features are computed in tasks; only those reach Spark's driver, where the views learn.

    ``good`` is a condition on the columns of ``labels``; where it is null, the row has no label.
    Without labels of both kinds there is nothing to learn and no model.
    """
    known = labels.select(F.col(id_col).alias("label_id"), good.cast("int").alias("good")).where("good is not null").groupBy("label_id").agg(F.min("good").alias("good"))
    n_known, n_docs = known.count(), docs.count()
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    every = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _page(page_cols).alias("page"))
    wanted = known.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) / 1_000_000 * n_known < LABELLED)
    some = every.join(wanted, F.col("id") == F.col("label_id")).select("id", "text", "page", "good")
    others = every.where(share * n_docs < unlabelled).join(known, F.col("id") == F.col("label_id"), "left_anti").select("id", "text", "page", F.lit(None).cast("int").alias("good"))
    rows = sorted(_packed_features(some.unionByName(others)).collect(), key=lambda r: (r.id is not None, r.id))
    given = [r.good for r in rows]
    if len(set(given) - {None}) < 2:
        return None
    return co_train([joined([r.words for r in rows]), joined([r.page for r in rows])], given)


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text", page_cols: tuple[str, ...] = ("source", "lang"), least: float = 0.5) -> DataFrame:
    """``<id_col>, score, keep``: how probably each whole document is good, and whether that is ``least`` or more.

    A null text is judged like an empty one.  Equal rows get equal scores.  Without a model, every score is 0.5.
    """
    schema = T.StructType([docs.select(F.col(id_col).alias("id")).schema["id"], *T.StructType.fromDDL("score double, keep boolean").fields])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                pages = batch.column(2)[first : first + len(texts)].to_pylist()
                p = shared.value.probability(texts, pages) if shared.value else np.full(len(texts), 0.5)
                yield pa.record_batch([batch.column(0)[first : first + len(texts)], pa.array(p), pa.array(p >= least)], schema=kinds)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _page(page_cols).alias("page")).mapInArrow(run, schema).withColumnRenamed("id", id_col)
