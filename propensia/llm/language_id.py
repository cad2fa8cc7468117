"""Language of documents, read byte by byte by a bidirectional gated recurrent network.

Two layers of gated units read each stretch of text forwards and backwards.  Together they
give every position a probability for each language; a document's is the mean over its
positions.  The network is trained by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from propensia.llm.text import slices

#: Language of a text without letters.
UNDETERMINED = "und"


@dataclass
class Settings:
    """Bounds and sizes of the training run."""

    texts_per_language: int = 400
    stretches_per_text: int = 4
    stretch: int = 64
    units: int = 8
    steps: int = 150
    batch: int = 256
    rate: float = 0.02
    seed: int = 7


@dataclass
class Reader:
    """One direction of the network: three gates for each unit, with values per byte.

    Gates use x / (1 + |x|), which is shaped like tanh but much cheaper.
    """

    of_byte: np.ndarray  # gates x 256
    of_state: np.ndarray  # gates x units

    def read(self, text: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte of ``text`` (position x stretch), as position x unit x stretch."""
        units = self.of_state.shape[1]
        states = np.zeros((len(text) + 1, units, text.shape[1]), np.float32)
        for t, codes in enumerate(text):
            own, old = np.take(self.of_byte, codes, axis=1), states[t]
            fed = self.of_state @ old
            gates = own[: 2 * units] + fed[: 2 * units]
            gates /= 1 + np.abs(gates)
            gates += 1
            gates *= 0.5
            keep, use = gates[:units], gates[units:]
            new = own[2 * units :] + use * fed[2 * units :]
            new /= 1 + np.abs(new)
            np.add(new, keep * (old - new), out=states[t + 1])
            if trace is not None:
                trace.append((keep, use, new, fed[2 * units :]))
        return states

    def learn(self, text: np.ndarray, states: np.ndarray, trace: list, towards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both tables, from those of the states, back through time."""
        units = self.of_state.shape[1]
        by_byte, by_state, later = np.zeros_like(self.of_byte), np.zeros_like(self.of_state), 0
        hot = np.zeros((256, text.shape[1]), np.float32)
        every = np.arange(text.shape[1])
        for t in range(len(text) - 1, -1, -1):
            keep, use, new, fed = trace[t]
            due = towards[t] + later
            new_in = due * (1 - keep) * (1 - np.abs(new)) ** 2
            keep_in = due * (states[t] - new) * 0.5 * (1 - np.abs(2 * keep - 1)) ** 2
            use_in = new_in * fed * 0.5 * (1 - np.abs(2 * use - 1)) ** 2
            own = np.concatenate([keep_in, use_in, new_in])
            to_state = np.concatenate([keep_in, use_in, new_in * use])
            hot[text[t], every] = 1
            by_byte += own @ hot.T
            hot[text[t], every] = 0
            by_state += to_state @ states[t].T
            later = due * keep + self.of_state.T @ to_state
        return by_byte, by_state


@dataclass
class LanguageModel:
    """Both readers and the layer that names a language at each position."""

    languages: list[str]
    ahead: Reader
    back: Reader
    out: np.ndarray  # languages x (2 units + 1)
    stretch: int = field(default=64)

    def _label(self, text: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, ...]:
        ahead = self.ahead.read(text, traces and traces[0])
        back = self.back.read(text[::-1], traces and traces[1])
        units = ahead.shape[1]
        scores = self.out[:, :units] @ ahead[1:] + self.out[:, units:-1] @ back[:0:-1] + self.out[:, -1:]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, ahead, back

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """For each whole text, the mean of its positions' language probabilities."""
        sizes = np.array([len(t) for t in texts])
        parts = -(-sizes // self.stretch)
        firsts = np.concatenate([[0], np.cumsum(parts)])
        codes = np.frombuffer(b"".join(t.ljust(n, b"\0") for t, n in zip(texts, (parts * self.stretch).tolist(), strict=True)), np.uint8).reshape(-1, self.stretch)
        sums = np.zeros((len(self.languages), len(codes)), np.float64)
        for k in range(0, len(codes), 1024):
            some = np.ascontiguousarray(codes[k : k + 1024].T)
            scores, _, _ = self._label(some)
            sums[:, k : k + 1024] = (scores * (some > 0)[:, None]).sum(axis=0)
        total = np.concatenate([np.zeros((len(sums), 1)), np.cumsum(sums, axis=1)], axis=1)
        pooled = total[:, firsts[1:]] - total[:, firsts[:-1]]
        return (pooled / np.maximum(pooled.sum(axis=0), 1e-9)).T


def train(texts: list[bytes], languages: list[str], settings: Settings) -> LanguageModel:
    """Fit the network to stretches of text of known language, by Adam steps on equal shares of languages."""
    draw, names = np.random.default_rng(settings.seed), sorted(set(languages))
    codes = np.stack([np.frombuffer(t[: settings.stretch].ljust(settings.stretch, b"\0"), np.uint8) for t in texts])
    truth = np.array([names.index(x) for x in languages])
    rows = [np.flatnonzero(truth == k) for k in range(len(names))]
    u = settings.units

    def reader() -> Reader:
        return Reader(draw.normal(0, 0.5, (3 * u, 256)).astype(np.float32), draw.normal(0, 0.3, (3 * u, u)).astype(np.float32))

    model = LanguageModel(names, reader(), reader(), draw.normal(0, 0.3, (len(names), 2 * u + 1)).astype(np.float32), settings.stretch)
    weights = [model.ahead.of_byte, model.ahead.of_state, model.back.of_byte, model.back.of_state, model.out]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, settings.steps + 1):
        chosen = np.concatenate([draw.choice(r, settings.batch // len(names) + 1) for r in rows])
        text, traces = np.ascontiguousarray(codes[chosen].T), ([], [])
        scores, ahead, back = model._label(text, traces)
        scores[:, truth[chosen], np.arange(len(chosen))] -= 1
        scores *= (text > 0)[:, None] / np.float32(text.size)
        to_out = np.concatenate([np.einsum("tln,tun->lu", scores, ahead[1:], optimize=True), np.einsum("tln,tun->lu", scores, back[:0:-1], optimize=True), scores.sum(axis=(0, 2))[:, None]], axis=1)
        slopes = [
            *model.ahead.learn(text, ahead, traces[0], model.out[:, :u].T @ scores),
            *model.back.learn(text[::-1], back, traces[1], (model.out[:, u:-1].T @ scores)[::-1]),
            to_out,
        ]
        rate = settings.rate * min(1, 2 * (1 - step / (settings.steps + 1)))
        for weight, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", settings: Settings | None = None) -> LanguageModel | None:
    """Train on at most ``texts_per_language`` texts of each language and a few stretches of each text.

    The sample is chosen by a hash of the text, and equal texts of a language count once, so copies
    crowd out no other text.  Stretches are cut before anything is shuffled.  Rows without language or
    text teach nothing; None if there are no others.
    """
    settings = settings or Settings()
    known = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and length(text) > 0")
    places = F.sequence(F.lit(0), F.lit(settings.stretches_per_text - 1))

    def stretch(k: Column) -> Column:
        start = F.pmod(F.xxhash64("text", k), F.greatest(F.length("text") - settings.stretch, F.lit(1))) + 1
        return F.substring("text", start.cast("int"), F.lit(settings.stretch))

    once = known.select("lang", F.xxhash64("text").alias("draw"), F.transform(places, stretch).alias("stretches")).dropDuplicates(["lang", "draw"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    found = once.withColumn("place", place).where(F.col("place") <= settings.texts_per_language).orderBy("lang", "place")
    pairs = [(s.encode(), row.lang) for row in found.toLocalIterator() for s in row.stretches]
    return train([p[0] for p in pairs], [p[1] for p in pairs], settings) if pairs else None


def identify_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, lang_pred, score``: each whole text's language and its probability from 0 to 1.

    A null text, or one without any letter, gets ``und`` and 0.  Equal texts get equal answers;
    a tie goes to the language that sorts first.  Without a model, every text gets ``und``.
    """
    if model is None:
        return docs.select(id_col, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = T.StructType([docs.select(F.col(id_col).alias("id")).schema["id"], *T.StructType.fromDDL("lang_pred string, score double").fields])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, kinds = shared.value, to_arrow_schema(schema)
        for batch in batches:
            for first, held in slices(batch.column(1)):
                odds, letters = reader.probabilities(held), batch.column(2)[first : first + len(held)].to_pylist()
                best = odds.argmax(axis=1)
                names = [reader.languages[k] if ok else UNDETERMINED for k, ok in zip(best.tolist(), letters, strict=True)]
                scores = np.where(letters, odds[np.arange(len(best)), best], 0.0).clip(0, 1)
                yield pa.record_batch([batch.column(0)[first : first + len(held)], pa.array(names, kinds.field(1).type), pa.array(scores)], schema=kinds)

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), has_letter.alias("has_letter")).mapInArrow(run, schema).withColumnRenamed("id", id_col)
