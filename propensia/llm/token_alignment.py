"""Which tokens of two tokenizers end together, and how often over a corpus.

Both vocabularies split texts before a space that follows another character and precedes a
letter, digit or underscore, so texts are cut there and each distinct piece is aligned once.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from propensia.llm.text import materialise, slices

#: Where both tokenizers split any text.
CUTS = re.compile(r"(?<=[^ ])(?= \w)")
#: Distinct pieces that a task remembers before it starts anew, and how many it tokenizes at a time.
REMEMBERED, LEARNT = 1 << 18, 1 << 13
#: Bytes of text that are aligned at a time; a longer text is aligned whole.
ALIGNED = 1 << 18
TOKENS = "n_a long, n_b long, groups string, links array<struct<a: int, b: int>>"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens of a tokenizer: their bytes and lengths, and their numbers as text with a mark behind."""

    def __init__(self, tokens: list[bytes], mark: str) -> None:
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens])
        self.names = np.array([f"{i}{end}" for end in (",", mark) for i in range(len(tokens))], object)


class Pieces:
    """Tokens of one tokenizer in many pieces, each piece after the other."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.ids, self.ends, self.counts = [np.zeros(0, np.int32)] * 3

    def add(self, pieces: list[bytes], ids: list[list[int]]) -> list[bool]:
        """Learn the tokens of more pieces, and tell which of these have the very bytes of their piece.

        The bytes of the tokens tell where they end, which holds for the pieces that they give back whole.
        """
        counts = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, counts.sum())
        until = np.append(0, np.cumsum(self.vocabulary.lengths[flat]))
        first = np.cumsum(counts) - counts
        ends = until[1:] - np.repeat(until[first], counts)
        self.ids, self.ends, self.counts = np.append(self.ids, flat), np.append(self.ends, ends.astype(np.int32)), np.append(self.counts, counts)
        whole = b"".join(map(self.vocabulary.tokens.__getitem__, flat.tolist()))
        return [whole[a:b] == piece for a, b, piece in zip(until[first].tolist(), until[first + counts].tolist(), pieces, strict=True)]

    def take(self, which: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the pieces ``which``, and where they end if these begin at ``starts``."""
        first, counts = (np.cumsum(self.counts) - self.counts)[which], self.counts[which]
        shift = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(first - shift, counts)
        return self.ids[at], self.ends[at] + np.repeat(starts, counts)


class Aligner:
    """A byte-level tokenizer (A) and one of word pieces (B), with all pieces seen so far."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a, self.b = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True
        letters, names = byte_letters(), [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        a_tokens = [bytes(letters[c] for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        b_tokens = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.vocabularies = Vocabulary(a_tokens, "|"), Vocabulary(b_tokens, ";")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes, self.kept = np.zeros(0, np.int64), np.zeros(0, bool)
        self.sides = [Pieces(v) for v in self.vocabularies]

    def learn(self, pieces: list[str]) -> None:
        """Tokenize pieces that were not seen before; the space that begins each is B's own."""
        a = self.a.encode_batch_fast(pieces, add_special_tokens=False)
        b = self.b.encode([piece[1:] for piece in pieces], num_threads=1)
        texts = [piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        kept = np.logical_and(self.sides[0].add(texts, [e.ids for e in a]), self.sides[1].add(texts, b))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.sizes, self.kept = np.append(self.sizes, sizes), np.append(self.kept, kept)

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of tokens of each text, its groups, the tokens that end them, and each text's first link."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [CUTS.split(" " + text) if text else [] for text in texts]
        new = list({piece: None for pieces in split for piece in pieces if piece not in self.known})
        for first in range(0, len(new), LEARNT):
            self.learn(new[first : first + LEARNT])
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        owner = np.repeat(np.arange(len(split)), list(map(len, split)))
        lost = np.zeros(len(split), bool)
        lost[owner[~self.kept[which]]] = True
        which, owner = which[~lost[owner]], owner[~lost[owner]]
        until = np.cumsum(self.sizes[which])
        bounds = np.append(0, until)[np.searchsorted(owner, np.arange(len(split) + 1))]
        (a, a_ends), (b, b_ends) = (side.take(which, until - self.sizes[which]) for side in self.sides)
        partner = np.searchsorted(b_ends, a_ends)
        a_last = b_ends[partner] == a_ends if len(a) else np.zeros(0, bool)
        b_last = np.zeros(len(b), bool)
        b_last[partner[a_last]] = True
        order = np.argsort(np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1]), kind="stable")
        names = [v.names[ids + len(v.tokens) * last] for v, ids, last in zip(self.vocabularies, (a, b), (a_last, b_last), strict=True)]
        words = np.concatenate(names)[order].tolist()
        cuts = [np.searchsorted(ends, bounds, "right") for ends in (a_ends, b_ends, a_ends[a_last])]
        places = (cuts[0] + cuts[1]).tolist()
        groups = ["".join(words[i:j])[:-1] for i, j in zip(places, places[1:], strict=False)]
        return [np.diff(cut) for cut in cuts[:2]], groups, a[a_last], b[b_last], cuts[2]


@functools.lru_cache(maxsize=1)
def load_aligner(byte_file: str, piece_file: str) -> Aligner:
    # Each task has one core; by default a tokenizer would start a thread for every core of the machine.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_file, piece_file)


def align_tokens(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_a, n_b, groups, links``: both tokenizers' tokens of a space and each text, aligned.

    ``folder`` (by default what TOKENIZER_DIR names) holds the vocabularies: A is byte_bpe_50k.json,
    B is piece_bpe_32k.model.  Names of special tokens in a text are ordinary text.  ``groups`` lists
    the shortest token sequences that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``; ``links`` holds
    the two tokens that end each group.  Null and empty texts have no tokens, nor have those that
    either tokenizer can't give back whole.  Every row is handled by itself, whatever its id.
    """
    schema = T.StructType([docs.select(F.col(id_col)).schema[0], *T.StructType.fromDDL(TOKENS).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where = folder or os.environ["TOKENIZER_DIR"]
        aligner, kinds = load_aligner(f"{where}/byte_bpe_50k.json", f"{where}/piece_bpe_32k.model"), to_arrow_schema(schema)
        for batch in batches:
            for first_row, texts in slices(batch.column(1), ALIGNED):
                counts, groups, a, b, cuts = aligner.align([text.decode("utf-8", "replace") for text in texts])
                links = pa.StructArray.from_arrays([pa.array(a), pa.array(b)], fields=list(kinds.field(4).type.value_type))
                links = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), links, type=kinds.field(4).type)
                yield pa.record_batch([batch.column(0).slice(first_row, len(texts)), *map(pa.array, counts), pa.array(groups), links], schema=kinds)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """``a, b, uses, is_best``: how often each pair of tokens is linked, and whether B's token has no better.

    Tokens that end together hold the same bytes at their end, so one is a tail of the other.  There
    are thus at most as many pairs as both vocabularies have bytes, however large the corpus is.
    """
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("uses"))
    most = F.max("uses").over(Window.partitionBy("b"))
    return pairs.withColumn("is_best", F.col("uses") == most)


def rate_alignments(docs: DataFrame, digest: Column | None = None, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_a, n_b, groups, n_links, n_best, count_sum``: alignments with their links rated by the corpus.

    ``count_sum`` adds up how often the corpus holds each link of a text, and ``n_best`` counts the
    links that are their B token's most frequent.  ``digest`` may replace ``groups`` before alignments
    are written to the scratch folder, where they are kept so that no text is tokenized twice.
    """
    aligned = align_tokens(docs, folder, id_col, text_col).withColumns(
        {"groups": F.col("groups") if digest is None else digest, "n_links": F.size("links").cast("long"), "row": F.monotonically_increasing_id()}
    )
    aligned = materialise(aligned, "alignments")
    rated = aligned.select("row", F.inline("links")).join(F.broadcast(count_links(aligned)), ["a", "b"])
    sums = rated.groupBy("row").agg(F.count_if("is_best").alias("n_best"), F.sum("uses").alias("count_sum"))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")]
    return aligned.drop("links").join(sums, "row", "left").select(F.col(id_col), "n_a", "n_b", "groups", "n_links", *counts)
