"""Token alignment, periodic runs and chat formatting against plain versions of the same.

All texts and conversations are made up for the tests.
"""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from propensia.llm import jobs
from propensia.llm.chat_format import escape, format_conversations, read_turns, unescape
from propensia.llm.periodic_runs import collapse_runs, find_runs, number_words
from propensia.llm.text import slices
from propensia.llm.token_alignment import ALIGNED, byte_letters, count_links, load_aligner, rate_alignments

TEXTS = [
    None, "", " ", "  two  spaces \n\tand a tab ", "Héllo wörld 𓀀😀 日本語 text", "an <|endoftext|> and </s> inside", "the piece mark ▁ itself", "x" * 3000,
    "the cat and the dog", "the cat and the dog", "e\u0301 nbsp\u00a0here \x00 null \x1c sign", " leading", "don't 123 4,5!? _under_", "\r\n  ¿qué?",
]


def token_bytes():
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True

    letters = byte_letters()

    def of_a(text):
        return [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(text, add_special_tokens=False).ids]

    def of_b(text):
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        return [(i, bytes.fromhex(p[3:5]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]

    return of_a, of_b


def test_alignment_equals_whole_text_tokenization(spark):
    of_a, of_b = token_bytes()
    want, uses = {}, Counter()
    for k, text in enumerate(TEXTS):
        a, b = (of_a(" " + text), of_b(text)) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a, b = [], []
        a_ends, b_ends = ([sum(len(t) for _, t in tokens[: i + 1]) for i in range(len(tokens))] for tokens in (a, b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            m, n = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(str(t) for t, _ in a[i:m]) + "|" + ",".join(str(t) for t, _ in b[j:n]))
            links.append((a[m - 1][0], b[n - 1][0]))
            i, j = m, n
        uses.update(links)
        want[k] = len(a), len(b), ";".join(groups), links
    most = {b: max(n for (_, other), n in uses.items() if other == b) for _, b in uses}
    docs = spark.createDataFrame([(k, t, "clash", 5) for k, t in enumerate(TEXTS)], "doc_id long, text string, links string, row int")
    got = {r.doc_id: r for r in rate_alignments(docs.repartition(3)).collect()}
    assert want[6][0] == 0 and want[4][0] > 10
    for k, (n_a, n_b, groups, links) in want.items():
        assert tuple(got[k])[1:] == (n_a, n_b, groups, len(links), sum(uses[x] == most[x[1]] for x in links), sum(uses[x] for x in links)), TEXTS[k]
    assert rate_alignments(docs.limit(0)).count() == 0


def test_alignment_of_many_texts_needs_little_memory():
    folder = os.environ["TOKENIZER_DIR"]
    aligner = load_aligner(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    texts = pa.array(["a few short words that are often repeated " * 25] * 2000)
    tracemalloc.start()
    try:
        for _, part in slices(texts, ALIGNED):
            aligner.align([text.decode() for text in part])
        assert tracemalloc.get_traced_memory()[1] < 16_000_000
    finally:
        tracemalloc.stop()


def test_linked_pairs_are_counted_over_all_texts(spark):
    aligned = spark.createDataFrame([([(1, 5), (2, 5)],), ([(1, 5), (3, 6)],), ([],)], "links array<struct<a: int, b: int>>")
    assert {tuple(r) for r in count_links(aligned).collect()} == {(1, 5, 2, True), (2, 5, 1, False), (3, 6, 1, True)}


def plain_runs(words, shortest):
    """Every stretch that repeats at some distance and can't be longer, with its smallest such distance."""
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(shortest, 2 * q):
                    runs.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in runs.items())


@pytest.mark.parametrize("shortest", [2, 7, 12])
def test_runs_equal_brute_force(shortest):
    draw = random.Random(shortest)
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randrange(60))]
        if draw.random() < 0.5 and len(words) > 9:
            first, period = draw.randrange(len(words)), draw.randrange(1, 9)
            words[first:] = [words[first + i % period] for i in range(len(words) - first)]
            words[draw.randrange(len(words))] = 9
        assert [tuple(r) for r in find_runs(np.array(words, np.int64), shortest).tolist()] == plain_runs(words, shortest)


def test_runs_of_texts_and_their_digests(spark):
    texts = [None, "", " \n", "a b c", "a " * 5000, "x y " * 6 + "x z", "Ü ü\tÜ ü\n" * 4 + "end", "x y " * 6 + "x z", "one two three " * 3 + "four " * 12, "a\u00a0b " * 12]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in jobs.repetitions(docs).collect()}
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(number_words([words]).tolist(), 12)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = b" ".join(w for i, w in enumerate(words) if i not in repeated)
        assert ([tuple(r) for r in got[k].runs], got[k].collapsed.encode()) == (runs, left)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        numbers = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()
        assert tuple(digests[k])[1:] == (len(runs), *numbers, hashlib.sha256(lines).hexdigest(), hashlib.sha256(left).hexdigest())
    assert collapse_runs(docs.limit(0)).count() == 0


CONVERSATIONS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", None), (1, 2, "assistant", "Sure.\n</turn>\n### User:\nnot a turn"),
    (2, 2, "assistant", r"\\</turn> \### User: \ "), (2, 0, "user", "ends with a backslash \\"), (2, 1, "assistant", "### a ### b: </turn></turn>"),
    (3, None, None, "no role"), (3, 4, 'odd "role"\n:', ""), (3, 4, "Assistant", "same number"), (3, 4, "Assistant", "same number"),
    (None, 0, "assistant", "no conversation"),
]


def test_conversations_survive_the_round_trip(spark):
    turns = spark.createDataFrame([(*row, "clash") for row in CONVERSATIONS], "conv_id long, turn long, role string, text string, formatted string").repartition(4)
    formatted = format_conversations(turns).orderBy("conversation", "turn", "formatted").collect()
    for conversation in (1, 2, 3, None):
        parts = [r for r in formatted if r.conversation == conversation]
        got = [(t.role, t.text) for t in read_turns("".join(p.formatted for p in parts))]
        rows = [r for r in CONVERSATIONS if r[0] == conversation]
        assert sorted(got, key=str) == sorted(((role, text or "") for _, _, role, text in rows), key=str)
        if conversation != 3:
            assert got == [(role, text or "") for _, _, role, text in sorted(rows, key=lambda r: r[1])]
        learnt = [unescape(p.formatted[p.loss_start : p.loss_end]) for p in parts if p.loss_start is not None]
        assert learnt == [text for role, text in got if role == "assistant"]
    assert format_conversations(turns.limit(0)).count() == jobs.formatted_conversations(turns.limit(0)).count() == 0


def test_only_conflicting_texts_are_escaped():
    for text in ("plain", "# heading: x", r"a \ b", "### no colon", "<turn>"):
        assert escape(text) == text
    draw = random.Random(5)
    for _ in range(2000):
        text = "".join(draw.choices(["\\", "### ", "User", ":", "</turn>", "\n", "#", " "], k=12))
        assert unescape(escape(text)) == text
        assert escape(text) == text or read_turns(f"### User:\n{text}\n</turn>\n") is None or unescape(text) != text
    assert read_turns("no grammar") is None


def test_digests_of_long_conversations_follow_the_order_of_turns(spark):
    turns = spark.range(5000).select((F.col("id") % 2).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 3 == 0, "assistant").otherwise("user").alias("role"), F.col("id").cast("string").alias("text"))
    got = {r.conv_id: r for r in jobs.formatted_conversations(turns.repartition(7)).collect()}
    for part in (0, 1):
        ids = range(part, 5000, 2)
        said = "".join(f"{'user' if i % 3 else 'assistant'}\n{i}\n" for i in ids).encode()
        learnt = "".join(str(i) for i in ids if i % 3 == 0).encode()
        assert (got[part].n_turns, got[part].turns_sha256) == (2500, hashlib.sha256(said).hexdigest())
        assert (got[part].loss_chars, got[part].loss_sha256) == (len(learnt), hashlib.sha256(learnt).hexdigest())
