"""Corpus operators on small tables with odd rows, against plain versions of the same."""

import zlib

import numpy as np
import pytest

from propensia.llm.components import connected_components
from propensia.llm.decontaminate import benchmark_leaks, drop_leaks
from propensia.llm.language_id import Settings, fit_language_model, identify_language, train
from propensia.llm.line_dedup import remove_widespread_lines
from propensia.llm.ngram_join import keep_one_of_each, similar_groups
from propensia.llm.packing import load_encoder, pack_documents
from propensia.llm.quality import fit_quality_model, score_quality
from propensia.llm.sharding import assign_shards
from propensia.llm.text import split_words
from propensia.llm.url_templates import judge_urls
from propensia.llm.vector_tree import VectorTree, nearest_vectors
from propensia.llm.word_model import BATCH, CAUTION, CONTEXT, NOISE, OUTCOMES, RATE, SIZE, WordModel, WordTrees, contrast, score_texts, with_steps

ODD = ["", None, " \n\t ", "x", "Ünï cödé", "a " * 20_000]
WORDS = [a + b for a in "bcdfghklmn" for b in ("a", "ei", "or", "un", "ist", "o", "ul", "em", "ar", "it")]


def prose(draw, n, words=WORDS):
    return " ".join(draw.choice(words, n))


def table(spark, texts, **extra):
    """Texts with ids, a language and a source, and a column whose name operators use inside."""
    rows = [(i, t, "en", f"s{i % 7}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, count string")


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, ["x"]).limit(0)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_word_hashes_equal_exactly_for_equal_words():
    texts = [b"The the\nTHE", b"", b"a" * 600_000 + b" b", "é É".encode()]
    found = split_words(texts)
    assert found.bounds.tolist() == [0, 3, 3, 5, 7]
    assert len(set(found.hashes.tolist())) == 5
    assert found.hashes[0] == found.hashes[2]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 110)] + [(7, 7), (200, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{k: 100 for k in range(100, 110)}, 200: 200}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(spark, n, percent):
    draw, texts = np.random.default_rng(n), list(ODD)
    for size in (4, 30, 120, 150):
        base = prose(draw, size).split()
        for changes in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(base)
            for k in draw.integers(0, size, changes):
                copy[k] = str(draw.choice(WORDS))
            texts.append(" ".join(copy))
    sets = [shingles(t, n) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, n=n, percent=percent).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    if n == 5:
        kept = keep_one_of_each(docs)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_benchmark_items_are_found_verbatim_and_with_other_values(spark):
    # Questions made up for this test.
    item = "If Anna buys 12 apples for 3 dollars each and gives Anna 4 more, how many coins does she still need to pay in the end"
    other = item.replace("Anna", "Boris").replace("12", "57").replace("dollars", "euros")
    mixed = item.replace("Anna", "Boris", 1)
    draw = np.random.default_rng(1)
    texts = [*ODD, prose(draw, 40) + ". " + item + ". " + prose(draw, 10), other, mixed, prose(draw, 200)]
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    docs = table(spark, texts)
    got = {r.doc_id: (r.item_id, r.same_values) for r in benchmark_leaks(docs, items).collect()}
    assert got.keys() >= {6, 7} and got[6] == (1, True) and got[7] == (1, False)
    assert got.keys() <= {6, 7, 8}
    assert drop_leaks(docs, items).count() == len(texts) - len(got)
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_short_items_are_found_inside_long_documents(spark):
    draw = np.random.default_rng(8)
    items = spark.createDataFrame([(1, "Which river crosses the old town?")], "item_id long, text string")
    docs = table(spark, [f"{prose(draw, 40)}. Which river crosses the old town? {prose(draw, 40)}", prose(draw, 90), "which river crosses the old town", "the old town"])
    assert sorted(r.doc_id for r in benchmark_leaks(docs, items).collect()) == [0, 2]


def test_items_of_values_only_are_found_verbatim(spark):
    # Figures made up for this test.
    draw, item = np.random.default_rng(9), "12 14 19 23 31 48 57 60 72 85 91"
    items = spark.createDataFrame([(1, item), (2, "3 + 4 = 7")], "item_id long, text string")
    docs = table(spark, [f"{prose(draw, 30)} {item} {prose(draw, 30)}", item.replace("1", "2"), f"{prose(draw, 30)} 3 + 4 = 7", "3 + 5 = 8"])
    assert sorted((r.doc_id, r.item_id, r.same_values) for r in benchmark_leaks(docs, items).collect()) == [(0, 1, True), (2, 2, True)]


def test_lines_of_many_sites_stay_once(spark):
    texts = [*ODD, *(f"own line number {i}\n  Subscribe to our LETTER today\nshort" for i in range(14))]
    docs = table(spark, texts)
    got = {r.doc_id: r.text for r in remove_widespread_lines(docs, min_sites=7).collect()}
    assert {i: got[i] for i in range(7)} == dict(enumerate(texts[:7]))
    assert all(got[i] == f"own line number {i - 6}\nshort" for i in range(7, 20))
    assert {r.doc_id: r.text for r in remove_widespread_lines(docs, min_sites=8).collect()} == dict(enumerate(texts))


def test_shards_follow_the_key_and_grow_into_the_new_one_only(spark):
    rows = assign_shards(table(spark, [*ODD, *["same"] * 500])).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    assert [(r["size"], r.text_crc32) for r in sorted(rows, key=lambda r: r.doc_id)[:2]] == [(1, 0), (1, 0)]
    weights = assign_shards(table(spark, ["x"] * 2000), weights=(3.0, 1.0)).groupBy("shard").count().collect()
    assert {r.shard: round(r["count"] / 500) for r in weights} == {0: 3, 1: 1}


def test_packed_pieces_round_trip(spark):
    import os

    draw = np.random.default_rng(2)
    texts = [*ODD, *(prose(draw, int(n)) for n in draw.integers(1, 60, 60))]
    rows = pack_documents(table(spark, texts), capacity=64).collect()
    encoder, pieces, places = load_encoder(os.environ["TOKENIZER_DIR"]), {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = [*encoder.encode_ordinary(text or ""), 0], 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)]).tolist()
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= 1.03 * sum(r.length for r in rows) / 64 + 1


def test_language_model_on_unseen_texts(spark):
    draw = np.random.default_rng(3)
    kinds = {"aa": ["tha", "ing", "wor", "she"], "bb": ["été", "oui", "eau", "que"]}
    texts = [(k, prose(draw, 40, w)) for k, w in kinds.items() for _ in range(60)]
    rows = [(i, t, k) for i, (k, t) in enumerate(texts)] + [(900, None, "aa"), (901, "12 34 !", "aa"), (902, "tha ing", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 3 != 1"), settings=Settings(steps=60))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, model).collect()}
    assert sum(got[i][0] == k for i, (k, _) in enumerate(texts) if i % 3 == 1) >= 39
    assert got[900] == got[901] == ("und", 0.0) and got[902][0] == "aa"
    assert fit_language_model(docs.where("lang is null")) is None


def test_language_gradients_equal_differences():
    settings = Settings(steps=0, stretch=6, units=3)
    model = train([b"abcabc", b"xyzxyz"], ["a", "x"], settings)
    text, truth = np.array([[97, 120], [98, 121], [99, 122], [97, 120]], np.uint8), np.array([0, 1])

    def loss():
        scores = model._label(text)[0]
        return -np.log(scores[:, truth, [0, 1]].astype(float)).sum()

    traces = ([], [])
    scores, ahead, _ = model._label(text, traces)
    scores[:, truth, [0, 1]] -= 1
    by_state = model.ahead.learn(text, ahead, traces[0], model.out[:, :3].T @ scores)[1]
    for place in ((0, 0), (4, 1), (8, 2)):
        ends = []
        for step in (1e-2, -2e-2):
            model.ahead.of_state[place] += step
            ends.append(loss())
        model.ahead.of_state[place] += 1e-2
        assert by_state[place] == pytest.approx((ends[0] - ends[1]) / 2e-2, abs=2e-2)


def test_word_model_beats_counts_and_is_exact_about_them(spark):
    import math
    from collections import Counter

    draw = np.random.default_rng(4)
    texts = [*ODD, *(prose(draw, 80, WORDS[:50] if i % 2 else WORDS[50:]) + f" once{i}" for i in range(150))]
    docs = table(spark, texts)
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*(t or "").encode().lower().split(), b""])
    total, kinds = sum(counts.values()), len(counts)
    rows = sorted(score_texts(docs, docs.where("doc_id % 5 != 0")).collect(), key=lambda r: r.doc_id)
    for r, text in zip(rows, texts, strict=True):
        words = [*(text or "").encode().lower().split(), b""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words))
    unseen = [r for r in rows[6:] if r.doc_id % 5 == 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in rows)


def test_word_model_learns_from_every_token(spark):
    texts = [" ".join(WORDS[(i + k) % 30] for k in range(40)) for i in range(150)]
    docs = table(spark, texts).coalesce(1)
    rows = score_texts(docs, docs).collect()
    assert sum(r.score for r in rows) / sum(r.n_tokens for r in rows) > -0.9


def test_word_model_tells_apart_rare_words_of_one_class(spark):
    draw, common = np.random.default_rng(7), [*WORDS, *(w + "s" for w in WORDS)]
    rare = [c * 2 + "zq" for c in "abcdefghijklmnopqrst"]

    def text(first, second):
        return " ".join(f"{prose(draw, 22, common)} red {draw.choice(first)} {prose(draw, 2, common)} blue {draw.choice(second)}" for _ in range(4))

    texts = [text(rare[:10], rare[10:]) for _ in range(300)]
    swap = dict(zip(rare, rare[10:] + rare[:10], strict=True))
    swapped = [" ".join(swap.get(w, w) for w in t.split()) for t in texts]
    known, other = (score_texts(table(spark, t), table(spark, texts * 15)).agg({"score": "sum"}).first()[0] / 2400 for t in (texts, swapped))
    assert known > other + 0.05, (known, other)


def test_word_model_steps_along_the_slopes_of_the_plain_formula():
    draw = np.random.default_rng(6)
    trees = WordTrees.grow(np.repeat([0, 1, 2], [9, 4, 1]), draw.uniform(1, 9, 14))
    shapes = [(OUTCOMES + 1, SIZE), (CONTEXT, SIZE), (OUTCOMES, SIZE), (OUTCOMES,), (len(trees.bias), SIZE + 1)]
    start = [draw.normal(0, 0.5, shape).astype(np.float32) for shape in shapes]
    order, *above = trees.by_depth(leaves := draw.integers(0, 14, BATCH // 8))
    target, around, noise = draw.integers(0, 30, len(leaves)), draw.integers(0, 30, (CONTEXT, len(leaves))), draw.integers(0, 30, NOISE)
    shift = draw.normal(size=OUTCOMES).astype(np.float32)
    model, branches = WordModel(*(p.copy() for p in start)), with_steps(start[-1])
    contrast(model, [np.full_like(p, 1e-4) for p in start[:-1]], target, around, noise, shift, above, branches)

    context, weights, outcomes, bias, plain = (p.astype(np.float64) for p in start)
    slopes, visits = [np.zeros(shape) for shape in shapes], np.zeros(len(plain))
    for t, leaf in enumerate(leaves[order]):
        sums = (context[around[:, t]] * weights).sum(axis=0)
        to_sums = np.zeros(SIZE)
        for outcome, true in [(target[t], 1), *((n, 0) for n in noise)]:
            wrong = true - 1 / (1 + np.exp(shift[outcome] - bias[outcome] - sums @ outcomes[outcome]))
            to_sums += wrong * outcomes[outcome]
            slopes[2][outcome] += wrong * sums
            slopes[3][outcome] += wrong
        for branch, side in zip(*trees.above(np.array([leaf]))[1:], strict=True):
            wrong = side / (1 + np.exp(side * (np.append(sums, 1) @ plain[branch])))
            to_sums += wrong * plain[branch, :SIZE]
            slopes[4][branch] += wrong * np.append(sums, 1)
            visits[branch] += 1
        np.add.at(slopes[0], around[:, t], to_sums * weights)
        slopes[1] += context[around[:, t]] * to_sums
    assert (branches[:, -1] == visits).all() and visits.any()
    for part, before, slope, begun in zip([*model.parts(), branches[:, : SIZE + 1]], start, slopes, [1e-4] * 4 + [CAUTION], strict=True):
        slope /= len(leaves)
        np.testing.assert_allclose(part, before + RATE * slope / np.sqrt(begun + slope**2 + 1e-8), atol=1e-4)


def test_quality_on_documents_without_a_label(spark):
    draw = np.random.default_rng(5)
    texts = [prose(draw, 60) if i % 3 else " | ".join(draw.choice(WORDS, 40)) + " $$$" for i in range(300)] + ODD
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels, labels["quality"] == 1)
    got = {r.doc_id: r for r in score_quality(docs, model).collect()}
    assert len(got) == len(texts)
    assert sum(got[i].keep == (i % 3 > 0) for i in range(1, 300, 2)) >= 145


def test_urls_follow_rules_then_templates(spark):
    rules = [("com", "/", "allow"), ("spam.com", "/ads/", "block")]
    urls = [f"http://Spam.com/ads/{i}" for i in range(30)] + [f"https://a.com/news/{i}?x" for i in range(30)]
    urls += ["http://b.org/ads/7", "http://b.org/news/7", None, "no url", "http://b.org", "http://spam.com/ads"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert got[0] == ("spam.com", "/ads/0", "spam.com/ads/", "block") and got[30] == ("a.com", "/news/0", "com/", "allow")
    assert got[60] == ("b.org", "/ads/7", None, "block") and got[61][3] == "allow"
    assert got[62][:3] == got[63][:3] == ("", "", None) and got[64][:2] == ("b.org", "") and got[65][2] == "com/"


@pytest.mark.parametrize("sections", [3, 30])
def test_verdicts_on_a_section_do_not_depend_on_the_number_of_others(spark, sections):
    rules = [("net", "/es/", "block"), ("net", "/fr/", "block"), ("com", "/", "allow")]
    urls = [f"http://a.net/{s}/{i}" for s in ("en", "es", "fr", *(f"part{k}x" for k in range(sections))) for i in range(10)]
    urls += [f"http://b.com/en/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(30)] == ["allow"] * 10 + ["block"] * 20


def test_nearest_vectors_reach_the_wanted_recall(spark):
    draw = np.random.default_rng(6)
    points = draw.normal(size=(1500, 12)) + draw.integers(-2, 3, (1500, 1))
    points[:400] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9000, None), (9001, [0.0] * 12), (9002, [float("nan")] * 12), (9003, [None] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), neighbours=10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 50):
        scores = points @ points[q]
        scores[q] = -np.inf
        assert [k for k, _, _ in sorted(found[q])] == list(range(1, 11))
        hits += sum(s >= np.sort(scores)[-10] - 1e-9 for _, _, s in found[q])
    assert len(found) == 30 and hits >= 0.9 * 300
    few = vectors.where("vec_id < 3")
    assert nearest_vectors(few, few).count() == 6


def test_queries_that_visit_many_leaves_are_not_copied_for_each():
    points = np.random.default_rng(3).normal(size=(4000, 32))
    tree = VectorTree(points, 20, 0.97)
    tree.fill(tree.sizes * 1000)
    visited = tree.best_leaves(points[:50]).sum(axis=1)
    assert visited.min() > 200 and tree.best_shelves(points[:50]).sum(axis=1).max() <= 80


def test_empty_tables_give_empty_results(spark, empty):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [similar_groups(empty), remove_widespread_lines(empty), assign_shards(empty), pack_documents(empty), nearest_vectors(vectors, vectors)]
    results.append(judge_urls(spark.createDataFrame([], "page_id long, url string"), [("com", "/", "allow")]))
    assert [r.count() for r in results] == [0] * len(results)
