"""Corpus operators on repeated texts, many siblings, special names and empty tables.  All rows are made up."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from propensia.llm import jobs
from propensia.llm.language_id import Settings, fit_language_model, identify_language
from propensia.llm.packing import pack_documents
from propensia.llm.quality import fit_quality_model, score_quality
from propensia.llm.url_templates import judge_urls
from propensia.llm.vector_tree import nearest_vectors
from propensia.llm.word_model import score_texts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_copies_of_one_text_leave_room_for_every_language(spark):
    letters = {"a": "abcd", "b": "efgh", "c": "ijkl", "d": "mnop"}
    draw = np.random.default_rng(2)
    rows = [(lang, " ".join("".join(draw.choice(list(own), 4)) for _ in range(30))) for lang, own in letters.items() for _ in range(30)]
    rows += [(lang, f"{own} {own}") for lang, own in letters.items()] * 500
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(rows)], "doc_id long, text string, lang string")
    model = fit_language_model(docs, settings=Settings(texts_per_language=20, steps=60))
    assert model.languages == sorted(letters)
    found = {r.doc_id: r.lang_pred for r in identify_language(docs.limit(120), model).collect()}
    assert np.mean([found[i] == rows[i][0] for i in found]) > 0.9


def test_packed_ids_equal_those_of_the_tokenizer(spark):
    texts = ["plain words", "ends here<|endoftext|>and goes on", "<|endoftext|>", "Ünï <|endoftext|> 😀\n\n x", "", None]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: r for r in pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[k].length, got[k].ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_queries_in_small_leaves_get_all_their_neighbours(spark):
    """Nearly all vectors are copies of three; the rest lie alone or in small groups."""
    draw = np.random.default_rng(8)
    few, lone = draw.normal(size=(3, 8)), draw.normal(size=(90, 8)) * 3
    points = np.concatenate([few[draw.integers(0, 3, 6000)], lone]).astype(np.float32).astype(float)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    asked = [0, 1, 2, *range(6000, 6090)]
    found = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id < 3 or vec_id >= 6000")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for q in asked:
        scores = (points * points[q]).sum(axis=1)
        scores[q] = -np.inf
        right = np.lexsort((np.arange(len(points)), -scores))[:20]
        assert sorted(found[q]) == list(range(1, 21))
        hits += len(set(found[q].values()) & set(right.tolist()))
    assert hits >= 0.9 * 20 * len(asked)


@pytest.mark.parametrize("others", [0, 5, 20])
def test_unlabelled_siblings_do_not_change_a_verdict(spark, others):
    rules = [("net", "/es/", "block"), ("net", "/es/b/c/d/e/f/good/", "allow"), ("com", "/", "allow")]
    urls = ["http://z.org/es/1", "http://z.org/es/b/c/d/e/f/good/1", "http://z.org/es/b/c/d/e/f/bad/1"]
    urls += [f"http://a.net/es/{i}" for i in range(30)] + [f"http://a.net/es/b/c/d/e/f/{kind}/{i}" for kind in ("good", "bad") for i in range(30)]
    urls += [f"http://b.com/en/{i}" for i in range(100)] + [f"http://z.org/section{k}/1" for k in range(others)]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [got[i] for i in range(3)] == ["block", "allow", "block"]


def test_empty_tables_and_tables_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "two words", None, "s", 9), (2, None, None, "s", 0)], DOCUMENTS)
    none = docs.limit(0)
    assert fit_language_model(docs) is None
    assert {tuple(r) for r in identify_language(docs, None).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    assert {tuple(r) for r in score_texts(docs, none).collect()} == {(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)}
    assert score_texts(none, none).count() == identify_language(none, fit_language_model(none)).count() == 0


def test_quality_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "two words", None, "s", 9), (2, None, None, "s", 0)], DOCUMENTS)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        model = fit_quality_model(docs, some, F.col("quality") == 1)
        assert {tuple(r) for r in score_quality(docs, model).collect()} == {(1, 0.5, True), (2, 0.5, True)}
    assert score_quality(docs.limit(0), fit_quality_model(docs.limit(0), labels, F.col("quality") == 1)).count() == 0


def test_every_pipeline_stage_takes_effect(spark, small_dir, scratch):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = spark.read.parquet(write(stage(spark, docs, small_dir), scratch(name.replace(" ", "-"))))
        assert name == "packing" or (docs.columns == before.columns and 0 < docs.count() <= before.count())
        assert stage(spark, before.limit(0), small_dir).count() == 0
    blank = spark.createDataFrame([(1, "\n", "en", "s", 1), (2, "  \t", "en", "s", 3), (3, "kept\n", "en", "s", 5)], DOCUMENTS)
    assert [r.doc_id for r in corpus_pipeline.drop_boilerplate_lines(spark, blank, small_dir).collect()] == [3]


def write(rows, path):
    rows.write.parquet(path)
    return path


def test_folds_are_held_out(spark, small_dir):
    rows = jobs.document_languages(spark, small_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows) and len({r.lang_pred for r in rows}) > 3
