"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.chat_format import digest_conversations, format_conversations
from propensia.llm.decontaminate import benchmark_leaks
from propensia.llm.language_id import fit_language_model, identify_language
from propensia.llm.line_dedup import remove_widespread_lines
from propensia.llm.ngram_join import similar_groups
from propensia.llm.packing import pack_documents
from propensia.llm.periodic_runs import collapse_runs
from propensia.llm.quality import fit_quality_model, score_quality
from propensia.llm.sharding import assign_shards
from propensia.llm.token_alignment import rate_alignments
from propensia.llm.url_templates import judge_urls
from propensia.llm.vector_tree import nearest_vectors
from propensia.llm.word_model import score_texts
from propensia.session import table

#: Known verdicts on hosts and paths: host, beginning of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs = table(spark, data_dir, "documents")
    found = identify_language(docs, fit_language_model(docs.where(~held_out(3, 1))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a word model learnt from nine tenths of them."""
    docs = table(spark, data_dir, "documents")
    scores = score_texts(docs, docs.where(~held_out(10, 0)))
    return scores.select("doc_id", held_out(10, 0).alias("held_out"), *scores.columns[1:])


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other values."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fit every document is for training: of good quality and not toxic."""
    docs = table(spark, data_dir, "documents")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return score_quality(docs, fit_quality_model(docs, table(spark, data_dir, "labels"), good))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl, by their URLs."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(table(spark, data_dir, "documents"), n=3, percent=90)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that many sites share."""
    return remove_widespread_lines(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards, with the shard they would have among nine."""
    return assign_shards(table(spark, data_dir, "documents"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, by counts over all of them."""
    whole = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    rated = rate_alignments(table(spark, data_dir, "documents"), whole)
    return rated.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def repetitions(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of 12 words or more in each document, the longest, and digests of all."""
    found = collapse_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))
    longest = F.array_max(ranked)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["before"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["shorter"]).alias("period"),
        F.expr("length * 1000 div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Sizes and digests of all conversations, read back from their training text."""
    return digest_conversations(format_conversations(turns)).withColumnRenamed("conversation", "conv_id")
