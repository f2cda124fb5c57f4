"""Ready-made corpus jobs: each reads whole tables under a folder and returns one DataFrame.

The operators return texts, token ids and spans; most of these jobs condense
them to counts and digests, which are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm import (
    bpe, decontamination, exact_dedup, language_id, lexical_search, lm_scoring, near_duplicates, repeated_passages, secret_scan, sharding, url_rules,
    vector_search,
)
from wattframe.llm.common import held_out, read_corpus_table, stored
from wattframe.session import scratch_path

URL_RULES = [
    url_rules.host_rule("org/", "allow"),
    url_rules.host_rule("example.org/es/", "block"),
    url_rules.host_rule("example.org/en/1", "block"),
    url_rules.host_rule("com/fr/", "allow"),
    url_rules.host_rule("com/de/", "block"),
]
SHARDS = 16


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(read_corpus_table(spark, folder, "pages"), URL_RULES, default="allow")


def word_tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens, and digests of the ids and the decoded text."""
    encoded = bpe.encode_documents(read_corpus_table(spark, folder, "documents"), tokenizer_file or word_tokenizer_file(), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_dedup.find_copies(read_corpus_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes and more that occur earlier."""
    left = repeated_passages.remove_repeats(read_corpus_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 16 shards of nearly equal bytes, and number the documents of each."""
    docs = read_corpus_table(spark, folder, "documents")
    placed = sharding.shard_by_bytes(docs, SHARDS, map_path=scratch_path(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.find_contained(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones."""
    docs = read_corpus_table(spark, folder, "documents")
    out = held_out(F.col("doc_id"), 4, 2)
    model = language_id.train(docs.where(~out))
    return docs.select("doc_id", out.alias("held_out"), language_id.detected(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of four fifths of them."""
    docs, out = read_corpus_table(spark, folder, "documents"), held_out(F.col("doc_id"), 5, 1)
    scored = lm_scoring.score_texts(docs, ~out)
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.link_near_duplicates(read_corpus_table(spark, folder, "documents"), n=3, percent=90)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the plain patterns' spans, all spans, and how many look live."""
    docs = read_corpus_table(spark, folder, "documents")
    found = stored(secret_scan.scan_secrets(docs), "secrets")
    span = F.struct("start", "kind_order", "kind", "end")
    base = F.col("kind_order") < len(secret_scan.BASE_KINDS)
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind, *_ in secret_scan.BASE_KINDS]
    by_doc = found.groupBy("doc_id").agg(
        *counts, F.collect_list(F.when(base, span)).alias("base"), F.collect_list(span).alias("every"), F.count_if("live").alias("n_live")
    )
    lists = by_doc.select("doc_id", "n_assign", "n_access", "n_hex", secret_scan.span_list(F.col("base")).alias("base"), secret_scan.span_list(F.col("every")).alias("spans"), "n_live")
    return (
        docs.select("doc_id").join(lists, "doc_id", "left").na.fill(0).na.fill("")
        .select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans", "n_live")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar embeddings of every hundredth one."""
    return vector_search.top_k(read_corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents closest to each benchmark item by their words."""
    return lexical_search.rank_documents(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))
