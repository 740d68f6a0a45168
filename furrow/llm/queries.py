"""The corpus operators bound to a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``, applies one operator to the
whole table and returns one row per document, page or result with digests of large values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.bpe import decode_ids, encode_texts
from furrow.llm.centroids import cluster_vectors
from furrow.llm.lexical_search import search_documents
from furrow.llm.mixing import mix_sources
from furrow.llm.ngram_join import ngram_components
from furrow.llm.personal_data import find_personal_data, span_text
from furrow.llm.quality import score_quality
from furrow.llm.sharding import shard_documents
from furrow.llm.substring_dedup import remove_repeated_passages
from furrow.llm.suffix_dedup import remove_repeated_strings
from furrow.llm.toxicity import score_toxicity, train_toxicity
from furrow.llm.url_filter import judge_urls
from furrow.llm.vector_search import nearest_vectors

#: Hosts with their subdomains, path prefix, and what happens to their pages.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def vocabulary_file() -> str:
    """Lower-casing word BPE in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return ngram_components(_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    vocabulary = vocabulary_file()
    decoded = decode_ids(encode_texts(_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words cut from every document because their passage occurs earlier."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the quality rules and verdict for every document."""
    return score_quality(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "character_distance", "word_distance")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a held-out quarter."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    weights = train_toxicity(documents, _table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(documents, weights) \
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
                F.size("offending").alias("n_offending"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mix_sources(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes cut from every document because they lie in a string that occurs elsewhere."""
    return remove_repeated_strings(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in eight shards of nearly equal bytes."""
    return shard_documents(_table(spark, tables_dir, "documents"), 8) \
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of e-mail addresses, IP addresses, card and phone numbers in every document, and where they are."""
    return find_personal_data(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(span_text("formed"), 256).alias("base_sha256"),
                span_text("spans").alias("spans"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that have most in common with each benchmark item."""
    return search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector, with the distances within clusters."""
    digits = F.concat_ws(",", F.col("centroid").cast("array<string>"))
    return cluster_vectors(_table(spark, tables_dir, "embeddings")) \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(digits, 256).alias("centroid_sha256"))
