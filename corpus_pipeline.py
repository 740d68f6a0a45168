"""From raw documents to token ids for training, in five stages.

Each stage takes what the one before kept. Stages exchange Parquet tables with the columns of
``documents``, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.bpe import decode_ids, encode_texts
from furrow.llm.components import checkpoint_folder
from furrow.llm.mixing import mix_sources, take_copies
from furrow.llm.ngram_join import ngram_components
from furrow.llm.quality import score_quality
from furrow.llm.queries import vocabulary_file
from furrow.llm.substring_dedup import remove_repeated_passages


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_own_columns(stage: Stage) -> Stage:
    """Let a stage return the columns of its documents, whatever they are called.

    Columns that no stage reads bear other names meanwhile, so they can't be taken for those that
    the stage works with.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aside = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
        kept = stage(spark, docs.withColumnsRenamed(aside), sf_dir)
        return kept.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))
    return run


@with_own_columns
def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return score_quality(docs).where("kept").select(*docs.columns)


@with_own_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by a hash of id and text, so that a document without an id, or with the
    id of another one, stays. Of equal rows one stays.
    """
    row = F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")
    groups = ngram_components(docs.select(row.alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    first = docs.select(row.alias("row"), "doc_id").join(groups.distinct(), "row").groupBy("group") \
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("row"))
    return docs.withColumn("row", row).join(first, "row", "left_semi") \
        .withColumn("copy", F.row_number().over(Window.partitionBy("row").orderBy("row"))).where("copy = 1").select(*docs.columns)


@with_own_columns
def _cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeated_passages(docs, carry=tuple(docs.columns)).where("n_words > n_removed") \
        .withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with no other words go.

    A document without such a passage keeps its text as it is, white space included. ``n_chars``, if
    there, is the length of what is left.
    """
    cut = _cut_passages(spark, docs, sf_dir)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


@with_own_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the weights of the sources ask for."""
    return take_copies(docs, mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    vocabulary = vocabulary_file()
    return decode_ids(encode_texts(docs, vocabulary), vocabulary)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables and return the last one's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
