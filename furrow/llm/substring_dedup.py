"""Removal of word passages that already occurred earlier in the corpus.

The suffixes of all documents form one suffix tree, of which only the nodes 20 words deep
matter: a node there with several leaves is a passage of 20 words that repeats. The tree is
never built whole. Its suffixes are split by prefix, and the prefix grows only where a branch
still holds several suffixes:

1. Suffixes at anchor words are split by a prefix of a few words. Branches with one suffix end.
2. Where all suffixes of a branch go on alike, the whole branch is settled at once.
3. The remaining suffixes are split by their full 20 words. The leaves of each node, in document
   order, tell the first occurrence from the later ones.

Prefixes travel as 64-bit hashes, so a task holds numbers, not texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.llm.components import materialize
from furrow.llm.repeats import OPEN, REPEATED, ROW, Sequences, covered, gather_ranges, identified, repeated_ranges, segments
from furrow.llm.wordhash import chunks, split_words

#: Words of the first, short prefix.
PREFIX_WORDS = 6


def _prefix_segments(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            found = segments(Sequences(words.hashes, words.first), window, min(PREFIX_WORDS, window))
            text = found.pop("text")
            yield found | {k: batch.column(k).to_numpy()[text] for k in ROW}
    return run


def _full_windows(window: int):
    """Every window of the open ranges as a segment of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            ranges = batch.column("ranges")
            owner = np.repeat(np.arange(len(ranges)), np.diff(ranges.offsets.to_numpy()))
            flat = ranges.flatten()
            start, count = (flat.field(k).to_numpy(zero_copy_only=False) for k in ("start", "windows"))
            row = np.repeat(np.arange(len(start)), count)
            place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = words.first[owner[row]] + place
            key = Sequences(words.hashes, words.first).hash(at, at + window)
            yield {**{k: batch.column(k).to_numpy()[owner[row]] for k in ROW}, "start": place, "key": key, "content": key,
                   "windows": np.ones(len(row), np.int32)}
    return run


def _cut_words(window: int, names: list[str]):
    """Columns ``names`` of every row, its numbers of words and its kept words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            for text, ranges, copy in zip(*(batch.column(c).to_pylist() for c in ("text", "ranges", "copy")), strict=True):
                words = (text or "").encode().split()
                # All passages of a further copy of a row start in the first copy.
                again = copy > 1 and len(words) >= window
                gone = np.ones(len(words), bool) if again else covered(len(words), ranges if copy == 1 else None, window)
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            total, removed, kept = zip(*rows, strict=True)
            yield pa.record_batch([*map(batch.column, names), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  names=[*names, "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(documents: DataFrame, window: int = 20, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every word that lies in a passage of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same document. Rows
    without a ``doc_id`` come after all others; rows that share one follow each other in a fixed
    order, so of equal rows one keeps its passages. Passages are judged on the given texts, not
    on what is left of them. ``documents`` needs ``doc_id`` (long) and ``text``; a null text has
    no words. Returns one row for every row: ``doc_id``, the columns named in ``carry``,
    ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by single spaces.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialize(repeated_ranges(identified(documents), _prefix_segments(window), every=False))
    carried = F.struct(F.lit(0).alias("-"), *(c for c in carry if c not in ("doc_id", "text"))).alias("carried")
    by_row = identified(documents, F.col("doc_id").cast("long").alias("doc_id"), carried).repartition(parts, *ROW) \
        .withColumn("copy", F.row_number().over(Window.partitionBy(*ROW).orderBy("tie")))
    branches = by_row.join(gather_ranges(ranges.where(F.col("kind") == OPEN)), ROW)
    deep = repeated_ranges(branches, _full_windows(window), every=False, block_size=0)
    repeated = ranges.where(F.col("kind") == REPEATED).select(*ROW, "start", "windows") \
        .union(deep.select(*ROW, "start", "windows"))
    names = ["doc_id", *(["text", "carried"] if carry else [])]
    schema = StructType([by_row.schema[c] for c in names]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return by_row.join(gather_ranges(repeated), ROW, "left").mapInArrow(_cut_words(window, names), schema) \
        .select("doc_id", *(c if c == "text" else F.col("carried")[c].alias(c) for c in carry if c != "doc_id"), "n_words", "n_removed", "kept_text")
