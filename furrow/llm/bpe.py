"""Encoding of texts with a BPE vocabulary, and decoding of the ids.

A corpus holds few distinct words compared to its length. Every task keeps a table of the
distinct words it has met, encodes each new one once, and joins the ids back to the words by
position. The vocabulary splits texts at white space, so words encode alone as they do in
their text. The table is local to a task: joining it across the cluster would shuffle every
word of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from furrow.llm.wordhash import chunks

#: Distinct words that a table holds before it starts anew, which bounds its memory.
TABLE_WORDS = 500_000
#: Bytes of text split at once; every word is an object of its own.
CHUNK_BYTES = 1 << 20
#: New words encoded at once.
ENCODED_WORDS = 5000
#: Ids decoded at once.
DECODED_IDS = 1 << 19


class WordTable:
    """Ids of the distinct words met so far."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in their order, and the number of ids of each."""
        if len(self.rows) > TABLE_WORDS:
            self._clear()
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        if new:
            found = [x.ids for at in range(0, len(new), ENCODED_WORDS) for x in self.tokenizer.encode_batch_fast(
                [w.decode() for w in new[at:at + ENCODED_WORDS]], add_special_tokens=False)]
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            sizes = np.array([len(x) for x in found])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.int32)])
        row = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        sizes = self.first[row + 1] - self.first[row]
        place = np.arange(sizes.sum()) + np.repeat(self.first[row] - (np.cumsum(sizes) - sizes), sizes)
        return self.ids[place], sizes


def encode_texts(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Token ids of every text, as the ``tokenizers`` library gives them without special tokens.

    ``vocabulary_file`` is a ``tokenizers`` JSON file whose splitter never joins text across
    white space; the session reads it once and ships it. ``documents`` needs ``doc_id`` and
    ``text``; null and empty texts have no ids, rows may repeat, other columns are ignored.
    Returns ``doc_id`` and ``ids``.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(vocabulary)
        for batch in chunks(batches, CHUNK_BYTES):
            split = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            ids, sizes = table.encode([w for words in split for w in words])
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, split)])]
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))],
                                  names=["doc_id", "ids"])

    return documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Text of each list of ids, special tokens included, for a vocabulary without a decoder.

    Each id is joined to its piece by position in the vocabulary, and the pieces of a document
    are joined by spaces. Null or empty ``ids`` give an empty text. Returns the columns of
    ``encode_texts`` and ``decoded``.
    """
    tokenizer = Tokenizer.from_file(vocabulary_file)
    vocabulary = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(vocabulary, pa.string())
        for batch in batches:
            ids = batch.column("ids").fill_null(pa.scalar([], batch.column("ids").type))
            bulk = np.cumsum(np.diff(ids.offsets.to_numpy())) // DECODED_IDS
            cuts = [*np.flatnonzero(np.diff(bulk, prepend=-1)).tolist(), batch.num_rows]
            for at, end in zip(cuts[:-1], cuts[1:], strict=True):
                known = ids.slice(at, end - at)
                lists = pa.ListArray.from_arrays(pc.subtract(known.offsets, known.offsets[0]), pieces.take(known.flatten()))
                yield pa.record_batch([batch.column("doc_id").slice(at, end - at), known, pc.binary_join(lists, " ").cast(pa.string())],
                                      names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
