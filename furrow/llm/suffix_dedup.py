"""Removal of long byte strings that occur more than once in the corpus.

Shards hold text that may repeat, grouped so that equal strings share a shard. Each shard
builds a suffix array by Larsson-Sadakane refinement: suffixes are ordered by their first
bytes, and groups that are still equal are split by the ranks of what follows, at growing
distance. Neighbours in the array with a common prefix of the full length are repeats. The
strings around one very frequent place fill several shards; their arrays are matched by binary
search of one shard's strings in the other's array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.components import materialize
from furrow.llm.repeats import OPEN, REPEATED, ROW, Sequences, covered, gather_ranges, identified, repeated_ranges, segments
from furrow.llm.wordhash import BYTE_VALUES, chunks, text_bytes

#: Bytes of the anchor that brings equal strings together.
ANCHOR_BYTES = 32
#: Bytes of text hashed at once; every byte takes several 64-bit numbers.
CHUNK_BYTES = 1 << 21
#: Anchors share a suffix array until it holds this many bytes; larger ones outgrow a processor's cache.
ARRAY_BYTES = 1 << 16
#: Pieces of text around one anchor that share a shard.
SHARD_PIECES = 2000


def _byte_segments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in chunks(batches, CHUNK_BYTES):
            data, bounds = text_bytes(batch.column("text"))
            found = segments(Sequences(BYTE_VALUES[data], bounds), length, min(ANCHOR_BYTES, length))
            text = found.pop("text")
            yield found | {k: batch.column(k).to_numpy()[text] for k in ROW}
    return run


def _pieces(length: int):
    """Cut the text of every open range out of its document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, CHUNK_BYTES):
            rows = []
            for place, tie, text, ranges in zip(*(batch.column(c).to_pylist() for c in (*ROW, "text", "ranges")), strict=True):
                data = text.encode()
                rows += [(r["key"], r["block"], r["blocks"], place, tie, r["start"], data[r["start"]:r["start"] + r["windows"] + length - 1])
                         for r in ranges]
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            for at in range(0, len(rows), 5000):
                columns = zip(*rows[at:at + 5000], strict=True)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["key", "block", "blocks", *ROW, "start", "piece"])
    return run


class SuffixArray:
    """Suffixes of a text that start at given places, ordered by their first ``depth`` bytes."""

    def __init__(self, text: bytes, places: np.ndarray, depth: int):
        padded = np.frombuffer(text + bytes(8), np.uint8)
        self.depth, self.words = depth, np.zeros(len(text), np.uint64)
        for byte in range(8):
            self.words = self.words << np.uint64(8) | padded[byte:byte + len(text)]
        # The rank of a suffix is the first slot, counted from 1, of those that are equal so far; 0 is behind the end.
        order, slots = np.argsort(self.words), np.arange(1, len(text) + 1)
        rank = np.zeros(len(text) + depth, np.int64)
        bits = len(rank).bit_length()
        values, reach = self.words[order], 8
        while True:
            first = np.append(True, values[1:] != values[:-1])
            group = np.maximum.accumulate(np.where(first, slots, 0))
            rank[order] = group
            unsorted = ~(first & np.append(first[1:], True))
            order, slots, values = order[unsorted], slots[unsorted], group[unsorted]
            if reach == depth or not len(order):
                break
            # As many ranks as fit into 64 bits are compared at once; the last ones overlap, to end at the depth.
            known = reach
            for _ in range(1, 63 // bits):
                known = min(known + reach, depth)
                values = values << bits | rank[order + known - reach]
            by = np.argsort(values)
            order, values, reach = order[by], values[by], known
        self.places = places[np.argsort(rank[places], kind="stable")]
        self.ranks = rank[self.places]

    def common(self, left: np.ndarray, right: np.ndarray, other: SuffixArray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Whether pairs of strings agree over the full depth, and whether the left one is smaller."""
        theirs = (other or self).words
        equal, smaller = np.ones(len(left), bool), np.zeros(len(left), bool)
        going = np.arange(len(left))
        for offset in [*range(0, self.depth - 8, 8), self.depth - 8]:
            a, b = self.words[left[going] + offset], theirs[right[going] + offset]
            differ = a != b
            equal[going[differ]] = False
            smaller[going[differ]] = a[differ] < b[differ]
            going = going[~differ]
            if not len(going):
                break
        return equal, smaller

    def repeats(self) -> np.ndarray:
        """Places whose string occurs at another place too."""
        equal = self.ranks[1:] == self.ranks[:-1]
        return self.places[np.append(equal, False) | np.append(False, equal)]

    def matches(self, other: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Places here and in ``other`` whose strings occur in both, by binary search."""
        low, high = np.zeros(len(other.places), np.int64), np.full(len(other.places), len(self.places))
        while (going := np.flatnonzero(low < high)).size:
            middle = (low[going] + high[going]) // 2
            _, smaller = self.common(self.places[middle], other.places[going], other)
            low[going] = np.where(smaller, middle + 1, low[going])
            high[going] = np.where(smaller, high[going], middle)
        inside = np.flatnonzero(low < len(self.places))
        equal, _ = self.common(self.places[low[inside]], other.places[inside], other)
        theirs, first = other.places[inside[equal]], np.unique(low[inside[equal]])
        # All equal strings here follow the first one found.
        run = np.cumsum(np.append(True, self.ranks[1:] != self.ranks[:-1]))
        return self.places[np.isin(run, run[first])], theirs


def _array_of(pieces: list[tuple[int, int, int, bytes]], length: int) -> tuple[SuffixArray, np.ndarray]:
    sizes = np.array([len(p[-1]) for p in pieces])
    first = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    places = np.repeat(first, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    return SuffixArray(b"".join(p[-1] for p in pieces), places, length), first


def _found(pieces: list[tuple[int, int, int, bytes]], first: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    places = np.unique(places)
    piece = np.searchsorted(first, places, side="right") - 1
    cut = np.append(True, (np.diff(places) != 1) | (np.diff(piece) != 0))[:len(places)]
    starts = np.flatnonzero(cut)
    own = piece[starts]
    place, tie, start = (np.array([p[k] for p in pieces], np.int64) for k in range(3))
    return pa.record_batch([pa.array(place[own]), pa.array(tie[own]), pa.array(start[own] + places[starts] - first[own]),
                            pa.array(np.diff(np.append(starts, len(places))))], names=[*ROW, "start", "windows"])


def _shard_repeats(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, size = None, 0
        low: list[tuple[int, int, int, bytes]] = []
        high: list[tuple[int, int, int, bytes]] = []

        def results() -> Iterator[pa.RecordBatch]:
            if low and high:
                (a, first), (b, second) = _array_of(low, length), _array_of(high, length)
                here, there = a.matches(b)
                yield _found(low, first, here)
                yield _found(high, second, there)
            elif low:
                array, first = _array_of(low, length)
                yield _found(low, first, array.repeats())

        for batch in batches:
            for key, block, one, two, place, tie, start, piece in zip(*(batch.column(c).to_pylist() for c in (
                    "key", "block", "low", "high", *ROW, "start", "piece")), strict=True):
                across = one != two
                # Small anchors share an array; two different shards of one anchor are matched alone.
                if cell != (key, one, two) and (size > ARRAY_BYTES or across or high):
                    yield from results()
                    low, high, size = [], [], 0
                cell = key, one, two
                (high if across and block == two else low).append((place, tie, start, piece))
                size += len(piece)
        yield from results()
    return run


def _cut_bytes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                data, spans = (text or "").encode(), 0
                size = removed = len(data)
                if ranges:
                    gone = covered(size, ranges, length)
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((size, removed - len(data), spans, data))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which occurs anywhere else.

    All occurrences go, the first one included; strings never cross documents, may overlap, and
    are judged on the given texts. ``documents`` needs ``doc_id`` (long, may be null or repeat)
    and ``text``, taken as UTF-8; a null text is empty, other columns are ignored. Every row
    counts as a document of its own and gives one row. ``length`` is 8 or more. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining
    bytes, which may cut a character.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialize(repeated_ranges(identified(documents), _byte_segments(length), every=True, block_size=SHARD_PIECES))
    still = ranges.where(F.col("kind") == OPEN).groupBy(*ROW) \
        .agg(F.collect_list(F.struct("start", "windows", "key", "block", "blocks")).alias("ranges"))
    by_row = identified(documents, F.col("doc_id").cast("long").alias("doc_id")).repartition(parts, *ROW)
    pieces = by_row.join(still, ROW) \
        .mapInArrow(_pieces(length), "key long, block int, blocks int, place long, tie long, start long, piece binary") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", *ROW, "start", "piece")
    deep = pieces.repartition(parts, "key", "low", "high").sortWithinPartitions("key", "low", "high") \
        .mapInArrow(_shard_repeats(length), "place long, tie long, start long, windows long")
    repeated = ranges.where(F.col("kind") == REPEATED).select(*ROW, "start", "windows").union(deep)
    return by_row.join(gather_ranges(repeated), ROW, "left") \
        .mapInArrow(_cut_bytes(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
