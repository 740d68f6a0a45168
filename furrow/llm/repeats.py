"""Windows that repeat across a corpus, found without comparing every window.

Texts are sequences of symbols: words or bytes. Every window of a fixed length chooses an
anchor, the run of a few symbols inside it with the smallest hash. Equal windows choose equal
anchors, so a window whose anchor occurs once can't repeat. Neighbouring windows with one
anchor form a segment, and segments travel as two hashes: of the anchor and of all symbols
that their windows cover. Equal segments settle all their windows at once. Only segments whose
anchor also occurs with other surroundings stay open for a closer look.

Segments that repeat inside one chunk of texts are merged before the shuffle, so a passage
that most documents hold reaches its task once per chunk.

A row of the corpus is known by its place in the order of ids and by a hash of its text, so rows
that share an id, or have none, keep their ranges apart. Only equal rows share their ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.wordhash import BASE, power_table, mix

#: What is known of a segment: its windows repeat; or some of them may, in other surroundings.
REPEATED, OPEN = 1, 2
RANGES = "place long, tie long, start long, windows long, kind int, key long, block int, blocks int"
_PACKED = "part long, key binary, content binary, place binary, tie binary, start binary, windows binary, kind binary"
_COLUMNS = {"key": np.uint64, "content": np.uint64, "place": np.int64, "tie": np.int64, "start": np.int64, "windows": np.int32, "kind": np.int8}
#: Columns that name a row of the corpus.
ROW = ["place", "tie"]


def identified(documents: DataFrame, *columns: Column) -> DataFrame:
    """``text`` and ``columns`` of all rows, with the columns that name a row; rows without an id come last."""
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    return documents.select(place.alias("place"), F.xxhash64(F.col("doc_id").isNull(), "text").alias("tie"), "text", *columns)


@dataclass
class Sequences:
    """Symbols of consecutive texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    symbols: np.ndarray
    first: np.ndarray

    def __post_init__(self):
        size = len(self.symbols) + 1
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(self.symbols * power_table(BASE, size)[:size - 1], out=self._sums[1:])
        self._inverse = power_table(pow(BASE, -1, 1 << 64), size)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the symbols from ``start`` up to ``end``."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def hash_runs(self, size: int) -> np.ndarray:
        """Hash of the ``size`` symbols at every place."""
        n = max(0, len(self.symbols) - size + 1)
        return mix((self._sums[size:size + n] - self._sums[:n]) * self._inverse[:n])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:size], values[width - reach:width - reach + size])


def segments(texts: Sequences, window: int, anchor: int) -> dict[str, np.ndarray]:
    """Segments of all texts: text number, start in the text, windows, anchor key and content."""
    size = len(texts.symbols)
    lengths = np.diff(texts.first)
    empty = {"text": np.zeros(0, np.int64), **{k: np.zeros(0, t) for k, t in _COLUMNS.items() if k not in (*ROW, "kind")}}
    if size < window or lengths.max() < window:
        return empty
    runs = texts.hash_runs(anchor)
    bits = np.uint64(max(1, int(size).bit_length()))
    marked = (runs >> bits << bits) | np.arange(len(runs), dtype=np.uint64)
    chosen = _sliding_minimum(marked, window - anchor + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    del marked
    inside = np.zeros(size + 1, np.int8)
    long = lengths >= window
    np.add.at(inside, texts.first[:-1][long], 1)
    np.add.at(inside, texts.first[1:][long] - window + 1, -1)
    valid = np.cumsum(inside, dtype=np.int8)[:len(chosen)] > 0
    cut = np.ones(len(chosen), bool)
    cut[1:] = (chosen[1:] != chosen[:-1]) | ~valid[:-1]
    starts = np.flatnonzero(cut & valid)
    stop = np.ones(len(chosen), bool)
    stop[:-1] = cut[1:] | ~valid[1:]
    ends = np.flatnonzero(stop & valid) + 1
    text = np.searchsorted(texts.first, starts, side="right") - 1
    return {"text": text, "key": runs[chosen[starts].astype(np.int64)], "content": texts.hash(starts, ends + window - 1),
            "start": starts - texts.first[text], "windows": (ends - starts).astype(np.int32)}


def _same(sorted_values: np.ndarray) -> np.ndarray:
    """Number of the run of equal values that each place of a sorted array belongs to."""
    return np.cumsum(np.append(0, sorted_values[1:] != sorted_values[:-1])[:len(sorted_values)])


def _ordered(found: dict[str, np.ndarray], every: bool) -> dict[str, np.ndarray]:
    """Segments by key, content and occurrence; without ``every``, those of equal rows count once."""
    by = ["key", "content", *ROW, "start"]
    order = np.lexsort([found[k] for k in reversed(by)])
    found = {k: v[order] for k, v in found.items()}
    if every or not len(order):
        return found
    fresh = np.append(True, np.any([found[k][1:] != found[k][:-1] for k in by], axis=0))
    return {k: v[fresh] for k, v in found.items()}


def pack(found: dict[str, np.ndarray], parts: int, every: bool) -> pa.RecordBatch:
    """Merge equal segments of a chunk and pack them by the part of the key space they go to."""
    found = _ordered(found, every)
    group = _same(found["content"])
    first = np.append(True, group[1:] != group[:-1])[:len(group)]
    sizes = np.bincount(group) if len(group) else np.zeros(0, np.int64)
    many = sizes[group] > 1 if len(group) else np.zeros(0, bool)
    # Kind REPEATED with no key needs no partner; on a first occurrence it says that copies exist.
    found["kind"] = np.where(many & (every | ~first), REPEATED, 0).astype(np.int8)
    part = ((found["key"] >> np.uint64(11)) % np.uint64(parts)).astype(np.int64) * 2 + ~first
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    columns = [pa.array(part[cuts[:-1]])]
    for name, kind in _COLUMNS.items():
        values = found[name][order].astype(kind)
        values = [values[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        columns.append(pa.array(values, pa.binary()))
    return pa.record_batch(columns, names=["part", *_COLUMNS])


def _resolve(every: bool, block_size: int):
    """Decide segments from all occurrences of their anchors."""
    def ranges(x: dict[str, np.ndarray], kind: int, block=None, blocks=None) -> pa.RecordBatch:
        n = len(x["key"])
        return pa.record_batch([
            *(pa.array(x[k]) for k in ROW), pa.array(x["start"]), pa.array(x["windows"].astype(np.int64)), pa.array(np.full(n, kind, np.int32)),
            pa.array(x["key"].view(np.int64)), pa.array(np.zeros(n, np.int32) if block is None else block.astype(np.int32)),
            pa.array(np.ones(n, np.int32) if blocks is None else blocks.astype(np.int32)),
        ], names=[*ROW, "start", "windows", "kind", "key", "block", "blocks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {k: [] for k in _COLUMNS}
        for batch in batches:
            for row in range(batch.num_rows):
                values = {k: np.frombuffer(batch.column(k)[row].as_buffer(), t) for k, t in _COLUMNS.items()}
                if batch.column("part")[row].as_py() % 2:
                    yield ranges(values, REPEATED)
                else:
                    for k, v in values.items():
                        held[k].append(v)
        if not held["key"]:
            return
        x = _ordered({k: np.concatenate(v) for k, v in held.items()}, every)
        keys, contents = _same(x["key"]), _same(x["content"])
        contents = _same(contents + keys)  # equal contents always have equal keys, but for chance
        first = np.append(True, contents[1:] != contents[:-1])
        copied = np.bincount(contents)[contents] > 1
        repeated = (copied | (x["kind"] == REPEATED)) if every else ~first
        if repeated.any():
            yield ranges({k: v[repeated] for k, v in x.items()}, REPEATED)
        variants = np.bincount(keys[first])
        still = first & (variants[keys] > 1)
        if block_size and still.any():
            blocks = -(-variants[keys[still]] // block_size)
            block = (x["content"][still] % blocks.astype(np.uint64)).astype(np.int64)
            yield ranges({k: v[still] for k, v in x.items()}, OPEN, block, blocks)
    return run


def repeated_ranges(texts: DataFrame, chunk_segments: Callable[[Iterator[pa.RecordBatch]], Iterator[dict[str, np.ndarray]]],
                    every: bool, block_size: int = 1 << 30) -> DataFrame:
    """Ranges of windows that repeat, and ranges that stay open.

    ``chunk_segments`` turns record batches of ``texts`` into segments. With ``every``, all
    occurrences count as repeated when there are several; otherwise the first one, by row and
    start, doesn't, and equal rows count as one. One segment of each content stays open if its anchor also
    occurs with another content; ``block_size`` bounds how many of one anchor share a block
    (0: report no open segments).
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in chunk_segments(batches):
            if len(found["key"]):
                yield pack(found, parts, every)

    return texts.mapInArrow(packed, _PACKED) \
        .repartition(parts, F.expr("part div 2")).mapInArrow(_resolve(every, block_size), RANGES)


def gather_ranges(ranges: DataFrame) -> DataFrame:
    """The ranges of each row as one list of (start, windows)."""
    return ranges.groupBy(*ROW).agg(F.collect_list(F.struct("start", "windows")).alias("ranges"))


def covered(size: int, ranges: list[dict] | None, window: int) -> np.ndarray:
    """Mask of the symbols of a text that the windows of its ranges cover."""
    steps = np.zeros(size + 1, np.int64)
    if ranges:
        start = np.array([r["start"] for r in ranges])
        np.add.at(steps, start, 1)
        np.add.at(steps, start + np.array([r["windows"] for r in ranges]) + window - 1, -1)
    return np.cumsum(steps[:size]) > 0
