"""Words and word windows of a batch of texts as numpy arrays.

A word is a maximal run of bytes outside ``[\\x20\\x09-\\x0D]``. Words and windows are
represented by 64-bit hashes of their bytes, computed for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in chunks of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C1B
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of consecutive texts. ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array and the offsets of its texts (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(text_bytes(batch.column("text"))[1])
        start, filled = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if filled and filled + size > limit:
                yield batch.slice(start, row - start)
                start, filled = row, 0
            filled += size
        yield batch.slice(start)


def split_words(texts: pa.Array, lower: bool = False, separator: np.ndarray = _SPACE) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z first.

    ``separator`` marks the byte values that end a word, white space unless given.
    """
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.append(inside, False)
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    table = power_table(BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * table[:len(data)], out=sums[1:])
    inverse = power_table(pow(BASE, -1, 1 << 64), len(data) + 1)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, starts, ends, np.searchsorted(starts, bounds), hashes)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values; the result is ``size - 1`` shorter."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total, covered, part, width = None, 0, hashes, 1
    rest = size
    while rest:
        if rest & 1:
            if total is None:
                total, covered = part, width
            else:
                total = total[:len(hashes) - covered - width + 1] * np.uint64(pow(BASE, width, 1 << 64)) \
                    + part[covered:covered + len(hashes) - covered - width + 1]
                covered += width
        rest >>= 1
        if rest:
            part = part[:len(part) - width] * np.uint64(pow(BASE, width, 1 << 64)) + part[width:]
            width *= 2
    return mix(total)
