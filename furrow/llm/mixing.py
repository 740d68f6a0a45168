"""Mixing of sources to target weights by balanced sampling.

Each source gets a target number of words. Every document is taken a whole number of times plus
one more time with the source's remaining fraction as its probability. The cube method turns
these fractions into decisions: three documents at a time, the fractions move along a direction
that changes neither the expected words nor the expected documents, until one of them is 0 or 1.
Documents are balanced in blocks of bounded size; the at most two undecided ones of each block
meet again in the next round. Of each source a handful is left in the end, and of all ways to
take some of these the one that comes nearest to the expected totals is chosen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.components import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents balanced together.
BLOCK_DOCUMENTS = 5000
#: Documents of a source that are decided together in the end, besides what the flight leaves.
LANDED = 12


def _row() -> Column:
    """Hash of what the mix knows of a row; equal rows share it."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("source").isNull(), "source", "text")


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows that share a hash from 1 on."""
    return rows.withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    Sources are ordered by code point, null last, and take the weights in turn. Together they
    get ``share`` of all words; a source gets at most ``most`` times its own words, and what it
    leaves goes to the others by weight. Returns ``source``, ``source_size`` and ``target``.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    # In order of the level at which they are full, sources are full as long as the level that
    # the rest would get is not lower.
    full = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, all_rows = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    levels = per_source.withColumn("weight", weight.cast("double")) \
        .withColumn("cap", F.col("source_size") * F.lit(float(most))) \
        .withColumn("full_at", F.col("cap") / F.col("weight")) \
        .withColumn("level", (F.sum("source_size").over(all_rows) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    open_level = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "source", "level"))).over(all_rows)["level"]
    target = F.when(F.col("full_at") <= F.col("level"), F.col("cap")).otherwise(F.least("cap", open_level * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def balance(sizes: np.ndarray, fractions: np.ndarray, draws: np.ndarray, land: bool = False) -> np.ndarray:
    """Move fractions to 0 or 1 while their count and their summed sizes stay as they are.

    At most two fractions stay undecided. With ``land`` none do: the last few are kept out of the
    flight, and all ways to round them are compared by how much they change the totals.
    """
    out = fractions.astype(float)
    kept_out = np.flatnonzero((out > 0) & (out < 1))[-LANDED:].tolist() if land else []
    size, draw = sizes.astype(float).tolist(), draws.tolist()
    trio: list[int] = []
    for place, value in enumerate(out[:kept_out[0]].tolist() if kept_out else out.tolist()):
        if not 0 < value < 1:
            continue
        trio.append(place)
        if len(trio) < 3:
            continue
        a, b, c = (size[i] for i in trio)
        move = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        now = [out[i] for i in trio]
        up = min((1 - x) / m if m > 0 else x / -m for x, m in zip(now, move, strict=True) if m)
        down = min(x / m if m > 0 else (1 - x) / -m for x, m in zip(now, move, strict=True) if m)
        step = up if draw[place] * (up + down) < down else -down
        for i, x, m in zip(trio, now, move, strict=True):
            x += step * m
            out[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        trio = [i for i in trio if 0 < out[i] < 1]
    last = trio + kept_out
    if land and last:
        ways = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        change = ways - out[last]
        out[last] = ways[np.argmin(np.abs(change @ sizes[last]) + np.abs(change.sum(1)))]
    return out


def _flight(units: DataFrame, block: Column, land: bool) -> DataFrame:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "_row", "_copy"], ignore_index=True)
        rows["fraction"] = balance(rows["size"].to_numpy(), rows["fraction"].to_numpy(), rows["draw"].to_numpy(), land)
        return rows.drop(columns="block")

    return units.withColumn("block", block).groupBy("source", "block").applyInPandas(run, units.schema)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """How often a mix takes each document so that every source comes near its target.

    A document's size is its number of words (null text: 0). ``documents`` needs ``doc_id``,
    ``text`` and ``source`` (null is a source of its own); other columns are ignored. Every row
    counts as a document of its own, also if its ``doc_id`` is null or repeats. Returns
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, at most ``most``
    rounded up, and ``row``, by which ``take_copies`` finds the document. Documents without words are never taken. Equal inputs give equal
    mixes.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = materialize(_numbered(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size"), _row().alias("_row"))))
    targets = materialize(source_targets(sizes, weights, share, most))
    times = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))) \
        .select("_row", "_copy", "s.doc_id", "s.source", "s.size", "source_size", "target", times.alias("times")) \
        .withColumn("whole", F.floor("times")).withColumn("fraction", F.col("times") - F.col("whole"))
    draw = F.pmod(F.xxhash64("_row", "_copy"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    units = planned.where("fraction > 0").select("_row", "_copy", "source", "size", "fraction", draw.alias("draw"))
    largest = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    decided = None
    blocks = largest // BLOCK_DOCUMENTS
    while blocks:
        moved = materialize(_flight(units, F.pmod(F.xxhash64("draw", "_row", "_copy"), F.lit(blocks)), land=False))
        done = moved.where("fraction IN (0, 1)")
        decided = done if decided is None else decided.union(done)
        units = moved.where("fraction NOT IN (0, 1)")
        blocks = 2 * blocks // BLOCK_DOCUMENTS
    landed = _flight(units, F.lit(0), land=True)
    decided = landed if decided is None else decided.union(landed)
    return planned.join(decided.select("_row", "_copy", F.col("fraction").alias("more")), ["_row", "_copy"], "left") \
        .select("doc_id", "source", "size", "source_size", "target",
                (F.col("whole") + F.coalesce("more", F.lit(0.0))).cast("int").alias("copies"), F.col("_row").alias("row"))


def take_copies(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed documents, each row repeated as often as the mix takes it.

    Rows that are equal to the mix share out what it takes of them.
    """
    taken = mix.groupBy(F.col("row").alias("_row")).agg(F.sum("copies").alias("_taken"), F.count("*").alias("_rows")).where("_taken > 0")
    return _numbered(documents.withColumn("_row", _row())).join(taken, "_row") \
        .withColumn("_times", F.expr("_taken div _rows + int(_copy <= _taken % _rows)")).where("_times > 0") \
        .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select(*documents.columns)
