"""Contiguous sharding that keeps the largest shard as small as possible.

Documents with equal texts form a group that stays in one shard. Groups are ordered by the
hash of their text, and each shard takes a contiguous run of groups. The smallest capacity
that eight (or more) shards can hold is found by binary search; a capacity is checked greedily,
filling one shard after the other. Only running totals leave the cluster, so neither groups nor
documents pass through one task, and a group is summed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.components import materialize

#: Ranges of the hash order whose totals are summed first; also the cells that number rows.
RANGES = 4096
#: Capacities checked at once.
TRIALS = 48


def _running_totals(groups: DataFrame) -> DataFrame:
    """Size of all groups up to and including each one, in hash order."""
    ranged = groups.withColumn("range", F.shiftright("text_hash", 52))
    totals = ranged.groupBy("range").agg(F.sum("group_size").alias("total"))
    before = totals.select("range", (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("before"))
    inside = F.sum("group_size").over(Window.partitionBy("range").orderBy("text_hash"))
    return ranged.join(F.broadcast(before), "range").select("text_hash", (F.col("before") + inside).alias("upto"))


def _fill(totals: DataFrame, capacities: list[int], shards: int) -> list[list[int]]:
    """Where each shard but the last ends if every shard is filled up to each of the rising capacities."""
    ends = [[0] for _ in capacities]
    for _ in range(shards - 1):
        limits = [e[-1] + c for e, c in zip(ends, capacities, strict=True)]  # rise with the capacities
        below = F.size(F.filter(F.lit(limits), lambda limit: limit < F.col("upto")))
        found = dict(totals.groupBy(below.alias("below")).agg(F.max("upto")).collect())
        last = 0
        for place, e in enumerate(ends):
            last = max(last, found.get(place, 0))
            e.append(max(last, e[-1]))
    return [e[1:] for e in ends]


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Hashes of the last group of each shard but the last, for the smallest largest shard."""
    totals = materialize(_running_totals(groups))
    total, largest = groups.agg(F.sum("group_size"), F.max("group_size")).first()
    if not total:
        return []
    low = max(-(-total // shards), largest)  # no shard can be smaller than either
    high = -(-total // shards) + largest  # filling greedily always works with this
    best = None
    while best is None or low < high:
        step = max(1, -(-(high - low) // TRIALS))
        capacities = [*range(low, high, step), high]
        fillings = _fill(totals, capacities, shards)
        fits = next(k for k, (e, c) in enumerate(zip(fillings, capacities, strict=True)) if total - e[-1] <= c)
        best = fillings[fits]
        low, high = (capacities[fits - 1] + 1 if fits else low), capacities[fits]
        if low >= high:
            break
    return [r.text_hash for r in totals.where(F.col("upto").isin(best)).select("text_hash").orderBy("text_hash").collect()]


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Place every document in a shard and number it there.

    The size of a document is its UTF-8 bytes plus one; a null text counts as an empty one.
    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and rows may repeat.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, which counts from 0
    without gaps in each shard. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    rows = materialize(rows)
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("group_size"))
    shard = sum((F.when(F.col("text_hash") > cut, 1).otherwise(0) for cut in minimax_cuts(groups, shards)), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int")).withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(RANGES // shards)))
    cells = placed.groupBy("shard", "cell").agg(F.count("*").alias("rows"))
    before = cells.select("shard", "cell", (F.sum("rows").over(Window.partitionBy("shard").orderBy("cell")) - F.col("rows")).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_hash")) - 1
    return placed.withColumn("number", number).join(F.broadcast(before), ["shard", "cell"]) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number")).cast("long").alias("slot"))
