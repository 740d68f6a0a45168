"""Connected components of a large graph as rounds of joins and aggregates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage, keeping the rows in the shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``. Where none is set, as in a local
    session, a ``checkpoints`` folder inside the SQL warehouse is used.
    """
    spark = frame.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_folder(spark))
    return frame.checkpoint()


def checkpoint_folder(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    return folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of a partition by one edge from each node to the smallest it is connected to there."""
    ends = [np.stack([b.column("a").to_numpy(), b.column("b").to_numpy()]) for b in batches if b.num_rows]
    if not ends:
        return
    edges = np.concatenate(ends, axis=1)
    nodes, place = np.unique(edges, return_inverse=True)
    left, right = place.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        lower = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], lower)
        np.minimum.at(root, root[right], lower)
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch([pa.array(nodes), pa.array(nodes[root])], names=["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``; repeated edges, both directions and self
    loops are allowed, null ends are dropped. Returns ``node`` and ``component``, one row per
    node. Each round first joins what is connected within a partition, then points the
    neighbours of every node to the smallest of them, until the graph is a set of stars. Edges are
    dealt by their larger end, so that a node with several smaller neighbours keeps one edge. A node
    with very many neighbours is reduced by partial aggregation and joined, never gathered.
    """
    def settled(frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame = materialize(frame.repartition("a").mapInArrow(_fold, "a long, b long").distinct())
        return frame, frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    current, state = settled(edges.dropna(subset=["a", "b"]).select(*pair))
    while True:
        links = current.where("a != b")
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = both.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(lowest.select("a", F.col("low").alias("b")))
        before = state
        current, state = settled(moved.select(*pair).union(current.where("a = b")))
        if state == before:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
