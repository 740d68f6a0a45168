"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated and cut to the signs of their coordinates. The rotations are learned so that
signs lose little of the vectors (iterative quantization). A code is split into substrings, each
with its own index. If two codes differ in at most r bits, some substring differs in at most r
divided by the number of substrings, so probing every index within that distance finds all codes
within the radius. What is found is ranked by the inner product of the original vectors.

Queries and vectors are dealt into blocks, and each pair of blocks is one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.components import materialize

#: Rotations learned; each adds as many bits as the vectors have dimensions.
ROTATIONS = 4
SUBSTRING_BITS = 16
VECTOR_BLOCK, QUERY_BLOCK = 20_000, 5_000


@dataclass
class Codes:
    """Rotations and the search radius in bits."""

    center: np.ndarray
    rotations: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        signs = np.concatenate([(vectors - self.center) @ r > 0 for r in self.rotations], axis=1)
        signs = np.pad(signs, ((0, 0), (0, -signs.shape[1] % SUBSTRING_BITS)))
        return np.packbits(signs, axis=1).view(np.uint16)


def learn_codes(sample: np.ndarray, k: int, reach: float = 0.96) -> Codes:
    """Learn rotations, and the radius within which ``reach`` of the ``k`` nearest vectors lie."""
    random = np.random.default_rng(7)
    center = sample.mean(0)
    moved, size = sample - center, sample.shape[1]
    rotations = []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(np.sign(moved @ rotation).T @ moved)
            rotation = (left @ right).T
        rotations.append(rotation)
    codes = Codes(center, np.stack(rotations), 0)
    signs, asked = codes.encode(sample), np.arange(0, len(sample), max(1, len(sample) // 200))
    distances = []
    for i in asked:
        near = np.argsort(-(sample @ sample[i]), kind="stable")[:k + 1]
        distances += np.bitwise_count(signs[near[near != i]] ^ signs[i]).sum(1).tolist()
    codes.radius = int(np.quantile(distances, reach)) if distances else size * ROTATIONS
    return codes


class MultiIndex:
    """One index per substring: its distinct values, and the value that each row holds."""

    def __init__(self, codes: np.ndarray):
        self.words = np.ascontiguousarray(codes).view(np.uint64 if codes.shape[1] % 4 == 0 else np.uint16)
        self.tables = [np.unique(column, return_inverse=True) for column in codes.T]

    def within(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """Rows whose codes differ in at most ``radius`` bits, or the ``least`` nearest if those are fewer."""
        found = np.zeros(len(self.words), bool)
        near, spare = divmod(radius, len(code))
        for place, (part, (values, held)) in enumerate(zip(code, self.tables, strict=True)):
            # If all tables missed at these distances, the codes would differ in more than the radius.
            found |= (np.bitwise_count(values ^ part) <= near - (place > spare))[held]
        rows = np.flatnonzero(found)
        word = np.ascontiguousarray(code).view(self.words.dtype)
        rows = rows[np.bitwise_count(self.words[rows] ^ word).sum(1) <= radius]
        least = min(least, len(self.words))
        if len(rows) >= least:
            return rows
        distance = np.bitwise_count(self.words ^ word).sum(1)
        return np.flatnonzero(distance <= np.partition(distance, least - 1)[least - 1])


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 20, max_sample: int = 10_000) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both frames have ``vec_id`` (unique) and ``embedding`` (array of numbers); other columns are
    ignored. Vectors that are null, zero, of another length than most, or hold null, NaN or
    infinite components take no part. A vector is never its own neighbour. The codes are fitted to about
    ``max_sample`` vectors drawn by hash; all vectors are indexed. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` in double precision; ties go to the smaller ``vec_id``.
    """
    def usable(frame: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
        return frame.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")).where(sound)

    vectors = materialize(usable(embeddings))
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("embedding") == sizes["size"])
    asked = materialize(usable(queries).where(F.size("embedding") == sizes["size"]))
    share = min(1.0, max_sample / sizes["count"])
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("vec_id").select("embedding").toArrow()
    if not len(sample):
        sample = vectors.orderBy("vec_id").limit(1).select("embedding").toArrow()
    codes = learn_codes(np.stack(sample.column(0).to_numpy()), k)
    vector_blocks, query_blocks = -(-sizes["count"] // VECTOR_BLOCK), max(1, -(-asked.count() // QUERY_BLOCK))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        query, data = rows[rows["asks"]], rows[~rows["asks"]].sort_values("vec_id")
        if query.empty or data.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        matrix, ids = np.stack(data["embedding"]), data["vec_id"].to_numpy()
        index, out = MultiIndex(codes.encode(matrix)), []
        wanted = np.stack(query["embedding"])
        for own, vector, code in zip(query["vec_id"], wanted, codes.encode(wanted), strict=True):
            near = index.within(code, codes.radius, k + 1)
            near = near[ids[near] != own]
            score = (matrix[near] * vector).sum(1)
            best = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(best), own), ids[near[best]], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    dealt = vectors.withColumn("v", F.pmod(F.xxhash64("vec_id"), F.lit(vector_blocks))) \
        .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).select("v", "q", F.lit(False).alias("asks"), "vec_id", "embedding")
    asking = asked.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")) \
        .withColumn("v", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(vector_blocks - 1).cast("long")))) \
        .select("v", "q", F.lit(True).alias("asks"), "vec_id", "embedding")
    found = dealt.union(asking).groupBy("v", "q").applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
