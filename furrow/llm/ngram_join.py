"""Similarity join of documents on their word n-grams.

Two documents link when their sets of word shingles have a Jaccard similarity of at least
0.8. The join is exact: every link is found, and every link is verified.

1. Documents with equal shingle sets form one class, so copies are compared once.
2. Shingles are hashed into groups, with more groups than two linked sets can differ in.
   Linked sets therefore agree on the whole content of some group, and classes that share no
   group content never meet. Groups that lie wholly in passages which many documents have come
   last and are left out where the others suffice, so a common passage brings nobody together.
3. Classes connected through shared groups form clusters. A small cluster is compared by one
   task. A large one is cut into blocks, and each block is first compared with a few pivots of
   the cluster. In a group of near copies that links nearly all of them, and what is connected
   isn't compared again, so texts and links grow in proportion to the group.
4. Within a task every document is a point of group counts in an R-tree. The sum of the smaller
   coordinates of two points bounds the overlap of their sets; a box is skipped when even its
   upper corner can't reach the overlap that a link needs.
5. Surviving pairs are verified on the shingles, unless they are connected already.
6. Steps 3 to 5 are repeated for clusters in which unconnected classes are left, with the
   smallest connected parts as pivots. Clusters that are still large after ``PIVOT_ROUNDS`` hold
   different texts with much in common; they are compared pair by pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.components import connected_components, materialize
from furrow.llm.wordhash import chunks, mix, split_words, window_hashes

SHINGLE_WORDS = 5
#: Coordinates of a document's point in the R-tree.
DIMENSIONS = 64
#: Children of a tree node.
FANOUT = 32
#: Buckets in which shingles are counted to tell common ones.
COUNT_BUCKETS = 1 << 18
#: Shingles are common if their bucket counts more than one in this many documents.
COMMON_SHARE = 512
#: Shingles in a block of a large cluster, eight bytes each.
BLOCK_SHINGLES = 1_000_000
#: Documents of a large cluster that all others are compared with in a round.
PIVOTS = 16
#: Rounds with pivots before blocks are compared pair by pair.
PIVOT_ROUNDS = 1

_ODD = np.uint64(0xA0761D6478BD642F)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in one array, and where each text's begin."""
    words = split_words(texts, lower=True)
    owner = words.text_of_word()
    shingles = window_hashes(words.hashes, SHINGLE_WORDS)
    whole = owner[:len(shingles)] == owner[SHINGLE_WORDS - 1:]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    single = np.zeros(len(short), np.uint64)
    for place in range(SHINGLE_WORDS - 1):
        there = counts[short] > place
        single[there] = mix(single[there] + words.hashes[words.first[short[there]] + place] + np.uint64(place + 1))
    owner = np.concatenate([owner[:len(shingles)][whole], short])
    values = np.concatenate([shingles[whole], single])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _segment_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def set_classes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit number per set, equal for equal sets."""
    sizes = np.diff(first).astype(np.uint64)
    return mix(_segment_sums(mix(values ^ _ODD), first) + sizes * _ODD).view(np.int64)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNT_BUCKETS)).astype(np.int64)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNT_BUCKETS, np.int64)
    for batch in chunks(batches):
        counts += np.bincount(_bucket(shingle_sets(batch.column("text"))[0]), minlength=COUNT_BUCKETS)
    held = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(held.astype(np.int32)), pa.array(counts[held])], names=["bucket", "n"])


def shingle_levels(texts: DataFrame, documents: int) -> np.ndarray:
    """How common the shingles of every bucket are: 0 for rare ones, one more for each doubling.

    All texts are counted. The array has ``COUNT_BUCKETS`` bytes, however many texts there are, and both
    the counts and the share that makes a bucket common grow with the table. The levels only decide
    which groups come first; links are found whatever they are.
    """
    common = texts.mapInArrow(_bucket_counts, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")) \
        .where(F.col("n") * COMMON_SHARE > max(documents, COMMON_SHARE * 8)) \
        .select("bucket", F.ceil(F.log2(F.col("n") * COMMON_SHARE / max(documents, 1))).cast("int").alias("level")).toPandas()
    levels = np.zeros(COUNT_BUCKETS, np.uint8)
    levels[common["bucket"].to_numpy()] = common["level"].to_numpy()
    return levels


def _group_keys(values: np.ndarray, first: np.ndarray, sets: np.ndarray, above: np.ndarray,
                differ: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the group contents by which each of ``sets`` can meet its partners.

    ``above`` is the exclusive upper size of the size class, ``differ`` the largest number of
    shingles in which a linked pair can differ. The order of groups depends on their contents
    alone, so of two linked sets both take a group that they share. Returns the keys and their sets.
    """
    if not len(sets):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    groups = above // 4 + 3
    sizes = first[sets + 1] - first[sets]
    row = np.repeat(np.arange(len(sets)), sizes)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = values[first[sets][row] + inner]
    shingles = mix(values + _ODD)
    base = np.cumsum(groups) - groups
    slot = base[row] + (shingles % groups[row].astype(np.uint64)).astype(np.int64)
    order = np.argsort(slot, kind="stable")
    counts = np.bincount(slot, minlength=int(groups.sum()))
    content = _segment_sums(mix(shingles[order]), np.concatenate([[0], np.cumsum(counts)]))
    level = np.full(len(counts), 255, np.uint8)  # of the rarest shingle; empty groups come last
    held = np.flatnonzero(counts)
    level[held] = np.minimum.reduceat(levels[_bucket(values[order])], (np.cumsum(counts) - counts)[held])
    owner = np.repeat(np.arange(len(sets)), groups)
    number = np.arange(len(owner)) - base[owner]
    keys = mix(content + number.astype(np.uint64) * _ODD + (above[owner].astype(np.uint64) << np.uint64(32)))
    order = np.lexsort((keys, -counts, level, owner))
    taken = number <= differ[owner]
    return keys[order][taken], sets[owner[taken]]


def meeting_keys(values: np.ndarray, first: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that two sets with a similarity of 0.8 or more share at least one of them.

    ``levels`` tells how common shingles are, see ``shingle_levels``.
    """
    sizes = np.diff(first)
    some = np.flatnonzero(sizes > 3)  # smaller sets only link with equal ones
    n = sizes[some]
    above = 2 << np.floor(np.log2(np.maximum(n, 1))).astype(np.int64)
    largest = n * 5 // 4
    own = _group_keys(values, first, some, above, (n + np.minimum(largest, above - 1)) // 9, levels)
    over = largest >= above
    upper = _group_keys(values, first, some[over], 2 * above[over], (n + largest)[over] // 9, levels)
    return np.concatenate([own[0], upper[0]]), np.concatenate([own[1], upper[1]])


def _class_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        values, first = shingle_sets(batch.column("text"))
        sizes = np.diff(first)
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), pa.array(set_classes(values, first))],
                              names=["doc_id", "n_shingles", "class"])


def _key_batches(batches: Iterator[pa.RecordBatch], levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        values, first = shingle_sets(batch.column("text"))
        classes = set_classes(values, first)
        keys, owner = meeting_keys(values, first, levels)
        once = np.zeros(len(classes), bool)
        once[np.unique(classes, return_index=True)[1]] = True
        keys, owner = keys[once[owner]], owner[once[owner]]
        yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(classes[owner])], names=["key", "class"])


def _shared_key_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and class, an edge from the first class of a key to each other one.

    Only the last key and its first class are kept from one batch to the next.
    """
    key = lowest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, classes = (batch.column(c).to_numpy() for c in ("key", "class"))
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        first = classes[starts]
        if keys[0] == key:
            first[0] = lowest
        key, lowest = keys[-1], first[-1]
        first = np.repeat(first, np.diff(np.append(starts, len(keys))))
        linked = first != classes
        edges = np.unique(np.stack([first[linked], classes[linked]]), axis=1)
        yield pa.record_batch([pa.array(edges[0]), pa.array(edges[1])], names=["a", "b"])


class CountTree:
    """R-tree over group-count vectors, packed level by level into arrays."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.arange(len(points))
        self._arrange(points, 0, len(points))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.levels = [(self.points, self.sizes, self.sizes)]
        while len(self.levels[-1][0]) > FANOUT:
            upper, low, high = self.levels[-1]
            at = np.arange(0, len(upper), FANOUT)
            self.levels.append((np.maximum.reduceat(upper, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at)))

    def _arrange(self, points: np.ndarray, start: int, end: int) -> None:
        if end - start <= FANOUT:
            return
        own = self.order[start:end]
        spread = points[own]
        axis = np.argmax(spread.max(0) - spread.min(0))
        self.order[start:end] = own[np.argsort(spread[:, axis], kind="stable")]
        middle = start + (end - start) // 2 // FANOUT * FANOUT or start + FANOUT
        middle = max(middle, start + FANOUT)
        self._arrange(points, start, middle)
        self._arrange(points, middle, end)

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Points whose summed coordinate minima with ``point`` allow a link."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            upper, low, high = self.levels[depth]
            overlap = np.minimum(upper[nodes], point).sum(1)
            fits = (9 * overlap >= 4 * (low[nodes] + size)) & (5 * high[nodes] >= 4 * size) & (4 * low[nodes] <= 5 * size)
            nodes = nodes[fits]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def link_forest(sets: list[np.ndarray], right: np.ndarray | None = None,
                parts: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all linked sets, without links inside what is connected already.

    With ``right``, a mask of the sets of the second block, only pairs across are compared.
    ``parts`` numbers what is connected from the start.
    """
    sizes = np.array([len(x) for x in sets])
    points = np.stack([np.bincount((x >> np.uint64(40)).astype(np.int64) % DIMENSIONS, minlength=DIMENSIONS) for x in sets])
    left = np.arange(len(sets)) if right is None else np.flatnonzero(~right)
    asking = range(len(sets)) if right is None else np.flatnonzero(right).tolist()
    if not len(left):
        return []
    tree = CountTree(points[left], sizes[left])
    part, links = np.arange(len(sets)) if parts is None else parts.copy(), []
    for i in asking:
        near = left[tree.search(points[i], sizes[i])]
        near = near[part[near] != part[i]]
        if not len(near):
            continue
        held = np.concatenate([sets[j] for j in near])
        place = np.minimum(np.searchsorted(sets[i], held), sizes[i] - 1)
        common = np.add.reduceat((sets[i][place] == held).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        for j in near[9 * common >= 4 * (sizes[near] + sizes[i])].tolist():
            if part[i] != part[j]:
                links.append((i, j))
                part[part == part[j]] = part[i]
    return links


def _verified_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cell, sets, classes, parts, right = None, [], [], [], []

    def links() -> pa.RecordBatch:
        across = np.array(right) if cell[1] != cell[2] else None
        found = link_forest(sets, across, np.array(parts))
        return pa.record_batch([pa.array([classes[i] for i, _ in found], pa.int64()),
                                pa.array([classes[j] for _, j in found], pa.int64())], names=["a", "b"])

    for batch in chunks(batches):
        values, first = shingle_sets(batch.column("text"))
        columns = (batch.column(c).to_pylist() for c in ("cluster", "low", "high", "class", "part", "block"))
        for k, (cluster, low, high, own, part, block) in enumerate(zip(*columns, strict=True)):
            if (cluster, low, high) != cell:
                if len(sets) > 1:
                    yield links()
                cell, sets, classes, parts, right = (cluster, low, high), [], [], [], []
            sets.append(values[first[k]:first[k + 1]].copy())
            classes.append(own)
            parts.append(part)
            right.append(block == high)
    if len(sets) > 1:
        yield links()


def _cells(members: DataFrame, pivots: int) -> DataFrame:
    """Place the classes of every cluster in the cells in which they are compared.

    ``members`` has ``class``, ``cluster``, ``part`` and ``n_shingles``. Cell ``low, high`` compares two
    blocks with each other, or one with itself if both are equal. Pivots are block -1. Adds ``large``,
    whether the cluster needs several blocks, and ``pivot``.
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(sizes, "cluster").withColumn("large", F.col("blocks") > 1)
    # The smallest parts come first: they are what a large part has yet to be compared with.
    of_part = placed.where("large").groupBy("cluster", "part").agg(F.count(F.lit(1)).alias("part_size"))
    smallest = Window.partitionBy("cluster").orderBy("part_size", "class")
    chosen = placed.where("large").join(of_part, ["cluster", "part"]).withColumn("place", F.row_number().over(smallest)) \
        .where(F.col("place") <= pivots).select("class", F.lit(True).alias("pivot"))
    own = F.when(F.col("pivot"), -1).otherwise(F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    others = F.when(F.col("pivot") | F.lit(pivots == 0) & F.col("large"), F.sequence(F.lit(-1 if pivots else 0), F.col("blocks") - 1)) \
        .when(F.col("large"), F.array(F.lit(-1))).otherwise(F.array(F.lit(0)))
    return placed.join(chosen, "class", "left").withColumn("pivot", F.coalesce("pivot", F.lit(False))) \
        .withColumn("block", own).withColumn("other", F.explode(others)) \
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "class", "part",
                "block", "doc_id", "large", "pivot")


def _unsettled(edges: DataFrame, parts: DataFrame) -> DataFrame:
    """The edges of those first classes whose classes aren't all in one part yet."""
    def part(end: str) -> DataFrame:
        return parts.select(F.col("class").alias(end), F.col("part").alias(f"part_{end}"))

    placed = edges.join(part("a"), "a", "left").join(part("b"), "b", "left") \
        .select("a", F.coalesce("part_a", "a").alias("from"), F.coalesce("part_b", "b").alias("to"))
    open_ends = placed.where(F.col("from") != F.col("to")).select("a").distinct()
    return edges.join(open_ends, "a", "left_semi")


def _link_classes(texts: DataFrame, classes: DataFrame, edges: DataFrame) -> DataFrame:
    """``class, part`` of all classes with a verified link; ``edges`` connect those that may have one.

    ``classes`` has ``class``, ``doc_id`` of one document with the set, and ``n_shingles``.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links, joined, compared = None, None, None
    for number in range(PIVOT_ROUNDS + 1):
        members = connected_components(edges).select(F.col("node").alias("class"), F.col("component").alias("cluster")).join(classes, "class")
        if joined is None:  # most documents are like no other; their texts are left behind here
            texts = materialize(texts.join(members.select("doc_id"), "doc_id", "left_semi"))
        if joined is None:
            members = members.withColumn("part", F.col("class"))
        else:  # pivots have been compared with all others
            members = members.join(compared, "class", "left_anti").join(joined, "class", "left") \
                .withColumn("part", F.coalesce("part", "class"))
        cells = materialize(_cells(members, PIVOTS if number < PIVOT_ROUNDS else 0))
        found = texts.join(cells, "doc_id").repartition(parts, "cluster", "low", "high") \
            .sortWithinPartitions("cluster", "low", "high").mapInArrow(_verified_links, "a long, b long")
        links = materialize(found if links is None else links.unionByName(found))
        joined = connected_components(links).select(F.col("node").alias("class"), F.col("component").alias("part"))
        large = cells.where("large").select("class", "doc_id", "pivot").distinct()
        if number == PIVOT_ROUNDS or large.isEmpty():
            return joined
        pivots = large.where("pivot").select("class")
        compared = pivots if compared is None else compared.unionByName(pivots)
        # Both ends of an edge are in one cluster; its first class may have been a pivot before.
        left = edges.join(large.select(F.col("class").alias("b")), "b", "left_semi") \
            .unionByName(edges.join(large.select(F.col("class").alias("a")), "a", "left_semi")).distinct()
        edges = materialize(_unsettled(left, joined))
        if edges.isEmpty():
            return joined
    return joined


def ngram_components(documents: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents.

    ``documents`` needs ``doc_id`` (long, unique) and ``text``; other columns are ignored.
    Words are runs of non-space bytes with A-Z folded. A document with fewer than five words
    has its whole word sequence as its one shingle; one without words has none and links with
    nothing. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable over links, the document itself included.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    classes = materialize(texts.mapInArrow(_class_batches, "doc_id long, n_shingles long, class long"))
    first = classes.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    levels = shingle_levels(texts, classes.count())
    edges = materialize(texts.mapInArrow(partial(_key_batches, levels=levels), "key long, class long").repartition(parts, "key")
                        .sortWithinPartitions("key", "class").mapInArrow(_shared_key_edges, "a long, b long").distinct())
    joined = _link_classes(texts, first, edges).select("class", F.col("part").alias("joined"))
    groups = first.join(joined, "class", "left").withColumn("joined", F.coalesce("joined", "class"))
    lowest = groups.groupBy("joined").agg(F.min("doc_id").alias("component_id"))
    ids = groups.join(lowest, "joined").select("class", "component_id")
    return classes.join(ids, "class", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                .otherwise(F.col("doc_id")).alias("component_id"))
