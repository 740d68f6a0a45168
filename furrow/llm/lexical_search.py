"""Exact ranked search of documents by words, for a set of queries at once, with two trees.

Queries are points of word counts and documents are points of word scores, so a document's score
for a query is a product of two vectors without negative numbers. Both sides are arranged in
trees whose nodes hold the largest coordinate of everything below. The product of two nodes is
therefore at least as high as every score between them. Points are arranged by an axis along which
the words of the queries differ, such as their language. A pair of nodes is dropped, with all
documents and queries below it, when this bound can't reach the weakest score on the result lists
of these queries. What is left at the bottom is scored exactly.

Documents are searched where they are read. Each task keeps the best documents of every query,
which tightens the bounds while it reads on, and only these lists are merged in a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.wordhash import chunks, split_words

#: Documents listed for a query.
TOP_K = 20
#: Queries that are searched in one pass over the documents. They are all that the driver and
#: every task hold at once; more queries take more passes.
GROUP_QUERIES = 2000
#: Children of a node, in both trees.
FANOUT = 8
#: Levels of both trees, the single points included.
LEVELS = 3

_SEPARATOR = np.ones(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _SEPARATOR[_first:_last + 1] = False


def document_words(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Length of every text in words, and text, word and count of each vocabulary word in it.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z is folded.
    """
    words = split_words(texts, lower=True, separator=_SEPARATOR)
    if not len(vocabulary):
        none = np.zeros(0, np.int64)
        return np.diff(words.first), none, none, none
    place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = vocabulary[place] == words.hashes
    cell = words.text_of_word()[known] * len(vocabulary) + place[known]
    cell, count = np.unique(cell, return_counts=True)
    return np.diff(words.first), cell // len(vocabulary), cell % len(vocabulary), count


def _node_maxima(node: np.ndarray, word: np.ndarray, value: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """Largest value of each word within each node."""
    cell = node * words + word
    order = np.argsort(cell, kind="stable")
    starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
    cell = cell[order][starts]
    return cell // words, cell % words, np.maximum.reduceat(value[order], starts) if len(starts) else value[:0]


def _means(count: int, at: np.ndarray, value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    total = np.bincount(at, weight, count)
    return np.bincount(at, value * weight, count) / np.maximum(total, 1e-9)


def _word_axis(queries: int, words: int, query: np.ndarray, word: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A number for every word, close together for words that occur in the same queries.

    Queries take the mean of their words and words that of their queries, in turn. What all have in
    common is taken out each time, so that the axis is left along which they differ most.
    """
    axis = np.random.default_rng(0).standard_normal(words)
    weight = count.astype(float)
    for _ in range(30):
        axis = _means(words, word, _means(queries, query, axis[word], weight)[query], weight)
        axis = axis - np.average(axis, weights=np.bincount(word, weight, words))
        axis = axis / max(np.abs(axis).max(), 1e-9)
    return axis


def _ranks(count: int, row: np.ndarray, word: np.ndarray, value: np.ndarray, axis: np.ndarray) -> np.ndarray:
    """Place of every point along the axis of words."""
    rank = np.empty(count, np.int64)
    rank[np.argsort(_means(count, row, axis[word], value.astype(float)), kind="stable")] = np.arange(count)
    return rank


@dataclass
class QueryTree:
    """Queries by word. ``levels`` hold, from single queries up, the nodes that have each word."""

    ids: list
    vocabulary: np.ndarray
    axis: np.ndarray
    order: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, ids: list, texts: pa.Array) -> QueryTree:
        vocabulary = np.unique(split_words(texts, lower=True, separator=_SEPARATOR).hashes)
        _, query, word, count = document_words(texts, vocabulary)
        axis = _word_axis(len(ids), len(vocabulary), query, word, count) if len(word) else np.zeros(0)
        rank = _ranks(len(ids), query, word, count, axis)
        node, levels = rank[query], []
        for _ in range(LEVELS):
            node, own, most = _node_maxima(node, word, count, len(vocabulary)) if len(word) else (node, word, count)
            by_word = np.argsort(own, kind="stable")
            levels.append((np.searchsorted(own[by_word], np.arange(len(vocabulary) + 1)), node[by_word], most[by_word]))
            node, word, count = node // FANOUT, own, most
        return cls(ids, vocabulary, axis, np.argsort(rank), levels)

    def nodes(self, level: int) -> int:
        return -(-len(self.ids) // FANOUT ** level)


def _products(tree: QueryTree, level: int, node: np.ndarray, word: np.ndarray, value: np.ndarray,
              alive: np.ndarray) -> np.ndarray:
    """Products of document nodes and query nodes of one level, where ``alive``; elsewhere at most that."""
    first, query_node, most = tree.levels[level]
    wanted = alive.any(1)[node]
    node, word, value = node[wanted], word[wanted], value[wanted]
    sizes = first[word + 1] - first[word]
    source = np.repeat(np.arange(len(word)), sizes)
    entry = np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[word][source]
    cell = node[source] * alive.shape[1] + query_node[entry]
    kept = alive.ravel()[cell]
    total = np.zeros(alive.size, np.int64)
    np.add.at(total, cell[kept], value[source[kept]] * most[entry[kept]])
    return total.reshape(alive.shape)


def find_pairs(tree: QueryTree, documents: int, row: np.ndarray, word: np.ndarray, value: np.ndarray,
               weakest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, query and score of all pairs that score above 0 and at least the query's ``weakest``.

    ``row``, ``word`` and ``value`` give the documents' word scores; ``weakest`` is in tree order.
    """
    rank = _ranks(documents, row, word, value, tree.axis)
    levels, node = [], rank[row]
    for _ in range(LEVELS):
        node, word, value = _node_maxima(node, word, value, len(tree.vocabulary))
        levels.append((node, word, value))
        node = node // FANOUT
    alive = np.ones((-(-documents // FANOUT ** (LEVELS - 1)), tree.nodes(LEVELS - 1)), bool)
    for level in range(LEVELS - 1, -1, -1):
        needed = np.minimum.reduceat(weakest, np.arange(0, len(weakest), FANOUT ** level))
        scores = _products(tree, level, *levels[level], alive)
        alive = alive & (scores >= np.maximum(needed, 1))
        if level:
            below = (-(-documents // FANOUT ** (level - 1)), tree.nodes(level - 1))
            alive = alive.repeat(FANOUT, 0)[:below[0]].repeat(FANOUT, 1)[:, :below[1]]
    found, query = np.nonzero(alive)
    return np.argsort(rank)[found], query, scores[found, query]


def _count_batches(vocabulary: np.ndarray):
    """Per task: documents with a word (-1), their words (-2), and documents that hold each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(vocabulary), np.int64)
        documents = total = 0
        for batch in chunks(batches):
            lengths, _, word, _ = document_words(batch.column("text"), vocabulary)
            documents, total = documents + int((lengths > 0).sum()), total + int(lengths.sum())
            holding += np.bincount(word, minlength=len(vocabulary))
        held = np.flatnonzero(holding)
        yield pa.record_batch([pa.array(np.concatenate([[-1, -2], held])),
                               pa.array(np.concatenate([[documents, total], holding[held]]))], names=["word", "n"])
    return run


def _best_batches(shared, k: int):
    """The ``k`` best documents of every query among those that a task reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weights, documents, total = shared.value
        weakest = np.zeros(len(tree.ids), np.int64)
        best = [np.zeros(0, np.int64) for _ in range(4)]  # query, score, has no id, id
        for batch in chunks(batches):
            lengths, row, word, count = document_words(batch.column("text"), tree.vocabulary)
            if not len(row):
                continue
            length_part = 75 + 25 * lengths * documents // total
            value = weights[word] * (1_000_000_000 * count // (1000 * count + 12 * length_part[row]))
            found, query, score = find_pairs(tree, batch.num_rows, row, word, value, weakest)
            ids = batch.column("doc_id")
            unnamed, ids = ids.is_null().to_numpy(False), ids.fill_null(0).to_numpy()
            query, score, unnamed, ids = (np.concatenate(pair) for pair in zip(
                best, (query, score, unnamed[found].astype(np.int64), ids[found]), strict=True))
            order = np.lexsort((ids, unnamed, -score, query))
            place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            best = [column[order[place < k]] for column in (query, score, unnamed, ids)]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(weakest)) == k)
            last = np.searchsorted(best[0], full, side="right") - 1
            weakest[full] = best[1][last]
        query, score, unnamed, ids = best
        yield pa.record_batch([pa.array(tree.order[query]), pa.array(ids, mask=unnamed.astype(bool)), pa.array(score)],
                              names=["place", "doc_id", "score"])
    return run


def _word_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def search_documents(documents: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best documents of every query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``queries`` needs ``item_id`` (long) and
    ``text``; other columns are ignored. A word's weight falls with the number of documents that
    hold it, its count in a document matters less the higher it is, and long documents count for
    less. Scores are whole numbers and the same however the documents are dealt. Documents without
    a word of the query aren't listed; a text without words, empty or null, matches nothing. Equal
    scores are ranked by ``doc_id``, documents without an id last. Repeated rows, of documents or
    queries, each have their own places, those of equal queries under one ``item_id``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator()
    schema = "item_id long, query long, doc_id long, score long"
    lists, before = spark.createDataFrame([], schema), 0
    while group := list(islice(asked, GROUP_QUERIES)):
        tree = QueryTree.build([q.item_id for q in group], pa.array([q.text for q in group], pa.string()))
        counts = texts.select("text").mapInArrow(_count_batches(tree.vocabulary), "word long, n long")
        held = {r.word: r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
        corpus, total = held.get(-1, 0), held.get(-2, 0)
        weights = np.array([_word_weight(corpus, held.get(i, 0)) for i in range(len(tree.vocabulary))], np.int64)
        shared = spark.sparkContext.broadcast((tree, weights, corpus, max(total, 1)))
        ids = spark.createDataFrame([(i, before + i, q.item_id) for i, q in enumerate(group)],
                                    "place long, query long, item_id long")
        before += len(group)
        found = texts.mapInArrow(_best_batches(shared, k), "place long, doc_id long, score long")
        lists = lists.unionByName(found.join(F.broadcast(ids), "place").select("item_id", "query", "doc_id", "score"))
    best_first = Window.partitionBy("item_id", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return lists.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")
