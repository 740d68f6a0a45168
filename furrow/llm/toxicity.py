"""Toxicity of documents, learnt from document labels and traced to sentences.

Labels say which documents are toxic, not which sentences. Multiple-instance learning closes
that gap: each sentence gets a probability, and a document is toxic unless all its sentences are
harmless (noisy-or). Training on document labels then pushes up the sentences that explain them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.wordhash import chunks

_SENTENCE = re.compile(r"[.!?\n]+")
_LETTERS = re.compile(r"[^\W\d_]+")
#: Sentences from this probability on are reported as offending.
OFFENDING = 0.3


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents per word, summed for each chunk."""
    for batch in chunks(batches):
        every: Counter[str] = Counter()
        toxic: Counter[str] = Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(_LETTERS.findall((text or "").lower()))
            every.update(words)
            if label:
                toxic.update(words)
        yield pa.record_batch([pa.array(list(every)), pa.array(list(every.values()), pa.int64()),
                               pa.array([toxic[w] for w in every], pa.int64())], names=["word", "documents", "toxic"])


def _sentences(text: str | None, places: dict[str, int]) -> list[list[int]]:
    """Known words of each sentence."""
    return [[places[w] for w in _LETTERS.findall(s) if w in places] for s in _SENTENCE.split((text or "").lower())]


def _known_sentences(places: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = [[s for s in _sentences(t, places) if s] for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("toxic").cast(pa.int32()), pa.array(found, pa.list_(pa.list_(pa.int32())))],
                                  names=["toxic", "sentences"])
    return run


def fit_sentence_weights(labels: np.ndarray, documents: list[list[list[int]]], words: int, rounds: int = 400) -> np.ndarray:
    """Weights of the words and, last, the bias of a sentence, fitted to document labels."""
    sentence_of = np.array([k for k, s in enumerate(s for d in documents for s in d) for _ in s], np.int64)
    word = np.array([w for d in documents for s in d for w in s], np.int64)
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    weights, speed, scale = np.zeros(words + 1), np.zeros(words + 1), np.zeros(words + 1)
    weights[-1] = -2.0
    for turn in range(1, rounds + 1):
        logit = np.bincount(sentence_of, weights[word], minlength=len(owner)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        harmless = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(documents))
        toxic = np.clip(-np.expm1(harmless), 1e-6, 1 - 1e-6)
        # Log loss of the noisy-or, by sentence: a harmless document pushes p down, a toxic one up.
        pull = np.where(labels == 1, -(1 - toxic) / toxic, 1.0)[owner] * p
        slope = np.append(np.bincount(word, pull[sentence_of], minlength=words), pull.sum()) / len(documents)
        slope[:-1] += 1e-5 * weights[:-1]
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= 0.1 * (speed / (1 - 0.9**turn)) / (np.sqrt(scale / (1 - 0.99**turn)) + 1e-8)
    return weights


def train_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_words: int = 2000) -> dict[str, float]:
    """Word weights (and the bias under ``""``) learnt from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1; null rows are ignored). At most about
    ``max_labelled`` labelled documents, drawn by hash, are used. Words whose documents are toxic
    much more or less often than others become features, at most ``max_words``. Without labels of
    both kinds nothing can be learnt and the result is empty.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")
    kinds = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        return {}
    rate = kinds[1] / (kinds[0] + kinds[1])
    expected = F.col("documents") * rate
    surprise = (F.col("toxic") - expected) / F.sqrt(expected * (1 - rate))
    words = sample.mapInArrow(_word_counts, "word string, documents long, toxic long").groupBy("word") \
        .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")).where("documents >= 5") \
        .withColumn("surprise", surprise).where("abs(surprise) >= 4").orderBy(F.desc(F.abs("surprise")), "word").limit(max_words)
    places = {r.word: k for k, r in enumerate(words.select("word").collect())}
    rows = sample.mapInArrow(_known_sentences(places), "toxic int, sentences array<array<int>>").toArrow()
    weights = fit_sentence_weights(rows.column("toxic").to_numpy(), rows.column("sentences").to_pylist(), len(places))
    return dict(zip([*places, ""], weights.tolist(), strict=True))


def score_toxicity(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Probability that each document is toxic, and its offending sentences.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and rows may repeat.
    Sentences without any known word are harmless, so null, empty and wordless texts score 0.
    Returns ``doc_id``, ``score`` and ``offending``, the sentences with a probability of 0.3 or more.
    """
    bias = weights.get("", 0.0)
    known = {w: v for w, v in weights.items() if w}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            scores, offending = [], []
            for text in batch.column("text").to_pylist():
                harmless, found = 1.0, []
                if text and not known.keys().isdisjoint(_LETTERS.findall(text.lower())):
                    for sentence in _SENTENCE.split(text):
                        values = [known[w] for w in _LETTERS.findall(sentence.lower()) if w in known]
                        if values:
                            p = 1 / (1 + np.exp(-max(-30.0, min(30.0, bias + sum(values)))))
                            harmless *= 1 - p
                            if p >= OFFENDING:
                                found.append(sentence.strip())
                scores.append(1 - harmless)
                offending.append(found)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(offending, pa.list_(pa.string()))],
                                  names=["doc_id", "score", "offending"])

    return documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text") \
        .mapInArrow(run, "doc_id long, score double, offending array<string>")
