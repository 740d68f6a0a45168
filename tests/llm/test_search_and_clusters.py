"""Personal data, ranked search and clustering, compared with plain-Python versions of the same rules."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from furrow.llm import centroids, lexical_search, personal_data
from furrow.llm.centroids import cluster_vectors, hilbert_index, possible_centroids
from furrow.llm.lexical_search import search_documents
from furrow.llm.personal_data import KINDS, find_personal_data, span_text

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


# ---- personal data. All names, addresses and numbers are made up for these tests.


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def formed_spans(text):
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, form in FORMS.items()
                    for m in re.finditer(form, text or "") if holds(kind, m.group()))


@pytest.fixture(scope="module")
def odd_texts():
    pick = random.Random(12)
    pieces = ["a.b@c.d", "x@y", "@", "é", "🙂", "1.2.3.4", "256.1.1.1", "0000001.2.3.4", "1.2.3.4.5.6.7.8", "+1 (234) 555-0100",
              "+1", "4111 1111 1111 1111", "4111-1111-1111-1112", "12", "a+b@c-d.e+f@g.h", " ", "\n", "-", ".", "+49 30 1234567",
              "99999999999999999999999999999999999999999.1.1.1", "(030) 123 4567"]
    texts = ["".join(pick.choice(pieces) + pick.choice(("", " ")) for _ in range(pick.randint(1, 14))) for _ in range(300)]
    return [None, "", " ", "+", "1" * 30_000, "a" * 30_000 + "@b.c", "1 " * 20_000, "1.2.3.4 x " * 3000, *texts, texts[5]]


def test_forms_are_found_at_their_places(spark, odd_texts):
    rows = [(i % 290 if i else None, text, "mine") for i, text in enumerate(odd_texts)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3))
    got = found.select("doc_id", span_text("formed").alias("formed"), "n_email", "n_ip", "n_card", "n_phone").collect()
    want = [(doc_id, formed_spans(text)) for doc_id, text, _ in rows]
    assert Counter((r.doc_id, r.formed) for r in got) == Counter(want)
    assert all(r[f"n_{kind}"] == r.formed.count(kind) for r in got for kind in KINDS)
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_numbers_are_learnt_from_the_words_around_them(spark):
    pick = random.Random(3)

    def local():
        return f"555 {pick.randint(100, 999)} {pick.randint(1000, 9999)}"

    known = [f"please call +1 {local()} today" for _ in range(40)]
    unseen = [f"Please call {local()} today" for _ in range(8)]  # no country code, so no form covers them
    clean = [f"order {pick.randint(10**7, 10**8)} has shipped" for _ in range(40)]
    texts = known + unseen + clean
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert all(len(got[i].formed) == len(got[i].spans) == 1 for i in range(40))
    for i in range(40, 48):
        assert [texts[i][s.start:s.end] for s in got[i].spans] == [texts[i][12:-6]] and got[i].n_phone == 0
        assert KINDS[got[i].spans[0].kind_no] == "phone"
    assert not any(got[i].spans for i in range(48, 88))


def test_patterns_of_mixed_company_are_not_trusted(spark):
    edges = [("call #", f"{i}") for i in range(10)] + [("and #", f"{i}") for i in range(5, 40)] + [("rare #", "1"), ("rare #", "90")]
    known = [(f"{i}", "phone") for i in range(9)]
    learnt = personal_data.learn_numbers(spark.createDataFrame(edges, "pattern string, number string"),
                                         spark.createDataFrame(known, "number string, kind string"))
    assert {r.number for r in learnt.collect()} == {str(i) for i in range(10)}


# ---- ranked search


def ranked(documents, queries, k):
    words = [(doc_id, Counter(WORD.findall((text or "").translate(FOLD)))) for doc_id, text in documents]
    corpus, total = sum(bool(c) for _, c in words), sum(c.total() for _, c in words)
    holding = Counter(w for _, c in words for w in c)
    for item_id, text in queries:
        asked = Counter(WORD.findall((text or "").translate(FOLD)))
        scores = []
        for doc_id, own in words:
            if not own:
                continue
            length_part = 100 - 25 + 25 * own.total() * corpus // total
            score = sum(n * math.floor(1000 * math.log((2 * corpus + 2) / (2 * holding[w] + 1)))
                        * (10**9 * own[w] // (1000 * own[w] + 12 * length_part)) for w, n in asked.items() if w in own)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.fixture(scope="module")
def corpus():
    pick = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)] + ["Straße", "ÉTÉ", "été", "中文", "the", "the", "The"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [pick.choice((" ", "_", "\n")).join(pick.choices(vocabulary, weights, k=pick.randint(1, 60))) for _ in range(700)]
    documents = [*enumerate(texts), (900, None), (901, ""), (902, "_-_"), (903, "w1 " * 40_000), (904, texts[3]), (None, texts[3]), (5, texts[5])]
    queries = [(i, texts[i * 7]) for i in range(70)] + [(80, None), (81, "unheard"), (82, texts[3] + " " + texts[3]), (83, "w200 w201 the")]
    return documents, queries


@pytest.mark.parametrize("group, chunk", [(2000, 1 << 20), (30, 4000)])
def test_search_equals_scoring_every_document(spark, corpus, monkeypatch, group, chunk):
    monkeypatch.setattr(lexical_search, "GROUP_QUERIES", group)
    documents, queries = corpus
    docs = spark.createDataFrame([(*d, 7) for d in documents], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = [tuple(r) for r in search_documents(docs, asked, 12).collect()]
    assert sorted(got) == sorted(ranked(documents, queries, 12))


def test_bounds_drop_whole_nodes(monkeypatch):
    """Documents in another language than a query are dropped by the node, not one by one."""
    pick = random.Random(4)
    texts = [" ".join(f"{'abcd'[i % 4]}{pick.randint(1, 60)}" for _ in range(30)) for i in range(400)]
    queries = list(enumerate(texts[:64]))
    tree = lexical_search.QueryTree.build([q[0] for q in queries], pa.array([q[1] for q in queries], pa.string()))
    _, row, word, count = lexical_search.document_words(pa.array(texts), tree.vocabulary)
    size = len(texts)
    _, query, score = lexical_search.find_pairs(tree, size, row, word, count, np.zeros(len(queries), np.int64))
    weakest = np.zeros(len(queries), np.int64)
    np.maximum.at(weakest, query, score)
    scored = []
    products = lexical_search._products

    def counting(tree, level, *rest):
        scored.append((level, int(rest[-1].sum())))
        return products(tree, level, *rest)

    monkeypatch.setattr(lexical_search, "_products", counting)
    found, best, top = lexical_search.find_pairs(tree, size, row, word, count, weakest)
    assert set(best) == set(np.flatnonzero(weakest)) and (top == weakest[best]).all()
    assert dict(scored)[0] < 0.4 * size * len(queries)


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.where("false"), asked).count() == 0 == search_documents(docs, asked.where("false")).count()
    assert search_documents(docs.where("text is null"), asked).count() == 0


# ---- clusters


def clustered(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions
            and all(x is not None and abs(x) < centroids.LARGEST for x in v)]
    first = sorted((i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest() if i is not None else "", v) for i, v in kept)
    centres = [v for _, _, v in first[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        assigned = assign()
        for k in range(len(centres)):
            own = [v for (_, v), (_, cluster) in zip(kept, assigned) if cluster == k]
            if own:
                centres[k] = [sum(column) // len(own) for column in zip(*own)]
    assigned = assign()
    inertia = Counter()
    for distance, cluster in assigned:
        inertia[cluster] += distance
    return Counter((i, k, d, inertia[k], inertia.total(), tuple(centres[k])) for (i, _), (d, k) in zip(kept, assigned))


@pytest.mark.parametrize("block", [512, 7])
def test_clusters_equal_plain_rounds(spark, monkeypatch, block):
    monkeypatch.setattr(centroids, "BLOCK_VECTORS", block)
    pick = random.Random(1)
    rows = [(i, [pick.gauss(i % 5, 0.3), pick.gauss(-(i % 3), 0.2), pick.gauss(0, 1), 0.5]) for i in range(400)]
    odd = [(500, None), (501, []), (502, [1.0, 2.0, 3.0]), (503, [1.0, None, 2.0, 3.0]), (504, [1.0, math.nan, 2.0, 3.0]),
           (505, [math.inf, 0.0, 0.0, 0.0]), (506, [1e30, 0.0, 0.0, 0.0]), (507, [100_000.0, -100_000.0, 0.0, 0.0]),
           (None, [1.0, 1.0, 1.0, 1.0]), rows[3], (3, [9.0, 9.0, 9.0, 9.0])]
    rows += odd + [(600 + i, [2.0, 2.0, 2.0, 2.0]) for i in range(50)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = cluster_vectors(frame, clusters=8, rounds=10, dimensions=4).collect()
    assert Counter((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in got) == clustered(rows, 8, 10, 4)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [5.0, 5.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = cluster_vectors(frame, dimensions=2).collect()
    assert sorted(r.vec_id for r in got) == [1, 2, 3] and {r.inertia for r in got} == {0}
    assert cluster_vectors(frame).count() == 0


def test_curve_visits_neighbours_in_turn():
    cells = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_boxes_leave_only_centroids_that_can_win():
    centres = np.array([[0, 0], [10, 0], [100, 100]])
    assert possible_centroids(np.array([0, 0]), np.array([2, 2]), centres).tolist() == [0]
    assert possible_centroids(np.array([3, 0]), np.array([7, 2]), centres).tolist() == [0, 1]
