"""Corpus operators on texts, compared with plain-Python versions of the same rules."""

import os
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from furrow.llm import ngram_join, suffix_dedup
from furrow.llm.bpe import decode_ids, encode_texts
from furrow.llm.components import connected_components
from furrow.llm.ngram_join import ngram_components
from furrow.llm.quality import LANGUAGES, score_quality
from furrow.llm.sharding import shard_documents
from furrow.llm.substring_dedup import remove_repeated_passages
from furrow.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, lang string, source string, size int, ranges string"


def made_up_texts(count=60):
    """Invented prose with exact and near copies, a shared passage, and odd texts."""
    random = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(random.choice(vocabulary, 30))
    texts = []
    for number in range(count):
        words = list(random.choice(vocabulary, int(random.integers(20, 150))))
        if number % 5 == 1:
            words = texts[-1].split()
            for _ in range(number % 4):
                words[int(random.integers(len(words)))] = "Änderung"
        if number % 7 == 0:
            words[10:10] = passage.split()
        texts.append(" ".join(words))
    long = " ".join(random.choice(vocabulary, 30_000))
    return [*texts, None, "", " \n\t", "one", "ONE", "two  words", "a b c d", "a b c d e", "x " * 300, "x " * 200, long, long + " end", texts[3], texts[3]]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 3 else "en", "s", 1, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (300, 299), (300, 299), (None, 4)]
    frame = spark.createDataFrame(edges, "a long, b long").repartition(7)
    found = dict(map(tuple, connected_components(frame).collect()))
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}, 200: 200, 299: 299, 300: 299}


@pytest.mark.parametrize("block, pivots, rounds", [(200_000, 16, 3), (150, 2, 2), (150, 0, 0)])
def test_near_duplicates_equal_all_pairs(documents, texts, monkeypatch, block, pivots, rounds):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(ngram_join, "PIVOTS", pivots)
    monkeypatch.setattr(ngram_join, "PIVOT_ROUNDS", rounds)
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in words_of(text)]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 10


def test_near_copies_are_compared_in_proportion_to_their_number(spark, monkeypatch):
    """Twice the near copies give about twice the texts to compare."""
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 2000)
    cells, place = [], ngram_join._cells
    monkeypatch.setattr(ngram_join, "_cells", lambda *args: cells.append(place(*args)) or cells[-1])
    passage = [f"w{i}" for i in range(100)]
    copied = {}
    for count in (100, 200):
        texts = [" ".join([*passage[:i % 90], f"changed{i}", *passage[i % 90 + 1:]]) for i in range(count)]
        found = ngram_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert {r.component_id for r in found.collect()} == {0}
        copied[count] = sum(frame.count() for frame in cells)
        cells.clear()
    assert copied[100] < 350 and copied[200] < 2.3 * copied[100]


def test_a_common_passage_brings_no_documents_together(spark, monkeypatch):
    """Different texts that share a third of their words aren't compared, however many they are."""
    cells, place = [], ngram_join._cells
    monkeypatch.setattr(ngram_join, "_cells", lambda *args: cells.append(place(*args)) or cells[-1])
    passage = " ".join(f"w{i}" for i in range(40))
    texts = [" ".join([passage, *(f"own{number}x{i}" for i in range(80))]) for number in range(300)]
    texts += [texts[0] + " end"]
    found = {r.doc_id: r.component_id for r in ngram_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: i % 300 for i in range(301)}
    assert sum(frame.count() for frame in cells) < 30


@pytest.mark.parametrize("size", [0, 4, 30, 400])
def test_linked_sets_share_a_meeting_key(size):
    random = np.random.default_rng(size)
    for _ in range(50):
        common = random.integers(0, 1 << 63, size + 4, dtype=np.uint64)
        extra = len(common) // 4
        own = int(random.integers(extra + 1))
        one = np.unique(np.concatenate([common, random.integers(0, 1 << 63, own, dtype=np.uint64)]))
        two = np.unique(np.concatenate([common, random.integers(0, 1 << 63, extra - own, dtype=np.uint64)]))
        levels = random.integers(0, 3, ngram_join.COUNT_BUCKETS).astype(np.uint8)
        keys, owner = ngram_join.meeting_keys(np.concatenate([one, two]), np.array([0, len(one), len(one) + len(two)]), levels)
        assert len(one) == len(two) == len(common) or set(keys[owner == 0].tolist()) & set(keys[owner == 1].tolist())


def test_repeated_passages_keep_the_first(documents, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        words = words_of(text)
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(documents).collect()}
    assert found == expected


@pytest.mark.parametrize("shard", [2000, 2])
def test_repeated_strings_all_go(documents, texts, monkeypatch, shard):
    monkeypatch.setattr(suffix_dedup, "SHARD_PIECES", shard)
    length, counts, expected = 40, Counter(), {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for d in data.values():
        counts.update(d[k:k + length] for k in range(len(d) - length + 1))
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if counts[d[k:k + length]] > 1:
                gone[k:k + length] = True
        spans = sum(b and not a for a, b in pairwise([False, *gone.tolist()]))
        expected[i] = (len(d), int(gone.sum()), spans, bytes(np.frombuffer(d, np.uint8)[~gone]))
    found = remove_repeated_strings(documents, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


@pytest.mark.parametrize("depth", [8, 9, 40, 400])
def test_suffixes_are_ranked_by_their_first_bytes(depth):
    random = np.random.default_rng(5)
    text = b"".join([random.integers(0, 3, 900, np.uint8).tobytes() * 2, b"ab" * 700, bytes(700), "Übermaß ".encode() * 90])
    places = random.permutation(len(text) - depth + 1)[:3000]
    array = suffix_dedup.SuffixArray(text, places, depth)
    strings = [text[p:p + depth] for p in array.places.tolist()]
    assert sorted(array.places) == sorted(places) and strings == sorted(strings)
    assert [a == b for a, b in pairwise(array.ranks.tolist())] == [a == b for a, b in pairwise(strings)]


def test_arrays_stay_small_when_many_anchors_repeat(monkeypatch):
    random, sizes, build = np.random.default_rng(6), [], suffix_dedup.SuffixArray
    monkeypatch.setattr(suffix_dedup, "SuffixArray", lambda text, *rest: sizes.append(len(text)) or build(text, *rest))
    pieces = [random.bytes(700) for _ in range(400)]
    rows = [{"key": k, "block": 0, "low": 0, "high": 0, "place": place, "tie": 0, "start": 5, "piece": end + piece + end}
            for k, piece in enumerate(pieces) for place, end in ((2 * k, b"<"), (2 * k + 1, b">"))]
    found = [r for b in suffix_dedup._shard_repeats(400)(iter(pa.Table.from_pylist(rows).to_batches(max_chunksize=90))) for r in b.to_pylist()]
    assert sorted((r["place"], r["start"], r["windows"]) for r in found) == [(place, 6, 301) for place in range(800)]
    assert sum(sizes) == 800 * 702 and max(sizes) <= suffix_dedup.ARRAY_BYTES + 2 * 702


def test_rows_that_share_an_id_or_have_none_stay_apart(spark):
    long, other, third = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(1, long), (1, long), (1, other), (2, "x " + other), (None, third), (None, "y " + long), (None, third), (3, "short"), (3, "short")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'s' AS source", "1L AS n_chars", "1 AS copy").repartition(3)
    found = sorted(((r.doc_id or 9, r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(table).collect()))
    assert found == sorted([(1, 30, 0, long), (1, 30, 30, ""), (1, 30, 0, other), (2, 31, 30, "x"), (9, 30, 0, third), (9, 31, 30, "y"), (9, 30, 30, ""),
                            (3, 1, 0, "short"), (3, 1, 0, "short")])
    found = sorted((r.doc_id or 9, bytes(r.kept).decode()) for r in remove_repeated_strings(table, 60).collect())
    assert found == sorted([(1, ""), (1, ""), (1, ""), (2, "x "), (9, ""), (9, "y "), (9, ""), (3, "short"), (3, "short")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    expected = [(1, long), (1, other), (3, "short"), (9, third)]
    assert sorted((r.doc_id or 9, r.text) for r in kept.collect()) == expected
    assert sorted((r.doc_id or 9, r.text) for r in corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()) == expected


def test_stages_return_columns_of_any_name(spark):
    """Extra columns may be called like those that the stages work with."""
    words = [f"word{i}" for i in range(60)]
    names = ["row", "copy", "n_words", "_words", "kept", "_row", "_copy", "part", "class", "size"]
    extra = [f"doc_id * 10 + {i} AS {name}" for i, name in enumerate(names)]
    rows = [(1, " ".join(words), "web"), (2, " ".join(words[:25] + words[:20:-1]), "web"), (3, "a b c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", *extra)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        for r in kept.collect():
            assert [r[name] for name in names] == [r.doc_id * 10 + i for i in range(len(names))]


def test_bpe_equals_whole_text_encoding(spark, documents, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    odd = {1000: "Don't STOP <|endoftext|>x", 1001: "e\u0301 \u00a0 ΑΣ ﬁ 😀 12 …\x1c?"}
    frame = documents.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    for row in decode_ids(encode_texts(frame, file), file).collect():
        ids = tokenizer.encode({**texts, **odd}[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_quality_counts_and_verdicts(spark):
    clean = (
        "The ferry left the harbour before dawn, and most of the passengers slept on the benches below deck. When the coast "
        "came into view an hour later, a thin line of lamps marked the old pier. Nobody spoke much. It was cold for the season, "
        "yet the water lay still, and gulls followed the ship in a loose white ribbon that broke apart near the lighthouse. ")
    rows = [(1, None), (2, ""), (3, "a b c\na b c\n \n"), (4, clean), (5, " ".join(f"{w}{i}###" for i, w in enumerate(clean.split()))), (6, "x " * 90)]
    found = {r.doc_id: r for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS kept")).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if counts[w] > 1 for d in range(3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert found[3].n_dup_lines == 1 and found[5].n_symbols == 3 * found[5].n_words
    assert [i for i in found if found[i].kept] == [4]
    assert found[6].base_failed and not found[5].base_failed


def test_common_words_count_with_capitals_and_punctuation(spark):
    # Invented text with the common words of Spanish, all of them capitalized and followed by a comma.
    common = [w.capitalize() + "," for w, share in LANGUAGES["es"].words.items() for _ in range(round(120 * share))]
    rare = ["".join("aeioumnrst"[int(d)] for d in str(i * 7919 + 10_000)) for i in range(120 - len(common))]
    rows = [(1, " ".join(np.random.default_rng(6).permutation(common + rare).tolist())), (2, " ".join(rare + [w[::-1] for w in rare[:40]]))]
    found = {r.doc_id: r for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and found[1].word_distance < 0.1
    assert not found[2].kept and not found[2].base_failed


def test_shards_are_as_even_as_whole_groups_allow(documents, texts):
    rows = shard_documents(documents.where("length(text) < 2000 OR text IS NULL"), 4).collect()
    groups, slots, sizes = {}, {}, Counter()
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.size == len(text.encode()) + 1 and r.text_crc32 == zlib.crc32(text.encode())
        assert groups.setdefault(text, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 4
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + 2 * max(r.size for r in rows)


def test_empty_tables_give_empty_results(no_documents):
    for run in (ngram_components, remove_repeated_passages, remove_repeated_strings, score_quality, shard_documents):
        assert run(no_documents).count() == 0
