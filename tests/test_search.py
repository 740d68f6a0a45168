"""The full-text index, file keywords and set phrases against plain-Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from furrow.operators import search as ops
from furrow.plans import search as plans

# Texts made up for these tests.
SEPARATORS = (" ", "  ", "\t", "\x0b", " \f")


def made_up_lines() -> list[tuple[str, int, str]]:
    pick = random.Random(7)
    words = [f"w{i}" for i in range(30)] + ["The", "the", "the", "the", "Café", "Café", "a b", "end."]
    rows = []
    for number in range(240):
        chosen = [pick.choice(words) for _ in range(pick.randint(0, 12))]
        if number % 4 == 0:
            chosen += ["New", "York"]
        line = "".join(w + pick.choice(SEPARATORS) for w in chosen)
        rows.append((f"f{number % 7}.txt", number // 7 + 1, pick.choice(("", " ")) + line))
    rows += [("empty.txt", 1, ""), ("empty.txt", 2, " \t"), ("long.txt", 1, "again " * 5000), ("f1.txt", 900, rows[1][2])]
    return rows


def words_of(line: str) -> list[str]:
    return [w for w in re.split("[ \t\n\x0b\f\r]+", line.lower()) if w]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(made_up_lines(), "file_name string, line_no bigint, line string")


def test_index_lists_every_line_of_a_word(lines):
    held, counts = defaultdict(set), Counter()
    for file_name, number, line in made_up_lines():
        for word in words_of(line):
            held[word, file_name].add(number)
            counts[word, file_name] += 1
    got = {(r.word, r.file_name): (r.n, r.line_nos) for r in ops.search_index(lines.repartition(5)).collect()}
    assert got == {key: (counts[key], sorted(held[key])) for key in held}


def test_index_of_odd_and_repeated_lines(spark):
    rows = [("a", 2, "x y x X"), ("a", 2, "x y x X"), ("a", 1, " x "), (None, 1, "y"), (None, None, "y y"), ("b", None, "z"), ("b", 3, None), ("b", 4, "")]
    index = ops.search_index(spark.createDataFrame(rows, "file_name string, line_no bigint, line string")).collect()
    assert sorted((r.word, r.file_name or "", r.n, r.line_nos) for r in index) == [("x", "a", 7, [1, 2]), ("y", "", 3, [1]), ("y", "a", 2, [2]), ("z", "b", 1, [])]


def test_index_is_shuffled_once_and_stored_in_order_of_words(spark, lines, tmp_dir):
    index = plans._by_word(ops.search_index(lines))
    assert index._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    index.write.parquet(f"{tmp_dir}/ordered")
    key = F.struct("word", "file_name")
    files = spark.read.parquet(f"{tmp_dir}/ordered").groupBy("_metadata.file_name").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    bounds = sorted((r["first"], r["last"]) for r in files.collect())
    assert all(last < first for (_, last), (first, _) in pairwise(bounds))


def test_index_is_replaced_and_answers_lookups(spark, lines, tmp_dir):
    source, index = f"{tmp_dir}/in", f"{tmp_dir}/index"
    lines.where("file_name = 'f1.txt'").orderBy("line_no").select("line").coalesce(1).write.text(source)
    plans.run_search_index(spark, source, index)
    plans.run_search_index(spark, source, index)
    stored = [r for r in made_up_lines() if r[0] == "f1.txt"]
    found = plans.run_search(spark, index, ["NEW", "york", "the"], f"{tmp_dir}/found").collect()
    want = [place for place, r in enumerate(stored, 1) if {"new", "york", "the"} <= set(words_of(r[2]))]
    assert want and sorted(r.line_no for r in found) == want
    assert ops.look_up(spark.read.parquet(index), "new", "nowhere").count() == 0


def test_keywords_are_frequent_here_and_rare_elsewhere(lines):
    counts = defaultdict(Counter)
    files = set()
    for file_name, _, line in made_up_lines():
        files.add(file_name)
        for word in words_of(line):
            counts[word][file_name] += 1
    scored = defaultdict(list)
    for word, per_file in counts.items():
        for file_name, n in per_file.items():
            score = round(n * math.log(len(files) / len(per_file)), 6)
            if score > 0:
                scored[file_name].append((-score, word.encode(), n))
    want = {(f, rank): (word.decode(), n, -score) for f, found in scored.items()
            for rank, (score, word, n) in enumerate(sorted(found)[:10], 1)}
    got = {(r.file_name, r["rank"]): (r.word, r.n, r.score) for r in ops.file_keywords(lines).collect()}
    assert got.keys() == want.keys() and len(got) > 60
    for key, (word, n, score) in want.items():
        assert got[key][:2] == (word, n) and math.isclose(got[key][2], score, abs_tol=2e-6)


def test_phrases_meet_more_often_than_by_chance(lines):
    pairs = Counter()
    for _, _, line in made_up_lines():
        found = words_of(line)
        pairs.update(zip(found, found[1:]))
    begins, ends, total = Counter(), Counter(), pairs.total()
    for (a, b), n in pairs.items():
        begins[a] += n
        ends[b] += n
    want = {}
    for (word, following), n in pairs.items():
        a, b = begins[word], ends[following]
        cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
        score = 2 * sum(x * math.log(x * total / e) for x, e in cells if x)
        if n >= 5 and n * total > a * b and score >= 10.83:
            want[word, following] = (n, score)
    got = {(r.word, r.next_word): (r.n, r.score) for r in ops.set_phrases(lines).collect()}
    assert ("new", "york") in got and got.keys() == want.keys()
    assert all(got[key][0] == n and math.isclose(got[key][1], score, rel_tol=1e-9) for key, (n, score) in want.items())


def test_lines_without_a_pair_change_no_phrase(spark, lines):
    odd = spark.createDataFrame([("odd.txt", 1, None), (None, None, ""), (None, 2, " \t"), ("odd.txt", None, "New"), ("odd.txt", 4, " york ")], lines.schema)
    found = {(r.word, r.next_word, r.n, r.score) for r in ops.set_phrases(lines).collect()}
    assert found and {(r.word, r.next_word, r.n, r.score) for r in ops.set_phrases(lines.union(odd)).collect()} == found


def test_pairs_are_shuffled_once(lines):
    plan = ops.set_phrases(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("arrays_zip") == 1


def test_no_text_at_all(lines):
    none = lines.where("false")
    assert ops.search_index(none).count() == ops.file_keywords(none).count() == ops.set_phrases(none).count() == 0
