"""Corpus operators that learn or sample: held-out accuracy, recall and balance."""

import numpy as np

from furrow.llm.mixing import balance, mix_sources, take_copies
from furrow.llm.toxicity import score_toxicity, train_toxicity
from furrow.llm.url_filter import judge_urls
from furrow.llm.vector_search import MultiIndex, nearest_vectors


def test_toxicity_learns_from_documents_and_points_at_sentences(spark):
    # Invented texts; "grumbleword" stands for an insult.
    random = np.random.default_rng(1)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        sentences = [" ".join(random.choice([f"w{k}" .replace("w", "abc"[k % 3] * (k % 7 + 1)) for k in range(60)], 8)) for _ in range(6)]
        if toxic:
            sentences[i % 6] += " grumbleword"
        rows.append((i, ". ".join(sentences), int(toxic), "clash"))
    rows += [(900, None, None, None), (901, "", 1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    weights = train_toxicity(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    found = {r.doc_id: r for r in score_toxicity(table, weights).collect()}
    held = range(300, 400)
    assert np.mean([(found[i].score >= 0.3) == (i % 4 == 0) for i in held]) > 0.95
    assert all("grumbleword" in s for i in held for s in found[i].offending)
    assert found[900].score == found[901].score == 0
    assert train_toxicity(table.drop("toxic"), table.where("toxic = 0").select("doc_id", "toxic")) == {}
    assert score_toxicity(table.limit(0), {}).count() == 0


def test_balance_keeps_totals():
    random = np.random.default_rng(2)
    sizes, fractions = random.integers(1, 1000, 500), np.full(500, 0.3)
    found = balance(sizes, fractions, random.random(500), land=True)
    assert set(found) <= {0.0, 1.0}
    assert abs(found.sum() - 150) <= 10 and abs((sizes * found).sum() - 0.3 * sizes.sum()) <= 20
    # One very long document doesn't decide how near the total comes.
    sizes[7] = 5000
    found = balance(sizes, fractions, random.random(500), land=True)
    assert abs((sizes * found).sum() - 0.3 * sizes.sum()) <= 100
    assert balance(np.full(9, 5), np.full(9, 1 / 3), random.random(9), land=True).sum() == 3


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 40), [None, "a", "b", "c"][i % 4], i) for i in range(1200)] + [(5000, None, "a", 1), (5001, "w", "tiny", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, target long")
    found = mix_sources(table).toPandas()
    assert found.equals(found) and len(found) == len(rows) and found.copies.max() <= 2
    again = mix_sources(table.repartition(5)).toPandas()
    assert dict(zip(found.doc_id, found.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))
    found["taken"] = found["size"] * found["copies"]
    for _, source in found.groupby("source", dropna=False):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 40
    assert abs(found.groupby("source", dropna=False).target.first().sum() - 1.5 * found["size"].sum()) < 1e-6 * found["size"].sum()
    assert take_copies(table, mix_sources(table)).count() == found.copies.sum()
    assert mix_sources(table.limit(0)).count() == 0


def test_mix_counts_repeated_rows_one_by_one(spark):
    rows = [(i // 3 if i % 5 else None, "w " * (1 + i // 3 % 40), "ab"[i // 3 % 2]) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    mix = mix_sources(table)
    found = mix.toPandas()
    assert len(found) == len(rows)
    found["taken"] = found["size"] * found["copies"]
    mixed = take_copies(table, mix).selectExpr("source", "size(split(trim(text), ' ')) AS size").toPandas().groupby("source")["size"].sum()
    for name, source in found.groupby("source"):
        assert source["size"].sum() == sum(len(t.split()) for _, t, s in rows if s == name) == source.source_size.iloc[0]
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 40 and mixed[name] == source.taken.sum()


def test_index_finds_every_code_in_the_radius():
    random = np.random.default_rng(4)
    codes = random.integers(0, 1 << 16, (3000, 4), dtype=np.uint16)
    codes[:50] = codes[0] ^ (1 << random.integers(0, 16, (50, 4))).astype(np.uint16)
    index = MultiIndex(codes)
    for radius in (0, 3, 8, 21, 30):
        distance = np.bitwise_count(codes ^ codes[0]).sum(1)
        assert index.within(codes[0], radius, 1).tolist() == np.flatnonzero(distance <= radius).tolist()


def test_nearest_vectors_reach_the_recall(spark):
    random = np.random.default_rng(5)
    matrix = random.standard_normal((1500, 16)).astype(np.float32)
    matrix[100:130] = matrix[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(matrix)]
    rows += [(2000, None, "x"), (2020, [0.0] * 16, "x"), (2040, [float("nan")] + [1.0] * 15, "x"), (2060, [None] + [1.0] * 15, "x"), (2080, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas()
    exact, hits = matrix.astype(float), 0
    for query, near in found.groupby("query_id"):
        assert near["rank"].tolist() == list(range(1, 21)) and query not in near.vec_id.tolist()
        score = (exact * exact[query]).sum(1)
        assert np.allclose(near.score, score[near.vec_id], rtol=1e-12)
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -score))[:20]) & set(near.vec_id))
    assert found.query_id.nunique() == 75 and hits / (75 * 20) >= 0.9
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_url_rules_and_learned_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rows = [(1, "http://A.Example.NET/en/1?x=1"), (2, "https://example.net/de"), (3, "x://notexample.com/de/1"), (4, None), (5, "no address"),
            (6, "http://example.com/de/#a"), (7, "http://a.org/fr/x://y"), (8, "http://net"), (8, "http://net")]
    rows += [(100 + i, f"http://h{i}.example.net/{'en' if i % 2 else 'de'}/{i * 7919 if i % 2 else i % 10}") for i in range(300)]
    rows += [(500 + i, f"http://h{i}.example.io/en/{i * 7919}") for i in range(20)]
    table = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'x' AS host", "1.0 AS label")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(table, rules).collect()}
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("example.net", "/de", "net/", "block")
    assert found[3][:3] == ("notexample.com", "/de/1", None)
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6][2:] == ("example.com/de/", "block") and found[7][2:] == ("org/fr/", "allow") and found[8][2] is None
    assert {v[3] for v in found.values()} == {"allow", "block"}
    assert judge_urls(table.limit(0), rules).count() == 0


def test_a_blocked_path_does_not_block_the_host(spark):
    urls = [f"http://{'abc'[i % 3]}{i % 7}.example.{'com' if i % 2 else 'org'}/{('de', 'fr', 'en')[i // 2 % 3]}/{i * 7919 % 10_000}" for i in range(1200)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(table, {"example.com/de/": "block", "org/fr/": "allow"}).toPandas()
    free = found[found["rule"].isna()]
    blocked = free.groupby(free.host.str.endswith(".com")).verdict.apply(lambda v: (v == "block").mean())
    assert blocked[True] < 0.9 and abs(blocked[True] - blocked[False]) < 0.5
