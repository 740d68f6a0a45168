"""Block and allow verdicts for URLs from rules and boosted trees.

Rules name a host with all its subdomains and a path prefix. URLs that a rule decides are the
labelled examples from which gradient-boosted trees learn lexical features: length, path depth,
digit ratio, character entropy, number of parameters and how many URLs share the host suffix.
The trees decide where no rule fits. The suffix feature knows no verdicts: a rule for one path
of a host says nothing about its other paths.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.components import materialize

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "suffix_urls"]
#: Host labels of the suffix whose URLs are counted.
SUFFIX_LABELS = 3


def _rule_for(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _lexical(url: Column) -> dict[str, Column]:
    size = F.greatest(F.char_length(url), F.lit(1))
    characters = F.split(url, "")
    shares = F.transform(F.array_distinct(characters), lambda c: (size - F.char_length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))
    return {
        "length": F.char_length(url).cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double"),
    }


def judge_urls(pages: DataFrame, rules: dict[str, str], max_labelled: int = 50_000) -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    ``rules`` maps ``host/path`` prefixes to ``block`` or ``allow``; the longest that fits wins.
    ``pages`` needs ``page_id`` and ``url``; other columns are ignored and rows may repeat. A null
    URL and one without ``://`` have an empty host and path. The trees learn from at most about
    ``max_labelled`` URLs that rules decide, drawn by hash. If rules block or allow nothing, there
    is nothing to tell apart, and the other URLs are allowed. Returns ``page_id``, ``host``,
    ``path``, ``rule`` and ``verdict``.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce("url", F.lit(""))
    parsed = pages.select("page_id", url.alias("url"), F.translate(F.regexp_extract(url, PARTS, 1), upper, upper.lower()).alias("host"),
                          F.regexp_extract(url, PARTS, 2).alias("path"))
    ruled = parsed.withColumn("rule", _rule_for(rules)) \
        .withColumn("suffix", F.substring_index("host", ".", -SUFFIX_LABELS))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    ruled = ruled.withColumn("label", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocking).cast("double")))
    ruled = materialize(ruled.select("*", *(c.alias(k) for k, c in _lexical(F.col("url")).items())).drop("url"))
    known = {r["label"]: r["count"] for r in ruled.where("label IS NOT NULL").groupBy("label").count().collect()}
    verdict = F.when(F.col("label") == 1, "block").when(F.col("label") == 0, "allow")
    if len(known) < 2:
        return ruled.select("page_id", "host", "path", "rule", F.coalesce(verdict, F.lit("allow")).alias("verdict"))
    rows = ruled.join(ruled.groupBy("suffix").agg(F.count("*").cast("double").alias("suffix_urls")), "suffix")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    share = min(1.0, max_labelled / sum(known.values()))
    sample = rows.where(F.col("label").isNotNull() & (F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(1 << 20)) < share * (1 << 20)))
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(sample.select("features", "label"))
    judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(rows).select("page_id", "host", "path", "rule", F.coalesce(verdict, judged).alias("verdict"))
