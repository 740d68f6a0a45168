"""Word, keyword, vocabulary and letter statistics over text lines.

Input is a DataFrame with a ``line`` column (and ``file_name``/``line_no`` for
:func:`line_tokens`). Every count is a ``groupBy`` with map-side partial
aggregation, so a handful of very frequent words never concentrates raw
tokens in one task: each task ships one partial count per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.tokens import code_points, tokenize

# Keywords counted by default by the keyword job, in lower case.
DEFAULT_KEYWORDS = ("hadoop", "java")


def line_tokens(lines: DataFrame, mode: str = "whitespace", lowercase: bool = False) -> DataFrame:
    """One row per token occurrence: ``file_name, line_no, pos, token``."""
    return lines.select(
        "file_name",
        "line_no",
        F.posexplode(tokenize("line", mode, lowercase)).alias("pos", "token"),
    )


def tokens(lines: DataFrame, mode: str = "whitespace", lowercase: bool = False) -> DataFrame:
    """Bare token column ``word``, one row per occurrence."""
    return lines.select(F.explode(tokenize("line", mode, lowercase)).alias("word"))


def word_count(lines: DataFrame, mode: str = "whitespace", lowercase: bool = False) -> DataFrame:
    """``word, n``: occurrences of every distinct token, case-sensitive by default.

    The empty token counts as a word in ``whitespace`` and ``space`` mode.
    """
    return tokens(lines, mode, lowercase).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_blank(lines: DataFrame) -> DataFrame:
    """Word count splitting on runs of space and tab only; never an empty token."""
    return word_count(lines, mode="blank")


def keyword_count(lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """``word, n`` for each keyword matching whole lower-cased tokens; no row for a miss."""
    wanted = [k.lower() for k in keywords]
    return (
        tokens(lines, lowercase=True)
        .where(F.col("word").isin(wanted))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def frequent_words(lines: DataFrame, min_count: int = 25) -> DataFrame:
    """Lower-cased words seen at least ``min_count`` times (the boundary is kept)."""
    return word_count(lines, lowercase=True).where(F.col("n") >= min_count)


def distinct_word_count(lines: DataFrame) -> DataFrame:
    """One row ``n_unique``: the exact vocabulary size in whitespace mode; 0 when empty."""
    return word_count(lines).agg(F.count(F.lit(1)).alias("n_unique"))


def approx_distinct_word_count(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row ``n_unique_est``: a HyperLogLog sketch estimate of the vocabulary size.

    Each task builds one mergeable sketch of ``2**lg_config_k`` slots and only
    the sketches are shuffled, so memory does not grow with the vocabulary. At
    the default the relative standard error is about 0.4%, which keeps the
    estimate within 2% of the exact count with a margin of five standard
    errors; small vocabularies are counted exactly by the sketch's list mode.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("w"), F.col("word")), lg_config_k)  # a sketch ignores empty strings
    return tokens(lines).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("n_unique_est"))


def letter_frequency(lines: DataFrame, threshold: int) -> DataFrame:
    """``letter, n``: per code point, the summed counts of words seen more than ``threshold`` times.

    Words come from ``space`` mode and keep their case. A kept word adds its
    count once for every character it holds, repeats included.
    """
    kept = word_count(lines, mode="space").where(F.col("n") > threshold)
    return (
        kept.select(F.explode(code_points("word")).alias("letter"), "n")
        .groupBy("letter")
        .agg(F.sum("n").alias("n"))
    )


def hash_shard(df: DataFrame, key: str, shards: int = 2) -> DataFrame:
    """Add ``shard``: a deterministic hash of ``key`` modulo ``shards``."""
    return df.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(shards)).cast("int"))
