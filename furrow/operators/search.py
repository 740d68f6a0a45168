"""A full-text index of text files, the words that characterize a file, and set phrases.

Words are lower-cased tokens of whitespace mode; the empty token is left out. Punctuation stays
attached to words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.tokens import tokenize

# Keywords per file.
KEYWORDS_K = 10
# Defaults of the set phrases: occurrences of a pair, and its score against chance. 10.83 is
# exceeded by chance in one of a thousand pairs.
MIN_PAIRS, MIN_SCORE = 5, 10.83


def _words():
    return F.array_remove(tokenize("line", lowercase=True), "")


def search_index(lines: DataFrame) -> DataFrame:
    """``word, file_name, n, line_nos``: the lines of every file that hold a word, ascending.

    The rows are dealt by ranges of words. A word found everywhere is spread over as many groups
    as there are files, and a line sends each of its words once, however often it holds them.
    """
    words = lines.select("file_name", "line_no", F.sort_array(_words()).alias("words"))
    # Equal words of a line now follow each other; a word's occurrences reach up to where the next one starts.
    starts = F.filter(F.transform("words", lambda word, at: F.when((at == 0) | (word != F.get("words", at - 1)), at)), F.isnotnull)
    ends = F.slice(F.array_append("starts", F.size("words")), F.lit(2), F.size("starts"))
    return (
        words.withColumn("starts", starts)
        .select("file_name", "line_no", "words", F.explode(F.arrays_zip(F.col("starts").alias("start"), ends.alias("end"))).alias("run"))
        .select("file_name", "line_no", F.get("words", F.col("run.start")).alias("word"), (F.col("run.end") - F.col("run.start")).alias("n"))
        .repartitionByRange("word", "file_name")
        .groupBy("word", "file_name")
        .agg(F.sum("n").alias("n"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))
    )


def look_up(index: DataFrame, *words: str) -> DataFrame:
    """``file_name, line_no`` of the lines that hold all ``words``, upper or lower case.

    Each word's rows are picked at the scan, where an index sorted by word lets it skip the rest.
    """
    wanted = sorted({w.lower() for w in words})
    return (
        index.where(F.col("word").isin(wanted))
        .select("file_name", F.explode("line_nos").alias("line_no"))
        .groupBy("file_name", "line_no")
        .agg(F.count(F.lit(1)).alias("found"))
        .where(F.col("found") == len(wanted))
        .select("file_name", "line_no")
    )


def file_keywords(lines: DataFrame, k: int = KEYWORDS_K) -> DataFrame:
    """``file_name, rank, word, n, score``: words that are frequent in a file and rare in others.

    ``score`` is ``n * ln(files / files that hold the word)``, rounded to six decimals. Words that
    score 0, such as those of every file, are left out. Files without words count as files.
    """
    counts = (
        lines.select("file_name", F.explode(_words()).alias("word"))
        .groupBy("word", "file_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    files = lines.select("file_name").distinct().agg(F.count(F.lit(1)).alias("files")).scalar()
    scored = (
        counts.join(holding, "word")
        .withColumn("score", F.round(F.col("n") * F.ln(files / F.col("holding")), 6))
        .where(F.col("score") > 0)
    )
    best_first = Window.partitionBy("file_name").orderBy(F.desc("score"), F.asc("word"))
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("file_name", "rank", "word", "n", "score")
    )


def set_phrases(lines: DataFrame, min_count: int = MIN_PAIRS, min_score: float = MIN_SCORE) -> DataFrame:
    """``word, next_word, n, score``: neighbouring words that meet more often than by chance.

    ``score`` is the log-likelihood ratio of the pair's counts against those expected if the two
    words were independent. Pairs never cross lines.
    """
    words = lines.select(_words().alias("words"))
    in_line = F.greatest(F.size("words") - 1, F.lit(0))
    first, second = F.slice("words", F.lit(1), in_line), F.slice("words", F.lit(2), in_line)
    pairs = (
        words.select(F.explode(F.arrays_zip(first.alias("word"), second.alias("next_word"))).alias("pair"))
        .groupBy("pair.word", "pair.next_word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Counted from the lines, these shuffle a row per word and task; summed up from pairs, they would shuffle every pair again.
    begins = words.select(F.explode(first).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("a"))
    ends = words.select(F.explode(second).alias("next_word")).groupBy("next_word").agg(F.count(F.lit(1)).alias("b"))
    total = words.agg(F.sum(in_line)).scalar()
    counted = (
        pairs.where(F.col("n") >= min_count)
        .join(begins, "word")
        .join(ends, "next_word")
        .withColumn("total", total)
        .withColumns({c: F.col(c).cast("double") for c in ("a", "b", "total")})
    )
    n, a, b, whole = F.col("n").cast("double"), F.col("a"), F.col("b"), F.col("total")

    def part(count, expected):
        return F.when(count > 0, count * F.ln(count / expected)).otherwise(F.lit(0.0))

    score = 2 * (
        part(n, a * b / whole)
        + part(a - n, a * (whole - b) / whole)
        + part(b - n, (whole - a) * b / whole)
        + part(whole - a - b + n, (whole - a) * (whole - b) / whole)
    )
    return (
        counted.where(n > a * b / whole)
        .withColumn("score", score)
        .where(F.col("score") >= min_score)
        .select("word", "next_word", "n", "score")
    )
