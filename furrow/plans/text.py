"""Text jobs: word counts in their variants, keywords, vocabulary and letters.

Each ``*_query(spark, tables_dir)`` runs a job over the ``text_lines`` table;
each ``run_*(spark, input_path, output_path, ...)`` runs it over a folder of
text files and writes the job's output, replacing any earlier one. The
``*_SQL`` constants state the same results in DuckDB SQL over the tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import text as ops
from furrow.sinks.avro import write_avro_pairs
from furrow.sinks.text import write_delimited, write_sharded_sorted, write_single_line, write_tuple_text
from furrow.sources.lines import read_line_table, read_text_lines

TABLE = "text_lines"
# Number of output shards of the sharded word count.
WORD_COUNT_SHARDS = 2
# Threshold of the letter-frequency query over the tables (the job takes its own).
LETTER_THRESHOLD = 25


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TABLE)


def line_tokens_query(spark: SparkSession, tables_dir: str, mode: str = "whitespace", lowercase: bool = False) -> DataFrame:
    return ops.line_tokens(_lines(spark, tables_dir), mode, lowercase)


def word_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count(_lines(spark, tables_dir))


def word_count_blank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count_blank(_lines(spark, tables_dir))


def word_count_sharded_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hash_shard(ops.word_count(_lines(spark, tables_dir)), "word", WORD_COUNT_SHARDS)


def word_count_avro_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    wc = ops.word_count(_lines(spark, tables_dir))
    return wc.select(F.col("word").alias("key"), F.col("n").cast("int").alias("value"))


def keyword_count_query(spark: SparkSession, tables_dir: str, keywords: Iterable[str] = ops.DEFAULT_KEYWORDS) -> DataFrame:
    return ops.keyword_count(_lines(spark, tables_dir), keywords)


def frequent_words_query(spark: SparkSession, tables_dir: str, min_count: int = 25) -> DataFrame:
    return ops.frequent_words(_lines(spark, tables_dir), min_count)


def distinct_word_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_word_count(_lines(spark, tables_dir))


def approx_distinct_word_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_word_count(_lines(spark, tables_dir))


def letter_frequency_query(spark: SparkSession, tables_dir: str, threshold: int = LETTER_THRESHOLD) -> DataFrame:
    return ops.letter_frequency(_lines(spark, tables_dir), threshold)


# ---- jobs over folders of text files -------------------------------------------------


def _files(spark: SparkSession, input_path: str) -> DataFrame:
    return read_text_lines(spark, input_path, line_numbers=False)


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``word TAB count`` lines for every distinct whitespace-mode token."""
    wc = ops.word_count(_files(spark, input_path))
    write_delimited(wc, output_path)
    return wc


def run_word_count_blank(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    wc = ops.word_count_blank(_files(spark, input_path))
    write_delimited(wc, output_path)
    return wc


def run_word_count_sharded(spark: SparkSession, input_path: str, output_path: str,
                           shards: int = WORD_COUNT_SHARDS) -> DataFrame:
    """Write ``shard=N`` folders of ``word TAB count`` lines, each sorted by word."""
    wc = ops.hash_shard(ops.word_count(_files(spark, input_path)), "word", shards)
    write_sharded_sorted(wc, output_path, "shard", "word", columns=["word", "n"])
    return wc


def run_word_count_avro(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write Avro records ``{key: string, value: int}``."""
    wc = ops.word_count(_files(spark, input_path))
    write_avro_pairs(wc, output_path)
    return wc


def run_keyword_count(spark: SparkSession, input_path: str, output_path: str,
                      keywords: Iterable[str] = ops.DEFAULT_KEYWORDS) -> DataFrame:
    kc = ops.keyword_count(_files(spark, input_path), keywords)
    write_delimited(kc, output_path)
    return kc


def run_frequent_words(spark: SparkSession, input_path: str, output_path: str, min_count: int = 25) -> DataFrame:
    fw = ops.frequent_words(_files(spark, input_path), min_count)
    write_delimited(fw, output_path)
    return fw


def run_distinct_word_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write one line ``Number of Unique Words = N``."""
    dc = ops.distinct_word_count(_files(spark, input_path))
    write_single_line(dc, output_path, "Number of Unique Words = %s", "n_unique")
    return dc


def run_letter_frequency(spark: SparkSession, input_path: str, output_path: str, threshold: int) -> DataFrame:
    """Write ``(letter,n)`` lines."""
    lf = ops.letter_frequency(_files(spark, input_path), threshold)
    write_tuple_text(lf, output_path, "letter", "n")
    return lf


# ---- result SQL (DuckDB) ---------------------------------------------------------
# DuckDB lower-cases U+0130 to a plain i; full Unicode lower-casing, as Spark
# does, gives i followed by U+0307, so the lower-cased queries spell that out.

# Whitespace-mode tokens of text_lines, one row per occurrence.
WHITESPACE_TOKENS_SQL = r"""
SELECT unnest(CASE WHEN line = '' THEN ['']
                   WHEN t = '' THEN []::VARCHAR[]
                   ELSE string_split_regex(t, '[ \t\n\x0B\f\r]+') END) AS word
FROM (SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS t FROM text_lines)
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({WHITESPACE_TOKENS_SQL}) GROUP BY word"

WORD_COUNT_AVRO_SQL = f"SELECT word AS key, CAST(count(*) AS INTEGER) AS value FROM ({WHITESPACE_TOKENS_SQL}) GROUP BY word"

DISTINCT_WORD_COUNT_SQL = f"SELECT count(DISTINCT word) AS n_unique FROM ({WHITESPACE_TOKENS_SQL})"

WORD_COUNT_BLANK_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(list_filter(string_split_regex(line, '[ \t]+'), lambda x: x <> '')) AS word FROM text_lines
) GROUP BY word
"""

KEYWORD_COUNT_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN t = '' THEN []::VARCHAR[]
                     ELSE string_split_regex(t, '[ \t\n\x0B\f\r]+') END) AS word
  FROM (SELECT lw AS line, regexp_replace(lw, '[ \t\n\x0B\f\r]+$', '') AS t
        FROM (SELECT lower(replace(line, chr(304), 'i' || chr(775))) AS lw FROM text_lines))
) WHERE word IN ('hadoop', 'java') GROUP BY word
"""

FREQUENT_WORDS_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN t = '' THEN []::VARCHAR[]
                     ELSE string_split_regex(t, '[ \t\n\x0B\f\r]+') END) AS word
  FROM (SELECT lw AS line, regexp_replace(lw, '[ \t\n\x0B\f\r]+$', '') AS t
        FROM (SELECT lower(replace(line, chr(304), 'i' || chr(775))) AS lw FROM text_lines))
) GROUP BY word HAVING count(*) >= 25
"""

LETTER_FREQUENCY_SQL = r"""
WITH words AS (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(CASE WHEN line = '' THEN ['']
                       WHEN t = '' THEN []::VARCHAR[]
                       ELSE string_split(t, ' ') END) AS word
    FROM (SELECT line, regexp_replace(line, ' +$', '') AS t FROM text_lines)
  ) GROUP BY word HAVING count(*) > 25
)
SELECT letter, CAST(sum(n) AS BIGINT) AS n FROM (
  SELECT unnest(regexp_extract_all(word, '(?s).', 0)) AS letter, n FROM words
) GROUP BY letter
"""

LINE_TOKENS_SQL = r"""
SELECT file_name, line_no, CAST(pos - 1 AS INTEGER) AS pos, toks[pos] AS token FROM (
  SELECT file_name, line_no, toks, unnest(range(1, len(toks) + 1)) AS pos FROM (
    SELECT file_name, line_no,
           CASE WHEN line = '' THEN ['']
                WHEN t = '' THEN []::VARCHAR[]
                ELSE string_split_regex(t, '[ \t\n\x0B\f\r]+') END AS toks
    FROM (SELECT file_name, line_no, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS t FROM text_lines)
  )
)
"""
