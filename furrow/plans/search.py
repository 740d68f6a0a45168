"""Search jobs over text files: the index, keywords of files, and set phrases.

``*_query(spark, tables_dir)`` runs a job over ``text_lines``; ``run_*`` runs it over a folder of
text files and writes its output, replacing any earlier one. ``*_SQL`` states each result in
DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import search as ops
from furrow.sources.catalog import overwrite_table
from furrow.sources.lines import read_line_table, read_text_lines

# Catalog name of the index.
INDEX_TABLE = "search_index"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "text_lines")


def _by_word(index: DataFrame) -> DataFrame:
    """Sort an index, which is dealt by ranges of words, so that a lookup reads few of its files."""
    return index.sortWithinPartitions("word", "file_name")


def search_index_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the catalog's index by that of the text files and return it."""
    return overwrite_table(spark, INDEX_TABLE, _by_word(ops.search_index(_lines(spark, tables_dir))))


def file_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.file_keywords(_lines(spark, tables_dir))


def set_phrases_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.set_phrases(_lines(spark, tables_dir))


# ---- jobs over folders of text files -------------------------------------------------


def run_search_index(spark: SparkSession, input_path: str, index_path: str) -> DataFrame:
    """Write the index of all text files as a Parquet table sorted by word."""
    _by_word(ops.search_index(read_text_lines(spark, input_path))).write.mode("overwrite").parquet(index_path)
    return spark.read.parquet(index_path)


def run_search(spark: SparkSession, index_path: str, keywords: Iterable[str], output_path: str) -> DataFrame:
    """Look up the lines that hold all ``keywords`` and write their files and numbers as JSON lines."""
    ops.look_up(spark.read.parquet(index_path), *keywords).write.mode("overwrite").json(output_path)
    return spark.read.json(output_path)


def run_file_keywords(spark: SparkSession, input_path: str, output_path: str, k: int = ops.KEYWORDS_K) -> DataFrame:
    """Write the ``k`` words that characterize each text file as a Parquet table."""
    ops.file_keywords(read_text_lines(spark, input_path, line_numbers=False), k).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def run_set_phrases(spark: SparkSession, input_path: str, output_path: str, min_count: int = ops.MIN_PAIRS) -> DataFrame:
    """Write the neighbouring words that meet more often than by chance as a Parquet table."""
    lines = read_text_lines(spark, input_path, line_numbers=False)
    ops.set_phrases(lines, min_count).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# ---- result SQL (DuckDB) ---------------------------------------------------------

LINE_WORDS_SQL = r"""
SELECT file_name, line_no, list_filter(string_split_regex(lw, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS words
FROM (SELECT file_name, line_no, lower(replace(line, chr(304), 'i' || chr(775))) AS lw FROM text_lines)
"""

SEARCH_INDEX_SQL = f"""
SELECT word, file_name, count(*) AS n, list_sort(list_distinct(list(line_no))) AS line_nos
FROM (SELECT file_name, line_no, unnest(words) AS word FROM ({LINE_WORDS_SQL}))
GROUP BY word, file_name
"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS (
  SELECT word, file_name, n, count(*) OVER (PARTITION BY word) AS holding FROM ({SEARCH_INDEX_SQL})
),
scored AS (
  SELECT *, round(n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / holding), 6) AS score FROM counts
)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, n, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

SET_PHRASES_SQL = f"""
WITH pairs AS (
  SELECT word, next_word, count(*) AS n FROM (
    SELECT unnest(words[:-2]) AS word, unnest(words[2:]) AS next_word FROM ({LINE_WORDS_SQL}) WHERE len(words) > 1
  ) GROUP BY word, next_word
),
counts AS (
  SELECT word, next_word, n, CAST(n AS DOUBLE) AS x, CAST(sum(n) OVER (PARTITION BY word) AS DOUBLE) AS a,
         CAST(sum(n) OVER (PARTITION BY next_word) AS DOUBLE) AS b, CAST(sum(n) OVER () AS DOUBLE) AS t
  FROM pairs
),
scored AS (
  SELECT word, next_word, n, x, a, b, t, 2 * (
    x * ln(x / (a * b / t))
    + CASE WHEN a > x THEN (a - x) * ln((a - x) / (a * (t - b) / t)) ELSE 0 END
    + CASE WHEN b > x THEN (b - x) * ln((b - x) / ((t - a) * b / t)) ELSE 0 END
    + CASE WHEN t - a - b + x > 0 THEN (t - a - b + x) * ln((t - a - b + x) / ((t - a) * (t - b) / t)) ELSE 0 END
  ) AS score FROM counts WHERE n >= 5
)
SELECT word, next_word, n, score FROM scored WHERE x > a * b / t AND score >= 10.83
"""
