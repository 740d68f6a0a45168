"""Movie jobs: parsing movies and ratings, genre counts, genre-rating pairs, top-rated list.

``*_query(spark, tables_dir)`` runs a job over the tables; ``run_*`` runs it
over folders of raw files and writes its output, replacing any earlier one.
``*_SQL`` states each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import movies as ops
from furrow.sinks.text import write_delimited, write_quoted_csv
from furrow.sources.lines import read_line_table, read_text_lines


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_movies(read_line_table(spark, tables_dir, "movie_lines"))


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_ratings(read_line_table(spark, tables_dir, "rating_lines"))


def movies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _movies(spark, tables_dir)


def ratings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratings(spark, tables_dir)


def movie_genres_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.movie_genres(_movies(spark, tables_dir))


def genre_counts_by_prefix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.genre_counts_by_prefix(_movies(spark, tables_dir))


def movie_genre_ratings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.movie_genre_ratings(ops.movie_genres(_movies(spark, tables_dir)), _ratings(spark, tables_dir))


def distinct_genre_ratings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_genre_ratings(ops.movie_genres(_movies(spark, tables_dir)), _ratings(spark, tables_dir))


def genre_rating_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.genre_rating_summary(ops.movie_genres(_movies(spark, tables_dir)), _ratings(spark, tables_dir))


def top_rated_movies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_rated_movies(ops.movie_genres(_movies(spark, tables_dir)), _ratings(spark, tables_dir))


# ---- jobs over folders of raw files ---------------------------------------------------


def run_genre_counts_by_prefix(spark: SparkSession, movies_path: str, output_path: str,
                               prefixes=ops.DEFAULT_PREFIXES) -> DataFrame:
    """Write ``genre TAB n`` lines sorted by genre."""
    out = ops.genre_counts_by_prefix(ops.parse_movies(read_text_lines(spark, movies_path, line_numbers=False)), prefixes)
    write_delimited(out, output_path)
    return out


def run_top_rated_movies(spark: SparkSession, movies_path: str, ratings_path: str, output_path: str,
                         genre: str = ops.TOP_GENRE, rating: int = ops.TOP_RATING, k: int = ops.TOP_K,
                         header: bool = False) -> DataFrame:
    """Write tab-separated Excel-style CSV ``MovieId, Genre, Rating, Title``, optionally with a header."""
    genres = ops.movie_genres(ops.parse_movies(read_text_lines(spark, movies_path, line_numbers=False)))
    ratings = ops.parse_ratings(read_text_lines(spark, ratings_path, line_numbers=False))
    out = ops.top_rated_movies(genres, ratings, genre, rating, k)
    write_quoted_csv(out, output_path, sep="\t", header=ops.TOP_RATED_HEADER if header else None)
    return out


# ---- result SQL (DuckDB) ---------------------------------------------------------


def _unquote(x: str) -> str:
    return (f"CASE WHEN starts_with({x}, '\"') AND ends_with({x}, '\"') AND length({x}) >= 2 "
            f"THEN replace(substring({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END")


_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {t}) END"

MOVIES_SQL = f"""
SELECT * FROM (
  SELECT file_name, line_no, {_INT.format(x=_unquote("f[1]"), t="BIGINT")} AS movie_id,
         {_unquote("f[2]")} AS title, {_unquote("f[3]")} AS genres
  FROM (SELECT file_name, line_no,
               regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
        FROM movie_lines)
) WHERE movie_id IS NOT NULL
"""

RATINGS_SQL = f"""
SELECT file_name, line_no, {_INT.format(x="f[1]", t="BIGINT")} AS user_id,
       {_INT.format(x="f[2]", t="BIGINT")} AS movie_id, {_INT.format(x="f[3]", t="INTEGER")} AS rating, f[4] AS ts
FROM (SELECT file_name, line_no, string_split(s, chr(9)) AS f
      FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS s FROM rating_lines) WHERE s <> '')
"""

MOVIE_GENRES_SQL = f"""
SELECT movie_id, title, genre FROM (
  SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM ({MOVIES_SQL}) WHERE genres IS NOT NULL
) WHERE genre <> ''
"""

GENRE_COUNTS_BY_PREFIX_SQL = f"""
SELECT genre, count(*) AS n FROM (
  SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM ({MOVIES_SQL})
  WHERE genres IS NOT NULL AND (starts_with(title, 'A') OR starts_with(title, 'a'))
) WHERE genre <> '' GROUP BY genre
"""

MOVIE_GENRE_RATINGS_SQL = f"""
SELECT g.movie_id, g.genre, g.title, r.user_id, r.rating, r.ts
FROM ({MOVIE_GENRES_SQL}) g JOIN ({RATINGS_SQL}) r ON g.movie_id = r.movie_id
"""

DISTINCT_GENRE_RATINGS_SQL = f"""
SELECT DISTINCT movie_id, genre, rating, title FROM ({MOVIE_GENRE_RATINGS_SQL})
"""

TOP_RATED_MOVIES_SQL = f"""
SELECT movie_id AS MovieId, genre AS Genre, rating AS Rating, title AS Title
FROM ({DISTINCT_GENRE_RATINGS_SQL}) WHERE genre = 'Adventure' AND rating = 5
ORDER BY movie_id, title NULLS FIRST LIMIT 20
"""

GENRE_RATING_SUMMARY_SQL = f"""
SELECT genre, count(*) AS n_ratings, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating
FROM ({MOVIE_GENRE_RATINGS_SQL}) WHERE rating IS NOT NULL GROUP BY genre
"""
