"""Movies and ratings: Excel-style CSV and tab-separated parsing, genre expansion and joins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.relational import distinct_rows, filter_prefix
from furrow.sources.delimited import parse_delimited, parse_quoted_csv

# Title prefixes counted by default by the genre-count job.
DEFAULT_PREFIXES = ("A", "a")
# Defaults of the top-rated report: genre, rating and number of movies.
TOP_GENRE, TOP_RATING, TOP_K = "Adventure", 5, 20
# Header of the top-rated report in its header variant.
TOP_RATED_HEADER = ("MovieId", "Genre", "Rating", "Title")


# Field layouts of the raw files: (column, type) in field order.
MOVIE_COLUMNS = (("movie_id", "bigint"), ("title", "string"), ("genres", "string"))
RATING_COLUMNS = (("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "int"), ("ts", "string"))


def parse_movies(lines: DataFrame) -> DataFrame:
    """``movieId,title,genres`` CSV lines into ``file_name, line_no, movie_id, title, genres``.

    Quoted fields may hold commas and doubled quotes. Lines whose first field
    is not an integer (headers, junk) give no row.
    """
    return parse_quoted_csv(lines, MOVIE_COLUMNS).where(F.col("movie_id").isNotNull())


def parse_ratings(lines: DataFrame) -> DataFrame:
    """``userId\\tmovieId\\trating\\ttimestamp`` lines into typed rating rows; header lines stay, with null ids."""
    return parse_delimited(lines, RATING_COLUMNS, "\t", empty_as_null=False)


def movie_genres(movies: DataFrame) -> DataFrame:
    """One ``movie_id, title, genre`` row per non-empty pipe-separated genre segment."""
    return movies.select(
        "movie_id",
        "title",
        F.explode(F.array_remove(F.split(F.col("genres"), "\\|", -1), "")).alias("genre"),
    )


def genre_counts_by_prefix(movies: DataFrame, prefixes: Iterable[str] = DEFAULT_PREFIXES) -> DataFrame:
    """``genre, n``: genre rows of movies whose title starts with any prefix, sorted by genre."""
    return (
        movie_genres(filter_prefix(movies, "title", prefixes))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("genre")
    )


def movie_genre_ratings(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Many-to-many join of genre rows to ratings by ``movie_id``; null ids never match."""
    r = ratings.where(F.col("movie_id").isNotNull()).select("movie_id", "user_id", "rating", "ts")
    return genres.where(F.col("movie_id").isNotNull()).join(r, "movie_id", "inner").select(
        "movie_id", "genre", "title", "user_id", "rating", "ts"
    )


def distinct_genre_ratings(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct ``movie_id, genre, rating, title`` of the genre-rating pairs.

    Both sides are deduplicated before the join (genre rows by movie, genre
    and title; ratings by movie and rating), so repeated lines and prolific
    raters never multiply rows, and the pairs are distinct as they are.
    """
    g = genres.where(F.col("movie_id").isNotNull()).select("movie_id", "genre", "title").distinct()
    r = ratings.where(F.col("movie_id").isNotNull()).select("movie_id", "rating").distinct()
    return g.join(r, "movie_id", "inner").select("movie_id", "genre", "rating", "title")


def genre_rating_summary(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, n_ratings, avg_rating``: ratings per genre over the genre-rating pairs.

    Ratings are first summed and counted per movie, so the join carries one
    row per movie and genre instead of one per rating; a movie with very many
    ratings costs one partial row per task.
    """
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("k"), F.sum("rating").alias("s"))
    )
    g = genres.where(F.col("movie_id").isNotNull()).select("movie_id", "genre")
    return (
        g.join(per_movie, "movie_id", "inner")
        .groupBy("genre")
        .agg(F.sum("k").alias("n_ratings"), F.sum("s").alias("s"))
        .select("genre", "n_ratings", (F.col("s") / F.col("n_ratings")).cast("double").alias("avg_rating"))
    )


def top_rated_movies(
    genres: DataFrame,
    ratings: DataFrame,
    genre: str = TOP_GENRE,
    rating: int = TOP_RATING,
    k: int = TOP_K,
) -> DataFrame:
    """The ``k`` lowest-id movies of ``genre`` with at least one rating equal to ``rating``.

    Written as a semi join: only the distinct movie ids holding such a rating
    cross the shuffle, and the result ends in a top-k, never a full sort.
    """
    g = genres.where((F.col("genre") == genre) & F.col("movie_id").isNotNull()).select("movie_id", "genre", "title")
    rated = ratings.where(F.col("rating") == rating).select("movie_id").distinct()
    return (
        g.join(rated, "movie_id", "left_semi")
        .distinct()
        .orderBy(F.asc("movie_id"), F.asc_nulls_first("title"))
        .limit(k)
        .select(
            F.col("movie_id").alias("MovieId"),
            F.col("genre").alias("Genre"),
            F.lit(rating).cast("int").alias("Rating"),
            F.col("title").alias("Title"),
        )
    )
