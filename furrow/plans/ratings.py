"""Rating jobs: clean ratings, recommendations, similar movies, genre taste, best movies of a genre.

``*_query(spark, tables_dir)`` runs a job over ``rating_lines``, ``movie_lines`` and
``profile_lines``; ``run_*`` runs it over folders of raw files and writes its output, replacing
any earlier one. ``*_SQL`` states each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import ratings as ops
from furrow.operators.audience import parse_profiles
from furrow.operators.movies import movie_genres, parse_movies, parse_ratings
from furrow.operators.recommend import (
    TOP_K,
    RatingModel,
    fit_rating_model,
    hold_out_latest,
    predict_ratings,
    prediction_error,
    recommend_movies,
)
from furrow.plans.audience import USER_PROFILES_SQL
from furrow.plans.movies import MOVIE_GENRES_SQL, MOVIES_SQL, RATINGS_SQL
from furrow.session import scratch_path
from furrow.sources.lines import read_line_table, read_text_lines


def _parsed(rating_lines: DataFrame, movie_lines: DataFrame, profile_lines: DataFrame) -> tuple[DataFrame, ...]:
    return parse_ratings(rating_lines), parse_movies(movie_lines), parse_profiles(profile_lines)


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    return _parsed(*[read_line_table(spark, tables_dir, f"{kind}_lines") for kind in ("rating", "movie", "profile")])


def _files(spark: SparkSession, *paths: str) -> tuple[DataFrame, ...]:
    return _parsed(*[read_text_lines(spark, path) for path in paths])


def write_clean_ratings(spark: SparkSession, ratings: DataFrame, movies: DataFrame, profiles: DataFrame,
                        clean_path: str, rejects_path: str) -> DataFrame:
    """Write the clean ratings and, separately, the lines that can't count; return the former."""
    ops.rating_rejects(ratings, movies, profiles).write.mode("overwrite").parquet(rejects_path)
    ops.clean_ratings(ratings, movies, profiles).write.mode("overwrite").parquet(clean_path)
    return spark.read.parquet(clean_path)


def clean_ratings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = scratch_path(spark, "clean-ratings")
    return write_clean_ratings(spark, *_tables(spark, tables_dir), f"{folder}/clean", f"{folder}/rejects")


def recommend_from_ratings(spark: SparkSession, ratings: DataFrame, movies: DataFrame, folder: str,
                           k: int = TOP_K) -> DataFrame:
    """Learn from stored clean ratings, check the model, and write everything under the new ``folder``.

    ``model`` is the stored model, ``recommendations`` holds ``k`` movies per user, ``predictions``
    every user's latest rating with the predicted one, which is returned, and ``error`` the error of
    these predictions next to that of always giving the mean rating.
    """
    training, held_out = hold_out_latest(ratings)
    training.write.parquet(f"{folder}/training")
    model = fit_rating_model(spark.read.parquet(f"{folder}/training"), movies, f"{folder}/model")
    predicted = predict_ratings(model, held_out).select("user_id", "movie_id", "rating", "predicted_rating")
    predicted.write.parquet(f"{folder}/predictions")
    predicted = spark.read.parquet(f"{folder}/predictions")
    prediction_error(predicted, model).write.parquet(f"{folder}/error")
    recommend_movies(model, ratings, k).write.parquet(f"{folder}/recommendations")
    return predicted


def movie_recommender_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = scratch_path(spark, "movie-recommender")
    ratings, movies, profiles = _tables(spark, tables_dir)
    clean = write_clean_ratings(spark, ratings, movies, profiles, f"{folder}/clean", f"{folder}/rejects")
    return recommend_from_ratings(spark, clean, movies, folder)


def similar_movies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.similar_movies(ops.clean_ratings(*_tables(spark, tables_dir)))


def segment_genre_taste_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, movies, profiles = _tables(spark, tables_dir)
    return ops.segment_genre_taste(ops.clean_ratings(ratings, movies, profiles), movie_genres(movies), profiles)


def best_movies_by_genre_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, movies, profiles = _tables(spark, tables_dir)
    return ops.best_movies_by_genre(ops.clean_ratings(ratings, movies, profiles), movies)


# ---- jobs over folders of raw files ---------------------------------------------------


def run_clean_ratings(spark: SparkSession, ratings_path: str, movies_path: str, profiles_path: str,
                      clean_path: str, rejects_path: str) -> DataFrame:
    """Write the clean ratings and the rejected lines as two Parquet tables."""
    return write_clean_ratings(spark, *_files(spark, ratings_path, movies_path, profiles_path), clean_path, rejects_path)


def run_movie_recommender(spark: SparkSession, clean_path: str, movies_path: str, output_path: str,
                          k: int = TOP_K) -> DataFrame:
    """From a table of clean ratings, write a model, its error and ``k`` movies per user into a new folder."""
    movies = parse_movies(read_text_lines(spark, movies_path, line_numbers=False))
    return recommend_from_ratings(spark, spark.read.parquet(clean_path), movies, output_path, k)


def run_predict_ratings(spark: SparkSession, model_path: str, pairs_path: str, output_path: str) -> DataFrame:
    """Predict the ratings of a table of ``user_id, movie_id`` rows with a stored model."""
    predicted = predict_ratings(RatingModel.load(spark, model_path), spark.read.parquet(pairs_path))
    predicted.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def run_similar_movies(spark: SparkSession, clean_path: str, output_path: str, min_common: int = ops.MIN_COMMON,
                       k: int = ops.SIMILAR_K) -> DataFrame:
    """From a table of clean ratings, write the list of similar movies as a Parquet table."""
    ops.similar_movies(spark.read.parquet(clean_path), min_common, k).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def run_segment_genre_taste(spark: SparkSession, clean_path: str, movies_path: str, profiles_path: str,
                            output_path: str) -> DataFrame:
    """From a table of clean ratings, write the genre taste of every user segment as a Parquet table."""
    genres = movie_genres(parse_movies(read_text_lines(spark, movies_path, line_numbers=False)))
    profiles = parse_profiles(read_text_lines(spark, profiles_path))
    taste = ops.segment_genre_taste(spark.read.parquet(clean_path), genres, profiles)
    taste.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def run_best_movies_by_genre(spark: SparkSession, clean_path: str, movies_path: str, output_path: str,
                             prior: int = ops.PRIOR_RATINGS, k: int = ops.GENRE_K) -> DataFrame:
    """From a table of clean ratings, write the best-rated movies of every genre as a Parquet table."""
    movies = parse_movies(read_text_lines(spark, movies_path))
    ops.best_movies_by_genre(spark.read.parquet(clean_path), movies, prior, k).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# ---- result SQL (DuckDB) ---------------------------------------------------------

CLEAN_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trim(ts, ' ') AS BIGINT)) AS rated_at
FROM ({RATINGS_SQL})
WHERE rating BETWEEN 1 AND 5 AND regexp_full_match(trim(ts, ' '), '[0-9]{{1,10}}')
  AND movie_id IN (SELECT movie_id FROM ({MOVIES_SQL}))
  AND user_id IN (SELECT user_id FROM ({USER_PROFILES_SQL}) WHERE user_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY CAST(trim(ts, ' ') AS BIGINT) DESC, file_name DESC, line_no DESC) = 1
"""

SIMILAR_MOVIES_SQL = f"""
WITH likes AS (SELECT user_id, movie_id FROM ({CLEAN_RATINGS_SQL}) WHERE rating >= 4),
fans AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_both
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 3
),
scored AS (
  SELECT p.*, n_both / (fa.n + fb.n - n_both) AS similarity
  FROM pairs p JOIN fans fa ON fa.movie_id = p.movie_id JOIN fans fb ON fb.movie_id = p.similar_id
)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
       similar_id, n_both, similarity
FROM scored QUALIFY rank <= 10
"""

SEGMENT_GENRE_TASTE_SQL = f"""
WITH segments AS (
  SELECT user_id, occupation, gender FROM ({USER_PROFILES_SQL}) WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) = 1
),
votes AS (
  SELECT occupation, gender, genre, rating
  FROM ({CLEAN_RATINGS_SQL}) r
  JOIN segments s ON s.user_id = r.user_id AND occupation IS NOT NULL AND gender IS NOT NULL
  JOIN (SELECT DISTINCT movie_id, genre FROM ({MOVIE_GENRES_SQL})) g ON g.movie_id = r.movie_id
)
SELECT occupation, gender, genre, count(*) AS n, avg(rating) AS avg_rating,
       (count(*) / sum(count(*)) OVER (PARTITION BY occupation, gender))
       / (sum(count(*)) OVER (PARTITION BY genre) / sum(count(*)) OVER ()) AS affinity
FROM votes GROUP BY occupation, gender, genre
"""

BEST_MOVIES_BY_GENRE_SQL = f"""
WITH ratings AS (SELECT * FROM ({CLEAN_RATINGS_SQL})),
current AS (
  SELECT movie_id, title, genres FROM ({MOVIES_SQL})
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1
),
scored AS (
  SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating,
         round((sum(rating) + 25 * (SELECT avg(rating) FROM ratings)) / (count(*) + 25), 6) AS score
  FROM ratings GROUP BY movie_id
),
listed AS (
  SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM current WHERE genres IS NOT NULL
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n, avg_rating, score
FROM listed JOIN scored USING (movie_id) WHERE genre <> '' QUALIFY rank <= 20
"""
