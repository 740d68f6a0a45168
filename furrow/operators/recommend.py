"""A rating model: overall mean, user and movie offsets, and factors of their interplay.

The offsets are means of what the steps before leave unexplained, pulled towards zero where there
are few ratings. Alternating least squares then factorizes the remaining residuals, with the
penalty that does best on a fifth of them. A model is stored as plain tables, so that predictions
are joins and can run in any later session.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators.ratings import HIGHEST, LOWEST

# Ratings of the mean that are mixed into an offset before it counts in full.
PRIOR_OFFSET = 25
# Factors per user and movie, penalties to choose from, and rounds of alternating least squares.
# The highest penalty leaves hardly any factors, which is right where tastes don't differ.
RANK, PENALTIES, ROUNDS = 8, (0.1, 1.0), 6
# Ratings below which the offsets do without factors.
FEWEST_RATINGS = 100
# Recommended movies per user.
TOP_K = 10
# Users and movies scored together by one task.
GROUP_USERS, GROUP_MOVIES = 10_000, 20_000
# Users whose scores are in memory at once, so at most this many times GROUP_MOVIES numbers.
SLICE_USERS = 200

_ROW_BITS = 33  # monotonically increasing ids keep the row within its partition in these bits


@dataclass
class RatingModel:
    """``users`` and ``movies`` hold an id, an ``offset`` and ``factors``; ``summary`` the ``mean``."""

    users: DataFrame
    movies: DataFrame
    summary: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """A model stored by :func:`fit_rating_model`."""
        return cls(*[spark.read.parquet(f"{path}/{name}") for name in ("users", "movies", "summary")])


def hold_out_latest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clean ratings into those to learn from and every user's latest one.

    Only users with at least two ratings have one held out; ties go to the largest movie id. The
    latest rating comes from an aggregate, so a user with very many ratings isn't gathered.
    """
    last = (
        ratings.groupBy("user_id")
        .agg(F.max(F.struct("rated_at", "movie_id")).alias("last"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("user_id", F.col("last.movie_id").alias("movie_id"))
    )
    keys = ["user_id", "movie_id"]
    return ratings.join(last, keys, "left_anti"), ratings.join(last, keys, "left_semi")


def _offsets(ratings: DataFrame, key: str, rest: Column) -> DataFrame:
    return ratings.groupBy(key).agg((F.sum(rest) / (F.count(F.lit(1)) + PRIOR_OFFSET)).alias("offset"))


def _numbered(ids: DataFrame, key: str, path: str) -> DataFrame:
    """Ids with gapless ``number`` from 0, which the factorization needs; kept under ``path``."""
    ids.select(key, F.monotonically_increasing_id().alias("row_id")).write.parquet(path)
    stored = ids.sparkSession.read.parquet(path).withColumn("part", F.shiftright("row_id", _ROW_BITS))
    # One row per task that wrote ids.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    place = F.col("row_id") - F.shiftleft("part", _ROW_BITS)
    return stored.join(F.broadcast(starts), "part").select(key, (F.col("start") + place).cast("int").alias("number"))


def fit_rating_model(training: DataFrame, movies: DataFrame, path: str) -> RatingModel:
    """Learn a model from clean ratings and store it under the new folder ``path``.

    ``movies`` names all movies that may be asked for; one without a rating gets the mean and the
    user's offset. ``training`` is read several times and should be a stored table.
    """
    spark = training.sparkSession
    summary = training.agg(F.coalesce(F.avg("rating"), F.lit((LOWEST + HIGHEST) / 2)).alias("mean"))
    summary.write.parquet(f"{path}/summary")
    mean = spark.read.parquet(f"{path}/summary").scalar()
    by_movie = _offsets(training, "movie_id", F.col("rating") - mean).withColumnRenamed("offset", "movie_offset")
    rest = training.join(by_movie, "movie_id").withColumn("rest", F.col("rating") - mean - F.col("movie_offset"))
    by_user = _offsets(rest, "user_id", F.col("rest")).withColumnRenamed("offset", "user_offset")

    users = _numbered(by_user, "user_id", f"{path}/numbers/users")
    known = movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    items = _numbered(known, "movie_id", f"{path}/numbers/movies")
    residuals = (
        rest.join(by_user, "user_id")
        .join(users.withColumnRenamed("number", "user"), "user_id")
        .join(items.withColumnRenamed("number", "item"), "movie_id")
        .select("user", "item", (F.col("rest") - F.col("user_offset")).cast("float").alias("rating"))
    )
    residuals.write.parquet(f"{path}/residuals")
    residuals = spark.read.parquet(f"{path}/residuals")
    none = F.array_repeat(F.lit(0.0).cast("float"), RANK)
    fitted = _factorize(residuals)
    user_factors, item_factors = (fitted.userFactors, fitted.itemFactors) if fitted else (None, None)

    def store(numbers: DataFrame, key: str, offsets: DataFrame, factors: DataFrame | None, name: str) -> None:
        rows = numbers.join(offsets, key, "left")
        if factors is None:
            rows = rows.withColumn("features", none)
        else:
            rows = rows.join(factors.withColumnRenamed("id", "number"), "number", "left")
        rows.select(key, F.coalesce("offset", F.lit(0.0)).alias("offset"), F.coalesce("features", none).alias("factors")) \
            .write.parquet(f"{path}/{name}")

    store(users, "user_id", by_user.withColumnRenamed("user_offset", "offset"), user_factors, "users")
    store(items, "movie_id", by_movie.withColumnRenamed("movie_offset", "offset"), item_factors, "movies")
    return RatingModel.load(spark, path)


def _factorize(residuals: DataFrame):
    """Factors of the residuals, or None for too few ratings to choose a penalty."""
    if residuals.limit(FEWEST_RATINGS).count() < FEWEST_RATINGS:
        return None
    als = ALS(rank=RANK, maxIter=ROUNDS, seed=1, coldStartStrategy="drop")
    choice = TrainValidationSplit(
        estimator=als, estimatorParamMaps=ParamGridBuilder().addGrid(als.regParam, PENALTIES).build(),
        evaluator=RegressionEvaluator(labelCol="rating"), trainRatio=0.8, seed=1,
    )
    return choice.fit(residuals).bestModel


def predict_ratings(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Add ``predicted_rating``, from 1 to 5, to rows with ``user_id`` and ``movie_id``.

    A user or movie that the model doesn't know adds nothing to the mean.
    """
    users = model.users.select("user_id", F.col("offset").alias("user_offset"), F.col("factors").alias("p"))
    movies = model.movies.select("movie_id", F.col("offset").alias("movie_offset"), F.col("factors").alias("q"))
    interplay = F.aggregate(F.zip_with("p", "q", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
    raw = model.summary.scalar() + sum(F.coalesce(c, F.lit(0.0)) for c in ("user_offset", "movie_offset", interplay))
    return (
        pairs.join(users, "user_id", "left")
        .join(movies, "movie_id", "left")
        .select(*[pairs[c] for c in pairs.columns if c not in ("user_id", "movie_id")], "user_id", "movie_id",
                F.greatest(F.lit(float(LOWEST)), F.least(F.lit(float(HIGHEST)), raw)).alias("predicted_rating"))
    )


def _best_of_group(k: int):
    """Each user's ``k`` best movies of one group of movies, without those that the user has rated."""
    def run(users: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        parts = list(_best_of_slices(users, movies.sort_values("movie_id"), k)) if len(users) and len(movies) else []
        empty = pd.DataFrame({"user_id": pd.Series(dtype="int64"), "movie_id": pd.Series(dtype="int64"),
                              "score": pd.Series(dtype="float64")})
        return pd.concat(parts) if parts else empty
    return run


def _best_of_slices(users: pd.DataFrame, movies: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    ids, offsets = movies["movie_id"].to_numpy(), movies["offset"].to_numpy()
    factors = np.stack(movies["factors"].to_numpy()).astype(float)
    for start in range(0, len(users), SLICE_USERS):
        part = users.iloc[start:start + SLICE_USERS]
        scores = np.stack(part["factors"].to_numpy()).astype(float) @ factors.T + offsets
        for row, seen in enumerate(part["seen"]):
            if seen is not None:
                scores[row, np.searchsorted(ids, np.asarray(seen, ids.dtype))] = -np.inf
        last = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        row, column = np.nonzero((scores >= last[:, None]) & (scores > -np.inf))
        order = np.lexsort((ids[column], -scores[row, column], row))  # best first, ties to the smaller id
        row, column = row[order], column[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, column = row[place < k], column[place < k]
        yield pd.DataFrame({"user_id": part["user_id"].to_numpy()[row], "movie_id": ids[column],
                            "score": scores[row, column]})


def recommend_movies(model: RatingModel, ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """``user_id, rank, movie_id, predicted_rating``: the ``k`` best movies that a user hasn't rated.

    Users and movies are dealt into groups, and every task scores one group of users against one
    group of movies as a matrix product. A user's best of each group are then ranked together, so
    the result is exact and no task holds all users, all movies, or all ratings of one user.
    """
    user_groups = F.lit(-(-model.users.count() // GROUP_USERS) or 1)
    movie_groups = F.lit(-(-model.movies.count() // GROUP_MOVIES) or 1)
    movie_group = F.pmod(F.xxhash64("movie_id"), movie_groups)
    rated = ratings.groupBy("user_id", movie_group.alias("movie_group")).agg(F.collect_list("movie_id").alias("seen"))
    asking = (
        model.users.select("user_id", "factors", F.pmod(F.xxhash64("user_id"), user_groups).alias("user_group"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), movie_groups - 1)).alias("movie_group"))
        .join(rated, ["user_id", "movie_group"], "left")
    )
    offered = model.movies.select("movie_id", "offset", "factors", movie_group.alias("movie_group"),
                                  F.explode(F.sequence(F.lit(0).cast("bigint"), user_groups - 1)).alias("user_group"))
    keys = ["user_group", "movie_group"]
    best = asking.groupBy(*keys).cogroup(offered.groupBy(*keys)) \
        .applyInPandas(_best_of_group(k), "user_id bigint, movie_id bigint, score double")
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("movie_id"))
    top = best.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return predict_ratings(model, top.select("user_id", "rank", "movie_id")).select(
        "user_id", "rank", "movie_id", "predicted_rating"
    )


def prediction_error(predicted: DataFrame, model: RatingModel) -> DataFrame:
    """One row ``n, model_error, mean_error``: root mean square errors of the model and of its mean rating."""

    def error(guess: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("rating") - guess, F.lit(2.0))))

    mean = model.summary.scalar()
    return predicted.agg(F.count(F.lit(1)).alias("n"), error(F.col("predicted_rating")).alias("model_error"),
                         error(mean).alias("mean_error"))
