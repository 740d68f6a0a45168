"""The ratings table for analysis, and what it says about movies and audiences.

A rating line counts when its ids are integers, its rating is 1 to 5, its time is up to ten
digits, and both its movie and its user are known. :func:`clean_ratings` keeps the latest such
line per user and movie, :func:`rating_rejects` sets the other lines aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lowest and highest rating, and the lowest one that counts as liking a movie.
LOWEST, HIGHEST, LIKED = 1, 5, 4
# Defaults of the similar-movies list: users that two movies must share, and length of a list.
MIN_COMMON, SIMILAR_K = 3, 10
# Liked movies of one user whose pairs are unfolded together.
BLOCK_MOVIES = 1000
# Defaults of the genre ranking: weight of the overall mean in ratings, and movies per genre.
PRIOR_RATINGS, GENRE_K = 25, 20


def _seconds() -> Column:
    """Epoch seconds of ``ts``; null unless it is one to ten digits between optional spaces."""
    text = F.trim(F.col("ts"))
    return F.when(text.rlike(r"^[0-9]{1,10}\z"), text.try_cast("bigint"))


def _line_fault() -> Column:
    """Why a parsed line can't count, judged by the line alone; null when it can."""
    return (
        F.when(F.col("user_id").isNull(), "no user id")
        .when(F.col("movie_id").isNull(), "no movie id")
        .when(~F.coalesce(F.col("rating").between(LOWEST, HIGHEST), F.lit(False)), "no rating from 1 to 5")
        .when(_seconds().isNull(), "no time")
    )


def clean_ratings(ratings: DataFrame, movies: DataFrame, profiles: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at``: the latest good rating of every user and movie.

    Of several lines with the latest time, the last by file name and line number counts. Whether
    movie and user are known is the same for all lines of a pair, so the lines are reduced to one
    per pair first, with partial results per task, and only these meet the two id lists.
    """
    latest = F.max(F.struct(F.col("seconds"), F.col("file_name"), F.col("line_no"), F.col("rating"))).alias("last")
    pairs = (
        ratings.where(_line_fault().isNull())
        .select("user_id", "movie_id", "rating", "file_name", "line_no", _seconds().alias("seconds"))
        .groupBy("user_id", "movie_id")
        .agg(latest)
    )
    seconds = "last.seconds"
    return (
        pairs.join(_known(movies, "movie_id"), "movie_id", "left_semi")
        .join(_known(profiles, "user_id"), "user_id", "left_semi")
        .select(
            "user_id",
            "movie_id",
            F.col("last.rating").alias("rating"),
            F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, int({seconds} div 60), {seconds} % 60)")
            .alias("rated_at"),
        )
    )


def rating_rejects(ratings: DataFrame, movies: DataFrame, profiles: DataFrame) -> DataFrame:
    """``file_name, line_no, reason`` of every line that can't count; replaced lines aren't among them."""
    known_movies = _known(movies, "movie_id").withColumn("movie_known", F.lit(True))
    known_users = _known(profiles, "user_id").withColumn("user_known", F.lit(True))
    reason = F.coalesce(
        F.col("fault"),
        F.when(F.col("movie_known").isNull(), "unknown movie"),
        F.when(F.col("user_known").isNull(), "unknown user"),
    )
    return (
        ratings.withColumn("fault", _line_fault())
        .join(known_movies, "movie_id", "left")
        .join(known_users, "user_id", "left")
        .select("file_name", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _known(rows: DataFrame, key: str) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).select(key).distinct()


def similar_movies(ratings: DataFrame, min_common: int = MIN_COMMON, k: int = SIMILAR_K,
                   block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """``movie_id, rank, similar_id, n_both, similarity``: movies liked by the same users.

    ``ratings`` are clean ratings. Every pair that at least ``min_common`` users like is counted,
    however many movies a user likes: the movies of a user with more than ``block_movies`` likes
    are dealt into blocks, and each pair of blocks is unfolded on its own, so that no task holds
    all pairs of such a user. Pairs are counted within each task before they are shuffled. Movies
    with fewer than ``min_common`` likes can't be in a pair and are left out at once.
    """
    likes = ratings.where(F.col("rating") >= LIKED).select("user_id", "movie_id")
    fans = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") >= min_common)
    likes = likes.join(fans, "movie_id", "left_semi")
    blocks = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block_movies).cast("int").alias("blocks"))
    placed = likes.join(blocks, "user_id").withColumn("block", F.pmod(F.xxhash64("movie_id"), F.col("blocks")).cast("int"))
    cells = (
        placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("user_id", "low", "high")
        .agg(
            F.collect_list(F.when(F.col("block") == F.col("low"), F.col("movie_id"))).alias("lows"),
            F.collect_list(F.when(F.col("block") == F.col("high"), F.col("movie_id"))).alias("highs"),
        )
    )
    common = (
        cells.select("low", "high", F.explode("lows").alias("x"), "highs")
        .select("low", "high", "x", F.explode("highs").alias("y"))
        .where((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .agg(F.count(F.lit(1)).alias("n_both"))
        .where(F.col("n_both") >= min_common)
    )
    pairs = (
        common.join(fans.select(F.col("movie_id").alias("a"), F.col("fans").alias("fans_a")), "a")
        .join(fans.select(F.col("movie_id").alias("b"), F.col("fans").alias("fans_b")), "b")
        .withColumn("similarity", F.col("n_both") / (F.col("fans_a") + F.col("fans_b") - F.col("n_both")))
    )
    both_ways = F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_id")),
                        F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_id")))
    listed = pairs.select(F.inline(both_ways), "n_both", "similarity")
    best_first = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.asc("similar_id"))
    return (
        listed.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("movie_id", "rank", "similar_id", "n_both", "similarity")
    )


def segment_genre_taste(ratings: DataFrame, genres: DataFrame, profiles: DataFrame) -> DataFrame:
    """``occupation, gender, genre, n, avg_rating, affinity`` of every user segment.

    Each clean rating is one vote for every distinct genre of its movie. ``affinity`` is the
    genre's share of the segment's votes over its share of all votes. A user's segment comes from
    the last of their profile lines. Ratings are summed per segment and movie before they meet the
    genres, so a popular movie brings one row per segment.
    """
    last = F.max(F.struct("file_name", "line_no", "occupation", "gender")).alias("last")
    segments = (
        profiles.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(last)
        .select("user_id", "last.occupation", "last.gender")
        .where(F.col("occupation").isNotNull() & F.col("gender").isNotNull())
    )
    per_movie = (
        ratings.join(segments, "user_id")
        .groupBy("occupation", "gender", "movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )
    votes = (
        per_movie.join(genres.select("movie_id", "genre").distinct(), "movie_id")
        .groupBy("occupation", "gender", "genre")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )

    def votes_of(*columns: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*columns))

    # Here the rows are segments times genres, a few thousand however many ratings there are.
    return votes.select(
        "occupation",
        "gender",
        "genre",
        "n",
        (F.col("total") / F.col("n")).alias("avg_rating"),
        (F.col("n") / votes_of("occupation", "gender") / (votes_of("genre") / votes_of())).alias("affinity"),
    )


def best_movies_by_genre(ratings: DataFrame, movies: DataFrame, prior: int = PRIOR_RATINGS,
                         k: int = GENRE_K) -> DataFrame:
    """``genre, rank, movie_id, title, n, avg_rating, score``: the best-rated movies of every genre.

    ``score`` is a movie's mean rating after adding ``prior`` ratings of the overall mean, which
    keeps movies with a handful of high ratings from the top. Title and genres are those of the
    movie's last line. A movie's genre listed twice counts once.
    """
    last = F.max(F.struct("file_name", "line_no", "title", "genres")).alias("last")
    current = movies.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(last).select(
        "movie_id", "last.title", F.array_distinct(F.array_remove(F.split("last.genres", "\\|", -1), "")).alias("genres")
    )
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    overall = per_movie.agg((F.sum("total") / F.sum("n")).alias("mean"))
    score = F.round((F.col("total") + prior * overall.scalar()) / (F.col("n") + prior), 6)
    scored = per_movie.withColumn("score", score).join(current, "movie_id")
    best_first = Window.partitionBy("genre").orderBy(F.desc("score"), F.asc("movie_id"))
    return (
        scored.withColumn("genre", F.explode("genres"))
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("genre", "rank", "movie_id", "title", "n", (F.col("total") / F.col("n")).alias("avg_rating"), "score")
    )
