"""Clean ratings and what is derived from them, against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from conftest import lines_df
from furrow.operators import recommend
from furrow.operators.audience import parse_profiles
from furrow.operators.movies import movie_genres, parse_movies, parse_ratings
from furrow.operators.ratings import (
    best_movies_by_genre,
    clean_ratings,
    rating_rejects,
    segment_genre_taste,
    similar_movies,
)
from furrow.plans.ratings import recommend_from_ratings
from helpers import collect

# Lines made up for these tests, with the faults that real deliveries have.
MOVIES = ["movieId,title,genres"] + [f"{m},Film {m} (2000),{'Drama|Drama|' if m % 2 else 'Comedy'}{'|War' if m % 3 == 0 else ''}"
                                      for m in range(1, 31)] + ["5,Film 5 again (2001),Drama", "7,No genres (1999)"]
PROFILES = [f"{u}|{20 + u}|{'FM'[u % 2]}|{('artist', 'writer', 'doctor')[u % 3]}|00{u}" for u in range(1, 41)] \
    + ["41|30||artist|1", "42|30|F", "3|25|F|writer|003", "x|1|M|artist|1"]


def rating_lines() -> list[str]:
    pick = random.Random(5)
    lines = [f"{pick.randint(1, 44)}\t{pick.randint(1, 32)}\t{pick.randint(1, 5)}\t{pick.randint(900, 990)}" for _ in range(1500)]
    odd = ["userId\tmovieId\trating\ttimestamp", "1\t2\t3.5\t950", "1\t2\t6\t999", "1\t2\t4\t 9999 \r", "2\t2\t4\t99999999999",
           "2\t2\t4\t", "2\t2", "", "3\t3\t5\t9999999999", "3\t3\t1\t9999999999", " 4\t3\t1\t5", "4\t99\t5\t5", "99\t4\t5\t5"]
    heavy = [f"40\t{m}\t5\t1" for m in range(1, 31)]
    return lines + odd + heavy + lines[:20]


def expected_clean() -> tuple[dict, dict]:
    best, faults = {}, {}
    for number, line in enumerate(rating_lines(), 1):
        if not line.removesuffix("\r"):
            continue
        fields = line.removesuffix("\r").split("\t") + [None] * 4
        ids = [int(x) if x is not None and x.isascii() and x.isdigit() else None for x in fields[:3]]
        seconds = (fields[3] or "").strip(" ")
        good = (None not in ids and 1 <= ids[2] <= 5 and seconds.isdigit() and len(seconds) <= 10
                and 1 <= ids[1] <= 30 and 1 <= ids[0] <= 42)
        if good:
            key = (ids[0], ids[1])
            best[key] = max(best.get(key, (-1,)), (int(seconds), number, ids[2]))
        else:
            faults[number] = line
    return best, faults


@pytest.fixture(scope="module")
def parsed(spark):
    return (parse_ratings(lines_df(spark, rating_lines())), parse_movies(lines_df(spark, MOVIES)),
            parse_profiles(lines_df(spark, PROFILES)))


@pytest.fixture(scope="module")
def clean(parsed):
    return clean_ratings(*parsed).persist()


def test_latest_good_line_wins(parsed, clean):
    want, faults = expected_clean()
    epoch = datetime.datetime(1970, 1, 1)
    assert collect(clean) == sorted(
        ((u, m, rating, epoch + datetime.timedelta(seconds=s)) for (u, m), (s, _, rating) in want.items()), key=repr)
    rejects = {r.line_no: r.reason for r in rating_rejects(*parsed).collect()}
    assert set(rejects) == set(faults)
    reasons = {faults[number]: reason for number, reason in rejects.items()}
    assert reasons["1\t2\t3.5\t950"] == reasons["1\t2\t6\t999"] == "no rating from 1 to 5"
    assert reasons["2\t2\t4\t99999999999"] == "no time" and reasons["2\t2"] == "no rating from 1 to 5"
    assert reasons["4\t99\t5\t5"] == "unknown movie" and reasons["99\t4\t5\t5"] == "unknown user"
    assert reasons["userId\tmovieId\trating\ttimestamp"] == "no user id"


def test_no_ratings_at_all(spark, parsed):
    empty = parse_ratings(lines_df(spark, ["x"]).where("false"))
    assert clean_ratings(empty, *parsed[1:]).count() == 0 and rating_rejects(empty, *parsed[1:]).count() == 0


@pytest.mark.parametrize("block_movies", [1000, 3])
def test_similar_movies_count_every_pair(clean, block_movies):
    fans = defaultdict(set)
    for (user, movie), (_, _, rating) in expected_clean()[0].items():
        if rating >= 4:
            fans[movie].add(user)
    pairs = defaultdict(list)
    for a, b in combinations(sorted(fans), 2):
        both = len(fans[a] & fans[b])
        if both >= 3:
            similarity = both / len(fans[a] | fans[b])
            pairs[a].append((-similarity, b, both))
            pairs[b].append((-similarity, a, both))
    want = [(movie, rank, other, both, -similarity) for movie, found in pairs.items()
            for rank, (similarity, other, both) in enumerate(sorted(found)[:10], 1)]
    got = [tuple(r) for r in similar_movies(clean, block_movies=block_movies).collect()]
    assert len(want) > 100 and sorted(got) == sorted(want)


def test_genre_taste_of_segments(parsed, clean):
    genres = {m: {"Drama" if m % 2 else "Comedy"} | ({"War"} if m % 3 == 0 else set()) for m in range(1, 31)}
    segments = {u: (("artist", "writer", "doctor")[u % 3], "FM"[u % 2]) for u in range(1, 41)} | {3: ("writer", "F")}
    votes, total = Counter(), Counter()
    for (user, movie), (_, _, rating) in expected_clean()[0].items():
        for genre in genres[movie] if user in segments else ():
            votes[(*segments[user], genre)] += 1
            total[(*segments[user], genre)] += rating
    of_segment, of_genre = Counter(), Counter()
    for (job, gender, genre), n in votes.items():
        of_segment[job, gender] += n
        of_genre[genre] += n
    got = segment_genre_taste(clean, movie_genres(parsed[1]), parsed[2]).collect()
    assert {(r.occupation, r.gender, r.genre): r.n for r in got} == dict(votes)
    for r in got:
        key = (r.occupation, r.gender, r.genre)
        assert math.isclose(r.avg_rating, total[key] / votes[key])
        assert math.isclose(r.affinity, votes[key] / of_segment[key[:2]] / (of_genre[r.genre] / votes.total()))


def test_few_high_ratings_do_not_lead_a_genre(spark, parsed, clean):
    got = best_movies_by_genre(clean, parsed[1], k=3).orderBy("genre", "rank").collect()
    assert {r.genre for r in got} == {"Comedy", "Drama", "War"}
    assert [r.rank for r in got if r.genre == "Drama"] == [1, 2, 3]
    assert next((r.title for r in got if r.movie_id == 5), "Film 5 again (2001)") == "Film 5 again (2001)"
    rated = spark.createDataFrame([(u, 1, 4 + u % 2) for u in range(100)] + [(1, 3, 5), (1, 9, 1)],
                                  "user_id bigint, movie_id bigint, rating int")
    drama = [r.movie_id for r in best_movies_by_genre(rated, parsed[1]).where("genre = 'Drama'").orderBy("rank").collect()]
    assert drama == [1, 3, 9]
    few = best_movies_by_genre(rated, parsed[1], prior=0).where("genre = 'Drama'").orderBy("rank").collect()
    assert [r.movie_id for r in few] == [3, 1, 9] and few[0].score == 5.0


def made_up_tastes(spark):
    """Two circles of users, each fond of one half of the movies; user 0 has rated nearly all."""
    pick = random.Random(2)
    rows = []
    for user in range(60):
        for movie in range(40) if user == 0 else pick.sample(range(40), 20):
            liked = user % 2 == movie % 2
            rows.append((user, movie, pick.choice((4, 5)) if liked else pick.choice((1, 2)), len(rows)))
    rows += [(100, 5, 3, 0)]
    frame = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, t bigint")
    return rows, frame.selectExpr("user_id", "movie_id", "rating", "TIMESTAMP_NTZ'2020-01-01 00:00:00' + make_dt_interval(0, 0, 0, t) AS rated_at")


def test_recommender_learns_tastes(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(recommend, "GROUP_USERS", 17)
    monkeypatch.setattr(recommend, "GROUP_MOVIES", 16)
    rows, ratings = made_up_tastes(spark)
    movies = spark.range(43).withColumnRenamed("id", "movie_id")
    predicted = recommend_from_ratings(spark, ratings, movies, f"{tmp_dir}/out", k=10).collect()
    latest = {}
    for user, movie, rating, when in rows:
        latest[user] = max(latest.get(user, (-1,)), (when, movie, rating))
    del latest[100]
    assert {r.user_id: (r.movie_id, r.rating) for r in predicted} == {u: v[1:] for u, v in latest.items()}
    assert all(1 <= r.predicted_rating <= 5 for r in predicted)
    error = spark.read.parquet(f"{tmp_dir}/out/error").first()
    assert error.n == 60 and error.model_error < 0.6 * error.mean_error

    # The stored model gives the same predictions, and the lists are those of scoring every pair.
    model = recommend.RatingModel.load(spark, f"{tmp_dir}/out/model")
    users = {r.user_id: r for r in model.users.collect()}
    items = {r.movie_id: r for r in model.movies.collect()}
    assert len(items) == 43 and len(users) == 61
    seen = defaultdict(set)
    for user, movie, _, _ in rows:
        seen[user].add(movie)
    got = defaultdict(list)
    for r in spark.read.parquet(f"{tmp_dir}/out/recommendations").orderBy("user_id", "rank").collect():
        got[r.user_id].append(r.movie_id)
    for user, row in users.items():
        scores = {m: round(i.offset + sum(a * b for a, b in zip(row.factors, i.factors, strict=True)), 9)
                  for m, i in items.items() if m not in seen[user]}
        assert got[user] == sorted(scores, key=lambda m: (-scores[m], m))[:10], user
    assert len(got[0]) == 3


def test_held_out_ratings_do_not_reach_the_model(spark, tmp_dir):
    rows, ratings = made_up_tastes(spark)
    training, held_out = recommend.hold_out_latest(ratings)
    changed = held_out.withColumn("rating", (6 - held_out.rating).cast("int"))
    again, _ = recommend.hold_out_latest(training.unionByName(changed))
    assert training.exceptAll(again).count() == 0 == again.exceptAll(training).count()


def test_model_of_a_few_ratings(spark, tmp_dir):
    ratings = spark.createDataFrame([(1, 1, 4), (1, 2, 2), (2, 1, 5)], "user_id bigint, movie_id bigint, rating int")
    movies = spark.range(1, 4).withColumnRenamed("id", "movie_id")
    model = recommend.fit_rating_model(ratings, movies, f"{tmp_dir}/few")
    pairs = spark.createDataFrame([(1, 1), (1, 3), (9, 3)], "user_id bigint, movie_id bigint")
    got = {(r.user_id, r.movie_id): r.predicted_rating for r in recommend.predict_ratings(model, pairs).collect()}
    assert math.isclose(got[9, 3], 11 / 3) and all(1 <= x <= 5 for x in got.values())
    none = recommend.fit_rating_model(ratings.where("false"), movies, f"{tmp_dir}/none")
    assert recommend.predict_ratings(none, pairs).first().predicted_rating == 3.0
