"""Results stay whole and exact when one key holds a third of all rows."""

from __future__ import annotations

from collections import Counter

from conftest import lines_df
from furrow.operators import audience, movies, text, weather
from helpers import collect


def test_hot_word(spark):
    rows = [" ".join(["the"] * 20 + [f"w{i}" for i in range(i % 7, i % 7 + 40)]) for i in range(300)]
    want = Counter(t for r in rows for t in r.split(" "))
    assert want["the"] * 3 >= sum(want.values())
    assert dict(collect(text.word_count(lines_df(spark, rows)))) == dict(want)


def test_hot_site_and_shared_name(spark):
    members = ["pat,20"] * 30 + [f"u{i},{18 + i % 10}" for i in range(60)]
    visits = ["pat,hot.example"] * 100 + [f"u{i},s{i % 9}.example" for i in range(200)]
    got = [tuple(r) for r in audience.top_sites_by_age(
        audience.parse_members(lines_df(spark, members)), audience.parse_visits(lines_df(spark, visits))).collect()]
    ages = Counter()
    for m in members:
        name, age = m.split(",")
        if 18 <= int(age) <= 25:
            ages[name] += 1
    sites = Counter()
    for v in visits:
        name, site = v.split(",")
        sites[site] += ages[name]
    want = sorted(((s, n) for s, n in sites.items() if n), key=lambda x: (-x[1], x[0]))[:5]
    assert got == want and got[0] == ("hot.example", 3000)


def test_hot_movie_join(spark):
    movie_rows = ["1,Hot (2000),Drama|Comedy"] + [f"{i},M{i} (2000),Drama" for i in range(2, 50)]
    rating_rows = ["7\t1\t5\t0"] * 150 + [f"{i}\t{i % 48 + 2}\t4\t0" for i in range(300)]
    genres = movies.movie_genres(movies.parse_movies(lines_df(spark, movie_rows)))
    pairs = movies.movie_genre_ratings(genres, movies.parse_ratings(lines_df(spark, rating_rows)))
    assert pairs.where("movie_id = 1").count() == 300
    assert pairs.count() == 300 + 300


def test_hot_year_and_station(spark):
    def rec(station, year, t):
        usaf, wban = station.split("-")
        return f"0000{usaf}{wban}{year}01011200" + "x" * 60 + ("+" if t >= 0 else "-") + f"{abs(t):04d}1"

    rows = [rec("703165-99999", 1950, i % 300) for i in range(600)]
    rows += [rec(f"{100000 + i}-99999", 1900 + i % 20, i % 50) for i in range(1200)]
    readings = weather.parse_weather(lines_df(spark, rows))
    got = {r.Year: (r.MaxTemp, r.StationId) for r in weather.hottest_reading_per_year(readings).collect()}
    assert got[1950] == (29, "703165-99999")
    means = dict(collect(weather.yearly_mean(readings)))
    hot = [i % 300 for i in range(600)] + [i % 50 for i in range(1200) if 1900 + i % 20 == 1950]
    assert abs(means[1950] - sum(hot) / (10 * len(hot))) < 1e-9
