"""Movies and ratings: quoted CSV, genre expansion, joins and the top-rated list."""

from __future__ import annotations

import os

from conftest import lines_df
from furrow.operators import movies as ops
from furrow.plans import movies as plans
from helpers import collect

MOVIE_ROWS = [
    "movieId,title,genres",
    '1,"American President, The (1995)",Comedy|Drama|Romance',
    '2,"Amélie ""Le fabuleux"" (2001)",Comedy|Romance|',
    "3,an Example (1999),(no genres listed)",
    "4,Bravo (2000),Adventure||Action",
    "5,Alpha (2010)",
    "x6,Broken (2011),Drama",
    '7,"Zed, the (2012)",Adventure\r',
    "",
]


def test_parse_movies_quoted_fields(spark):
    got = [tuple(r)[2:] for r in ops.parse_movies(lines_df(spark, MOVIE_ROWS)).orderBy("line_no").collect()]
    assert got == [
        (1, "American President, The (1995)", "Comedy|Drama|Romance"),
        (2, 'Amélie "Le fabuleux" (2001)', "Comedy|Romance|"),
        (3, "an Example (1999)", "(no genres listed)"),
        (4, "Bravo (2000)", "Adventure||Action"),
        (5, "Alpha (2010)", None),
        (7, "Zed, the (2012)", "Adventure"),
    ]


def test_genres_and_prefix_counts(spark):
    movies = ops.parse_movies(lines_df(spark, MOVIE_ROWS + ['2,"Amélie ""Le fabuleux"" (2001)",Comedy|Romance|']))
    genres = collect(ops.movie_genres(movies))
    assert (3, "an Example (1999)", "(no genres listed)") in genres
    assert [g for g in genres if g[0] == 4] == [(4, "Bravo (2000)", "Action"), (4, "Bravo (2000)", "Adventure")]
    got = [tuple(r) for r in ops.genre_counts_by_prefix(movies).collect()]
    assert got == [("(no genres listed)", 1), ("Comedy", 3), ("Drama", 1), ("Romance", 3)]


def test_parse_ratings(spark):
    rows = ["userId\tmovieId\trating\ttimestamp", "1\t4\t5\t964982703", "2\t4\t3.5\t1", "3\t7\t5\t2 ", "4\t9",
            "", "5\t4\tfive\t3\r"]
    got = [tuple(r)[2:] for r in ops.parse_ratings(lines_df(spark, rows)).orderBy("line_no").collect()]
    assert got == [(None, None, None, "timestamp"), (1, 4, 5, "964982703"), (2, 4, None, "1"), (3, 7, 5, "2 "),
                   (4, 9, None, None), (5, 4, None, "3")]


def _ratings(spark):
    return ops.parse_ratings(lines_df(spark, [
        "1\t4\t5\t1", "2\t4\t5\t2", "3\t7\t5\t3", "4\t1\t4\t4", "5\t99\t5\t5", "6\t7\t5\t3",
    ]))


def test_genre_rating_pairs_and_distinct(spark):
    genres = ops.movie_genres(ops.parse_movies(lines_df(spark, MOVIE_ROWS)))
    pairs = ops.movie_genre_ratings(genres, _ratings(spark))
    assert pairs.where("movie_id = 4").count() == 4
    assert pairs.where("movie_id = 99").count() == 0
    distinct = collect(ops.distinct_genre_ratings(genres, _ratings(spark)))
    assert (4, "Adventure", 5, "Bravo (2000)") in distinct and len(distinct) == 6


def test_top_rated_movies_orders_by_id(spark, tmp_dir):
    movie_rows = ["movieId,title,genres"] + [f"{i},Film {i:02d} (2000),Adventure|Drama" for i in range(30, 0, -1)]
    rating_rows = [f"1\t{i}\t{5 if i % 3 else 4}\t0" for i in range(1, 31)] + ["2\t3\t5\t0"]
    genres = ops.movie_genres(ops.parse_movies(lines_df(spark, movie_rows)))
    ratings = ops.parse_ratings(lines_df(spark, rating_rows))
    got = [tuple(r) for r in ops.top_rated_movies(genres, ratings).collect()]
    ids = [r[0] for r in got]
    assert ids == [i for i in range(1, 31) if i % 3 or i == 3][:20]
    assert got[0] == (1, "Adventure", 5, "Film 01 (2000)")

    mdir, rdir, out = (os.path.join(tmp_dir, x) for x in ("m", "r", "out"))
    os.makedirs(mdir), os.makedirs(rdir)
    with open(os.path.join(mdir, "movies.csv"), "w") as fh:
        fh.write('movieId,title,genres\n1,"Quote ""A"", Inc (2000)",Adventure\n')
    with open(os.path.join(rdir, "ratings.txt"), "w") as fh:
        fh.write("1\t1\t5\t0\n")
    plans.run_top_rated_movies(spark, mdir, rdir, out, header=True)
    part = [n for n in os.listdir(out) if n.startswith("part-")][0]
    with open(os.path.join(out, part)) as fh:
        assert fh.read() == 'MovieId\tGenre\tRating\tTitle\n1\tAdventure\t5\t"Quote ""A"", Inc (2000)"\n'


def test_genre_rating_summary(spark):
    genres = ops.movie_genres(ops.parse_movies(lines_df(spark, MOVIE_ROWS)))
    got = {r.genre: (r.n_ratings, r.avg_rating) for r in ops.genre_rating_summary(genres, _ratings(spark)).collect()}
    assert got["Adventure"] == (4, 5.0)
    assert got["Comedy"] == (1, 4.0)
    assert got["Action"] == (2, 5.0)
