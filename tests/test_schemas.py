"""Output columns and types of every table-bound job, in order."""

from __future__ import annotations

import os

import pytest

from furrow.plans import audience, catalog, keyed, movies, text, weather, weblogs

SCHEMAS = [
    (movies.genre_rating_summary_query, "genre string, n_ratings bigint, avg_rating double"),
    (weather.station_yearly_mean_query, "station_id string, year int, avg_temp double, n bigint"),
    (audience.member_visits_query, "name string, age int, website string"),
    (audience.oldest_segment_user_query, "user_id bigint"),
    (audience.segment_user_count_query, "n bigint"),
    (audience.site_members_query, "file_name string, line_no bigint, name string, age int"),
    (audience.site_visit_counts_query, "website string, n bigint"),
    (audience.site_visits_query, "file_name string, line_no bigint, username string, website string"),
    (audience.top_sites_by_age_query, "website string, n bigint"),
    (audience.user_profiles_query, "file_name string, line_no bigint, user_id bigint, age int, gender string, occupation string, zip string"),
    (catalog.employee_table_overwrite_query, "employee_id string, name string, city string, title string, department string, employment string, annual_salary string, hourly_rate string"),
    (catalog.external_avro_weather_table_query, "stationId string, temperature int, year int"),
    (keyed.current_cells_query, "row_key string, family string, qualifier string, value string, version bigint"),
    (keyed.keyed_row_count_query, "n bigint"),
    (keyed.keyed_rows_query, "row_key string, personal_details map<string,string>, prof_details map<string,string>"),
    (keyed.keyed_table_load_query, "row_key string, family string, qualifier string, value string, version bigint"),
    (keyed.raise_salary_query, "row_key string, family string, qualifier string, value string, version bigint"),
    (keyed.upsert_cells_query, "row_key string, family string, qualifier string, value string, version bigint"),
    (movies.distinct_genre_ratings_query, "movie_id bigint, genre string, rating int, title string"),
    (movies.genre_counts_by_prefix_query, "genre string, n bigint"),
    (movies.movie_genre_ratings_query, "movie_id bigint, genre string, title string, user_id bigint, rating int, ts string"),
    (movies.movie_genres_query, "movie_id bigint, title string, genre string"),
    (movies.movies_query, "file_name string, line_no bigint, movie_id bigint, title string, genres string"),
    (movies.ratings_query, "file_name string, line_no bigint, user_id bigint, movie_id bigint, rating int, ts string"),
    (movies.top_rated_movies_query, "MovieId bigint, Genre string, Rating int, Title string"),
    (text.approx_distinct_word_count_query, "n_unique_est double"),
    (text.distinct_word_count_query, "n_unique bigint"),
    (text.frequent_words_query, "word string, n bigint"),
    (text.keyword_count_query, "word string, n bigint"),
    (text.letter_frequency_query, "letter string, n bigint"),
    (text.line_tokens_query, "file_name string, line_no bigint, pos int, token string"),
    (text.word_count_avro_query, "key string, value int"),
    (text.word_count_blank_query, "word string, n bigint"),
    (text.word_count_query, "word string, n bigint"),
    (text.word_count_sharded_query, "word string, n bigint, shard int"),
    (weather.clean_yearly_mean_query, "year int, avg_temp double, n bigint"),
    (weather.hottest_reading_per_year_query, "Year int, MaxTemp int, StationId string"),
    (weather.merge_partial_averages_query, "year int, sum_tenths bigint, n bigint, avg_temp double"),
    (weather.quality_report_query, "year int, n_lines bigint, n_malformed bigint, n_missing bigint, n_rejected bigint, n_valid bigint"),
    (weather.station_readings_query, "stationId string, temperature int, year int"),
    (weather.station_sort_query, "station_id string, temperature double, year int"),
    (weather.station_yearly_extremes_query, "station_id string, year int, min_temp int, max_temp int, n bigint"),
    (weather.valid_readings_query, "file_name string, line_no bigint, station_id string, observed_at timestamp_ntz, year int, tenths int, quality string"),
    (weather.weather_readings_query, "file_name string, line_no bigint, station_id string, observed_at timestamp_ntz, year int, tenths int, quality string, is_malformed boolean, is_missing boolean, is_valid boolean"),
    (weather.yearly_mean_latest_first_query, "year int, avg_temp double"),
    (weather.yearly_mean_query, "year int, avg_temp double"),
    (weather.yearly_mean_routed_query, "year int, avg_temp double, shard int"),
    (weather.yearly_mean_truncated_query, "year int, avg_temp double"),
    (weather.yearly_partial_sums_query, "file_name string, year int, sum_tenths bigint, n bigint"),
    (weblogs.access_log_entries_query, "file_name string, line_no bigint, host string, client string, user_id string, date_time string, method string, endpoint string, protocol string, status int, content_size bigint, log_date date"),
    (weblogs.access_log_rejects_query, "file_name string, line_no bigint, line string"),
    (weblogs.access_log_report_query, "report string, key string, n bigint"),
    (weblogs.frequent_clients_query, "host string, n bigint"),
    (weblogs.status_by_day_query, "log_date date, status int, n bigint"),
    (weblogs.status_count_in_range_query, "status int, n bigint"),
]


@pytest.mark.parametrize("query, columns", SCHEMAS, ids=[q.__name__ for q, _ in SCHEMAS])
def test_output_columns(spark, data_root, query, columns):
    df = query(spark, os.path.join(data_root, "sf0.001"))
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields) == columns
