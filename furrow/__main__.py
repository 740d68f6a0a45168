"""Command line: ``python -m furrow JOB ARGS...`` (or through ``spark-submit``).

Each job reads input folders and writes output folders, replacing earlier
output. Run without arguments to list the jobs and their arguments.
"""

from __future__ import annotations

import inspect
import sys

from furrow.plans import audience, catalog, ingestion, keyed, movies, ratings, search, text, weather, weblogs
from furrow.session import build_session

JOBS = {
    "word-count": text.run_word_count,
    "word-count-blank": text.run_word_count_blank,
    "word-count-sharded": text.run_word_count_sharded,
    "word-count-avro": text.run_word_count_avro,
    "keyword-count": text.run_keyword_count,
    "frequent-words": text.run_frequent_words,
    "distinct-word-count": text.run_distinct_word_count,
    "letter-frequency": text.run_letter_frequency,
    "weather-readings": weather.run_weather_readings,
    "yearly-mean": weather.run_yearly_mean,
    "yearly-mean-truncated": weather.run_yearly_mean_truncated,
    "yearly-mean-latest-first": weather.run_yearly_mean_latest_first,
    "yearly-mean-routed": weather.run_yearly_mean_routed,
    "yearly-partial-sums": weather.run_yearly_partial_sums,
    "merge-partial-averages": weather.run_merge_partial_averages,
    "station-readings-avro": weather.run_station_readings_avro,
    "hottest-reading-per-year": weather.run_hottest_reading_per_year,
    "station-sort": weather.run_station_sort,
    "climate-anomaly-series": weather.run_climate_anomaly_series,
    "suspect-readings": weather.run_suspect_readings,
    "top-sites-by-age": audience.run_top_sites_by_age,
    "audience-reach-plan": audience.run_audience_reach_plan,
    "segment-user-count": audience.run_segment_user_count,
    "oldest-segment-user": audience.run_oldest_segment_user,
    "genre-counts-by-prefix": movies.run_genre_counts_by_prefix,
    "top-rated-movies": movies.run_top_rated_movies,
    "clean-ratings": ratings.run_clean_ratings,
    "movie-recommender": ratings.run_movie_recommender,
    "predict-ratings": ratings.run_predict_ratings,
    "similar-movies": ratings.run_similar_movies,
    "segment-genre-taste": ratings.run_segment_genre_taste,
    "best-movies-by-genre": ratings.run_best_movies_by_genre,
    "search-index": search.run_search_index,
    "search": search.run_search,
    "file-keywords": search.run_file_keywords,
    "set-phrases": search.run_set_phrases,
    "access-log-report": weblogs.run_access_log_report,
    "access-log-entries": weblogs.run_access_log_entries,
    "access-log-rejects": weblogs.run_access_log_rejects,
    "visitor-sessions": weblogs.run_visitor_sessions,
    "page-flow": weblogs.run_page_flow,
    "keyed-table-load": keyed.run_keyed_table_load,
    "keyed-rows": keyed.run_keyed_rows,
    "keyed-row-count": keyed.run_keyed_row_count,
    "upsert-cells": keyed.run_upsert_cells,
    "raise-salary": keyed.run_raise_salary,
    "row-history": keyed.run_row_history,
    "department-payroll": catalog.run_department_payroll,
    "employee-table-overwrite": catalog.run_employee_table_overwrite,
    "employee-external-table": catalog.run_employee_external_table,
    "external-avro-table": catalog.run_external_avro_table,
    "spool-to-files": ingestion.run_spool_to_files,
    "spool-to-log": ingestion.run_spool_to_log,
    "spool-fan-out": ingestion.run_spool_fan_out,
    "stream-access-entries": ingestion.run_stream_access_entries,
    "stream-weather-readings": ingestion.run_stream_weather_readings,
    "stream-word-count": ingestion.run_stream_word_count,
    "stream-host-counts": ingestion.run_stream_host_counts,
}

# Arguments that hold several values, separated by commas.
LISTS = ("keywords", "prefixes", "row_keys")


def _convert(param: inspect.Parameter, value: str):
    if param.annotation in ("int", "int | None", int) or isinstance(param.default, int) and not isinstance(param.default, bool):
        return int(value)
    if param.annotation in ("bool", bool) or isinstance(param.default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(param.default, (list, tuple)) or param.name in LISTS:
        return value.split(",")
    return value


def usage() -> str:
    lines = ["usage: python -m furrow JOB ARGS...", "", "jobs:"]
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters.values())[1:]
        args = " ".join(p.name if p.default is inspect.Parameter.empty else f"[{p.name}]" for p in params)
        lines.append(f"  {name} {args}")
    return "\n".join(lines)


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in JOBS:
        print(usage())
        return 2
    fn = JOBS[argv[0]]
    params = list(inspect.signature(fn).parameters.values())[1:]
    if len(argv) - 1 > len(params):
        print(usage())
        return 2
    args = [_convert(p, v) for p, v in zip(params, argv[1:])]
    spark = build_session(f"furrow {argv[0]}")
    try:
        fn(spark, *args)
    finally:
        spark.stop()
    return 0


def run() -> None:
    """Console-script entry point."""
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    run()
