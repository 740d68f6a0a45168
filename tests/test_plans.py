"""Plan shape: no Python in the hot path, pruned scans, top-k instead of a full sort."""

from __future__ import annotations

import pytest

from furrow.plans import audience, keyed, movies, text, weather, weblogs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    text.word_count_query, text.letter_frequency_query, weather.hottest_reading_per_year_query,
    weather.weather_readings_query, weblogs.access_log_entries_query, movies.top_rated_movies_query,
    audience.top_sites_by_age_query, keyed.raise_salary_query, keyed.keyed_rows_query,
])
def test_no_python_evaluation(spark, tables_dir, query):
    plan = plan_text(query(spark, tables_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_take_ordered(spark, tables_dir):
    assert "TakeOrderedAndProject" in plan_text(audience.top_sites_by_age_query(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan_text(movies.top_rated_movies_query(spark, tables_dir))


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = plan_text(weblogs.frequent_clients_query(spark, tables_dir))
    assert "ReadSchema: struct<line:string>" in plan
    assert "arrived_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_aggregations_are_partial_before_shuffle(spark, tables_dir):
    plan = plan_text(text.word_count_query(spark, tables_dir))
    assert plan.count("HashAggregate") >= 2
