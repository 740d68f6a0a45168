"""Very long fields and lines, and plans that must read or parse their input once."""

from __future__ import annotations

import inspect
import time

import pytest
from pyspark.sql import functions as F

from furrow import __main__ as cli
from furrow.functions.fields import csv_field, csv_fields, csv_fields_sql
from furrow.functions.tokens import tokenize
from furrow.operators import keyed, text
from furrow.plans import weather


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def line_table(spark, lines):
    return spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")


@pytest.mark.parametrize("inner", ["x" * 200_000, 'a""' * 70_000])
def test_long_quoted_fields_parse(spark, inner):
    df = spark.createDataFrame([(f'1,"{inner}",z',)], "line string")
    row = df.select(csv_fields("line").alias("f"), F.expr(csv_fields_sql("line")).alias("g")) \
        .select(csv_field(F.col("f"), 1).alias("one"), csv_field(F.col("f"), 2).alias("two"), F.expr("f = g").alias("same")).first()
    assert row.one == inner.replace('""', '"') and row.two == "z" and row.same


def test_long_runs_of_spaces_take_linear_time(spark):
    df = spark.createDataFrame([("a" + " " * 100_000 + "b",)], "line string").select(F.size(tokenize("line")).alias("n"))
    df.collect()
    start = time.perf_counter()
    assert df.first().n == 2
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize("lines", [[""], ["", "a b"], ["a"]])
def test_vocabulary_estimate_counts_the_empty_token(spark, lines):
    table = line_table(spark, lines)
    assert text.approx_distinct_word_count(table).first()[0] == text.distinct_word_count(table).first()[0]


def test_table_scans_are_not_dealt_anew(spark, tables_dir):
    assert "RoundRobin" not in plan_of(weather.yearly_mean_query(spark, tables_dir))


def test_row_lookup_reduces_versions_before_the_shuffle(spark, tables_dir):
    cells = spark.read.parquet(f"{tables_dir}/person_cells.parquet")
    plan = plan_of(keyed.keyed_rows(cells, cells.select("row_key").limit(3)))
    first_shuffle_of_cells = plan[:plan.index("partial_max(")].rindex("Exchange hashpartitioning(row_key")
    assert "family" in plan[first_shuffle_of_cells:].splitlines()[0]


def test_list_arguments_are_split_on_commas():
    params = inspect.signature(cli.JOBS["keyword-count"]).parameters
    assert cli._convert(params["keywords"], "java,hadoop") == ["java", "hadoop"]
    params = inspect.signature(cli.JOBS["genre-counts-by-prefix"]).parameters
    assert cli._convert(params["prefixes"], "The") == ["The"]
    params = inspect.signature(cli.JOBS["spool-to-files"]).parameters
    assert cli._convert(params["max_files_per_trigger"], "7") == 7
