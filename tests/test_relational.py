"""Shared filters and projections, and the single-cell lookup of keyed tables."""

from __future__ import annotations

import datetime

from furrow.operators import keyed
from furrow.operators.relational import (
    distinct_rows, filter_date_range, filter_equals, filter_prefix, filter_range, project_rename,
)
from helpers import collect


def test_filters_and_projection(spark):
    df = spark.createDataFrame(
        [("Alpha", 17, "M", datetime.date(2004, 3, 7)), ("an", 18, "F", datetime.date(2004, 3, 8)),
         ("Beta", 25, "M", None), (None, 26, "m", datetime.date(2004, 3, 7)), ("Alpha", 17, "M", datetime.date(2004, 3, 7))],
        "name string, age int, g string, d date")
    assert [r.age for r in filter_range(df, "age", 18, 25).collect()] == [18, 25]
    assert [r.name for r in filter_equals(df, g="M", age=25).collect()] == ["Beta"]
    assert sorted(r.name for r in filter_prefix(df, "name", ["A", "a"]).collect()) == ["Alpha", "Alpha", "an"]
    assert [r.age for r in filter_date_range(df, "d", "03/07/2004", "03/08/2004").collect()] == [17, 26, 17]
    assert project_rename(df, {"age": "Age", "name": "Name"}).columns == ["Age", "Name"]
    assert distinct_rows(df, ["name", "age"]).count() == 4


def test_get_cells_one_qualifier(spark):
    cells = spark.createDataFrame([
        ("1", "prof_details", "Salary", "10", 1), ("1", "prof_details", "Salary", "20", 2),
        ("1", "personal_details", "Name", "a", 1), ("2", "prof_details", "Salary", "30", 1),
    ], "row_key string, family string, qualifier string, value string, version bigint")
    keys = spark.createDataFrame([("1",), ("9",)], "row_key string")
    assert collect(keyed.get_cells(cells, keys, "prof_details", "Salary")) == [("1", "prof_details", "Salary", "20", 2)]
    assert len(collect(keyed.get_cells(cells, keys))) == 2
