"""Keyed cell tables: current cells, upserts, row lookups, the salary edit and row counts."""

from __future__ import annotations

import random

import pytest

from conftest import lines_df
from furrow.operators import keyed as ops
from furrow.operators.employees import EMPLOYEE_CELLS, parse_employees
from furrow.plans import keyed as plans
from helpers import collect

SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"

# Three people, twelve cells, all at version 1.
SEED = [
    (k, fam, q, v, 1)
    for k, name, city, title, salary in [
        ("1", "raju", "hyderabad", "manager", "50,000"),
        ("2", "ravi", "chennai", "sr. engineer", "75,000"),
        ("3", "rajesh", "delhi", "Jr. Engineer", "90,000"),
    ]
    for fam, q, v in [
        ("personal_details", "Name", name), ("personal_details", "City", city),
        ("prof_details", "Designation", title), ("prof_details", "Salary", salary),
    ]
]


@pytest.fixture()
def seed(spark):
    return spark.createDataFrame(SEED, SCHEMA)


def test_raise_salary_edits_only_targets(spark, seed):
    got = {(r.row_key, r.qualifier): (r.value, r.version) for r in ops.raise_salary(seed, 9).collect()}
    assert got[("3", "Salary")] == ("94500.00", 9)
    assert got[("3", "Designation")] == ("Sr. Engineer", 9)
    assert got[("1", "Salary")] == ("50,000", 1) and got[("2", "Designation")] == ("sr. engineer", 1)
    assert len(got) == 12


def test_raise_salary_leaves_odd_salaries(spark, seed):
    extra = spark.createDataFrame([
        ("4", "prof_details", "Designation", "Jr. Engineer", 1), ("4", "prof_details", "Salary", "n/a", 1),
        ("5", "prof_details", "Designation", "Jr. Engineer", 1), ("5", "prof_details", "salary", "1,000", 1),
        ("6", "prof_details", "Designation", "Jr. Engineer", 1), ("6", "prof_details", "Salary", "90,000.50", 1),
        ("6", "prof_details", "Salary", "10", 0),
    ], SCHEMA)
    got = {(r.row_key, r.qualifier): r.value for r in ops.raise_salary(seed.unionByName(extra), 9).collect()}
    assert got[("4", "Salary")] == "n/a" and got[("5", "salary")] == "1,000"
    assert got[("6", "Salary")] == "94500.53"


def test_upsert_inserts_replaces_and_ignores_older(spark, seed):
    changes = spark.createDataFrame([
        ("1", "personal_details", "City", "pune", 2),
        ("2", "personal_details", "City", "old", 0),
        ("9", "personal_details", "Email", "a@b", 3),
        ("3", "prof_details", "Salary", "1", 5), ("3", "prof_details", "Salary", "2", 5),
        ("9", "personal_details", "Email", "a@b", 3),
    ], SCHEMA)
    out = ops.upsert_cells(seed, changes)
    got = {(r.row_key, r.qualifier): (r.value, r.version) for r in out.collect()}
    assert got[("1", "City")] == ("pune", 2) and got[("2", "City")] == ("chennai", 1)
    assert got[("9", "Email")] == ("a@b", 3) and got[("3", "Salary")] == ("2", 5)
    assert len(got) == 13
    assert collect(ops.upsert_cells(out, changes)) == collect(out)
    assert collect(ops.upsert_cells(seed, changes.orderBy("value", ascending=False))) == collect(out)


def test_current_cells_and_case_sensitive_qualifiers(spark, seed):
    more = spark.createDataFrame([("1", "prof_details", "salary", "x", 7), ("1", "prof_details", "Salary", "y", 3)],
                                 SCHEMA)
    cur = {(r.row_key, r.qualifier): r.value for r in ops.current_cells(seed.unionByName(more)).collect()}
    assert cur[("1", "salary")] == "x" and cur[("1", "Salary")] == "y"


def test_keyed_rows_maps_per_family(spark, seed):
    keys = spark.createDataFrame([("1",), ("3",), ("8",), ("3",)], "row_key string")
    only_personal = spark.createDataFrame([("7", "personal_details", "Name", "solo", 1)], SCHEMA)
    keys = keys.unionByName(spark.createDataFrame([("7",)], "row_key string"))
    got = {r.row_key: (r.personal_details, r.prof_details)
           for r in ops.keyed_rows(seed.unionByName(only_personal), keys).collect()}
    assert set(got) == {"1", "3", "7"}
    assert got["3"][1] == {"Designation": "Jr. Engineer", "Salary": "90,000"}
    assert got["7"] == ({"Name": "solo"}, None)


def test_count_rows_not_cells(spark, seed):
    assert collect(ops.count_keyed_rows(seed)) == [(3,)]
    assert collect(ops.count_keyed_rows(seed.where("false"))) == [(0,)]


def test_keyed_table_load_later_line_wins(spark):
    rows = [
        "Employee ID,Name,City,Title,Department,Employment,Annual Salary,Hourly Rate",
        'E1,"DOE,  JANE",Springfield,Clerk,FIRE,F,"$50,000.00",',
        'E2,"ROE,  RICK",,Analyst,POLICE,P,,$20.00',
        'E1,"DOE,  JANE",,Manager,FIRE,F,"$60,000.00",',
        ',"NOBODY",X,Y,Z,F,1,',
    ]
    employees = parse_employees(lines_df(spark, rows, "hr/e.csv"), keep_position=True)
    plans.load_keyed_table(spark, "people_test", employees)
    got = {(r.row_key, r.family, r.qualifier): r.value for r in spark.table("people_test").collect()}
    assert got == {
        ("E1", "personal_details", "Name"): "DOE,  JANE",
        ("E1", "personal_details", "City"): "Springfield",
        ("E1", "prof_details", "Designation"): "Manager",
        ("E1", "prof_details", "Salary"): "$60,000.00",
        ("E2", "personal_details", "Name"): "ROE,  RICK",
        ("E2", "prof_details", "Designation"): "Analyst",
    }
    assert spark.table("people_test").select("version").distinct().count() == 1
    assert [c[1] for c in EMPLOYEE_CELLS] == ["personal_details"] * 2 + ["prof_details"] * 2


def test_row_history_is_every_state_in_turn(spark):
    pick = random.Random(4)
    families = ("personal_details", "prof_details", "other")
    cells = [(f"r{pick.randint(1, 6)}", pick.choice(families), pick.choice(("Name", "City", "city")), f"v{i % 50}", pick.randint(1, 25))
             for i in range(400)]
    cells += [("only other", "other", "Name", "x", 1), ("one", "prof_details", "Salary", "", 7), *cells[:20]]
    want = []
    for key in {c[0] for c in cells}:
        own = sorted((version, value, family, qualifier) for k, family, qualifier, value, version in cells
                     if k == key and family != "other")
        versions = sorted({c[0] for c in own})
        for version, following in zip(versions, [*versions[1:], None]):
            state = {family: {q: value for v, value, f, q in own if f == family and v <= version} or None
                     for family in families[:2]}
            want.append((key, version, following, state["personal_details"], state["prof_details"]))
    frame = spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string, version bigint")
    got = [tuple(r) for r in ops.row_history(frame).collect()]
    assert len(got) > 80 and sorted(got, key=str) == sorted(want, key=str)

    last = {(r.row_key, family, q): value for r in ops.row_history(frame).where("valid_to IS NULL").collect()
            for family in families[:2] for q, value in (r[family] or {}).items()}
    current = ops.upsert_cells(frame.limit(200), frame).where("family <> 'other'").collect()
    assert last == {(r.row_key, r.family, r.qualifier): r.value for r in current}
