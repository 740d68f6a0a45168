"""External and managed tables over files: CSV employees and Avro weather output."""

from __future__ import annotations

import os
import random
import re
from decimal import Decimal
from statistics import median

from conftest import lines_df
from furrow.operators import weather
from furrow.operators.employees import department_payroll, parse_employees
from furrow.plans import catalog
from furrow.sources.catalog import drop_external_csv_table, external_avro_table, external_csv_table, overwrite_table
from helpers import collect

EMPLOYEE_FILE = (
    "Employee ID,Name,City,Title,Department,Employment,Annual Salary,Hourly Rate\r\n"
    'E1,"DOE,  JANE","Spring, field",Clerk,FIRE,F,"$50,000.00",\r\n'
    'E2, ROE ,,Analyst ,POLICE\r\n'
    '\r\n'
    'E3,"say ""hi""",C\\D,T,D,P,,$20.00,extra\r\n'
)


def test_external_csv_table_reads_in_place_and_survives_drop(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "hr")
    os.makedirs(os.path.join(folder, "batch1"))
    with open(os.path.join(folder, "batch1", "e.csv"), "w", newline="") as fh:
        fh.write(EMPLOYEE_FILE)
    table = external_csv_table(spark, "emp_ext", folder)
    got = collect(table)
    assert got == sorted([
        ("E1", "DOE,  JANE", "Spring, field", "Clerk", "FIRE", "F", "$50,000.00", ""),
        ("E2", " ROE ", "", "Analyst ", "POLICE", None, None, None),
        ("E3", 'say "hi"', "C\\D", "T", "D", "P", "", "$20.00"),
    ], key=repr)
    lines = lines_df(spark, EMPLOYEE_FILE.split("\n")[:-1], "hr/batch1/e.csv")
    assert collect(parse_employees(lines)) == got
    drop_external_csv_table(spark, "emp_ext")
    assert os.path.exists(os.path.join(folder, "batch1", "e.csv"))
    assert collect(external_csv_table(spark, "emp_ext", folder)) == got


def test_overwrite_table_never_accumulates(spark):
    first = spark.createDataFrame([("a",), ("b",)], "x string")
    second = spark.createDataFrame([("c",)], "x string")
    overwrite_table(spark, "ow_test", first)
    overwrite_table(spark, "ow_test", second)
    assert collect(spark.table("ow_test")) == [("c",)]
    overwrite_table(spark, "ow_test", second)
    assert collect(spark.table("ow_test")) == [("c",)]


def test_external_avro_table_with_schema_among_files(spark, tmp_dir):
    rec = "0000" + "011990" + "99999" + "201801011200" + "x" * 60
    lines = lines_df(spark, [rec + "+03011", rec + "+03091", rec + "-00561", rec + "+99999"])
    folder = os.path.join(tmp_dir, "avro")
    schema_path = catalog.write_station_readings_with_schema(spark, weather.parse_weather(lines), folder)
    assert os.path.dirname(schema_path.replace("file:", "")).lstrip("/") == folder.lstrip("/")
    table = external_avro_table(spark, "readings_ext", folder, schema_path)
    assert [(f.name, f.dataType.simpleString()) for f in table.schema.fields] == [
        ("stationId", "string"), ("temperature", "int"), ("year", "int")]
    assert collect(table) == [("011990-99999", -5, 2018), ("011990-99999", 30, 2018)]
    spark.sql("DROP TABLE readings_ext")
    assert any(n.endswith(".avro") for n in os.listdir(folder))
    assert collect(external_avro_table(spark, "readings_ext", folder, schema_path)) == [
        ("011990-99999", -5, 2018), ("011990-99999", 30, 2018)]


def test_department_payroll_against_plain_python(spark):
    pick = random.Random(6)
    lines = ["Employee ID,Name,City,Title,Department,Employment,Annual Salary,Hourly Rate"]
    want = {}
    for i in range(600):
        key, department = f"E{pick.randint(1, 400)}", pick.choice(("FIRE", " FIRE ", "POLICE", "fire", "", "HOURLY"))
        salary = pick.choice((f"${pick.randint(30, 60)},{pick.randint(0, 999):03d}.{pick.randint(0, 99):02d}", "$50,000", "", "n/a", "$1.234", "-5"))
        salary = "" if department == "HOURLY" else salary
        lines.append(f'{key},"DOE,  J",,T,{department},F,"{salary}",')
        want[key] = (department.strip(" "), salary)
    lines += ["E900,short,row", ",nobody,,T,FIRE,F,$1.00,", ""]
    per_department = {}
    for department, salary in want.values():
        if department:
            per_department.setdefault(department, []).append(salary)
    expected = []
    for department, salaries in per_department.items():
        digits = [re.sub("[$, ]", "", s) for s in salaries]
        paid = [Decimal(d) for d in digits if re.fullmatch(r"[0-9]{1,9}(\.[0-9]{1,2})?", d)]
        figures = (sum(paid), max(paid), float(median(paid))) if paid else (None, None, None)
        expected.append((department, len(salaries), len(paid), *figures))
    employees = parse_employees(lines_df(spark, lines), keep_position=True)
    assert collect(department_payroll(employees)) == sorted(expected, key=repr)
    assert {r[0] for r in expected} == {"FIRE", "POLICE", "fire", "HOURLY"}
