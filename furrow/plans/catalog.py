"""Catalog jobs: employee tables over CSV files and an external table over Avro output.

``*_query(spark, tables_dir)`` runs a job over the tables, writing what it
needs under the shared checkpoint folder; ``run_*`` runs it over given paths.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import weather
from furrow.operators.employees import department_payroll, parse_employees
from furrow.plans.weather import bundled_schema
from furrow.session import scratch_path
from furrow.sinks.avro import write_avro_records
from furrow.sources.catalog import external_avro_table, external_csv_table, overwrite_table
from furrow.sources.lines import read_line_table, read_text_lines

# Catalog names of the employee tables and the Avro weather table.
EMPLOYEE_TABLE = "employees"
EMPLOYEE_EXTERNAL_TABLE = "employees_ext"
WEATHER_AVRO_TABLE = "station_readings_ext"


def employee_table_overwrite_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the managed employee table with the rows of the employee files."""
    rows = parse_employees(read_line_table(spark, tables_dir, "employee_lines"))
    return overwrite_table(spark, EMPLOYEE_TABLE, rows)


def department_payroll_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_payroll(parse_employees(read_line_table(spark, tables_dir, "employee_lines"), keep_position=True))


def run_department_payroll(spark: SparkSession, employee_path: str, output_path: str) -> DataFrame:
    """Write head count and salaries per department of a folder of employee files as a Parquet table."""
    employees = parse_employees(read_text_lines(spark, employee_path), keep_position=True)
    department_payroll(employees).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def run_external_avro_table(spark: SparkSession, name: str, path: str, schema_url: str) -> DataFrame:
    """Register existing Avro files as table ``name``, read in place."""
    return external_avro_table(spark, name, path, schema_url)


def run_employee_table_overwrite(spark: SparkSession, employee_path: str, name: str = EMPLOYEE_TABLE) -> DataFrame:
    """Replace managed table ``name`` with the rows of the CSV files under ``employee_path``."""
    return overwrite_table(spark, name, parse_employees(read_text_lines(spark, employee_path)))


def run_employee_external_table(spark: SparkSession, employee_path: str,
                                name: str = EMPLOYEE_EXTERNAL_TABLE) -> DataFrame:
    """Register the CSV files under ``employee_path`` as an external table, read in place."""
    return external_csv_table(spark, name, employee_path)


def write_station_readings_with_schema(spark: SparkSession, readings: DataFrame, folder: str) -> str:
    """Write the distinct station readings as Avro into ``folder``, schema file among them.

    The schema JSON is appended to the same folder as one text file, so data
    and schema travel together; readers take only ``*.avro`` files as data.
    Returns the schema file's path.
    """
    schema = bundled_schema("station_readings")
    write_avro_records(weather.station_readings(readings), folder, schema)
    spark.createDataFrame([(json.dumps(schema, indent=2),)], "value string").coalesce(1).write.mode(
        "append"
    ).text(folder)
    return spark.read.option("pathGlobFilter", "*.txt").text(folder).inputFiles()[0]


def external_avro_weather_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the station readings as Avro with their schema file, then register them externally."""
    readings = weather.parse_weather(read_line_table(spark, tables_dir, "weather_lines"))
    folder = scratch_path(spark, "station-readings-avro")
    schema_path = write_station_readings_with_schema(spark, readings, folder)
    return external_avro_table(spark, WEATHER_AVRO_TABLE, folder, schema_path)


# ---- result SQL (DuckDB) ---------------------------------------------------------

_DEPARTMENT, _SALARY = [
    f"CASE WHEN starts_with(f[{i}], '\"') AND ends_with(f[{i}], '\"') AND length(f[{i}]) >= 2 "
    f"THEN replace(substring(f[{i}], 2, length(f[{i}]) - 2), '\"\"', '\"') ELSE f[{i}] END" for i in (5, 7)
]

DEPARTMENT_PAYROLL_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS s FROM employee_lines WHERE line_no > 1
),
employees AS (
  SELECT trim({_DEPARTMENT}, ' ') AS department, regexp_replace({_SALARY}, '[$, ]', '', 'g') AS money
  FROM (SELECT *, regexp_extract_all(',' || s, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM lines WHERE s <> '')
  WHERE f[1] NOT IN ('', '""')
  QUALIFY row_number() OVER (PARTITION BY trim(f[1], '"') ORDER BY file_name DESC, line_no DESC) = 1
),
paid AS (
  SELECT department, CASE WHEN regexp_full_match(money, '[0-9]{{1,9}}([.][0-9]{{1,2}})?')
                          THEN CAST(money AS DECIMAL(11, 2)) END AS salary
  FROM employees WHERE department <> ''
)
SELECT department, count(*) AS n_employees, count(salary) AS n_salaried,
       CAST(sum(salary) AS DECIMAL(20, 2)) AS total_salary, CAST(max(salary) AS DECIMAL(20, 2)) AS top_salary,
       median(CAST(salary AS DOUBLE)) AS median_salary
FROM paid GROUP BY department
"""
