"""Employee CSV files: headered, comma-separated, Excel-style quoting.

The first line of every file is its header and is skipped. Quoted fields may
hold commas; a doubled quote stands for one quote. Values keep their spaces,
an empty field is ``''``, a missing trailing field is null and extra fields
are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.fields import csv_field_sql, csv_fields_sql
from furrow.sources.delimited import parse_quoted_csv

# Column names of the employee table, in header order.
EMPLOYEE_COLUMNS = (
    "employee_id", "name", "city", "title", "department", "employment", "annual_salary", "hourly_rate",
)
# Cells loaded into the person table: (employee column, family, qualifier).
EMPLOYEE_CELLS = (
    ("name", "personal_details", "Name"),
    ("city", "personal_details", "City"),
    ("title", "prof_details", "Designation"),
    ("annual_salary", "prof_details", "Salary"),
)


def parse_employees(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Employee rows from ``file_name, line_no, line``; header lines and empty lines give none."""
    rows = parse_quoted_csv(lines, [(c, "string") for c in EMPLOYEE_COLUMNS], header=True)
    return rows if keep_position else rows.drop("file_name", "line_no")


def department_payroll(employees: DataFrame) -> DataFrame:
    """Head count and salaries per department.

    ``employees`` are parsed with their position. An id on several lines counts once, with its last
    line. A salary is text such as ``$67,580.00``; other text, as of hourly staff, is none. Returns
    ``department, n_employees, n_salaried, total_salary, top_salary, median_salary``; the last three
    are null without any salary.

    Employees are first counted per department and salary. The median is read off the running
    number of employees over the distinct salaries, so a very large department is never gathered.
    """
    last = F.max(F.struct("file_name", "line_no", "department", "annual_salary")).alias("last")
    digits = F.regexp_replace("last.annual_salary", "[$, ]", "")
    salary = F.when(digits.rlike(r"^[0-9]{1,9}(\.[0-9]{1,2})?\z"), digits.try_cast("decimal(11,2)"))
    counts = (
        employees.where(F.col("employee_id") != "")
        .groupBy("employee_id")
        .agg(last)
        .select(F.trim("last.department").alias("department"), salary.alias("salary"))
        .where(F.col("department") != "")
        .groupBy("department", "salary")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    paid = F.when(F.col("salary").isNotNull(), F.col("n")).otherwise(F.lit(0))
    of_department = Window.partitionBy("department")
    up_to = of_department.orderBy("salary").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("paid", paid).withColumns(
        {"upto": F.sum("paid").over(up_to), "salaried": F.sum("paid").over(of_department)}
    )
    in_middle = (2 * F.col("upto") >= F.col("salaried")) & (2 * (F.col("upto") - F.col("paid")) <= F.col("salaried"))
    return placed.groupBy("department").agg(
        F.sum("n").alias("n_employees"),
        F.sum("paid").alias("n_salaried"),
        F.sum(F.col("salary") * F.col("n")).cast("decimal(20,2)").alias("total_salary"),
        F.max("salary").cast("decimal(20,2)").alias("top_salary"),
        F.avg(F.when(in_middle, F.col("salary"))).cast("double").alias("median_salary"),
    )


def employee_view_sql(raw_table: str) -> str:
    """SELECT that parses a one-column raw-line table ``raw_table(line)`` into employee columns."""
    fields = csv_fields_sql("line")
    cols = ",\n  ".join(f"{csv_field_sql('f', i)} AS {name}" for i, name in enumerate(EMPLOYEE_COLUMNS))
    return f"SELECT\n  {cols}\nFROM (SELECT {fields} AS f FROM {raw_table} WHERE line <> '')"
