"""Keyed-table jobs over the person cell table and its change batches.

``*_query(spark, tables_dir)`` runs a job over ``person_cells`` and
``cell_changes``; ``run_*`` runs it over Parquet cell tables at given paths
and writes a new snapshot, never over the table being read. ``*_SQL`` states
each result in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import keyed as ops
from furrow.operators.employees import EMPLOYEE_CELLS, parse_employees
from furrow.sinks.text import write_single_line
from furrow.sources.lines import read_line_table, read_text_lines

# Catalog name of the keyed person table loaded from employee files.
PERSON_TABLE = "person"


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "person_cells")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "cell_changes")


def next_version(cells: DataFrame) -> Column:
    """A version later than every stored one, as a scalar subquery column."""
    return cells.select((F.max("version") + 1).alias("v")).scalar()


def current_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.current_cells(_cells(spark, tables_dir))


def upsert_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.upsert_cells(_cells(spark, tables_dir), _changes(spark, tables_dir))


def keyed_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keyed_rows(_cells(spark, tables_dir), _changes(spark, tables_dir))


def raise_salary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = _cells(spark, tables_dir)
    return ops.raise_salary(cells, next_version(cells))


def keyed_row_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.count_keyed_rows(_cells(spark, tables_dir))


def row_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.row_history(_cells(spark, tables_dir).unionByName(_changes(spark, tables_dir)))


def keyed_table_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recreate the person table from the employee files and return its cells."""
    employees = parse_employees(read_line_table(spark, tables_dir, "employee_lines"), keep_position=True)
    return load_keyed_table(spark, PERSON_TABLE, employees)


# ---- jobs ---------------------------------------------------------------------------


def create_keyed_table(spark: SparkSession, name: str) -> None:
    """Drop ``name`` if present and create it empty, one storage partition per family."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} (row_key STRING, qualifier STRING, value STRING, version BIGINT, family STRING) "
        "USING parquet PARTITIONED BY (family)"
    )


def load_keyed_table(spark: SparkSession, name: str, employees: DataFrame) -> DataFrame:
    """Recreate ``name`` and load employee rows as cells keyed by ``employee_id``.

    A repeated employee id keeps, per cell, the value of the row last in
    ``(file_name, line_no)`` order. All cells share one load-time version.
    """
    create_keyed_table(spark, name)
    cells = ops.rows_to_cells(employees, "employee_id", EMPLOYEE_CELLS, order_by=("file_name", "line_no"))
    cells.select("row_key", "qualifier", "value", "version", "family").write.insertInto(name, overwrite=True)
    return spark.table(name).select(*ops.CELL_COLUMNS)


def run_keyed_table_load(spark: SparkSession, employee_path: str, name: str = PERSON_TABLE) -> DataFrame:
    """Load a folder of employee CSV files into keyed table ``name``."""
    return load_keyed_table(spark, name, parse_employees(read_text_lines(spark, employee_path), keep_position=True))


def _check_distinct(source: str, target: str) -> None:
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("a snapshot is never written over the table being read")


def run_upsert_cells(spark: SparkSession, cells_path: str, changes_path: str, snapshot_path: str) -> DataFrame:
    """Apply a change batch and write the result as a new Parquet snapshot."""
    _check_distinct(cells_path, snapshot_path)
    out = ops.upsert_cells(spark.read.parquet(cells_path), spark.read.parquet(changes_path))
    out.write.mode("overwrite").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)


def run_raise_salary(spark: SparkSession, cells_path: str, snapshot_path: str,
                     factor: str = ops.RAISE_FACTOR) -> DataFrame:
    """Promote junior engineers, scale their salary, and write the edited snapshot."""
    _check_distinct(cells_path, snapshot_path)
    cells = spark.read.parquet(cells_path)
    out = ops.raise_salary(cells, next_version(cells), factor)
    out.write.mode("overwrite").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)


def run_keyed_rows(spark: SparkSession, cells_path: str, row_keys: Iterable[str], output_path: str) -> DataFrame:
    """Look up rows by key and write each as one JSON line with a map per family."""
    keys = spark.createDataFrame([(key,) for key in row_keys], "row_key string")
    ops.keyed_rows(spark.read.parquet(cells_path), keys).write.mode("overwrite").json(output_path)
    return spark.read.json(output_path)


def run_keyed_row_count(spark: SparkSession, cells_path: str, output_path: str) -> DataFrame:
    """Write the number of rows of a keyed table as one text line."""
    out = ops.count_keyed_rows(spark.read.parquet(cells_path))
    write_single_line(out, output_path, "%s", "n")
    return out


def run_row_history(spark: SparkSession, cells_path: str, changes_path: str, output_path: str) -> DataFrame:
    """Write every past and present state of the rows of two Parquet cell tables as a Parquet table."""
    cells = spark.read.parquet(cells_path).select(*ops.CELL_COLUMNS)
    out = ops.row_history(cells.unionByName(spark.read.parquet(changes_path).select(*ops.CELL_COLUMNS)))
    out.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# ---- result SQL (DuckDB) ---------------------------------------------------------

CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM person_cells GROUP BY row_key, family, qualifier
"""

UPSERT_CELLS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM (SELECT * FROM person_cells UNION ALL SELECT * FROM cell_changes)
GROUP BY row_key, family, qualifier
"""

KEYED_ROW_COUNT_SQL = "SELECT count(DISTINCT row_key) AS n FROM person_cells"

KEYED_ROWS_SQL = f"""
WITH cur AS ({CURRENT_CELLS_SQL}),
fam AS (
  SELECT row_key, family, map_from_entries(list((qualifier, value))) AS cells FROM cur
  WHERE row_key IN (SELECT row_key FROM cell_changes) GROUP BY row_key, family
)
SELECT row_key,
       max(cells) FILTER (WHERE family = 'personal_details') AS personal_details,
       max(cells) FILTER (WHERE family = 'prof_details') AS prof_details
FROM fam GROUP BY row_key
"""

RAISE_SALARY_SQL = f"""
WITH cur AS ({CURRENT_CELLS_SQL}),
v AS (SELECT max(version) + 1 AS v FROM person_cells),
targets AS (
  SELECT DISTINCT row_key FROM cur
  WHERE family = 'prof_details' AND qualifier = 'Designation' AND value = 'Jr. Engineer'
)
SELECT c.row_key, c.family, c.qualifier,
  CASE WHEN t.row_key IS NOT NULL AND c.family = 'prof_details' AND c.qualifier = 'Designation'
         THEN 'Sr. Engineer'
       WHEN t.row_key IS NOT NULL AND c.family = 'prof_details' AND c.qualifier = 'Salary'
         AND regexp_full_match(replace(c.value, ',', ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
         THEN CAST(round(CAST(replace(c.value, ',', '') AS DECIMAL(38, 10)) * 1.05, 2) AS DECIMAL(38, 2))::VARCHAR
       ELSE c.value END AS value,
  CASE WHEN t.row_key IS NOT NULL AND c.family = 'prof_details'
         AND (c.qualifier = 'Designation'
              OR (c.qualifier = 'Salary'
                  AND regexp_full_match(replace(c.value, ',', ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')))
       THEN (SELECT v FROM v) ELSE c.version END AS version
FROM cur c LEFT JOIN targets t ON c.row_key = t.row_key
"""

ROW_HISTORY_SQL = """
WITH cells AS (
  SELECT row_key, family, qualifier, version, max(value) AS value
  FROM (SELECT * FROM person_cells UNION ALL SELECT * FROM cell_changes)
  WHERE family IN ('personal_details', 'prof_details') GROUP BY row_key, family, qualifier, version
),
changes AS (SELECT DISTINCT row_key, version AS valid_from FROM cells),
held AS (
  SELECT row_key, valid_from, family, qualifier, arg_max(value, version) AS value
  FROM changes JOIN cells USING (row_key) WHERE version <= valid_from GROUP BY row_key, valid_from, family, qualifier
)
SELECT row_key, valid_from, lead(valid_from) OVER (PARTITION BY row_key ORDER BY valid_from) AS valid_to,
       map_from_entries(list((qualifier, value)) FILTER (WHERE family = 'personal_details')) AS personal_details,
       map_from_entries(list((qualifier, value)) FILTER (WHERE family = 'prof_details')) AS prof_details
FROM held GROUP BY row_key, valid_from
"""
