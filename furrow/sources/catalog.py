"""Catalog tables over files: external CSV and Avro tables, overwritten managed tables.

External tables are registered with a ``LOCATION``, so dropping them removes
only the catalog entry and leaves the files in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.employees import employee_view_sql
from furrow.sinks.avro import AVRO


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def external_csv_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register headered employee CSV files under ``path`` as table ``name``, read in place.

    Spark's CSV reader turns an empty unquoted field into null, while an empty
    field must stay ``''`` and only a missing field be null. So the files are
    registered as an external table of raw lines, ``<name>_lines``, whose CSV
    options skip the first line of each file and empty lines, and ``name`` is
    a view that splits each line into the eight string columns.
    """
    raw = f"{name}_lines"
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {raw}")
    spark.sql(
        f"CREATE TABLE {raw} (line STRING) USING csv "
        f"OPTIONS (header 'true', sep '\\u0001', quote '\\u0000', recursiveFileLookup 'true', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', nullValue '\\u0002\\u0003') "
        f"LOCATION {_sql_string(path)}"
    )
    spark.sql(f"CREATE VIEW {name} AS {employee_view_sql(raw)}")
    return spark.table(name)


def drop_external_csv_table(spark: SparkSession, name: str) -> None:
    """Drop the view and the raw-line table; the files stay."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}_lines")


def external_avro_table(spark: SparkSession, name: str, path: str, schema_url: str) -> DataFrame:
    """Register the Avro files under ``path`` as table ``name``, columns from the schema file.

    Only ``*.avro`` files are read, so a schema file stored among the data
    files is not mistaken for data.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} USING {AVRO} "
        f"OPTIONS (avroSchemaUrl {_sql_string(schema_url)}, pathGlobFilter '*.avro', recursiveFileLookup 'true') "
        f"LOCATION {_sql_string(path)}"
    )
    return spark.table(name)


def overwrite_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replace the whole contents of managed table ``name`` with ``rows``.

    The table is created on first use with the rows' schema; later runs
    overwrite it, so it never accumulates older loads.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, source="parquet", schema=rows.schema)
    rows.write.insertInto(name, overwrite=True)
    return spark.table(name)
