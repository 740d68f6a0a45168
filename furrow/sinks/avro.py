"""Avro sinks and schema helpers.

Spark's Avro data source ships inside the Spark distribution but is not
registered under the short name ``avro`` unless the module is on the class
path, so it is addressed by its file-format class name, which always works.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's Avro file format, addressed by class name.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Avro primitive types and the Spark SQL types they are written from.
_AVRO_TO_SQL = {
    "string": "string",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
    "bytes": "binary",
}

# Record schema of the word-count output: a required string key and int value.
WORD_COUNT_SCHEMA = {
    "type": "record",
    "name": "WordCount",
    "fields": [{"name": "key", "type": "string"}, {"name": "value", "type": "int"}],
}


def load_schema(spark: SparkSession, schema_path: str) -> dict:
    """Read an Avro schema file (``.avsc`` JSON) from any Hadoop file system path."""
    text = "\n".join(r.value for r in spark.read.option("wholetext", "true").text(schema_path).collect())
    return json.loads(text)


def schema_columns(schema: dict) -> list[tuple[str, str]]:
    """``(name, Spark SQL type)`` of each record field, in schema order."""
    cols = []
    for f in schema["fields"]:
        t = f["type"]
        if isinstance(t, list):
            t = next(x for x in t if x != "null")
        cols.append((f["name"], _AVRO_TO_SQL[t]))
    return cols


def schema_sort_order(schema: dict) -> list[Column]:
    """Sort expressions from the fields and their ``order`` attributes (``ignore`` is skipped)."""
    order = []
    for f in schema["fields"]:
        direction = f.get("order", "ascending")
        if direction == "descending":
            order.append(F.desc(f["name"]))
        elif direction == "ascending":
            order.append(F.asc(f["name"]))
    return order


def write_avro_records(df: DataFrame, path: str, schema: dict) -> None:
    """Write ``df`` as Avro records of ``schema``, sorted by the schema's field order.

    Columns are selected and cast to the schema's field types, so a ``long``
    count fits an ``int`` field and extra columns are left out.
    """
    cols = [F.col(name).cast(sql_type).alias(name) for name, sql_type in schema_columns(schema)]
    (
        df.select(*cols)
        .orderBy(*schema_sort_order(schema))
        .write.mode("overwrite")
        .format(AVRO)
        .option("avroSchema", json.dumps(schema))
        .save(path)
    )


def write_avro_pairs(df: DataFrame, path: str, key: str = "word", value: str = "n") -> None:
    """Write ``key string, value int`` Avro records (the word-count layout)."""
    out = df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("int").alias("value"))
    out.write.mode("overwrite").format(AVRO).option("avroSchema", json.dumps(WORD_COUNT_SCHEMA)).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read the Avro files under ``path``, ignoring any other files beside them."""
    return spark.read.format(AVRO).option("pathGlobFilter", "*.avro").load(path)
