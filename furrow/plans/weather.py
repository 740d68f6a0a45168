"""Weather jobs over fixed-width surface records.

``*_query(spark, tables_dir)`` runs a job over the ``weather_lines`` table;
``run_*`` runs it over a folder of record files and writes its output,
replacing any earlier one. ``*_SQL`` states each result in DuckDB SQL.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import weather as ops
from furrow.session import scratch_path
from furrow.sinks.avro import load_schema, write_avro_records
from furrow.sinks.text import write_delimited, write_sharded_sorted
from furrow.sources.lines import read_line_table, read_text_lines

TABLE = "weather_lines"


def bundled_schema(name: str) -> dict:
    """One of the Avro schemas shipped with the package: ``station_readings`` or ``hottest_reading``."""
    return json.loads(resources.files("furrow.plans").joinpath("schemas", f"{name}.avsc").read_text())


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_weather(read_line_table(spark, tables_dir, TABLE))


def weather_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _readings(spark, tables_dir)


def valid_readings_query(spark: SparkSession, tables_dir: str, keep_missing: bool = False) -> DataFrame:
    return ops.valid_readings(_readings(spark, tables_dir), keep_missing)


def yearly_mean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.yearly_mean(_readings(spark, tables_dir))


def yearly_mean_truncated_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.yearly_mean_truncated(_readings(spark, tables_dir))


def yearly_mean_latest_first_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.yearly_mean(_readings(spark, tables_dir)).orderBy(F.desc("year"))


def yearly_mean_routed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.route_years(ops.yearly_mean(_readings(spark, tables_dir)))


def clean_yearly_mean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.clean_yearly_mean(_readings(spark, tables_dir))


def yearly_partial_sums_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.yearly_partial_sums(_readings(spark, tables_dir))


def merge_partial_averages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file summaries, one batch per file, merged into yearly means."""
    return ops.merge_partial_averages(ops.yearly_partial_sums(_readings(spark, tables_dir)))


def quality_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.quality_report(_readings(spark, tables_dir))


def station_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.station_readings(_readings(spark, tables_dir))


def hottest_reading_per_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hottest_reading_per_year(_readings(spark, tables_dir))


def station_yearly_extremes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.station_yearly_extremes(_readings(spark, tables_dir))


def station_yearly_mean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.station_yearly_mean(_readings(spark, tables_dir))


def station_sort_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.station_sort(_readings(spark, tables_dir))


# ---- jobs over folders of record files -----------------------------------------------


def climate_series(spark: SparkSession, readings: DataFrame, folder: str, first_year: int, last_year: int) -> DataFrame:
    """Write the monthly means and the normals of every station under ``folder``; return the yearly anomalies.

    The readings are scanned once: normals and anomalies come from the table of monthly means.
    """
    ops.monthly_means(readings).write.mode("overwrite").parquet(f"{folder}/monthly_means")
    monthly = spark.read.parquet(f"{folder}/monthly_means")
    ops.monthly_normals(monthly, first_year, last_year).write.mode("overwrite").parquet(f"{folder}/normals")
    return ops.climate_anomalies(monthly, spark.read.parquet(f"{folder}/normals"))


def climate_anomaly_series_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate_series(spark, _readings(spark, tables_dir), scratch_path(spark, "climate"), *ops.NORMAL_YEARS)


def suspect_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.suspect_readings(_readings(spark, tables_dir))


def read_readings(spark: SparkSession, input_path: str, line_numbers: bool = False) -> DataFrame:
    """Parse every record file under ``input_path``."""
    return ops.parse_weather(read_text_lines(spark, input_path, line_numbers=line_numbers))


def run_weather_readings(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Write the parsed readings, flags included, as a Parquet table."""
    readings = read_readings(spark, input_path, line_numbers=True)
    readings.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def run_yearly_mean(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``year TAB avg_temp`` lines."""
    out = ops.yearly_mean(read_readings(spark, input_path))
    write_delimited(out, output_path)
    return out


def run_yearly_mean_truncated(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    out = ops.yearly_mean_truncated(read_readings(spark, input_path))
    write_delimited(out, output_path)
    return out


def run_yearly_mean_latest_first(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``year TAB avg_temp`` lines, latest year first."""
    out = ops.yearly_mean(read_readings(spark, input_path)).orderBy(F.desc("year"))
    write_delimited(out, output_path)
    return out


def run_yearly_mean_routed(spark: SparkSession, input_path: str, output_path: str,
                           bound: int = ops.ROUTING_BOUND) -> DataFrame:
    """Write ``shard=0`` (years before ``bound``) and ``shard=1`` folders, each sorted by year."""
    out = ops.route_years(ops.yearly_mean(read_readings(spark, input_path)), bound)
    write_sharded_sorted(out, output_path, "shard", "year", columns=["year", "avg_temp"])
    return out


def run_yearly_partial_sums(spark: SparkSession, input_path: str, table_path: str,
                            batch: str | None = None) -> DataFrame:
    """Store per-file, per-year sums and counts of one batch of files under ``table_path``.

    Each batch writes its own ``batch=NAME`` folder (by default the input
    folder's name), which a rerun of the same batch replaces, so summaries are
    never counted twice; the merge reads every batch folder.
    """
    name = batch or input_path.rstrip("/").rsplit("/", 1)[-1]
    out = ops.yearly_partial_sums(read_readings(spark, input_path))
    out.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={name}")
    return out


def run_merge_partial_averages(spark: SparkSession, table_path: str, output_path: str) -> DataFrame:
    """Merge every stored summary into yearly means and write ``year TAB avg_temp`` lines."""
    out = ops.merge_partial_averages(spark.read.parquet(table_path))
    write_delimited(out.select("year", "avg_temp"), output_path)
    return out


def run_station_readings_avro(spark: SparkSession, input_path: str, output_path: str,
                              schema_path: str | None = None) -> DataFrame:
    """Write distinct whole-degree readings as Avro records under the schema, in its sort order."""
    schema = load_schema(spark, schema_path) if schema_path else bundled_schema("station_readings")
    out = ops.station_readings(read_readings(spark, input_path))
    write_avro_records(out, output_path, schema)
    return out


def run_hottest_reading_per_year(spark: SparkSession, input_path: str, output_path: str,
                                 schema_path: str | None = None) -> DataFrame:
    """Write the hottest reading per year as Avro records, latest year first."""
    schema = load_schema(spark, schema_path) if schema_path else bundled_schema("hottest_reading")
    out = ops.hottest_reading_per_year(read_readings(spark, input_path))
    write_avro_records(out, output_path, schema)
    return out


def run_climate_anomaly_series(spark: SparkSession, input_path: str, output_path: str,
                               first_year: int = ops.NORMAL_YEARS[0], last_year: int = ops.NORMAL_YEARS[1]) -> DataFrame:
    """Write the tables ``monthly_means``, ``normals`` and ``anomalies`` into a folder."""
    anomalies = climate_series(spark, read_readings(spark, input_path), output_path, first_year, last_year)
    anomalies.write.mode("overwrite").parquet(f"{output_path}/anomalies")
    return spark.read.parquet(f"{output_path}/anomalies")


def run_suspect_readings(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the readings that are probably wrong, with their file and line, as a Parquet table."""
    suspects = ops.suspect_readings(read_readings(spark, input_path, line_numbers=True))
    suspects.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def run_station_sort(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``station_id temperature year`` lines in station order, hottest first."""
    out = ops.station_sort(read_readings(spark, input_path))
    write_delimited(out, output_path, sep=" ")
    return out


# ---- result SQL (DuckDB) ---------------------------------------------------------

WEATHER_READINGS_SQL = r"""
SELECT file_name, line_no, station_id, observed_at, year, tenths, quality,
       tenths IS NULL AS is_malformed,
       coalesce(tenths = 9999, false) AS is_missing,
       tenths IS NOT NULL AND NOT coalesce(tenths = 9999, false)
         AND coalesce(quality IN ('0', '1', '4', '5', '9'), false) AS is_valid
FROM (
  SELECT file_name, line_no,
    CASE WHEN length(s) >= 15 THEN substring(s, 5, 6) || '-' || substring(s, 11, 5) END AS station_id,
    CASE WHEN length(s) >= 27 AND regexp_full_match(substring(s, 16, 12), '[0-9]{12}')
         THEN try_strptime(substring(s, 16, 12), '%Y%m%d%H%M') END AS observed_at,
    CASE WHEN length(s) >= 19 AND regexp_full_match(substring(s, 16, 4), '[0-9]{4}')
         THEN CAST(substring(s, 16, 4) AS INTEGER) END AS year,
    CASE WHEN length(s) >= 93 AND regexp_full_match(substring(s, 88, 5), '[+-][0-9]{4}')
         THEN CAST(substring(s, 88, 5) AS INTEGER) END AS tenths,
    CASE WHEN length(s) >= 93 THEN substring(s, 93, 1) END AS quality
  FROM (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS s FROM weather_lines)
)
"""

VALID_READINGS_SQL = f"""
SELECT file_name, line_no, station_id, observed_at, year, tenths, quality
FROM ({WEATHER_READINGS_SQL}) WHERE is_valid
"""

YEARLY_MEAN_SQL = f"""
SELECT year, CAST(sum(tenths) AS DOUBLE) / (10.0 * count(*)) AS avg_temp
FROM ({WEATHER_READINGS_SQL}) WHERE year IS NOT NULL AND tenths IS NOT NULL GROUP BY year
"""

YEARLY_MEAN_TRUNCATED_SQL = f"""
SELECT year, CAST(trunc(CAST(sum(whole) AS DOUBLE) / count(*)) AS DOUBLE) AS avg_temp FROM (
  SELECT year, CAST(trunc(tenths / 10.0) AS BIGINT) AS whole
  FROM ({WEATHER_READINGS_SQL}) WHERE year IS NOT NULL AND tenths IS NOT NULL
) GROUP BY year
"""

YEARLY_MEAN_ROUTED_SQL = f"""
SELECT year, avg_temp, CASE WHEN year < 1930 THEN 0 ELSE 1 END AS shard FROM ({YEARLY_MEAN_SQL})
"""

CLEAN_YEARLY_MEAN_SQL = f"""
SELECT year, CAST(sum(tenths) AS DOUBLE) / (10.0 * count(*)) AS avg_temp, count(*) AS n
FROM ({WEATHER_READINGS_SQL}) WHERE is_valid AND year IS NOT NULL GROUP BY year
"""

YEARLY_PARTIAL_SUMS_SQL = f"""
SELECT file_name, year, CAST(sum(tenths) AS BIGINT) AS sum_tenths, count(*) AS n
FROM ({WEATHER_READINGS_SQL}) WHERE year IS NOT NULL AND tenths IS NOT NULL GROUP BY file_name, year
"""

MERGE_PARTIAL_AVERAGES_SQL = f"""
SELECT year, CAST(sum(tenths) AS BIGINT) AS sum_tenths, count(*) AS n,
       CAST(sum(tenths) AS DOUBLE) / (10.0 * count(*)) AS avg_temp
FROM ({WEATHER_READINGS_SQL}) WHERE year IS NOT NULL AND tenths IS NOT NULL GROUP BY year
"""

QUALITY_REPORT_SQL = f"""
SELECT year, count(*) AS n_lines,
       count(*) FILTER (WHERE is_malformed) AS n_malformed,
       count(*) FILTER (WHERE is_missing) AS n_missing,
       count(*) FILTER (WHERE NOT is_malformed AND NOT is_missing AND NOT is_valid) AS n_rejected,
       count(*) FILTER (WHERE is_valid) AS n_valid
FROM ({WEATHER_READINGS_SQL}) GROUP BY year
"""

STATION_READINGS_SQL = f"""
SELECT DISTINCT station_id AS stationId, CAST(trunc(tenths / 10.0) AS INTEGER) AS temperature, year
FROM ({WEATHER_READINGS_SQL}) WHERE is_valid AND station_id IS NOT NULL AND year IS NOT NULL
"""

HOTTEST_READING_PER_YEAR_SQL = f"""
WITH r AS (
  SELECT station_id, year, CAST(trunc(tenths / 10.0) AS INTEGER) AS temperature
  FROM ({WEATHER_READINGS_SQL}) WHERE is_valid AND station_id IS NOT NULL AND year IS NOT NULL
), best AS (SELECT year, max(temperature) AS t FROM r GROUP BY year)
SELECT best.year AS Year, best.t AS MaxTemp, min(r.station_id) AS StationId
FROM best JOIN r ON r.year = best.year AND r.temperature = best.t
GROUP BY best.year, best.t
"""

STATION_SORT_SQL = f"""
SELECT station_id, tenths / 10.0 AS temperature, year
FROM ({WEATHER_READINGS_SQL}) WHERE station_id IS NOT NULL AND year IS NOT NULL AND tenths IS NOT NULL
"""

STATION_YEARLY_EXTREMES_SQL = f"""
SELECT station_id, year, CAST(min(t) AS INTEGER) AS min_temp, CAST(max(t) AS INTEGER) AS max_temp, count(*) AS n
FROM (
  SELECT station_id, year, CAST(trunc(tenths / 10.0) AS INTEGER) AS t
  FROM ({WEATHER_READINGS_SQL}) WHERE is_valid AND station_id IS NOT NULL AND year IS NOT NULL
) GROUP BY station_id, year
"""

STATION_YEARLY_MEAN_SQL = f"""
SELECT station_id, year, CAST(sum(tenths) AS DOUBLE) / (10.0 * count(*)) AS avg_temp, count(*) AS n
FROM ({WEATHER_READINGS_SQL}) WHERE is_valid AND station_id IS NOT NULL AND year IS NOT NULL
GROUP BY station_id, year
"""

CLIMATE_ANOMALY_SERIES_SQL = f"""
WITH monthly AS (
  SELECT station_id, CAST(year(observed_at) AS INTEGER) AS year, month(observed_at) AS month, avg(tenths) / 10 AS mean
  FROM ({VALID_READINGS_SQL}) WHERE station_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL
),
normals AS (
  SELECT station_id, month, avg(mean) AS normal FROM monthly WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL
)
SELECT year, avg(mean - normal) AS anomaly, count(*) AS n_months, count(DISTINCT station_id) AS n_stations
FROM monthly JOIN normals USING (station_id, month) GROUP BY year
"""

SUSPECT_READINGS_SQL = f"""
WITH readings AS (
  SELECT *, month(observed_at) AS month FROM ({VALID_READINGS_SQL})
  WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
),
typical AS (
  SELECT station_id, month, count(*) AS n, median(CAST(tenths AS DOUBLE)) AS typical FROM readings GROUP BY ALL
),
spread AS (
  SELECT station_id, month, median(abs(tenths - typical)) AS spread
  FROM readings JOIN typical USING (station_id, month) GROUP BY ALL
),
judged AS (
  SELECT *, n >= 20 AND abs(tenths - typical) > 5 * spread AS is_outlier,
         min(tenths) OVER same_time < max(tenths) OVER same_time AS is_conflict
  FROM readings JOIN typical USING (station_id, month) JOIN spread USING (station_id, month)
  WINDOW same_time AS (PARTITION BY station_id, observed_at)
)
SELECT file_name, line_no, station_id, observed_at, tenths, typical, spread, is_outlier, is_conflict
FROM judged WHERE is_outlier OR is_conflict
"""
