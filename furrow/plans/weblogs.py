"""Access log jobs: entries, rejects, the status and client reports, visits and page flow.

``*_query(spark, tables_dir)`` runs a job over ``access_lines``; ``run_*``
runs it over a folder of log files and writes its outputs, replacing earlier
ones. ``*_SQL`` states each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import visits
from furrow.operators import weblogs as ops
from furrow.sinks.text import write_tuple_text
from furrow.sources.lines import read_line_table, read_text_lines

TABLE = "access_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TABLE)


def access_log_entries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_access_log(_lines(spark, tables_dir))


def access_log_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.access_log_rejects(_lines(spark, tables_dir))


def status_count_in_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.status_count_in_range(ops.parse_access_log(_lines(spark, tables_dir)))


def frequent_clients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.frequent_clients(ops.parse_access_log(_lines(spark, tables_dir)))


def status_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.status_by_day(ops.parse_access_log(_lines(spark, tables_dir)))


def access_log_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.access_log_report(ops.parse_access_log(_lines(spark, tables_dir)))


def visitor_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visitor_sessions(ops.parse_access_log(_lines(spark, tables_dir)))


def page_flow_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.page_flow(ops.parse_access_log(_lines(spark, tables_dir)))


# ---- jobs over folders of log files ---------------------------------------------------


def run_access_log_report(
    spark: SparkSession,
    input_path: str,
    start: str,
    end: str,
    status_output: str,
    clients_output: str,
    status: int = ops.DEFAULT_STATUS,
    threshold: int = ops.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Parse the logs once; write ``(status,n)`` lines and ``(host,n)`` lines to two folders.

    The parsed entries are persisted so both reports read one parse; they are
    released when the job ends.
    """
    entries = ops.parse_access_log(read_text_lines(spark, input_path, line_numbers=False)).select(
        "host", "status", "log_date"
    ).persist()
    try:
        write_tuple_text(ops.status_count_in_range(entries, start, end, status), status_output, "status", "n")
        write_tuple_text(ops.frequent_clients(entries, threshold), clients_output, "host", "n")
    finally:
        entries.unpersist()
    report = spark.read.text(status_output).selectExpr("'status' AS report", "value AS line").unionByName(
        spark.read.text(clients_output).selectExpr("'clients' AS report", "value AS line")
    )
    return report.selectExpr(
        "report",
        r"regexp_extract(line, '^\\((.*),([0-9]+)\\)$', 1) AS key",
        r"CAST(regexp_extract(line, '^\\((.*),([0-9]+)\\)$', 2) AS BIGINT) AS n",
    )


def run_access_log_entries(spark: SparkSession, input_path: str, entries_path: str, rejects_path: str) -> DataFrame:
    """Write the parsed entries and, separately, every line that does not parse, as Parquet tables.

    The numbered lines are persisted so both tables come from one read; they
    are released when the job ends.
    """
    lines = read_text_lines(spark, input_path).persist()
    try:
        ops.parse_access_log(lines).write.mode("overwrite").parquet(entries_path)
        ops.access_log_rejects(lines).write.mode("overwrite").parquet(rejects_path)
    finally:
        lines.unpersist()
    return spark.read.parquet(entries_path)


def run_access_log_rejects(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Write every line that does not parse, with its file and line number, as a Parquet table."""
    rejects = ops.access_log_rejects(read_text_lines(spark, input_path))
    rejects.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def run_visitor_sessions(spark: SparkSession, input_path: str, output_path: str,
                         pause_minutes: int = visits.PAUSE_MINUTES) -> DataFrame:
    """Write the visits found in a folder of log files as a Parquet table."""
    entries = ops.parse_access_log(read_text_lines(spark, input_path))
    visits.visitor_sessions(entries, pause_minutes).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def run_page_flow(spark: SparkSession, input_path: str, output_path: str,
                  pause_minutes: int = visits.PAUSE_MINUTES) -> DataFrame:
    """Write where visitors go from each page as a Parquet table."""
    entries = ops.parse_access_log(read_text_lines(spark, input_path))
    visits.page_flow(entries, pause_minutes).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# ---- result SQL (DuckDB) ---------------------------------------------------------
# RE2's \s leaves out the vertical tab, so the classes are spelled out.

_NS = r"[^ \t\n\x0B\f\r]+"
ACCESS_LOG_RE2 = (
    rf'^({_NS}) ({_NS}) ({_NS}) \[([A-Za-z0-9_:/]+[ \t\n\x0B\f\r][+-][0-9]{{4}})\] '
    rf'"({_NS}) ({_NS}) ({_NS})" ([0-9]{{3}}) ([0-9]+)'
)

_GROUPS = ", ".join(
    f"regexp_extract(s, '{ACCESS_LOG_RE2}', {i + 1}) AS {name}" for i, name in enumerate(ops.ENTRY_FIELDS)
)

ACCESS_LOG_ENTRIES_SQL = f"""
SELECT file_name, line_no, host, client, user_id, date_time, method, endpoint, protocol,
       CAST(status AS INTEGER) AS status, TRY_CAST(content_size AS BIGINT) AS content_size,
       CASE WHEN regexp_full_match(d, '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN CAST(try_strptime(d, '%d/%b/%Y:%H:%M:%S') AS DATE) END AS log_date
FROM (
  SELECT *, substring(date_time, 1, length(date_time) - 6) AS d FROM (
    SELECT file_name, line_no, {_GROUPS}
    FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS s FROM access_lines)
    WHERE regexp_matches(s, '{ACCESS_LOG_RE2}')
  )
)
"""

ACCESS_LOG_REJECTS_SQL = f"""
SELECT file_name, line_no, line FROM access_lines
WHERE NOT regexp_matches(regexp_replace(line, '\\r$', ''), '{ACCESS_LOG_RE2}')
"""

STATUS_COUNT_IN_RANGE_SQL = f"""
SELECT status, count(*) AS n FROM ({ACCESS_LOG_ENTRIES_SQL})
WHERE status = 401 AND log_date >= DATE '2004-03-07' AND log_date < DATE '2004-03-08'
GROUP BY status
"""

FREQUENT_CLIENTS_SQL = f"""
SELECT host, count(*) AS n FROM ({ACCESS_LOG_ENTRIES_SQL}) GROUP BY host HAVING count(*) > 20
"""

ACCESS_LOG_REPORT_SQL = f"""
SELECT 'status' AS report, CAST(status AS VARCHAR) AS key, n FROM ({STATUS_COUNT_IN_RANGE_SQL})
UNION ALL
SELECT 'clients' AS report, host AS key, n FROM ({FREQUENT_CLIENTS_SQL})
"""

STATUS_BY_DAY_SQL = f"""
SELECT log_date, status, count(*) AS n FROM ({ACCESS_LOG_ENTRIES_SQL}) GROUP BY log_date, status
"""

# Requests with their time in UTC, in the order of their host.
REQUESTS_SQL = f"""
SELECT *, strptime(substring(date_time, 1, length(date_time) - 6), '%d/%b/%Y:%H:%M:%S')
          - to_minutes(CAST(CAST(date_time[-5] || '1' AS INTEGER)
                            * (CAST(date_time[-4:-3] AS INTEGER) * 60 + CAST(date_time[-2:] AS INTEGER)) AS INTEGER)) AS utc
FROM ({ACCESS_LOG_ENTRIES_SQL}) WHERE log_date IS NOT NULL
"""

SESSION_REQUESTS_SQL = f"""
SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY host ORDER BY utc, file_name, line_no) AS session FROM (
  SELECT *, coalesce(utc - lag(utc) OVER (PARTITION BY host ORDER BY utc, file_name, line_no) > INTERVAL 30 MINUTE, true) AS starts
  FROM ({REQUESTS_SQL})
)
"""

VISITOR_SESSIONS_SQL = f"""
SELECT host, min(utc) AS started_at, max(utc) AS ended_at, count(*) AS n_requests,
       CAST(coalesce(sum(content_size), 0) AS BIGINT) AS n_bytes,
       arg_min(endpoint, (utc, file_name, line_no)) AS entry_page, arg_max(endpoint, (utc, file_name, line_no)) AS exit_page
FROM ({SESSION_REQUESTS_SQL}) GROUP BY host, session
"""

PAGE_FLOW_SQL = f"""
SELECT page, next_page, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM (
  SELECT string_split(endpoint, '?')[1] AS page,
         string_split(lead(endpoint) OVER (PARTITION BY host, session ORDER BY utc, file_name, line_no), '?')[1] AS next_page
  FROM ({SESSION_REQUESTS_SQL})
) GROUP BY page, next_page
"""
