"""Audience jobs: site members and visits, user profiles.

``*_query(spark, tables_dir)`` runs a job over the tables; ``run_*`` runs it
over folders of raw files and writes its output, replacing any earlier one.
``*_SQL`` states each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import audience as ops
from furrow.sinks.text import write_delimited, write_single_line
from furrow.sources.lines import read_line_table, read_text_lines


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_members(read_line_table(spark, tables_dir, "member_lines"))


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_visits(read_line_table(spark, tables_dir, "visit_lines"))


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_profiles(read_line_table(spark, tables_dir, "profile_lines"))


def site_members_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _members(spark, tables_dir)


def site_visits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _visits(spark, tables_dir)


def member_visits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.member_visits(_members(spark, tables_dir), _visits(spark, tables_dir))


def site_visit_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.site_visit_counts(_visits(spark, tables_dir))


def top_sites_by_age_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_sites_by_age(_members(spark, tables_dir), _visits(spark, tables_dir))


def audience_reach_plan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.audience_reach_plan(_members(spark, tables_dir), _visits(spark, tables_dir))


def user_profiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profiles(spark, tables_dir)


def segment_user_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.segment_user_count(_profiles(spark, tables_dir))


def oldest_segment_user_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.oldest_segment_user(_profiles(spark, tables_dir))


# ---- jobs over folders of raw files ---------------------------------------------------


def run_top_sites_by_age(spark: SparkSession, members_path: str, visits_path: str, output_path: str,
                         low: int = ops.TOP_SITES_LOW, high: int = ops.TOP_SITES_HIGH,
                         k: int = ops.TOP_SITES_K) -> DataFrame:
    """Write ``website TAB n`` lines in rank order."""
    members = ops.parse_members(read_text_lines(spark, members_path, line_numbers=False))
    visits = ops.parse_visits(read_text_lines(spark, visits_path, line_numbers=False))
    out = ops.top_sites_by_age(members, visits, low, high, k)
    write_delimited(out.coalesce(1), output_path)
    return out


def run_audience_reach_plan(spark: SparkSession, members_path: str, visits_path: str, output_path: str,
                            low: int = ops.TOP_SITES_LOW, high: int = ops.TOP_SITES_HIGH,
                            k: int = ops.TOP_SITES_K) -> DataFrame:
    """Write one tab-separated line per chosen website, in the order of choice."""
    members = ops.parse_members(read_text_lines(spark, members_path, line_numbers=False))
    visits = ops.parse_visits(read_text_lines(spark, visits_path, line_numbers=False))
    out = ops.audience_reach_plan(members, visits, low, high, k)
    write_delimited(out.coalesce(1), output_path)
    return out


def run_segment_user_count(spark: SparkSession, profiles_path: str, output_path: str,
                           job: str = ops.DEFAULT_JOB, gender: str = ops.COUNT_GENDER) -> DataFrame:
    """Write the count as one text line."""
    out = ops.segment_user_count(ops.parse_profiles(read_text_lines(spark, profiles_path, line_numbers=False)), job, gender)
    write_single_line(out, output_path, "%s", "n")
    return out


def run_oldest_segment_user(spark: SparkSession, profiles_path: str, output_path: str,
                            job: str = ops.DEFAULT_JOB, gender: str = ops.OLDEST_GENDER) -> DataFrame:
    """Write the id as one text line (no line when nobody matches)."""
    out = ops.oldest_segment_user(ops.parse_profiles(read_text_lines(spark, profiles_path, line_numbers=False)), job, gender)
    write_single_line(out, output_path, "%s", "user_id")
    return out


# ---- result SQL (DuckDB) ---------------------------------------------------------

# Fields of a delimited line: one trailing CR removed, empty lines dropped.
_INT = r"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {t}) END"


def _int(expr: str, sql_type: str = "INTEGER") -> str:
    return _INT.format(x=expr, t=sql_type)


SITE_MEMBERS_SQL = f"""
SELECT file_name, line_no, nullif(f[1], '') AS name, {_int("nullif(f[2], '')")} AS age
FROM (SELECT file_name, line_no, string_split(s, ',') AS f
      FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS s FROM member_lines) WHERE s <> '')
"""

SITE_VISITS_SQL = r"""
SELECT file_name, line_no, nullif(f[1], '') AS username, nullif(f[2], '') AS website
FROM (SELECT file_name, line_no, string_split(s, ',') AS f
      FROM (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS s FROM visit_lines) WHERE s <> '')
"""

USER_PROFILES_SQL = f"""
SELECT file_name, line_no, {_int("nullif(f[1], '')", "BIGINT")} AS user_id, {_int("nullif(f[2], '')")} AS age,
       nullif(f[3], '') AS gender, nullif(f[4], '') AS occupation, nullif(f[5], '') AS zip
FROM (SELECT file_name, line_no, string_split(s, '|') AS f
      FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS s FROM profile_lines) WHERE s <> '')
"""

MEMBER_VISITS_SQL = f"""
SELECT m.name, m.age, v.website FROM ({SITE_MEMBERS_SQL}) m JOIN ({SITE_VISITS_SQL}) v ON m.name = v.username
"""

SITE_VISIT_COUNTS_SQL = f"""
SELECT website, count(*) AS n FROM ({SITE_VISITS_SQL}) WHERE website IS NOT NULL GROUP BY website
"""

TOP_SITES_BY_AGE_SQL = f"""
SELECT website, count(*) AS n
FROM ({SITE_MEMBERS_SQL}) m JOIN ({SITE_VISITS_SQL}) v ON m.name = v.username
WHERE m.age BETWEEN 18 AND 25 AND v.website IS NOT NULL
GROUP BY website ORDER BY n DESC, website LIMIT 5
"""

# Every step leaves out the people whom the websites of earlier steps reach.
AUDIENCE_REACH_PLAN_SQL = f"""
WITH people AS (SELECT * FROM ({SITE_MEMBERS_SQL}) WHERE name IS NOT NULL AND age BETWEEN 18 AND 25),
reach AS (SELECT DISTINCT p.file_name || ':' || p.line_no AS person, website
          FROM people p JOIN ({SITE_VISITS_SQL}) v ON p.name = v.username WHERE website IS NOT NULL),
plan0 AS (SELECT 0 AS step, NULL::VARCHAR AS website, 0 AS n_new LIMIT 0)
""" + "".join(f""",
plan{step} AS (
  FROM plan{step - 1} UNION ALL
  (SELECT {step}, website, count(*) AS n FROM reach
   WHERE person NOT IN (SELECT person FROM reach WHERE website IN (SELECT website FROM plan{step - 1}))
   GROUP BY website ORDER BY n DESC, website LIMIT 1))""" for step in range(1, 6)) + """
SELECT step, website, n_new, (sum(n_new) OVER (ORDER BY step))::BIGINT AS n_reached,
       sum(n_new) OVER (ORDER BY step) / (SELECT count(*) FROM people) AS share
FROM plan5
"""

SEGMENT_USER_COUNT_SQL = f"""
SELECT count(*) AS n FROM ({USER_PROFILES_SQL})
WHERE occupation = 'lawyer' AND gender = 'M' AND user_id IS NOT NULL
"""

OLDEST_SEGMENT_USER_SQL = f"""
SELECT user_id FROM ({USER_PROFILES_SQL})
WHERE occupation = 'lawyer' AND gender = 'F' AND user_id IS NOT NULL AND age IS NOT NULL
ORDER BY age DESC, user_id LIMIT 1
"""
