"""Site users, page visits and user profiles: parsing, joins and segment queries.

Raw files are delimited text without quoting or header. Parsing removes one
trailing CR, splits on every separator, turns empty fields into null and
accepts integers only when a field is a sign and digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.relational import filter_equals, filter_range
from furrow.sources.delimited import parse_delimited

# Age band and result size of the top-sites report.
TOP_SITES_LOW, TOP_SITES_HIGH, TOP_SITES_K = 18, 25, 5
# Default segment of the user-count and oldest-user queries.
DEFAULT_JOB = "lawyer"
COUNT_GENDER, OLDEST_GENDER = "M", "F"


# Field layouts of the raw files: (column, type) in field order.
MEMBER_COLUMNS = (("name", "string"), ("age", "int"))
VISIT_COLUMNS = (("username", "string"), ("website", "string"))
PROFILE_COLUMNS = (("user_id", "bigint"), ("age", "int"), ("gender", "string"), ("occupation", "string"),
                   ("zip", "string"))


def parse_members(lines: DataFrame) -> DataFrame:
    """``name,age`` lines into ``file_name, line_no, name, age``."""
    return parse_delimited(lines, MEMBER_COLUMNS, ",")


def parse_visits(lines: DataFrame) -> DataFrame:
    """``username,website`` lines into ``file_name, line_no, username, website``."""
    return parse_delimited(lines, VISIT_COLUMNS, ",")


def parse_profiles(lines: DataFrame) -> DataFrame:
    """``user_id|age|gender|occupation|zip`` lines into typed profile rows; zip stays text."""
    return parse_delimited(lines, PROFILE_COLUMNS, "|")


def member_visits(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Inner equi-join of members to visits by exact name; repeats multiply, nulls never match."""
    m = members.where(F.col("name").isNotNull()).select("name", "age")
    v = visits.where(F.col("username").isNotNull()).select("username", "website")
    return m.join(v, m["name"] == v["username"], "inner").select("name", "age", "website")


def site_visit_counts(visits: DataFrame) -> DataFrame:
    """``website, n``: visit rows per website, unknown users included, null sites left out."""
    return visits.where(F.col("website").isNotNull()).groupBy("website").agg(F.count(F.lit(1)).alias("n"))


def top_sites_by_age(
    members: DataFrame,
    visits: DataFrame,
    low: int = TOP_SITES_LOW,
    high: int = TOP_SITES_HIGH,
    k: int = TOP_SITES_K,
) -> DataFrame:
    """Top ``k`` websites by visits of members aged ``low`` to ``high``; ties by website.

    The age filter runs before the join. Visits are pre-aggregated per
    ``(username, website)`` so a hot site or a prolific visitor ships one
    partial count per task instead of every raw visit; the member side is
    reduced to a count per name, so members sharing a name still multiply.
    """
    in_band = (
        filter_range(members, "age", low, high).where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("members"))
    )
    per_user_site = (
        visits.where(F.col("username").isNotNull() & F.col("website").isNotNull())
        .groupBy("username", "website")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    joined = in_band.join(per_user_site, in_band["name"] == per_user_site["username"], "inner")
    return (
        joined.groupBy("website")
        .agg(F.sum(F.col("members") * F.col("visits")).alias("n"))
        .orderBy(F.desc("n"), F.asc("website"))
        .limit(k)
    )


def audience_reach_plan(
    members: DataFrame,
    visits: DataFrame,
    low: int = TOP_SITES_LOW,
    high: int = TOP_SITES_HIGH,
    k: int = TOP_SITES_K,
) -> DataFrame:
    """Up to ``k`` websites that together reach the most members aged ``low`` to ``high``.

    Every member row with a name is one person. Each step takes the website that reaches the most
    people whom no earlier one reaches, ties to the lowest name, and the plan ends early when no
    website adds anyone. Returns ``step, website, n_new, n_reached, share``, where ``share`` is of all
    people in the age band, with or without visits.

    Visits are reduced to one row per name and website before the join, with the people of a name as
    a number, and these rows are kept for all steps. A step brings one row to the driver.
    """
    in_band = filter_range(members, "age", low, high).where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("people"))
    seen = visits.where(F.col("website").isNotNull()).select(F.col("username").alias("name"), "website").distinct()
    reach = in_band.join(seen, "name").persist()
    everyone = in_band.agg(F.sum("people")).first()[0]
    plan, reached = [], 0
    for step in range(1, k + 1):
        chosen = reach.where(F.col("website").isin([row[1] for row in plan])).select("name")
        best = (
            reach.join(chosen, "name", "left_anti")
            .groupBy("website")
            .agg(F.sum("people").alias("n"))
            .orderBy(F.desc("n"), F.asc("website"))
            .first()
        )
        if best is None:
            break
        reached += best["n"]
        plan.append((step, best["website"], best["n"], reached, reached / everyone))
    reach.unpersist()
    return members.sparkSession.createDataFrame(plan, "step int, website string, n_new long, n_reached long, share double")


def segment_user_count(profiles: DataFrame, job: str = DEFAULT_JOB, gender: str = COUNT_GENDER) -> DataFrame:
    """One row ``n``: profiles with exactly this occupation and gender; 0 when none."""
    return (
        filter_equals(profiles, occupation=job, gender=gender)
        .where(F.col("user_id").isNotNull())
        .agg(F.count(F.lit(1)).alias("n"))
    )


def oldest_segment_user(profiles: DataFrame, job: str = DEFAULT_JOB, gender: str = OLDEST_GENDER) -> DataFrame:
    """One row ``user_id`` of the oldest matching user, ties to the smallest id; no row if none."""
    return (
        filter_equals(profiles, occupation=job, gender=gender)
        .where(F.col("user_id").isNotNull() & F.col("age").isNotNull())
        .orderBy(F.desc("age"), F.asc("user_id"))
        .limit(1)
        .select("user_id")
    )
