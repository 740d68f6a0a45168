"""Fixed-width surface weather records: parsing, quality flags and yearly summaries.

Record layout (0-based character offsets of one line, after one trailing CR
is removed):

====================  ===========  =========================================
field                 offsets      rule
====================  ===========  =========================================
station_id            [4,10) [10,15)  joined by a hyphen; null if shorter than 15
observed_at           [15,27)      ``yyyyMMddHHmm`` without zone; null if invalid
year                  [15,19)      four digits, else null
tenths                [87,92)      sign then four digits; needs 93 characters
quality               [92]         one character; needs 93 characters
====================  ===========  =========================================

Temperatures stay integer tenths of a degree until the final division, so
sums are exact and means do not depend on how the input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.fields import strip_cr

# Quality codes accepted for a valid air temperature reading.
ACCEPTED_QUALITY = ("0", "1", "4", "5", "9")
# Raw value that marks a missing air temperature.
MISSING_TENTHS = 9999
# Years before this bound go to the first output of the routed yearly mean.
ROUTING_BOUND = 1930
# First and last year of the period that defines what is normal.
NORMAL_YEARS = (1961, 1990)
# Defaults of the search for suspect readings: readings that a station's calendar month needs, and
# the distance from its median, in median distances, beyond which a reading is an outlier.
MIN_MONTH_READINGS, OUTLIER_SPREADS = 20, 5.0

READING_COLUMNS = (
    "file_name", "line_no", "station_id", "observed_at", "year", "tenths", "quality",
    "is_malformed", "is_missing", "is_valid",
)


def parse_weather(lines: DataFrame) -> DataFrame:
    """One reading per line, bad lines included and flagged (``weather_readings``)."""
    line = strip_cr("line")
    n = F.length(line)
    stamp = F.substring(line, 16, 12)
    temp = F.substring(line, 88, 5)
    parsed = lines.select(
        "file_name",
        "line_no",
        F.when(n >= 15, F.concat(F.substring(line, 5, 6), F.lit("-"), F.substring(line, 11, 5)))
        .alias("station_id"),
        F.when((n >= 27) & stamp.rlike("^[0-9]{12}$"), _timestamp_ntz(stamp)).alias("observed_at"),
        F.when((n >= 19) & F.substring(line, 16, 4).rlike("^[0-9]{4}$"),
               F.substring(line, 16, 4).cast("int")).alias("year"),
        F.when((n >= 93) & temp.rlike("^[+-][0-9]{4}$"), temp.cast("int")).alias("tenths"),
        F.when(n >= 93, F.substring(line, 93, 1)).alias("quality"),
    )
    return with_quality_flags(parsed)


def with_quality_flags(readings: DataFrame) -> DataFrame:
    """Add ``is_malformed``, ``is_missing`` and ``is_valid`` from ``tenths`` and ``quality``."""
    malformed = F.col("tenths").isNull()
    missing = F.coalesce(F.col("tenths") == MISSING_TENTHS, F.lit(False))
    accepted = F.coalesce(F.col("quality").isin(*ACCEPTED_QUALITY), F.lit(False))
    return readings.withColumns(
        {
            "is_malformed": malformed,
            "is_missing": missing,
            "is_valid": ~malformed & ~missing & accepted,
        }
    )


def valid_readings(readings: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Well-formed readings with an accepted quality code, optionally also 9999 sentinels."""
    keep = F.col("is_valid")
    if keep_missing:
        keep = keep | (F.col("is_missing") & F.coalesce(F.col("quality").isin(*ACCEPTED_QUALITY), F.lit(False)))
    return readings.where(keep).select(
        "file_name", "line_no", "station_id", "observed_at", "year", "tenths", "quality"
    )


def _parsed_temperatures(readings: DataFrame) -> DataFrame:
    """Readings with a year and a temperature, no quality filter."""
    return readings.where(F.col("year").isNotNull() & F.col("tenths").isNotNull())


def _mean(sum_tenths: Column, n: Column) -> Column:
    return (sum_tenths.cast("double") / (n.cast("double") * 10.0)).alias("avg_temp")


def yearly_mean(readings: DataFrame) -> DataFrame:
    """``year, avg_temp``: mean in degrees per year over every parsed reading."""
    return (
        _parsed_temperatures(readings)
        .groupBy("year")
        .agg(F.sum("tenths").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("year", _mean(F.col("s"), F.col("n")))
    )


def yearly_mean_truncated(readings: DataFrame) -> DataFrame:
    """Whole-degree mean: each reading truncated toward zero, then the mean truncated."""
    whole = F.expr("tenths div 10")
    return (
        _parsed_temperatures(readings)
        .groupBy("year")
        .agg(F.sum(whole).alias("s"), F.count(F.lit(1)).alias("n"))
        .select("year", F.expr("s div n").cast("double").alias("avg_temp"))
    )


def clean_yearly_mean(readings: DataFrame) -> DataFrame:
    """``year, avg_temp, n`` over valid readings only."""
    return (
        valid_readings(readings)
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.sum("tenths").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("year", _mean(F.col("s"), F.col("n")), "n")
    )


def yearly_partial_sums(readings: DataFrame) -> DataFrame:
    """``file_name, year, sum_tenths, n``: per-file summaries that merge into yearly means."""
    return (
        _parsed_temperatures(readings)
        .groupBy("file_name", "year")
        .agg(F.sum("tenths").cast("bigint").alias("sum_tenths"), F.count(F.lit(1)).alias("n"))
    )


def merge_partial_averages(partials: DataFrame) -> DataFrame:
    """Merge ``(year, sum_tenths, n)`` summaries into weighted means; idempotent on its output."""
    return (
        partials.groupBy("year")
        .agg(F.sum("sum_tenths").cast("bigint").alias("sum_tenths"), F.sum("n").cast("bigint").alias("n"))
        .select("year", "sum_tenths", "n", _mean(F.col("sum_tenths"), F.col("n")))
    )


def route_years(yearly: DataFrame, bound: int = ROUTING_BOUND) -> DataFrame:
    """Add ``shard``: 0 for years before ``bound``, 1 for the rest."""
    return yearly.withColumn("shard", F.when(F.col("year") < bound, 0).otherwise(1))


def quality_report(readings: DataFrame) -> DataFrame:
    """Per year (null year included) counts of malformed, missing, rejected and valid lines."""
    rejected = ~F.col("is_malformed") & ~F.col("is_missing") & ~F.col("is_valid")
    return readings.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_malformed").alias("n_malformed"),
        F.count_if("is_missing").alias("n_missing"),
        F.count_if(rejected).alias("n_rejected"),
        F.count_if("is_valid").alias("n_valid"),
    )


def _whole_degree_readings(readings: DataFrame) -> DataFrame:
    return (
        valid_readings(readings)
        .where(F.col("station_id").isNotNull() & F.col("year").isNotNull())
        .select("station_id", "year", F.expr("tenths div 10").cast("int").alias("temperature"))
    )


def station_readings(readings: DataFrame) -> DataFrame:
    """Distinct valid whole-degree ``stationId, temperature, year``, in the Avro schema's order."""
    return (
        _whole_degree_readings(readings)
        .select(F.col("station_id").alias("stationId"), "temperature", "year")
        .distinct()
        .orderBy("stationId", F.desc("temperature"), "year")
    )


def hottest_reading_per_year(readings: DataFrame) -> DataFrame:
    """``Year, MaxTemp, StationId``: highest whole-degree reading per year, latest year first.

    Ties after truncation go to the lowest station id. The readings are first
    reduced to the maximum per ``(year, station)`` by a hash aggregate with
    map-side partial results, so a hot station or year ships one number per
    task. Only that small table (stations times years) reaches the
    tie-breaking minimum of ``(-temperature, station_id)`` per year.
    """
    per_station = _whole_degree_readings(readings).groupBy("year", "station_id").agg(
        F.max("temperature").alias("t")
    )
    best = F.min(F.struct((-F.col("t")).alias("neg"), F.col("station_id").alias("sid")))
    return (
        per_station.groupBy("year")
        .agg(best.alias("b"))
        .select(
            F.col("year").alias("Year"),
            (-F.col("b.neg")).cast("int").alias("MaxTemp"),
            F.col("b.sid").alias("StationId"),
        )
        .orderBy(F.desc("Year"))
    )


def station_yearly_extremes(readings: DataFrame) -> DataFrame:
    """``station_id, year, min_temp, max_temp, n``: valid whole-degree extremes per station and year."""
    return (
        _whole_degree_readings(readings)
        .groupBy("station_id", "year")
        .agg(
            F.min("temperature").cast("int").alias("min_temp"),
            F.max("temperature").cast("int").alias("max_temp"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def station_yearly_mean(readings: DataFrame) -> DataFrame:
    """``station_id, year, avg_temp, n``: mean in degrees per station and year over valid readings."""
    return (
        valid_readings(readings)
        .where(F.col("station_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("station_id", "year")
        .agg(F.sum("tenths").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("station_id", "year", _mean(F.col("s"), F.col("n")), "n")
    )


def _station_months(readings: DataFrame) -> DataFrame:
    """Valid readings whose station and time are known, with their calendar month."""
    return (
        valid_readings(readings)
        .where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull())
        .withColumns({"year": F.year("observed_at"), "month": F.month("observed_at")})
    )


def monthly_means(readings: DataFrame) -> DataFrame:
    """``station_id, year, month, avg_temp``: mean in degrees of every station month over valid readings."""
    return (
        _station_months(readings)
        .groupBy("station_id", "year", "month")
        .agg(F.sum("tenths").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("station_id", "year", "month", _mean(F.col("s"), F.col("n")))
    )


def monthly_normals(monthly: DataFrame, first_year: int = NORMAL_YEARS[0], last_year: int = NORMAL_YEARS[1]) -> DataFrame:
    """``station_id, month, normal``: mean of a calendar month's means from ``first_year`` to ``last_year``."""
    return (
        monthly.where(F.col("year").between(first_year, last_year))
        .groupBy("station_id", "month")
        .agg(F.avg("avg_temp").alias("normal"))
    )


def climate_anomalies(monthly: DataFrame, normals: DataFrame) -> DataFrame:
    """``year, anomaly, n_months, n_stations``: how far a year's station months were from their normals.

    Every station month weighs the same, however many readings it has. The stations of a year are
    counted from one row per station and year.
    """
    return (
        monthly.join(normals, ["station_id", "month"])
        .groupBy("year", "station_id")
        .agg(F.sum(F.col("avg_temp") - F.col("normal")).alias("total"), F.count(F.lit(1)).alias("months"))
        .groupBy("year")
        .agg(F.sum("total").alias("total"), F.sum("months").alias("n_months"), F.count(F.lit(1)).alias("n_stations"))
        .select("year", (F.col("total") / F.col("n_months")).alias("anomaly"), "n_months", "n_stations")
    )


def _medians(counts: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Median of ``value`` per group from counts ``n`` of distinct values; two middle ones are averaged."""
    up_to = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("n").over(Window.partitionBy(*keys))
    placed = counts.withColumns({"upto": F.sum("n").over(up_to), "total": total})
    holds_middle = (2 * F.col("upto") >= F.col("total")) & (2 * (F.col("upto") - F.col("n")) <= F.col("total"))
    return placed.where(holds_middle).groupBy(*keys).agg(F.avg(value).alias(name), F.first("total").alias("total"))


def suspect_readings(readings: DataFrame, min_readings: int = MIN_MONTH_READINGS,
                     spreads: float = OUTLIER_SPREADS) -> DataFrame:
    """Valid readings far from normal for their station and month, or contradicting each other.

    ``typical`` is the median of ``tenths`` of the station's calendar month over all years, and
    ``spread`` the median distance from it. ``is_outlier`` marks readings more than ``spreads``
    spreads away, in months with at least ``min_readings``; ``is_conflict`` those for which another
    reading of the same station and time differs. Medians are taken from counts per distinct
    temperature, of which there are few thousand, so a station with very many readings is never
    gathered.
    """
    valid = _station_months(readings).drop("year", "quality")
    month = ["station_id", "month"]
    counts = valid.groupBy(*month, "tenths").agg(F.count(F.lit(1)).alias("n"))
    typical = _medians(counts, month, "tenths", "typical")
    away = counts.join(typical, month).groupBy(*month, F.abs(F.col("tenths") - F.col("typical")).alias("away")).agg(
        F.sum("n").alias("n")
    )
    spread = _medians(away, month, "away", "spread")
    conflicts = (
        valid.groupBy("station_id", "observed_at")
        .agg((F.min("tenths") < F.max("tenths")).alias("is_conflict"))
        .where("is_conflict")
    )
    distance = F.abs(F.col("tenths") - F.col("typical"))
    return (
        valid.join(typical, month)
        .join(spread.drop("total"), month)
        .join(conflicts, ["station_id", "observed_at"], "left")
        .withColumns({"is_outlier": (F.col("total") >= min_readings) & (distance > spreads * F.col("spread")),
                      "is_conflict": F.coalesce("is_conflict", F.lit(False))})
        .where(F.col("is_outlier") | F.col("is_conflict"))
        .select("file_name", "line_no", "station_id", "observed_at", "tenths", "typical", "spread", "is_outlier", "is_conflict")
    )


def station_sort(readings: DataFrame) -> DataFrame:
    """Every parsed reading as ``station_id, temperature, year`` in station order, hottest first."""
    return (
        readings.where(
            F.col("station_id").isNotNull() & F.col("year").isNotNull() & F.col("tenths").isNotNull()
        )
        .select("station_id", (F.col("tenths") / 10.0).alias("temperature"), "year")
        .orderBy("station_id", F.desc("temperature"), F.desc("year"))
    )


def _timestamp_ntz(stamp: Column) -> Column:
    """``yyyyMMddHHmm`` digits to a zone-less timestamp; null for month 13, hour 24 and the like."""

    def part(pos: int, length: int) -> Column:
        return F.substring(stamp, pos, length).cast("int")

    return F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0))
