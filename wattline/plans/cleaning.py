"""Cleaning jobs over the 15-minute feed: hourly means, grids, fills and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.columns import percent_error_mean
from wattline.operators import blocked, grid, hourly
from wattline.session import ensure_utc
from wattline.sources.tables import read_table


def _readings(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "readings")


def hourly_mean(spark: SparkSession, root: str, min_count: int = 4, require_minute0: bool = True) -> DataFrame:
    """Hourly means of the feed under the completeness rule."""
    return hourly.hourly_mean(_readings(spark, root), min_count, require_minute0)


def hourly_value_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every value that a feed hour's mean has had as readings arrived, with the time it was known."""
    ensure_utc(spark)
    return hourly.hourly_versions(read_table(spark, root, "readings"))


def hourly_mean_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means for sparse series: any hour with a reading, no minimum count."""
    return hourly.hourly_mean(_readings(spark, root), min_count=1, require_minute0=False)


def on_the_hour(spark: SparkSession, root: str) -> DataFrame:
    return hourly.on_the_hour(_readings(spark, root))


def attach_hourly_mean(spark: SparkSession, root: str) -> DataFrame:
    return hourly.attach_hourly_mean(_readings(spark, root))


def dedupe_first_reading(spark: SparkSession, root: str) -> DataFrame:
    return hourly.dedupe_first_reading(_readings(spark, root))


def utc_hour_parts(spark: SparkSession, root: str) -> DataFrame:
    return hourly.utc_hour_parts(_readings(spark, root))


def resample_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Regular hourly bins between each series' first and last hourly mean."""
    means = hourly.hourly_mean(_readings(spark, root))
    return grid.densify(means.select("series_id", "ts", "value"), flag_col="present")


def clean_readings(
    readings: DataFrame, min_count: int = 4, require_minute0: bool = True, block_hours: int | None = None,
) -> DataFrame:
    """Readings -> hourly means -> full grid -> week-ago fill -> interpolation.

    ``block_hours`` switches to time-blocked windows for series too long for one task.
    """
    means = hourly.hourly_mean(readings, min_count, require_minute0)
    if block_hours:
        return blocked.clean_series(means, block_hours)
    return grid.clean_series(means)


def clean_hourly_series(
    spark: SparkSession, root: str, min_count: int = 4, require_minute0: bool = True, block_hours: int | None = None,
) -> DataFrame:
    """Gap-free hourly series of every feed series, with fill provenance."""
    return clean_readings(_readings(spark, root), min_count, require_minute0, block_hours)


def fill_method_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series: clean hours by how they were obtained, and the covered range."""
    clean = clean_hourly_series(spark, root)
    counts = [
        F.count_if(F.col("fill_method") == m).alias(m)
        for m in ("observed", "seasonal", "linear", "carried", "missing")
    ]
    return clean.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("hours"), *counts,
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def week_ago_errors(clean: DataFrame) -> DataFrame:
    """Per series: hours, and the MAPE of 'same hour last week' over the clean grid."""
    earlier = F.lag("value", grid.SEASON).over(grid.series_window())
    pairs = clean.select("series_id", F.col("value").alias("actual"), earlier.alias("forecast"))
    both = F.col("actual").isNotNull() & F.col("forecast").isNotNull()
    scored = both & (F.col("actual") != 0)
    return pairs.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(scored).alias("matched"),
        F.count_if(both & (F.col("actual") == 0)).alias("zero_actuals"),
        percent_error_mean(
            F.when(scored, F.col("forecast")), F.when(scored, F.col("actual"))
        ).alias("mape"),
    )


def weekly_naive_mape(spark: SparkSession, root: str, min_count: int = 4, require_minute0: bool = True) -> DataFrame:
    """How wrong 'same hour last week' is per feed series, on the cleaned hourly series."""
    readings = _readings(spark, root)
    scores = week_ago_errors(clean_readings(readings, min_count, require_minute0))
    present = readings.select("series_id").distinct()
    return present.join(scores, "series_id", "left").select(
        "series_id",
        F.coalesce("hours", F.lit(0)).cast("long").alias("hours"),
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.coalesce("zero_actuals", F.lit(0)).cast("long").alias("zero_actuals"),
        "mape",
    )


# Equivalent SQL (DuckDB dialect) stating what each job above returns, over the tables as views.

READINGS_SQL = """
SELECT series_id, area_code, ts,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at
FROM readings
"""

HOURLY_STATS_SQL = f"""
SELECT series_id, date_trunc('hour', ts) AS ts, count(*) AS n, avg(value) AS mean,
       bool_or(minute(ts) = 0) AS has_minute0
FROM ({READINGS_SQL}) GROUP BY 1, 2
"""

HOURLY_MEAN_SQL = f"""
SELECT series_id, ts, n, CASE WHEN n >= 4 THEN mean END AS value
FROM ({HOURLY_STATS_SQL}) WHERE has_minute0
"""

HOURLY_MEAN_LENIENT_SQL = f"""
SELECT series_id, ts, n, mean AS value FROM ({HOURLY_STATS_SQL})
"""

ON_THE_HOUR_SQL = f"""
SELECT series_id, area_code, ts, value, received_at FROM ({READINGS_SQL}) WHERE minute(ts) = 0
"""

ATTACH_HOURLY_MEAN_SQL = f"""
SELECT r.series_id, r.ts, r.value, CASE WHEN h.n >= 4 THEN h.mean END AS hour_mean
FROM ({READINGS_SQL}) r
JOIN ({HOURLY_STATS_SQL}) h ON h.series_id = r.series_id AND h.ts = date_trunc('hour', r.ts)
WHERE minute(r.ts) = 0
"""

DEDUPE_FIRST_READING_SQL = f"""
SELECT series_id, area_code, ts, value, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, ts
                               ORDER BY received_at, value ASC NULLS LAST) AS rn
  FROM ({READINGS_SQL}))
WHERE rn = 1
"""

UTC_HOUR_PARTS_SQL = f"""
SELECT series_id, ts, value, strftime(ts, '%Y-%m-%d') AS utc_date,
       CAST(hour(ts) AS INTEGER) AS utc_hour, CAST(minute(ts) AS INTEGER) AS utc_minute
FROM ({READINGS_SQL})
"""

RESAMPLE_HOURLY_SQL = f"""
WITH h AS ({HOURLY_MEAN_SQL}),
b AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM h GROUP BY 1),
g AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b)
SELECT g.series_id, g.ts, h.value, h.series_id IS NOT NULL AS present
FROM g LEFT JOIN h USING (series_id, ts)
"""


def clean_sql(hourly_sql: str, weekly: bool = True) -> str:
    """Equivalent SQL of the cleaning chain over any hourly-means query."""
    fill = "lag(value, 168) OVER (PARTITION BY series_id ORDER BY ts)" if weekly else "NULL"
    return f"""
WITH h AS ({hourly_sql}),
b AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM h GROUP BY 1),
g AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b),
d AS (SELECT g.series_id, g.ts, h.value FROM g LEFT JOIN h USING (series_id, ts)),
s AS (
  SELECT series_id, ts, value AS v0,
         coalesce(value, {fill}) AS v
  FROM d),
k AS (
  SELECT *, epoch_us(ts) / 3.6e9 AS t,
    last_value(CASE WHEN v IS NOT NULL THEN epoch_us(ts) / 3.6e9 END IGNORE NULLS) OVER
      (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    last_value(v IGNORE NULLS) OVER
      (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vp,
    first_value(CASE WHEN v IS NOT NULL THEN epoch_us(ts) / 3.6e9 END IGNORE NULLS) OVER
      (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tn,
    first_value(v IGNORE NULLS) OVER
      (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vn
  FROM s)
SELECT series_id, ts,
  CASE WHEN v IS NOT NULL THEN v
       WHEN tp IS NOT NULL AND tn IS NOT NULL THEN vp + (vn - vp) * (t - tp) / (tn - tp)
       WHEN tp IS NOT NULL THEN vp END AS value,
  CASE WHEN v0 IS NOT NULL THEN 'observed'
       WHEN v IS NOT NULL THEN 'seasonal'
       WHEN tp IS NOT NULL AND tn IS NOT NULL THEN 'linear'
       WHEN tp IS NOT NULL THEN 'carried'
       ELSE 'missing' END AS fill_method
FROM k
"""


CLEAN_HOURLY_SERIES_SQL = clean_sql(HOURLY_MEAN_SQL)

FILL_METHOD_REPORT_SQL = f"""
SELECT series_id, count(*) AS hours,
  count(*) FILTER (WHERE fill_method = 'observed') AS observed,
  count(*) FILTER (WHERE fill_method = 'seasonal') AS seasonal,
  count(*) FILTER (WHERE fill_method = 'linear') AS linear,
  count(*) FILTER (WHERE fill_method = 'carried') AS carried,
  count(*) FILTER (WHERE fill_method = 'missing') AS missing,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM ({CLEAN_HOURLY_SERIES_SQL}) GROUP BY 1
"""

WEEKLY_NAIVE_MAPE_SQL = f"""
WITH c AS ({CLEAN_HOURLY_SERIES_SQL}),
p AS (SELECT series_id, value AS a,
             lag(value, 168) OVER (PARTITION BY series_id ORDER BY ts) AS f FROM c),
s AS (
  SELECT series_id, count(*) AS hours,
    count(*) FILTER (WHERE a IS NOT NULL AND f IS NOT NULL AND a <> 0) AS matched,
    count(*) FILTER (WHERE a IS NOT NULL AND f IS NOT NULL AND a = 0) AS zero_actuals,
    round_even(avg(abs(f - a) / a) FILTER (WHERE a IS NOT NULL AND f IS NOT NULL AND a <> 0) * 100, 2) AS mape
  FROM p GROUP BY 1)
SELECT r.series_id, coalesce(s.hours, 0) AS hours, coalesce(s.matched, 0) AS matched,
       coalesce(s.zero_actuals, 0) AS zero_actuals, s.mape
FROM (SELECT DISTINCT series_id FROM readings) r LEFT JOIN s USING (series_id)
"""

HOURLY_VALUE_VERSIONS_SQL = """
WITH r AS (SELECT series_id, date_trunc('hour', ts) AS hour, minute(ts) = 0 AS minute0, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at
           FROM readings WHERE received_at IS NOT NULL),
v AS (SELECT DISTINCT series_id, hour, received_at AS known_from FROM r),
h AS (
  SELECT v.series_id, v.hour AS ts, v.known_from, count(*) AS n, avg(r.value) AS value
  FROM v JOIN r ON r.series_id = v.series_id AND r.hour = v.hour AND r.received_at <= v.known_from
  GROUP BY ALL HAVING bool_or(r.minute0))
SELECT series_id, ts, known_from, lead(known_from) OVER (PARTITION BY series_id, ts ORDER BY known_from) AS known_to,
  n, CASE WHEN n >= 4 THEN value END AS value
FROM h
"""
