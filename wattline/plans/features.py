"""Jobs over stored history: hourly grids, fills, calendar parts and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions import calendar as cal
from wattline.operators import features as feat
from wattline.operators import blocked, grid
from wattline.session import ensure_utc
from wattline.sources.tables import read_history


def _history(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_history(spark, root)


def _grid(spark: SparkSession, root: str, block_hours: int | None) -> DataFrame:
    stored = _history(spark, root).select("series_id", "ts", "value")
    return blocked.densify(stored, block_hours) if block_hours else grid.densify(stored)


def densify_hourly(spark: SparkSession, root: str, block_hours: int | None = None) -> DataFrame:
    """Each stored series on a complete hourly grid; ``stored`` marks hours that exist.

    ``block_hours`` (here and below) partitions by series and time block instead of by
    series, for series too long for one task.
    """
    return _grid(spark, root, block_hours)


def seasonal_fill(spark: SparkSession, root: str, block_hours: int | None = None) -> DataFrame:
    """Missing grid hours filled once from the same hour a week earlier."""
    g = _grid(spark, root, block_hours)
    return blocked.seasonal_fill(g, block_hours) if block_hours else grid.seasonal_fill(g)


def interpolate_linear(spark: SparkSession, root: str, block_hours: int | None = None) -> DataFrame:
    """Missing grid hours filled by straight lines between known neighbours."""
    g = _grid(spark, root, block_hours)
    filled = blocked.interpolate(g, block_hours) if block_hours else grid.interpolate(g)
    return filled.select("series_id", "ts", "value")


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    parts = feat.calendar_columns()
    return _history(spark, root).select(
        "series_id", "ts", *[parts[n].alias(n) for n in ("hour", "dow", "month", "day_of_year", "is_weekend")]
    )


def cyclic_encoding(spark: SparkSession, root: str) -> DataFrame:
    enc = feat.cyclic_columns()
    return _history(spark, root).select("series_id", "ts", *[c.alias(n) for n, c in enc.items()])


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """National holidays of every local calendar year the stored data touches."""
    years = _history(spark, root).select(F.year(cal.local_time("ts")).alias("year"))
    return cal.holiday_calendar_for_years(years).select("date", "year")


def flag_holidays(spark: SparkSession, root: str) -> DataFrame:
    hol = feat.holiday_columns()
    return _history(spark, root).select("series_id", "ts", hol["local_date"].alias("local_date"),
                                        hol["is_holiday"].alias("is_holiday"))


def _windowed(spark: SparkSession, root: str, block_hours: int | None) -> DataFrame:
    """Grid rows with all lags and rolling features."""
    g = _grid(spark, root, block_hours)
    if block_hours:
        return blocked.lag_and_rolling(g, block_hours)
    return feat.add_rolling(feat.add_lags(g))


def lag_features(spark: SparkSession, root: str, block_hours: int | None = None) -> DataFrame:
    return _windowed(spark, root, block_hours).select("series_id", "ts", "value", *[f"lag_{n}" for n in feat.LAGS])


def rolling_features(spark: SparkSession, root: str, block_hours: int | None = None) -> DataFrame:
    return _windowed(spark, root, block_hours).select("series_id", "ts", "rolling_24h", "rolling_7d", "rolling_24h_std")


def lag_diffs(spark: SparkSession, root: str, block_hours: int | None = None) -> DataFrame:
    d = feat.diff_columns()
    return _windowed(spark, root, block_hours).select("series_id", "ts", *[c.alias(n) for n, c in d.items()])


def build_features(spark: SparkSession, root: str, block_hours: int | None = None) -> DataFrame:
    """The 19-feature table; ``block_hours`` uses time-blocked windows for very long series."""
    if block_hours:
        return blocked.build_features(_history(spark, root), block_hours)
    return feat.build_features(_history(spark, root))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    return feat.time_split(feat.build_features(_history(spark, root))).select("series_id", "ts", "part")


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return feat.time_split(feat.build_features(_history(spark, root))).filter(F.col("part") == "train")


def expanding_folds(spark: SparkSession, root: str, n_splits: int = 5) -> DataFrame:
    return feat.expanding_folds(train_rows(spark, root), n_splits)


def assemble_vectors(spark: SparkSession, root: str) -> DataFrame:
    split = feat.time_split(feat.build_features(_history(spark, root)))
    return feat.assemble_arrays(split).select(
        "series_id", "ts", "part", F.col("features_array").alias("features"), "label"
    )


# Equivalent SQL (DuckDB dialect) stating what each job above returns.

GRID_SQL = """
WITH b AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM history GROUP BY 1),
g AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b)
SELECT g.series_id, g.ts, h.value, h.series_id IS NOT NULL AS stored
FROM g LEFT JOIN history h USING (series_id, ts)
"""

DENSIFY_HOURLY_SQL = GRID_SQL

SEASONAL_FILL_SQL = f"""
SELECT series_id, ts, coalesce(value, l) AS value, value IS NULL AND l IS NOT NULL AS filled
FROM (SELECT *, lag(value, 168) OVER (PARTITION BY series_id ORDER BY ts) AS l FROM ({GRID_SQL}))
"""

INTERPOLATE_LINEAR_SQL = f"""
WITH k AS (
  SELECT series_id, ts, value AS v, epoch_us(ts) / 3.6e9 AS t,
    last_value(CASE WHEN value IS NOT NULL THEN epoch_us(ts) / 3.6e9 END IGNORE NULLS) OVER
      (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    last_value(value IGNORE NULLS) OVER
      (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vp,
    first_value(CASE WHEN value IS NOT NULL THEN epoch_us(ts) / 3.6e9 END IGNORE NULLS) OVER
      (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tn,
    first_value(value IGNORE NULLS) OVER
      (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vn
  FROM ({GRID_SQL}))
SELECT series_id, ts,
  CASE WHEN v IS NOT NULL THEN v
       WHEN tp IS NOT NULL AND tn IS NOT NULL THEN vp + (vn - vp) * (t - tp) / (tn - tp)
       WHEN tp IS NOT NULL THEN vp END AS value
FROM k
"""

LOCAL_SQL = "(ts AT TIME ZONE 'Europe/Paris')"

CALENDAR_PARTS_SQL = f"""
SELECT series_id, ts,
  CAST(hour({LOCAL_SQL}) AS INTEGER) AS hour,
  CAST(isodow({LOCAL_SQL}) - 1 AS INTEGER) AS dow,
  CAST(month({LOCAL_SQL}) AS INTEGER) AS month,
  CAST(dayofyear({LOCAL_SQL}) AS INTEGER) AS day_of_year,
  CAST(CASE WHEN isodow({LOCAL_SQL}) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM history
"""

CYCLIC_ENCODING_SQL = f"""
SELECT series_id, ts,
  sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
  sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
  sin(2 * pi() * dow / 7) AS dow_sin, cos(2 * pi() * dow / 7) AS dow_cos
FROM ({CALENDAR_PARTS_SQL})
"""


def _easter_sql(y: str) -> str:
    """Gregorian Easter Sunday of integer expression ``y`` in DuckDB SQL."""
    a, b, c = f"({y} % 19)", f"({y} // 100)", f"({y} % 100)"
    d, e, f = f"({b} // 4)", f"({b} % 4)", f"(({b} + 8) // 25)"
    g = f"(({b} - {f} + 1) // 3)"
    h = f"((19 * {a} + {b} - {d} - {g} + 15) % 30)"
    i, k = f"({c} // 4)", f"({c} % 4)"
    ell = f"(((32 + 2 * {e} + 2 * {i} - {h} - {k}) % 7 + 7) % 7)"
    m = f"(({a} + 11 * {h} + 22 * {ell}) // 451)"
    month = f"(({h} + {ell} - 7 * {m} + 114) // 31)"
    day = f"((({h} + {ell} - 7 * {m} + 114) % 31) + 1)"
    return f"make_date(CAST({y} AS BIGINT), CAST({month} AS BIGINT), CAST({day} AS BIGINT))"


HOLIDAY_CALENDAR_SQL = f"""
WITH y AS (SELECT DISTINCT CAST(year({LOCAL_SQL}) AS INTEGER) AS year FROM history),
e AS (SELECT year, {_easter_sql('year')} AS easter FROM y),
d AS (
  SELECT year, unnest([
    make_date(year, 1, 1), make_date(year, 5, 1), make_date(year, 5, 8), make_date(year, 7, 14),
    make_date(year, 8, 15), make_date(year, 11, 1), make_date(year, 11, 11), make_date(year, 12, 25),
    CAST(easter + INTERVAL 1 DAY AS DATE), CAST(easter + INTERVAL 39 DAY AS DATE),
    CAST(easter + INTERVAL 50 DAY AS DATE)]) AS date
  FROM e)
SELECT DISTINCT date, year FROM d
"""

FLAG_HOLIDAYS_SQL = f"""
SELECT h.series_id, h.ts, CAST({LOCAL_SQL.replace('ts', 'h.ts')} AS DATE) AS local_date,
  CAST(CASE WHEN c.date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday
FROM history h LEFT JOIN ({HOLIDAY_CALENDAR_SQL}) c
  ON c.date = CAST({LOCAL_SQL.replace('ts', 'h.ts')} AS DATE)
"""

LAG_FEATURES_SQL = f"""
SELECT series_id, ts, value,
  lag(value, 24) OVER w AS lag_24, lag(value, 48) OVER w AS lag_48, lag(value, 72) OVER w AS lag_72,
  lag(value, 168) OVER w AS lag_168, lag(value, 336) OVER w AS lag_336
FROM ({GRID_SQL}) WINDOW w AS (PARTITION BY series_id ORDER BY ts)
"""

ROLLING_FEATURES_SQL = f"""
SELECT series_id, ts,
  CASE WHEN count(value) OVER w24 = 24 THEN avg(value) OVER w24 END AS rolling_24h,
  CASE WHEN count(value) OVER w168 = 168 THEN avg(value) OVER w168 END AS rolling_7d,
  CASE WHEN count(value) OVER w24 = 24 THEN stddev_samp(value) OVER w24 END AS rolling_24h_std
FROM ({GRID_SQL})
WINDOW w24 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
       w168 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
"""

LAG_DIFFS_SQL = f"""
SELECT series_id, ts, lag_24 - lag_48 AS diff_24_48, lag_24 - lag_168 AS diff_24_168
FROM ({LAG_FEATURES_SQL})
"""

FEATURE_TABLE_SQL = f"""
SELECT l.series_id, l.ts, l.value,
  c.hour_sin, c.hour_cos, c.month_sin, c.month_cos, c.dow_sin, c.dow_cos,
  p.day_of_year, p.is_weekend, f.is_holiday,
  l.lag_24, l.lag_48, l.lag_72, l.lag_168, l.lag_336,
  r.rolling_24h, r.rolling_7d, r.rolling_24h_std,
  l.lag_24 - l.lag_48 AS diff_24_48, l.lag_24 - l.lag_168 AS diff_24_168
FROM ({LAG_FEATURES_SQL}) l
JOIN ({ROLLING_FEATURES_SQL}) r USING (series_id, ts)
JOIN ({CYCLIC_ENCODING_SQL.replace('FROM history', 'FROM (SELECT series_id, ts FROM (' + GRID_SQL + '))')}) c USING (series_id, ts)
JOIN ({CALENDAR_PARTS_SQL.replace('FROM history', 'FROM (SELECT series_id, ts FROM (' + GRID_SQL + '))')}) p USING (series_id, ts)
JOIN ({FLAG_HOLIDAYS_SQL.replace('FROM history h', 'FROM (SELECT series_id, ts FROM (' + GRID_SQL + ')) h')}) f USING (series_id, ts)
"""

BUILD_FEATURES_SQL = f"""
SELECT * FROM ({FEATURE_TABLE_SQL})
WHERE value IS NOT NULL AND lag_24 IS NOT NULL AND lag_48 IS NOT NULL AND lag_72 IS NOT NULL
  AND lag_168 IS NOT NULL AND lag_336 IS NOT NULL AND rolling_24h IS NOT NULL
  AND rolling_7d IS NOT NULL AND rolling_24h_std IS NOT NULL
"""

SPLIT_SQL = "TIMESTAMPTZ '2024-12-31 23:00:00+00'"

TIME_SPLIT_SQL = f"""
SELECT series_id, ts, CASE WHEN ts < {SPLIT_SQL} THEN 'train' ELSE 'test' END AS part
FROM ({BUILD_FEATURES_SQL})
"""

EXPANDING_FOLDS_SQL = f"""
WITH t AS (
  SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS pos,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM ({BUILD_FEATURES_SQL}) WHERE ts < {SPLIT_SQL}),
f AS (SELECT *, n // 6 AS step, unnest(range(5)) AS fold FROM t)
SELECT series_id, CAST(fold AS INTEGER) AS fold, ts,
  CASE WHEN pos < n - (5 - fold) * step THEN 'train' ELSE 'validate' END AS role
FROM f WHERE step > 0 AND pos < n - (4 - fold) * step
"""

ASSEMBLE_VECTORS_SQL = f"""
SELECT series_id, ts, CASE WHEN ts < {SPLIT_SQL} THEN 'train' ELSE 'test' END AS part,
  [hour_sin, hour_cos, month_sin, month_cos, dow_sin, dow_cos,
   CAST(day_of_year AS DOUBLE), CAST(is_weekend AS DOUBLE), CAST(is_holiday AS DOUBLE),
   lag_24, lag_48, lag_72, lag_168, lag_336, rolling_24h, rolling_7d, rolling_24h_std,
   diff_24_48, diff_24_168] AS features,
  value AS label
FROM ({BUILD_FEATURES_SQL})
"""
