"""Refresh jobs: bring stored history up to date from newer readings or responses.

A refresh re-cleans a short overlap per series, from midnight of the day before its
high-water mark, without the weekly fill, and inserts only hours not yet stored.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import grid, hourly, store
from wattline.session import ensure_utc
from wattline.sources import payloads
from wattline.sources.tables import read_table, scalar_instant

log = logging.getLogger(__name__)


@dataclass
class Refresh:
    history: DataFrame   # history after the insert
    inserted: DataFrame  # rows added
    report: DataFrame    # per series: offered, inserted, held_back


def high_water_marks(history: DataFrame) -> DataFrame:
    """``series_id, mark``: the latest stored hour per series, whatever its value."""
    return history.groupBy("series_id").agg(F.max("ts").alias("mark"))


def refresh_cut(mark: Column) -> Column:
    """00:00 UTC of the day before the mark's date."""
    return F.timestamp_add("DAY", F.lit(-1), F.date_trunc("day", mark))


def refresh_rows(readings: DataFrame, hold_back: bool = False) -> DataFrame:
    """Readings of one refresh window -> hourly rows to offer, with ``fill_method``.

    Hours before the first known value are dropped. With ``hold_back``, hours after the
    last hour with its own mean are left for a later run instead of repeating it.
    """
    clean = grid.clean_series(hourly.hourly_mean(readings), weekly_fill=False)
    held = F.lit(hold_back) & (F.col("fill_method") == "carried")
    return clean.withColumn("held_back", held).filter(F.col("fill_method") != "missing")


def load_offered(history: DataFrame, offered: DataFrame, source: str, lower: Column | None) -> Refresh:
    """Insert the offered rows absent from history and report per series."""
    kept = offered.filter(~F.col("held_back"))
    rows = kept.select("series_id", "ts", "value", F.lit(source).alias("source"))
    # Only stored rows at or after the earliest cut can collide with offered ones, so the
    # anti join reads a pushed-down range of history instead of all of it.
    recent = history if lower is None else history.filter(F.col("ts") >= lower)
    inserted = rows.join(recent.select("series_id", "ts"), ["series_id", "ts"], "left_anti")
    after = history.unionByName(inserted)
    counts = offered.groupBy("series_id").agg(
        F.count_if(~F.col("held_back")).alias("offered"),
        F.count_if(F.col("held_back")).alias("held_back"),
    )
    report = counts.join(
        inserted.groupBy("series_id").agg(F.count(F.lit(1)).alias("inserted")), "series_id", "left"
    ).select("series_id", "offered", F.coalesce("inserted", F.lit(0)).alias("inserted"), "held_back")
    return Refresh(after, inserted, report)


def refresh_from_readings(
    history: DataFrame, readings: DataFrame, now: Column, hold_back: bool = False
) -> Refresh:
    """The refresh of every series in ``readings`` against ``history``."""
    marks = high_water_marks(history)
    lower = scalar_instant(marks.select(refresh_cut(F.col("mark")).alias("ts")), how="min")
    if readings.select("series_id").join(marks, "series_id", "left_anti").isEmpty():
        # Every series has a cut, so the scan can leave out what lies before the earliest.
        readings = readings.filter(F.col("ts") >= lower)
    r = hourly.clean_values(readings.select("series_id", "ts", "value")).join(marks, "series_id", "left")
    window = (F.col("mark").isNull() | (F.col("ts") >= refresh_cut(F.col("mark")))) & (F.col("ts") <= now)
    offered = refresh_rows(r.filter(window).select("series_id", "ts", "value"), hold_back)
    return load_offered(history, offered, "feed", lower)


def run_refresh(spark: SparkSession, root: str, now: Column | None = None, hold_back: bool = False) -> Refresh:
    ensure_utc(spark)
    history = read_table(spark, root, "history")
    readings = read_table(spark, root, "readings")
    now = scalar_instant(readings, "received_at") if now is None else now
    result = refresh_from_readings(history, readings, now, hold_back)
    return result


def refresh_history(spark: SparkSession, root: str, now: Column | None = None) -> DataFrame:
    """History after inserting the hours a refresh from the feed adds."""
    return run_refresh(spark, root, now).history


def refresh_history_hold_back(spark: SparkSession, root: str, now: Column | None = None) -> DataFrame:
    """As :func:`refresh_history`, leaving unfinished trailing hours for a later run."""
    return run_refresh(spark, root, now, hold_back=True).history


def latest_responses(responses: DataFrame) -> DataFrame:
    """Each series' latest landed response (by fetch time, then id), without its body."""
    order = F.struct("fetched_at", "response_id")
    return responses.groupBy("series_id").agg(
        F.max_by(F.struct("response_id", "status"), order).alias("_r")
    ).select("series_id", "_r.response_id", "_r.status")


def refresh_from_latest_responses(history: DataFrame, responses: DataFrame) -> tuple[Refresh, DataFrame]:
    """Refresh api series from their latest response; a failed one skips its series.

    The latest response is chosen on the small columns first; only the chosen bodies are
    fetched back (semi join) and parsed.
    """
    latest = latest_responses(responses)
    skipped = latest.filter(F.col("status") != 200).select("series_id", "response_id", "status")
    chosen = responses.join(latest.filter(F.col("status") == 200).select("response_id"), "response_id", "left_semi")
    readings = payloads.as_readings(payloads.parse_payloads(chosen))
    offered = refresh_rows(readings)
    return load_offered(history, offered, "api", None), skipped


def refresh_from_responses_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series with responses: the latest response, whether it skipped the series, and
    the hourly rows the refresh offered and inserted."""
    ensure_utc(spark)
    responses = read_table(spark, root, "responses")
    result, _ = refresh_from_latest_responses(read_table(spark, root, "history"), responses)
    latest = latest_responses(responses)
    return latest.join(result.report.select("series_id", "offered", "inserted"), "series_id", "left").select(
        "series_id", "response_id", "status", (F.col("status") != 200).alias("skipped"),
        F.coalesce("offered", F.lit(0)).cast("long").alias("offered"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
    )


def refresh_from_responses(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    result, skipped = refresh_from_latest_responses(
        read_table(spark, root, "history"), read_table(spark, root, "responses")
    )
    return result.history


# Equivalent SQL (DuckDB dialect) stating what each job above returns.

def _refresh_sql(hold_back: bool) -> str:
    from wattline.plans.cleaning import clean_sql

    hourly_sql = """
SELECT series_id, ts, n, CASE WHEN n >= 4 THEN mean END AS value FROM (
  SELECT series_id, date_trunc('hour', ts) AS ts, count(*) AS n, avg(value) AS mean,
         bool_or(minute(ts) = 0) AS has_minute0
  FROM (
    SELECT r.series_id, r.ts, CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
    FROM readings r LEFT JOIN (SELECT series_id, max(ts) AS mark FROM history GROUP BY 1) m USING (series_id)
    WHERE (m.mark IS NULL OR r.ts >= date_trunc('day', m.mark) - INTERVAL 1 DAY)
      AND r.ts <= (SELECT max(received_at) FROM readings))
  GROUP BY 1, 2) WHERE has_minute0
"""
    dropped = "('missing', 'carried')" if hold_back else "('missing')"
    return f"""
SELECT series_id, ts, value, source FROM history
UNION ALL
SELECT c.series_id, c.ts, c.value, 'feed' FROM ({clean_sql(hourly_sql, weekly=False)}) c
WHERE c.fill_method NOT IN {dropped}
  AND NOT EXISTS (SELECT 1 FROM history h WHERE h.series_id = c.series_id AND h.ts = c.ts)
"""


REFRESH_HISTORY_SQL = _refresh_sql(False)
REFRESH_HISTORY_HOLD_BACK_SQL = _refresh_sql(True)


def _refresh_from_responses_sql() -> str:
    from wattline.plans.cleaning import clean_sql
    from wattline.plans.ingest import PARSE_PAYLOADS_SQL

    latest = """
SELECT response_id FROM (
  SELECT response_id, status, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM responses) WHERE rn = 1 AND status = 200
"""
    parsed = PARSE_PAYLOADS_SQL.replace("FROM responses WHERE status = 200", f"FROM responses WHERE status = 200 AND response_id IN ({latest})")
    hourly_sql = f"""
SELECT series_id, ts, n, CASE WHEN n >= 4 THEN mean END AS value FROM (
  SELECT series_id, date_trunc('hour', ts) AS ts, count(*) AS n, avg(value) AS mean,
         bool_or(minute(ts) = 0) AS has_minute0
  FROM ({parsed}) GROUP BY 1, 2) WHERE has_minute0
"""
    return f"""
SELECT series_id, ts, value, source FROM history
UNION ALL
SELECT c.series_id, c.ts, c.value, 'api' FROM ({clean_sql(hourly_sql, weekly=False)}) c
WHERE c.fill_method <> 'missing'
  AND NOT EXISTS (SELECT 1 FROM history h WHERE h.series_id = c.series_id AND h.ts = c.ts)
"""


REFRESH_FROM_RESPONSES_SQL = _refresh_from_responses_sql()


def refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed series: hourly rows a refresh offers, inserts and holds back."""
    return run_refresh(spark, root).report


def _refresh_report_sql() -> str:
    body = REFRESH_HISTORY_SQL.split("UNION ALL", 1)[1]
    offered = body.replace("SELECT c.series_id, c.ts, c.value, 'feed' FROM", "SELECT c.series_id, c.ts FROM", 1)
    offered = offered.split("  AND NOT EXISTS")[0]
    return f"""
WITH o AS ({offered}),
i AS (SELECT * FROM o WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.series_id = o.series_id AND h.ts = o.ts))
SELECT o.series_id, count(*) AS offered, coalesce(max(ic.n), 0) AS inserted, CAST(0 AS BIGINT) AS held_back
FROM o LEFT JOIN (SELECT series_id, count(*) AS n FROM i GROUP BY 1) ic USING (series_id)
GROUP BY 1
"""


REFRESH_REPORT_SQL = _refresh_report_sql()


def _refresh_from_responses_report_sql() -> str:
    body = REFRESH_FROM_RESPONSES_SQL.split("UNION ALL", 1)[1]
    offered = body.replace("SELECT c.series_id, c.ts, c.value, 'api' FROM", "SELECT c.series_id, c.ts FROM", 1)
    offered = offered.split("  AND NOT EXISTS")[0]
    return f"""
WITH l AS (
  SELECT series_id, response_id, status FROM (
    SELECT series_id, response_id, status,
           row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM responses) WHERE rn = 1),
o AS ({offered}),
c AS (SELECT o.series_id, count(*) AS offered,
        count(*) FILTER (WHERE NOT EXISTS (
          SELECT 1 FROM history h WHERE h.series_id = o.series_id AND h.ts = o.ts)) AS inserted
      FROM o GROUP BY 1)
SELECT l.series_id, l.response_id, l.status, l.status <> 200 AS skipped,
       coalesce(c.offered, 0) AS offered, coalesce(c.inserted, 0) AS inserted
FROM l LEFT JOIN c USING (series_id)
"""


REFRESH_FROM_RESPONSES_REPORT_SQL = _refresh_from_responses_report_sql()
