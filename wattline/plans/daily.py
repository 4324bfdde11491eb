"""The standing jobs on stored history and predictions: the daily run and the repair of what was stored too early.

Both work on a :class:`~wattline.sources.ledger.Ledger` that holds ``history`` and ``predictions`` by month. Everything one
run changes, its reports included, appears at once; a run that changes nothing publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.columns import nan_to_null
from wattline.operators import forecast as fc
from wattline.operators import store
from wattline.operators.bands import error_bands
from wattline.operators.repair import apply_corrections, corrections
from wattline.operators.screening import incidents, screened, suspicious_readings
from wattline.plans.forecasting import FORECAST_NEXT_48H_SQL, seasonal_naive_next
from wattline.plans.ingest import PARSE_PAYLOADS_SQL
from wattline.plans.refresh import REFRESH_HISTORY_SQL, refresh_from_readings
from wattline.schemas import HISTORY, PREDICTIONS
from wattline.session import ensure_utc, work_dir
from wattline.sources import payloads
from wattline.sources.ledger import Ledger
from wattline.sources.tables import read_table, scalar_instant


def open_tables(spark: SparkSession, path: str, root: str | None = None) -> Ledger:
    """The tables kept under ``path``, begun with those stored under ``root`` if there are none yet."""
    ensure_utc(spark)
    tables = Ledger(spark, path)
    if root is not None and tables.last_run() is None:
        tables.publish("begin", {name: read_table(spark, root, name) for name in ("history", "predictions")})
    return tables


def repair(tables: Ledger, readings: DataFrame, responses: DataFrame, run: str = "repair") -> bool:
    """Correct the stored history from all that was received; whether anything changed.

    Only months with a changed hour are written anew. The table ``history_changes`` gets each changed or added hour with
    its old and new value and the name of the run.
    """
    entries = payloads.parse_payloads(responses, keep=("fetched_at",))
    received = readings.select("series_id", "ts", "value", "received_at").unionByName(
        entries.select("series_id", "ts", "value", F.col("fetched_at").alias("received_at")))
    changes = corrections(tables.read("history", HISTORY), received, readings).persist()
    try:
        months = tables.touched(changes)
        if months:
            after = apply_corrections(tables.read("history", HISTORY, months), changes)
            tables.publish(run, {"history": after}, {"history_changes": changes.withColumn("run", F.lit(run))})
        return bool(months)
    finally:
        changes.unpersist()


def update(tables: Ledger, readings: DataFrame, responses: DataFrame, now: Column | None = None) -> bool:
    """The daily run at ``now`` (default: the latest arrival): refresh history from feed and responses, forecast every
    series' next 48 hours and upsert the forecasts; whether anything changed.

    Reports are tables too, with the run's time in ``run_at``: ``refresh_report`` (rows offered, inserted and held back per
    series), ``failed_responses`` (id and status) and ``forecast_skips`` (series without a forecast, and why).
    """
    now = scalar_instant(readings, "received_at") if now is None else now
    new = readings.select("series_id", "ts", "value").unionByName(payloads.as_readings(payloads.parse_payloads(responses)))
    history = tables.read("history", HISTORY)
    refreshed = refresh_from_readings(history, new, now)
    inserted = refreshed.inserted.persist()
    forecast = seasonal_naive_next(history.unionByName(inserted))
    rows, changed = fc.prediction_rows(forecast.forecasts, now).persist(), None
    try:
        months = tables.touched(rows)
        stored = tables.read("predictions", PREDICTIONS, months)
        # Rows that are stored just so need no writing.
        same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in (*store.KEY, *store.PREDICTION_UPDATES)]
        changed = rows.alias("r").join(stored.alias("s"), same, "left_anti").persist()
        months = tables.touched(changed)
        if not months and inserted.isEmpty():
            return False
        after = store.upsert(tables.read("predictions", PREDICTIONS, months), changed)
        reports = {"refresh_report": refreshed.report, "failed_responses": payloads.rejected_responses(responses), "forecast_skips": forecast.skipped}
        run = tables.spark.range(1).select(now.cast("string")).first()[0]
        tables.publish(run, {"predictions": after}, {"history": inserted} | {name: report.withColumn("run_at", now) for name, report in reports.items()})
        return True
    finally:
        for frame in filter(None, (inserted, rows, changed)):
            frame.unpersist()


def fill_bands(tables: Ledger, run: str = "bands") -> bool:
    """Give stored forecasts without a band one from their series' earlier errors; whether any got one.

    Only the two bounds change, and only months that hold such forecasts are written anew. The table ``added_bands`` gets the
    bounds and the name of the run.
    """
    predictions = tables.read("predictions", PREDICTIONS)
    added = error_bands(predictions, tables.read("history", HISTORY)).persist()
    try:
        months = tables.touched(added)
        if months:
            stored = tables.read("predictions", PREDICTIONS, months)
            after = stored.join(added.select(*store.KEY, F.struct("q10", "q90").alias("_new")), list(store.KEY), "left")
            after = after.select(*[F.coalesce(f"_new.{c}", c).alias(c) if c in ("q10", "q90") else c for c in stored.columns])
            tables.publish(run, {"predictions": after}, {"added_bands": added.withColumn("run", F.lit(run))})
        return bool(months)
    finally:
        added.unpersist()


def screen(tables: Ledger, readings: DataFrame, run: str = "screen") -> None:
    """Keep false meter values from later jobs.

    The table ``readings`` gets all readings that are in no stuck run and have not slipped, ``quarantined_readings`` the
    others with their ``kinds``, and ``incidents`` every outage, stuck run and slip, each in place of those of the last run.
    """
    suspicious = suspicious_readings(readings).persist()
    try:
        rows = screened(readings, suspicious)
        good, bad = rows.filter(F.size("kinds") == 0).drop("kinds"), rows.filter(F.size("kinds") > 0)
        tables.publish(run, anew={"readings": good, "quarantined_readings": bad, "incidents": incidents(suspicious)})
    finally:
        suspicious.unpersist()


def screen_readings(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The incidents found while screening the whole feed."""
    tables = open_tables(spark, work_dir(spark, "screen-readings", run))
    screen(tables, read_table(spark, root, "readings"))
    return tables.read("incidents")


def fill_forecast_bands(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Predictions after their missing bands were added, and where each band is from: stored, added or none."""
    tables = open_tables(spark, work_dir(spark, "forecast-bands", run), root)
    rows = tables.read("predictions", PREDICTIONS) if not fill_bands(tables) else tables.read("predictions", PREDICTIONS).join(
        tables.read("added_bands").select(*store.KEY, F.lit("added").alias("band")), list(store.KEY), "left")
    values = {c: nan_to_null(c) for c in ("predicted_value", "q10", "q90")}
    had = F.when(F.col("q10").isNotNull() & F.col("q90").isNotNull(), "stored").otherwise("none")
    band = F.coalesce("band", had) if "band" in rows.columns else had
    return rows.withColumns(values).withColumn("band", band).select(
        *store.KEY, "predicted_value", "q10", "q90", "model_name", "prediction_date", "band")


def daily_update(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Predictions after one daily run over the stored tables."""
    tables = open_tables(spark, work_dir(spark, "daily-update", run), root)
    update(tables, read_table(spark, root, "readings"), read_table(spark, root, "responses"))
    return tables.read("predictions", PREDICTIONS)


def repair_history(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """History after its correction from all readings and responses."""
    tables = open_tables(spark, work_dir(spark, "repair-history", run), root)
    repair(tables, read_table(spark, root, "readings"), read_table(spark, root, "responses"))
    return tables.read("history", HISTORY)


# Equivalent SQL (DuckDB dialect) stating what each job above returns.

REPAIR_HISTORY_SQL = f"""
WITH received AS (
  SELECT series_id, ts, value, received_at FROM readings
  UNION ALL
  SELECT p.series_id, p.ts, p.value, r.fetched_at FROM ({PARSE_PAYLOADS_SQL}) p JOIN responses r USING (response_id)),
latest AS (
  SELECT series_id, ts, value FROM received WHERE value IS NOT NULL AND NOT isnan(value)
  QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY received_at DESC, value) = 1),
hours AS (
  SELECT series_id, date_trunc('hour', ts) AS ts, avg(value) AS value FROM latest
  GROUP BY 1, 2 HAVING count(*) >= 4 AND bool_or(minute(ts) = 0)),
spans AS (SELECT series_id, min(ts) AS first, max(ts) AS last FROM history GROUP BY 1),
inside AS (SELECT h.* FROM hours h JOIN spans s ON h.series_id = s.series_id AND h.ts BETWEEN s.first AND s.last)
SELECT coalesce(h.series_id, i.series_id) AS series_id, coalesce(h.ts, i.ts) AS ts, coalesce(i.value, h.value) AS value,
  coalesce(h.source, CASE WHEN i.series_id IN (SELECT series_id FROM readings) THEN 'feed' ELSE 'api' END) AS source
FROM history h FULL OUTER JOIN inside i ON h.series_id = i.series_id AND h.ts = i.ts
"""

_RECEIVED_SQL = f"(SELECT series_id, ts, value FROM readings UNION ALL SELECT series_id, ts, value FROM ({PARSE_PAYLOADS_SQL}))"

DAILY_UPDATE_SQL = f"""
WITH refreshed AS MATERIALIZED ({REFRESH_HISTORY_SQL.replace("FROM readings r", f"FROM {_RECEIVED_SQL} r")})
SELECT * FROM ({FORECAST_NEXT_48H_SQL.replace("(SELECT max(ts) FROM history)", "(SELECT max(received_at) FROM readings)")
                                     .replace("FROM history", "FROM refreshed").replace("JOIN history", "JOIN refreshed")})
"""

SCREEN_READINGS_SQL = """
WITH r AS (
  SELECT series_id, ts, value FROM readings WHERE value IS NOT NULL AND NOT isnan(value)
  QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY received_at NULLS FIRST, value) = 1),
n AS (
  SELECT *, lag(ts) OVER w AS before, row_number() OVER w - row_number() OVER (PARTITION BY series_id, value ORDER BY ts) AS run
  FROM r WINDOW w AS (PARTITION BY series_id ORDER BY ts)),
m AS (SELECT series_id, median(abs(value)) AS median FROM r GROUP BY 1)
SELECT series_id, 'outage' AS kind, before AS start_ts, ts AS end_ts, 0 AS readings FROM n WHERE ts > before + INTERVAL 1 HOUR
UNION ALL
SELECT series_id, 'stuck', min(ts), max(ts), count(*) FROM n GROUP BY series_id, value, run HAVING count(*) >= 8
UNION ALL
SELECT series_id, 'slip', ts, ts, 1 FROM r JOIN m USING (series_id) WHERE median > 0 AND abs(value) > 100 * median
"""

FILL_FORECAST_BANDS_SQL = """
WITH p AS (
  SELECT * REPLACE (CASE WHEN isnan(predicted_value) THEN NULL ELSE predicted_value END AS predicted_value,
    CASE WHEN isnan(q10) THEN NULL ELSE q10 END AS q10, CASE WHEN isnan(q90) THEN NULL ELSE q90 END AS q90) FROM predictions),
e AS (
  SELECT p.series_id, p.ts, p.prediction_date AS made, h.value - p.predicted_value AS error
  FROM p JOIN history h ON h.series_id = p.series_id AND h.ts = p.ts WHERE h.value - p.predicted_value IS NOT NULL AND NOT isnan(h.value)),
runs AS (SELECT DISTINCT series_id, prediction_date FROM p WHERE q10 IS NULL OR q90 IS NULL),
q AS (
  SELECT r.series_id, r.prediction_date, quantile_cont(error, 0.1) AS low, quantile_cont(error, 0.9) AS high
  FROM runs r JOIN e ON e.series_id = r.series_id AND made < prediction_date
    AND ts >= prediction_date - INTERVAL 720 HOUR AND ts <= prediction_date - INTERVAL 1 HOUR
  GROUP BY 1, 2 HAVING count(*) >= 24),
b AS (
  SELECT p.*, low, high, CASE WHEN q10 IS NOT NULL AND q90 IS NOT NULL THEN 'stored' WHEN predicted_value IS NOT NULL AND low IS NOT NULL THEN 'added' ELSE 'none' END AS band
  FROM p LEFT JOIN q ON q.series_id = p.series_id AND q.prediction_date = p.prediction_date)
SELECT series_id, ts, predicted_value, CASE band WHEN 'added' THEN predicted_value + low ELSE q10 END AS q10,
  CASE band WHEN 'added' THEN predicted_value + high ELSE q90 END AS q90, model_name, prediction_date, band
FROM b
"""
