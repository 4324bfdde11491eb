"""Forecast jobs: the next 48 hours per series, backtests, and upserts into predictions."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.operators import forecast as fc
from wattline.operators import store, windows
from wattline.schemas import PREDICTIONS
from wattline.session import ensure_utc, work_dir
from wattline.sources.tables import overwrite_touched_partitions, read_table, scalar_instant

log = logging.getLogger(__name__)


PREDICTIONS_BY_MONTH = T.StructType(PREDICTIONS.fields + [T.StructField("month", T.StringType())])


@dataclass
class Forecast:
    forecasts: DataFrame
    skipped: DataFrame


def seasonal_naive_next(history: DataFrame) -> Forecast:
    rows, skipped = fc.seasonal_naive(history, fc.latest_anchors(history))
    return Forecast(rows.drop("origin"), skipped.drop("origin"))


def forecast_seasonal_naive(spark: SparkSession, root: str) -> DataFrame:
    """The default forecaster: next 48 hours after each series' latest stored hour."""
    ensure_utc(spark)
    result = seasonal_naive_next(read_table(spark, root, "history"))
    return result.forecasts.select("series_id", "step", "ts", "predicted_value", "q10", "q50", "q90")


def upsert_into_table(spark: SparkSession, table_path: str, rows: DataFrame, staging_path: str) -> DataFrame:
    """Upsert forecast rows into a month-partitioned predictions table at ``table_path``.

    Only the months that receive rows are read, merged and rewritten; the other months'
    files are left as they are. Returns the whole table after the upsert.
    """
    months = [r[0] for r in rows.select(F.date_format("ts", "yyyy-MM")).distinct().collect()]
    current = spark.read.schema(PREDICTIONS_BY_MONTH).parquet(table_path).filter(F.col("month").isin(*months))
    merged = store.upsert(current.drop("month"), rows)
    overwrite_touched_partitions(spark, merged, table_path, staging_path)
    return spark.read.schema(PREDICTIONS_BY_MONTH).parquet(table_path).drop("month")


def forecast_next_48h(
    spark: SparkSession, root: str, run_at: Column | None = None, table_path: str | None = None,
    staging_path: str | None = None,
) -> DataFrame:
    """Forecast every series and upsert the rows into predictions.

    ``run_at`` defaults to the latest stored hour. Without ``table_path`` the result is the
    stored predictions table after the upsert. With it, the upsert goes into that
    month-partitioned table, rewriting only the months that receive rows.
    """
    ensure_utc(spark)
    history = read_table(spark, root, "history")
    run_at = scalar_instant(history) if run_at is None else run_at
    result = seasonal_naive_next(history)
    rows = fc.prediction_rows(result.forecasts, run_at)
    if table_path:
        return upsert_into_table(spark, table_path, rows, staging_path or work_dir(spark, "predictions-staging"))
    return store.upsert(read_table(spark, root, "predictions"), rows)


def forecast_backtest(
    spark: SparkSession, root: str, first_origin: Column | None = None, end: Column | None = None,
) -> DataFrame:
    """Seasonal-naive forecasts from origins every 48 hours, each using data up to it only."""
    ensure_utc(spark)
    history = read_table(spark, root, "history")
    if first_origin is None or end is None:
        o0, e = fc.default_backtest_origins(history)
        first_origin = o0 if first_origin is None else first_origin
        end = e if end is None else end
    rows, _ = fc.seasonal_naive(history, fc.backtest_anchors(history, first_origin, end))
    return rows.select(
        "series_id", "origin", "step", "ts", "predicted_value", "q10", "q90",
        F.lit(fc.MODEL_NAME).alias("model_name"), F.lit(fc.HORIZON_LABEL).alias("horizon"),
    )


def forecast_backtest_skips(
    spark: SparkSession, root: str, first_origin: Column | None = None, end: Column | None = None,
) -> DataFrame:
    """Backtest origins whose context was unusable, per series, with the reason."""
    ensure_utc(spark)
    history = read_table(spark, root, "history")
    if first_origin is None or end is None:
        o0, e = fc.default_backtest_origins(history)
        first_origin = o0 if first_origin is None else first_origin
        end = e if end is None else end
    _, skipped = fc.seasonal_naive(history, fc.backtest_anchors(history, first_origin, end))
    return skipped.select("series_id", "origin", "last_ts", "present", "known", "reason")


def latest_backtest_rows(backtest: DataFrame) -> DataFrame:
    """Where an hour is forecast from several origins, the latest origin's row (a ranking
    Spark limits per key before the shuffle)."""
    latest = Window.partitionBy("series_id", "ts").orderBy(F.col("origin").desc())
    return backtest.withColumn("_rank", F.row_number().over(latest)).filter(F.col("_rank") == 1).select(
        "series_id", "ts", "predicted_value", "q10", "q90", "model_name", "step"
    )


def backtest_mape_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Backtest forecasts scored against stored actuals per series and named period."""
    from wattline.operators import metrics

    history = read_table(spark, root, "history")
    periods = read_table(spark, root, "periods")
    preds = latest_backtest_rows(forecast_backtest(spark, root))
    return metrics.period_mape(history, preds.withColumn("prediction_date", F.lit(None).cast("timestamp")), periods)


def forecast_supplied_model(spark: SparkSession, root: str, factory=fc.SeasonalNaiveForecaster) -> DataFrame:
    """48 hours per series from a user-supplied forecaster given its last 168 stored hours."""
    ensure_utc(spark)
    history = read_table(spark, root, "history")
    contexts = windows.latest_rows(history.select("series_id", "ts", "value"), fc.CONTEXT)
    return fc.supplied_forecast(contexts, factory)


def apply_forecast_runs(spark: SparkSession, root: str) -> DataFrame:
    """Predictions after upserting every waiting forecast run in run order."""
    ensure_utc(spark)
    after, quarantined = store.apply_forecast_runs(
        read_table(spark, root, "predictions"), read_table(spark, root, "incoming_forecasts")
    )
    return after


# Equivalent SQL (DuckDB dialect) stating what each job above returns.

def seasonal_naive_sql(anchors_sql: str) -> str:
    """Seasonal-naive forecast rows for anchors ``(series_id, origin, last_ts)``."""
    return f"""
WITH a AS ({anchors_sql}),
k AS (SELECT series_id, origin, last_ts, unnest(range(168)) AS i FROM a),
c AS (SELECT k.series_id, k.origin, k.i, h.ts, h.value
      FROM k JOIN history h ON h.series_id = k.series_id AND h.ts = k.last_ts - k.i * INTERVAL 1 HOUR),
d AS (SELECT *, CASE WHEN i <= 143 THEN value - lead(value, 24) OVER (PARTITION BY series_id, origin ORDER BY i) END AS d
      FROM c),
g AS (SELECT series_id, origin, count(*) AS present, count(value) AS known,
        quantile_cont(d, 0.1) AS q1, quantile_cont(d, 0.5) AS q5, quantile_cont(d, 0.9) AS q9
      FROM d GROUP BY 1, 2)
SELECT d.series_id, d.origin, CAST(168 - d.i AS INTEGER) AS step, d.ts + INTERVAL 168 HOUR AS ts,
  d.value AS predicted_value, d.value + g.q1 - g.q5 AS q10, d.value AS q50, d.value + g.q9 - g.q5 AS q90
FROM d JOIN g USING (series_id, origin)
WHERE g.present = 168 AND g.known = 168 AND d.i >= 120
"""


LATEST_ANCHORS_SQL = "SELECT series_id, max(ts) AS origin, max(ts) AS last_ts FROM history GROUP BY 1"

FORECAST_SEASONAL_NAIVE_SQL = f"""
SELECT series_id, step, ts, predicted_value, q10, q50, q90 FROM ({seasonal_naive_sql(LATEST_ANCHORS_SQL)})
"""

FORECAST_NEXT_48H_SQL = f"""
WITH f AS ({seasonal_naive_sql(LATEST_ANCHORS_SQL)}),
r AS (SELECT (SELECT max(ts) FROM history) AS run_at)
SELECT coalesce(p.series_id, f.series_id) AS series_id, coalesce(p.ts, f.ts) AS ts,
  CASE WHEN f.series_id IS NOT NULL THEN f.predicted_value ELSE p.predicted_value END AS predicted_value,
  CASE WHEN f.series_id IS NOT NULL THEN f.q10 ELSE p.q10 END AS q10,
  CASE WHEN f.series_id IS NOT NULL THEN f.q90 ELSE p.q90 END AS q90,
  CASE WHEN p.series_id IS NOT NULL THEN p.model_name ELSE 'seasonal-naive' END AS model_name,
  CASE WHEN p.series_id IS NOT NULL THEN p.horizon ELSE 'H+48' END AS horizon,
  CASE WHEN f.series_id IS NOT NULL THEN f.step ELSE p.step END AS step,
  CASE WHEN f.series_id IS NOT NULL THEN r.run_at ELSE p.prediction_date END AS prediction_date
FROM predictions p FULL OUTER JOIN f ON p.series_id = f.series_id AND p.ts = f.ts, r
"""

BACKTEST_ANCHORS_SQL = """
WITH b AS (SELECT date_trunc('day', min(ts)) + INTERVAL 7 DAY AS o0, max(ts) AS e FROM history),
o AS (SELECT unnest(generate_series(o0, e, INTERVAL 48 HOUR)) AS origin FROM b)
SELECT h.series_id, o.origin, max(h.ts) AS last_ts
FROM o JOIN history h ON h.ts <= o.origin GROUP BY 1, 2
"""

FORECAST_BACKTEST_SQL = f"""
SELECT series_id, origin, step, ts, predicted_value, q10, q90, 'seasonal-naive' AS model_name, 'H+48' AS horizon
FROM ({seasonal_naive_sql(BACKTEST_ANCHORS_SQL)})
"""


def _backtest_mape_sql() -> str:
    from wattline.plans.evaluation import period_mape_sql

    latest = f"""
SELECT series_id, ts, arg_max_null(predicted_value, origin) AS predicted_value
FROM ({FORECAST_BACKTEST_SQL}) GROUP BY 1, 2
"""
    return period_mape_sql(latest)


BACKTEST_MAPE_BY_PERIOD_SQL = _backtest_mape_sql()

APPLY_FORECAST_RUNS_SQL = """
WITH bad AS (SELECT DISTINCT run_id FROM incoming_forecasts GROUP BY run_id, series_id, ts HAVING count(*) > 1),
ok AS (SELECT * FROM incoming_forecasts WHERE run_id NOT IN (SELECT run_id FROM bad)),
o AS (
  SELECT series_id, ts,
    arg_max_null(predicted_value, (prediction_date, run_id)) AS predicted_value,
    arg_max_null(q10, (prediction_date, run_id)) AS q10,
    arg_max_null(q90, (prediction_date, run_id)) AS q90,
    arg_min_null(model_name, (prediction_date, run_id)) AS model_name,
    arg_min_null(horizon, (prediction_date, run_id)) AS horizon,
    arg_max_null(step, (prediction_date, run_id)) AS step,
    max(prediction_date) AS prediction_date
  FROM ok GROUP BY 1, 2)
SELECT coalesce(p.series_id, o.series_id) AS series_id, coalesce(p.ts, o.ts) AS ts,
  CASE WHEN o.series_id IS NOT NULL THEN o.predicted_value ELSE p.predicted_value END AS predicted_value,
  CASE WHEN o.series_id IS NOT NULL THEN o.q10 ELSE p.q10 END AS q10,
  CASE WHEN o.series_id IS NOT NULL THEN o.q90 ELSE p.q90 END AS q90,
  CASE WHEN p.series_id IS NOT NULL THEN p.model_name ELSE o.model_name END AS model_name,
  CASE WHEN p.series_id IS NOT NULL THEN p.horizon ELSE o.horizon END AS horizon,
  CASE WHEN o.series_id IS NOT NULL THEN o.step ELSE p.step END AS step,
  CASE WHEN o.series_id IS NOT NULL THEN o.prediction_date ELSE p.prediction_date END AS prediction_date
FROM predictions p FULL OUTER JOIN o ON p.series_id = o.series_id AND p.ts = o.ts
"""


def forecast_skipped_series(spark: SparkSession, root: str) -> DataFrame:
    """Series the default forecaster skips, with the reason."""
    ensure_utc(spark)
    return seasonal_naive_next(read_table(spark, root, "history")).skipped.select(
        "series_id", "last_ts", "present", "known", "reason"
    )


def forecast_run_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Waiting forecast runs rejected for offering one hour twice, with the repeated keys."""
    ensure_utc(spark)
    _, quarantined = store.apply_forecast_runs(
        read_table(spark, root, "predictions"), read_table(spark, root, "incoming_forecasts")
    )
    return quarantined


FORECAST_SKIPPED_SERIES_SQL = """
WITH a AS (SELECT series_id, max(ts) AS last_ts FROM history GROUP BY 1),
c AS (SELECT a.series_id, a.last_ts, count(h.ts) AS present, count(h.value) AS known
      FROM a LEFT JOIN history h ON h.series_id = a.series_id
        AND h.ts > a.last_ts - INTERVAL 168 HOUR AND h.ts <= a.last_ts
      GROUP BY 1, 2)
SELECT series_id, last_ts, present, known,
  CASE WHEN present < 168 THEN 'context is not 168 consecutive stored hours'
       ELSE 'context holds a NULL value' END AS reason
FROM c WHERE present < 168 OR known < 168
"""

FORECAST_RUN_QUARANTINE_SQL = """
SELECT run_id, series_id, ts, count(*) AS n FROM incoming_forecasts GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

FORECAST_BACKTEST_SKIPS_SQL = f"""
WITH a AS ({BACKTEST_ANCHORS_SQL}),
c AS (SELECT a.series_id, a.origin, a.last_ts, count(h.ts) AS present, count(h.value) AS known
      FROM a LEFT JOIN history h ON h.series_id = a.series_id
        AND h.ts > a.last_ts - INTERVAL 168 HOUR AND h.ts <= a.last_ts
      GROUP BY 1, 2, 3)
SELECT series_id, origin, last_ts, present, known,
  CASE WHEN present < 168 THEN 'context is not 168 consecutive stored hours'
       ELSE 'context holds a NULL value' END AS reason
FROM c WHERE present < 168 OR known < 168
"""
