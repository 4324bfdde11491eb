"""Evaluation and dashboard jobs over stored history, forecasts and named periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.columns import nan_to_null
from wattline.operators import features as feat
from wattline.operators import metrics, windows
from wattline.session import ensure_utc, small_side
from wattline.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, root, n) for n in names]


def align_forecasts(spark: SparkSession, root: str) -> DataFrame:
    history, predictions = _tables(spark, root, "history", "predictions")
    return metrics.align(predictions, history)


def mape_by_model(spark: SparkSession, root: str) -> DataFrame:
    return metrics.mape_by_model(align_forecasts(spark, root))


def mae_by_model(spark: SparkSession, root: str) -> DataFrame:
    return metrics.mae_by_model(align_forecasts(spark, root))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return metrics.leaderboard(mae_by_model(spark, root))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    history, predictions = _tables(spark, root, "history", "predictions")
    return metrics.dashboard_summary(history, predictions)


def period_mape_report(spark: SparkSession, root: str) -> DataFrame:
    history, predictions, periods = _tables(spark, root, "history", "predictions", "periods")
    return metrics.period_mape(history, predictions, periods)


def seasonal_naive_mae(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the MAE of 'same hour last week' over the test hours."""
    (history,) = _tables(spark, root, "history")
    test = feat.time_split(feat.build_features(history)).filter(F.col("part") == "test")
    return test.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("value") - F.col("lag_168"))).alias("mae")
    )


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    (history,) = _tables(spark, root, "history")
    return history.groupBy("series_id").agg(F.max("ts").alias("mark"))


def latest_context(spark: SparkSession, root: str, n: int = 168) -> DataFrame:
    (history,) = _tables(spark, root, "history")
    return windows.latest_rows(history.select("series_id", "ts", "value"), n)


def tail_days(spark: SparkSession, root: str) -> DataFrame:
    (history,) = _tables(spark, root, "history")
    return windows.tail_days(history.select("series_id", "ts", "value"))


def trailing_30_days(spark: SparkSession, root: str) -> DataFrame:
    (history,) = _tables(spark, root, "history")
    return windows.trailing_duration(history.select("series_id", "ts", "value"), dt.timedelta(days=30))


def in_period(spark: SparkSession, root: str) -> DataFrame:
    history, periods = _tables(spark, root, "history", "periods")
    return windows.in_period(history.select("series_id", "ts", "value"), periods).select(
        "period", "series_id", "ts", "value"
    )


def context_before(spark: SparkSession, root: str) -> DataFrame:
    history, periods = _tables(spark, root, "history", "periods")
    return windows.context_before(history.select("series_id", "ts", "value"), periods).select(
        "period", "series_id", "ts", "value"
    )


def backtest_view(spark: SparkSession, root: str) -> DataFrame:
    """Context week, actuals and forecasts with their band, per period, as one long table."""
    history, predictions, periods = _tables(spark, root, "history", "predictions", "periods")
    actual = history.select("series_id", "ts", "value")
    nulls = [F.lit(None).cast("double").alias("q10"), F.lit(None).cast("double").alias("q90")]
    context = windows.context_before(actual, periods).select(
        "period", "series_id", F.lit("context").alias("kind"), "ts", "value", *nulls)
    truth = windows.in_period(actual, periods).select(
        "period", "series_id", F.lit("truth").alias("kind"), "ts", "value", *nulls)
    forecast = windows.in_period(
        predictions.select("series_id", "ts", F.col("predicted_value").alias("value"), "q10", "q90"), periods
    ).select("period", "series_id", F.lit("forecast").alias("kind"), "ts", "value", "q10", "q90")
    return context.unionByName(truth).unionByName(forecast)


def interval_band(spark: SparkSession, root: str) -> DataFrame:
    (predictions,) = _tables(spark, root, "predictions")
    return windows.interval_band(predictions)


# Equivalent SQL (DuckDB dialect) stating what each job above returns.

ALIGN_FORECASTS_SQL = """
SELECT p.series_id, p.ts, p.predicted_value, p.q10, p.q90, p.model_name, p.prediction_date,
       h.value AS actual
FROM predictions p JOIN history h USING (series_id, ts)
"""

PAIRS_SQL = f"SELECT * FROM ({ALIGN_FORECASTS_SQL}) WHERE predicted_value IS NOT NULL AND actual IS NOT NULL"

MAPE_BY_MODEL_SQL = f"""
SELECT model_name, count(*) FILTER (WHERE actual <> 0) AS matched,
  count(*) FILTER (WHERE actual = 0) AS zero_actuals,
  round_even(avg(abs(predicted_value - actual) / actual) FILTER (WHERE actual <> 0) * 100, 2) AS mape
FROM ({PAIRS_SQL}) GROUP BY 1
"""

MAE_BY_MODEL_SQL = f"""
SELECT model_name, count(*) AS n, avg(abs(predicted_value - actual)) AS mae FROM ({PAIRS_SQL}) GROUP BY 1
"""

LEADERBOARD_SQL = f"""
WITH m AS ({MAE_BY_MODEL_SQL}),
b AS (SELECT max(mae) AS base FROM m WHERE model_name = 'seasonal-naive')
SELECT model_name, mae, base - mae AS gain,
  CASE WHEN base <> 0 THEN (base - mae) * 100.0 / base END AS gain_pct,
  CAST(rank() OVER (ORDER BY mae) AS INTEGER) AS rank
FROM m, b
"""

DASHBOARD_SUMMARY_SQL = """
SELECT h.series_id, count(*) AS records, max(h.ts) AS last_ts,
  count(*) FILTER (WHERE p.predicted_value IS NOT NULL AND h.value IS NOT NULL AND h.value <> 0) AS matched,
  count(*) FILTER (WHERE p.predicted_value IS NOT NULL AND h.value = 0) AS zero_actuals,
  round_even(avg(abs(p.predicted_value - h.value) / h.value)
    FILTER (WHERE p.predicted_value IS NOT NULL AND h.value IS NOT NULL AND h.value <> 0) * 100, 2) AS mape
FROM history h LEFT JOIN predictions p USING (series_id, ts)
GROUP BY 1
"""


def period_mape_sql(predictions_sql: str) -> str:
    return f"""
WITH pr AS ({predictions_sql}),
pairs AS (
  SELECT pr.series_id, pr.ts, pr.predicted_value, h.value AS actual
  FROM pr JOIN history h USING (series_id, ts)
  WHERE pr.predicted_value IS NOT NULL AND h.value IS NOT NULL AND h.value <> 0),
s AS (
  SELECT pairs.series_id, pe.period, count(*) AS matched,
    round_even(avg(abs(predicted_value - actual) / actual) * 100, 2) AS mape
  FROM pairs JOIN periods pe ON pairs.ts >= pe.start_ts AND pairs.ts <= pe.end_ts
  GROUP BY 1, 2)
SELECT f.series_id, f.period, coalesce(s.matched, 0) AS matched, s.mape
FROM (SELECT DISTINCT h.series_id, pe.period FROM history h, periods pe) f
LEFT JOIN s USING (series_id, period)
"""


PERIOD_MAPE_REPORT_SQL = period_mape_sql("SELECT * FROM predictions")

HIGH_WATER_MARK_SQL = "SELECT series_id, max(ts) AS mark FROM history GROUP BY 1"

LATEST_CONTEXT_SQL = """
SELECT series_id, ts, value, rank FROM (
  SELECT series_id, ts, value,
         CAST(row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS INTEGER) AS rank
  FROM history) WHERE rank <= 168
"""

TAIL_DAYS_SQL = """
WITH r AS (SELECT series_id, ts, value,
                  row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rn FROM history)
SELECT CAST(d.days AS INTEGER) AS days, r.series_id, r.ts, r.value
FROM r JOIN (VALUES (7), (30), (90)) d(days) ON r.rn <= 24 * d.days
"""

TRAILING_30_DAYS_SQL = """
SELECT series_id, ts, value FROM (
  SELECT *, max(ts) OVER (PARTITION BY series_id) AS last FROM history)
WHERE ts >= last - INTERVAL 30 DAY
"""

IN_PERIOD_SQL = """
SELECT p.period, h.series_id, h.ts, h.value FROM history h JOIN periods p
  ON h.ts >= p.start_ts AND h.ts <= p.end_ts
"""

CONTEXT_BEFORE_SQL = """
SELECT p.period, h.series_id, h.ts, h.value FROM history h JOIN periods p
  ON h.ts >= p.start_ts - INTERVAL 168 HOUR AND h.ts < p.start_ts
"""

BACKTEST_VIEW_SQL = f"""
SELECT period, series_id, 'context' AS kind, ts, value, CAST(NULL AS DOUBLE) AS q10,
       CAST(NULL AS DOUBLE) AS q90 FROM ({CONTEXT_BEFORE_SQL})
UNION ALL
SELECT period, series_id, 'truth', ts, value, NULL, NULL FROM ({IN_PERIOD_SQL})
UNION ALL
SELECT pe.period, p.series_id, 'forecast', p.ts, p.predicted_value, p.q10, p.q90
FROM predictions p JOIN periods pe ON p.ts >= pe.start_ts AND p.ts <= pe.end_ts
"""

INTERVAL_BAND_SQL = """
WITH r AS (SELECT series_id, ts, q10, q90,
                  row_number() OVER (PARTITION BY series_id ORDER BY ts) AS i,
                  count(*) OVER (PARTITION BY series_id) AS n FROM predictions)
SELECT series_id, CAST(i AS INTEGER) AS vertex, ts, 'q90' AS side, q90 AS bound FROM r
UNION ALL
SELECT series_id, CAST(2 * n + 1 - i AS INTEGER), ts, 'q10', q10 FROM r
"""


def _seasonal_naive_mae_sql() -> str:
    from wattline.plans.features import BUILD_FEATURES_SQL, SPLIT_SQL

    return f"""
SELECT series_id, count(*) AS n, avg(abs(value - lag_168)) AS mae
FROM ({BUILD_FEATURES_SQL}) WHERE ts >= {SPLIT_SQL} GROUP BY 1
"""


SEASONAL_NAIVE_MAE_SQL = _seasonal_naive_mae_sql()


def _grid_series(spark: SparkSession, root: str) -> DataFrame:
    """The series that add up to the grid's load, with the factor that makes their values MW."""
    used = read_table(spark, root, "series").filter("kind = 'REALISED' and unit in ('MW', 'kW')")
    return small_side(used.select("series_id", "area_code", F.when(F.col("unit") == "kW", 1000.0).otherwise(1.0).alias("per_mw")))[0]


def _with_expected(areas: DataFrame, grid: DataFrame, used: DataFrame) -> DataFrame:
    """Both as one table, the grid with a null area, and the number of series that each row could rest on."""
    expected = F.count("*").alias("expected")
    grid = grid.withColumn("area_code", F.lit(None).cast("string")).crossJoin(F.broadcast(used.agg(expected)))
    return areas.join(used.groupBy("area_code").agg(expected), "area_code").unionByName(grid)


def area_load(spark: SparkSession, root: str) -> DataFrame:
    """Hourly load in MW per grid area, and with a null area for the whole grid, with the series it rests on."""
    ensure_utc(spark)
    used = _grid_series(spark, root)
    rows = read_table(spark, root, "history").select("series_id", "ts", "value").join(used, "series_id").withColumn("mw", nan_to_null("value") / F.col("per_mw"))
    loads = [F.sum("mw").alias("load_mw"), F.count("mw").alias("reporting")]
    return _with_expected(rows.groupBy("area_code", "ts").agg(*loads), rows.groupBy("ts").agg(*loads), used)


def grid_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and actual load in MW per grid area, and with a null area for the whole grid, over the same series.

    The actual load is null until every series with a forecast has one.
    """
    ensure_utc(spark)
    used = _grid_series(spark, root)
    known = read_table(spark, root, "history").select("series_id", "ts", "value")
    forecasts = read_table(spark, root, "predictions").select("series_id", "ts", nan_to_null("predicted_value").alias("forecast")).filter("forecast is not null")
    rows = forecasts.join(used, "series_id").join(known, ["series_id", "ts"], "left")
    forecast, actual = F.col("forecast") / F.col("per_mw"), nan_to_null("value") / F.col("per_mw")
    areas = rows.groupBy("area_code", "ts").agg(
        F.sum(forecast).alias("forecast_mw"), F.when(F.count(actual) == F.count("*"), F.sum(actual)).alias("actual_mw"), F.count("*").alias("forecasting"))
    grid = areas.groupBy("ts").agg(
        F.sum("forecast_mw").alias("forecast_mw"), F.when(F.count("actual_mw") == F.count("*"), F.sum("actual_mw")).alias("actual_mw"),
        F.sum("forecasting").alias("forecasting"))
    return _with_expected(areas, grid, used)


def forecast_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per series, model and lead time: error against actuals and against last week, and how often the band holds."""
    ensure_utc(spark)
    known = read_table(spark, root, "history").filter("value is not null and not isnan(value)")
    actual = known.select("series_id", "ts", F.col("value").alias("actual"))
    week_ago = known.select("series_id", (F.col("ts") + F.expr("interval 168 hours")).alias("ts"), F.col("value").alias("naive"))
    point = F.when(~F.isnan("predicted_value"), F.col("predicted_value"))
    rows = read_table(spark, root, "predictions").filter(point.isNotNull()).join(actual, ["series_id", "ts"]).join(week_ago, ["series_id", "ts"])
    banded = F.expr("not isnan(q10) and not isnan(q90) and q10 is not null and q90 is not null")
    held = F.when(banded, F.expr("double(q10 <= actual and actual <= q90)"))
    return rows.groupBy("series_id", "model_name", "step").agg(
        F.count("*").alias("matched"), F.avg(F.abs(F.col("predicted_value") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"), F.count(held).alias("banded"), F.avg(held).alias("coverage"))


AREA_LOAD_SQL = """
WITH used AS (SELECT series_id, area_code, unit FROM series WHERE kind = 'REALISED' AND unit IN ('MW', 'kW')),
rows AS (
  SELECT area_code, ts, CASE WHEN isnan(value) THEN NULL WHEN unit = 'kW' THEN value / 1000 ELSE value END AS mw
  FROM history JOIN used USING (series_id))
SELECT area_code, ts, sum(mw) AS load_mw, count(mw) AS reporting,
  (SELECT count(*) FROM used u WHERE u.area_code = rows.area_code) AS expected
FROM rows GROUP BY area_code, ts
UNION ALL
SELECT NULL, ts, sum(mw), count(mw), (SELECT count(*) FROM used) FROM rows GROUP BY ts
"""

GRID_FORECAST_SQL = """
WITH used AS (SELECT series_id, area_code, CASE unit WHEN 'kW' THEN 1000 ELSE 1 END AS per_mw FROM series WHERE kind = 'REALISED' AND unit IN ('MW', 'kW')),
rows AS (
  SELECT area_code, p.ts, predicted_value / per_mw AS forecast, CASE WHEN isnan(h.value) THEN NULL ELSE h.value / per_mw END AS actual
  FROM predictions p JOIN used USING (series_id) LEFT JOIN history h ON h.series_id = p.series_id AND h.ts = p.ts
  WHERE predicted_value IS NOT NULL AND NOT isnan(predicted_value))
SELECT area_code, ts, sum(forecast) AS forecast_mw, CASE WHEN count(actual) = count(*) THEN sum(actual) END AS actual_mw, count(*) AS forecasting,
  (SELECT count(*) FROM used u WHERE grouping(rows.area_code) = 1 OR u.area_code = rows.area_code) AS expected
FROM rows GROUP BY GROUPING SETS ((area_code, ts), (ts))
"""

FORECAST_SCORECARD_SQL = """
WITH known AS (SELECT series_id, ts, value FROM history WHERE value IS NOT NULL AND NOT isnan(value)),
scored AS (
  SELECT p.*, a.value AS actual, n.value AS naive, q10 IS NOT NULL AND q90 IS NOT NULL AS banded
  FROM predictions p JOIN known a ON a.series_id = p.series_id AND a.ts = p.ts
  JOIN known n ON n.series_id = p.series_id AND n.ts = p.ts - INTERVAL 168 HOUR
  WHERE predicted_value IS NOT NULL AND NOT isnan(predicted_value))
SELECT series_id, model_name, step, count(*) AS matched, avg(abs(predicted_value - actual)) AS mae,
  avg(abs(naive - actual)) AS naive_mae, count(*) FILTER (banded) AS banded,
  avg(CASE WHEN banded THEN CAST(actual BETWEEN q10 AND q90 AS INT) END) AS coverage
FROM scored GROUP BY series_id, model_name, step
"""
