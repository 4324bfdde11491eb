"""The forecaster learned from all series: training, its test on later hours, and its forecasts in the predictions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import linear_forecast as linear
from wattline.operators import store
from wattline.operators.features import split_instant
from wattline.operators.forecast import prediction_rows
from wattline.plans.daily import open_tables
from wattline.schemas import HISTORY, PREDICTIONS
from wattline.session import work_dir
from wattline.sources.ledger import Ledger
from wattline.sources.tables import scalar_instant

MODEL_NAME = "global-linear"
SCORES = "part string, step int, n bigint, mae double, naive_mae double"


def known_before_split(rows: DataFrame) -> DataFrame:
    """Examples whose targets from the end of the training time on are hidden."""
    left = F.floor((F.unix_micros(split_instant()) - F.unix_micros("origin")) / F.lit(3_600_000_000))
    hidden = F.transform("targets", lambda x, i: F.when(F.lit(1) + i < left, x))
    return rows.filter(F.col("origin") < split_instant()).withColumn("targets", hidden)


def learn(tables: Ledger, params: linear.LinearParams = linear.LinearParams()) -> bool:
    """Learn the forecaster from the stored history, test it and forecast with it; False if there is nothing to learn from.

    One run publishes the model, the 48 hours after each series' latest stored hour in ``predictions``, and the tables
    ``forecaster_scores`` (errors by part and step, beside those of last week's value) and ``forecast_skips`` (series
    without a forecast, and why). Errors are in units of the mean absolute value of the week before the origin.
    """
    history = tables.read("history", HISTORY)
    rows = linear.examples(history).persist()
    try:
        train = known_before_split(rows)
        model = linear.fit(train, params)
        if model is None:
            return False
        parts = {"train": train, "test": rows.filter(F.col("origin") >= split_instant())}
        scored = [linear.errors(part, model).withColumn("part", F.lit(name)) for name, part in parts.items()]
        scores = scored[0].unionByName(scored[1]).groupBy("part", "step").agg(
            F.count("*").alias("n"), F.avg(F.abs("error")).alias("mae"), F.avg(F.abs("naive_error")).alias("naive_mae"))
        contexts, skipped = linear.latest_contexts(history)
        run_at = scalar_instant(history)
        new = prediction_rows(linear.forecast(contexts, model), run_at, MODEL_NAME).persist()
        try:
            stored = tables.read("predictions", PREDICTIONS, tables.touched(new))
            changes = {} if new.isEmpty() else {"predictions": store.upsert(stored, new)}
            run = tables.spark.range(1).select(run_at.cast("string")).first()[0]
            model.save(tables, f"learn {run}", replace=changes, anew={"forecaster_scores": scores, "forecast_skips": skipped})
        finally:
            new.unpersist()
        return True
    finally:
        rows.unpersist()


def train_global_forecaster(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Errors of the forecaster learned from all series, by part and step, beside those of last week's value."""
    tables = open_tables(spark, work_dir(spark, "global-forecaster", run), root)
    return tables.read("forecaster_scores") if learn(tables) else spark.createDataFrame([], SCORES)


# Equivalent SQL (DuckDB dialect) for the examples: how many there are, and the errors of last week's value.

LAST_WEEK_ERRORS_SQL = """
WITH h AS (
  SELECT series_id, ts, max(value) AS value FROM history WHERE NOT isnan(value) GROUP BY 1, 2),
o AS (
  SELECT series_id, ts AS origin, avg(abs(value)) OVER week AS scale, count(*) OVER week AS known FROM h
  WINDOW week AS (PARTITION BY series_id ORDER BY ts RANGE BETWEEN INTERVAL 167 HOUR PRECEDING AND CURRENT ROW)),
e AS (
  SELECT origin, date_diff('hour', origin, t.ts) AS step, t.ts, abs(t.value - w.value) / scale AS error
  FROM o JOIN h t ON t.series_id = o.series_id AND t.ts > origin AND t.ts <= origin + INTERVAL 48 HOUR
  JOIN h w ON w.series_id = o.series_id AND w.ts = t.ts - INTERVAL 168 HOUR
  WHERE known = 168 AND scale > 0 AND hour(origin) = 0),
p AS (
  SELECT *, CASE WHEN ts < TIMESTAMPTZ '2024-12-31 23:00:00+00' THEN 'train'
                 WHEN origin >= TIMESTAMPTZ '2024-12-31 23:00:00+00' THEN 'test' END AS part FROM e)
SELECT part, CAST(step AS INT) AS step, count(*) AS n, avg(error) AS naive_mae FROM p WHERE part IS NOT NULL GROUP BY 1, 2
"""
