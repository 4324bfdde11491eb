"""Forecast accuracy per series and day, kept current while readings land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.columns import nan_to_null, percent_error_mean
from wattline.session import ensure_utc, work_dir
from wattline.sources.ledger import Ledger
from wattline.sources.tables import read_table
from wattline.streaming.jobs import (
    HOURLY_COLUMNS, HOURLY_MEAN_STREAM_SQL, _run, feed_stream, hourly_from_totals, hourly_totals, latest_totals, table_glob,
)
from wattline.streaming.keyed_store import ROWS, merge_batch, open_store, with_partitions

SCORES = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("day", T.DateType()), T.StructField("matched", T.LongType()),
    T.StructField("zero_actuals", T.LongType()), T.StructField("mape", T.DoubleType()),
])


def day_scores(hours: DataFrame, predictions: DataFrame) -> DataFrame:
    """``series_id, day, matched, zero_actuals, mape`` for hours (series_id, ts, value) that have both a value and a forecast.

    The error divides by the signed actual; hours with an actual of 0 are only counted.
    """
    forecast = predictions.select("series_id", "ts", nan_to_null("predicted_value").alias("predicted")).filter("predicted is not null")
    pairs = hours.filter("value is not null").join(forecast, ["series_id", "ts"])
    actual = F.when(F.col("value") != 0, F.col("value"))
    return pairs.groupBy("series_id", F.to_date("ts").alias("day")).agg(
        F.count(actual).alias("matched"), F.count_if(F.col("value") == 0).alias("zero_actuals"), percent_error_mean(F.col("predicted"), actual).alias("mape"))


def monitor_forecasts(
    spark: SparkSession, source: str, predictions: DataFrame, path: str, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> Ledger:
    """Score ``predictions`` against the feed at ``source``; all state lies under ``path``, the scores in its table ``scores``.

    Each batch brings the hours it changed up to date and then scores their days again from the stored hours, so that a late
    reading takes back what its hour counted before. A batch that comes again after a stop gives the same scores.
    """
    hours, scores = open_store(spark, f"{path}/hours"), Ledger(spark, f"{path}/scores", ("scored", "bucket"))

    def each(batch: DataFrame, _: int) -> None:
        touched = merge_batch(hours, batch, latest_totals, HOURLY_COLUMNS)
        if not touched:
            return
        days = sorted({p.split("/")[0].removeprefix("day=") for p in touched})
        near = predictions.filter((F.col("ts") >= F.lit(days[0]).cast("timestamp")) & (F.col("ts") < F.date_add(F.lit(days[-1]).cast("date"), 1)))
        found = day_scores(hourly_from_totals(hours.read(ROWS, parts=touched)), near)
        # Scores lie in partitions like those of their hours, which are complete here.
        placed = with_partitions(found.withColumns({"ts": F.col("day").cast("timestamp"), "of": F.col("day")}), hours.note())
        scores.publish("score", {"scores": placed.withColumnRenamed("day", "scored").withColumnRenamed("of", "day").drop("ts")})

    totals = hourly_totals(feed_stream(spark, source, max_files_per_trigger))
    _run(totals.writeStream.outputMode("update").foreachBatch(each), f"{path}/checkpoint", available_now)
    return scores


def monitor_forecasts_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Daily forecast scores after the readings stream has been read to its end."""
    ensure_utc(spark)
    path = work_dir(spark, "monitor-forecasts", run)
    return monitor_forecasts(spark, table_glob(root, "readings"), read_table(spark, root, "predictions"), path).read("scores", SCORES)


# Equivalent SQL (DuckDB dialect): the scores once the whole feed has been read.
MONITOR_FORECASTS_SQL = f"""
WITH pairs AS (
  SELECT h.series_id, CAST(h.ts AS DATE) AS day, p.predicted_value AS predicted, h.value AS actual
  FROM ({HOURLY_MEAN_STREAM_SQL}) h JOIN predictions p ON h.series_id = p.series_id AND h.ts = p.ts
  WHERE h.value IS NOT NULL AND p.predicted_value IS NOT NULL AND NOT isnan(p.predicted_value))
SELECT series_id, day, count(*) FILTER (WHERE actual <> 0) AS matched, count(*) FILTER (WHERE actual = 0) AS zero_actuals,
  round_even(100 * avg(abs(predicted - actual) / actual) FILTER (WHERE actual <> 0), 2) AS mape
FROM pairs GROUP BY 1, 2
"""
