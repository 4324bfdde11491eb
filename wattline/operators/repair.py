"""Correct stored hourly values from everything received since they were stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import hour_start, nan_to_null

# A stored value this close to the new one, as a share of it, is the same value summed in another order.
SAME = 1e-12


def latest_values(received: DataFrame) -> DataFrame:
    """``series_id, hour, ts, value``: per key of ``received`` (series_id, ts, value, received_at) the non-NULL value received
    last, the smallest among equals. Rows are dealt by hour, so that hourly aggregates need no further shuffle."""
    last = Window.partitionBy("series_id", "hour", "ts").orderBy(F.col("received_at").desc(), "value")
    known = received.select("series_id", hour_start("ts").alias("hour"), "ts", nan_to_null("value").alias("value"), "received_at").filter("value is not null")
    return known.repartition("series_id", "hour").withColumn("_rank", F.row_number().over(last)).filter("_rank = 1").select(
        "series_id", "hour", "ts", "value")


def complete_hours(values: DataFrame, min_count: int = 4) -> DataFrame:
    """``series_id, ts, value``: means of the hours with at least ``min_count`` values, one of them at minute 0.

    Values are added in order of time, so that the same values always give the same mean.
    """
    held = F.array_sort(F.collect_list(F.struct("ts", "value")))
    hours = values.groupBy("series_id", "hour").agg(held.alias("held"), F.bool_or(F.minute("ts") == 0).alias("on_hour"))
    total = F.aggregate("held", F.lit(0.0), lambda sum_, one: sum_ + one["value"])
    return hours.filter(F.col("on_hour") & (F.size("held") >= min_count)).select(
        "series_id", F.col("hour").alias("ts"), (total / F.size("held")).alias("value"))


def corrections(history: DataFrame, received: DataFrame, feed: DataFrame) -> DataFrame:
    """What has to change in ``history``: ``series_id, ts, old_value, value, source, stored``.

    Complete hours between a series' first and last stored hour replace other values and fill absent hours; the latter come
    from ``feed`` if it names the series (``series_id``), else from ``api``. Series without history are left alone.
    """
    spans = history.groupBy("series_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    spans = spans.join(feed.select("series_id").distinct().withColumn("fed", F.lit(True)), "series_id", "left")
    inside = received.join(spans.select("series_id", "first", "last"), "series_id").filter(
        (F.col("ts") >= F.col("first")) & (F.col("ts") < F.timestamp_add("HOUR", F.lit(1), F.col("last"))))
    hours = complete_hours(latest_values(inside)).withColumnRenamed("value", "new_value")
    stored = history.select("series_id", "ts", F.col("value").alias("old_value"), F.col("source").alias("old_source"))
    met = hours.join(stored, ["series_id", "ts"], "left").join(spans.select("series_id", "fed"), "series_id")
    present = F.col("old_source").isNotNull()
    gap = F.abs(F.col("new_value") - nan_to_null("old_value"))
    differs = gap.isNull() | (gap > SAME * F.abs("new_value"))
    origin = F.when(F.col("fed"), F.lit("feed")).otherwise(F.lit("api"))
    return met.filter(~present | differs).select(
        "series_id", "ts", "old_value", F.col("new_value").alias("value"), F.coalesce("old_source", origin).alias("source"), present.alias("stored"))


def apply_corrections(history: DataFrame, changes: DataFrame) -> DataFrame:
    """``history`` with its values replaced, and the absent hours added, as ``changes`` say."""
    new = changes.select("series_id", "ts", F.col("value").alias("_value"), F.col("source").alias("_source"))
    return history.join(new, ["series_id", "ts"], "full_outer").select(
        "series_id", "ts", F.coalesce("_value", "value").alias("value"), F.coalesce("source", "_source").alias("source"))
