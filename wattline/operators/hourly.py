"""From 15-minute readings to hourly values.

The completeness rule: an hour counts only if some reading falls on minute 0, and its
value is the mean of its non-NULL readings only when it holds at least ``min_count``
rows (repeats and NULLs count as rows, so repeats weight the mean).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import hour_start, nan_to_null


def clean_values(readings: DataFrame) -> DataFrame:
    """Readings with NaN turned into NULL."""
    return readings.withColumn("value", nan_to_null("value"))


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Per series and UTC hour: row count, non-NULL mean and whether minute 0 is present.

    A plain grouped aggregate, so Spark combines partial counts and sums map-side before
    the shuffle on ``(series_id, hour)``.
    """
    return readings.groupBy("series_id", hour_start("ts").alias("ts")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(nan_to_null("value")).alias("mean"),
        F.bool_or(F.minute("ts") == 0).alias("has_minute0"),
    )


def hourly_mean(readings: DataFrame, min_count: int = 4, require_minute0: bool = True) -> DataFrame:
    """``series_id, ts, n, value``: the hourly mean under the completeness rule."""
    stats = hourly_stats(readings)
    if require_minute0:
        stats = stats.filter("has_minute0")
    return stats.select(
        "series_id", "ts", "n",
        F.when(F.col("n") >= min_count, F.col("mean")).alias("value"),
    )


def hourly_versions(readings: DataFrame, min_count: int = 4) -> DataFrame:
    """What each hour's mean was known to be, and when: ``series_id, ts, known_from, known_to, n, value``.

    A version holds from one delivery of the hour's readings up to the next; the last has no ``known_to``. The versions
    known at an instant are :func:`hourly_mean` of the readings received by then. Readings that were never received have
    no part in them. An hour's readings move once, to one task.
    """
    value = nan_to_null("value")
    received = readings.filter("received_at is not null").withColumn("hour", hour_start("ts")).repartition("series_id", "hour")
    deliveries = received.groupBy("series_id", "hour", "received_at").agg(
        F.count("*").alias("rows"), F.count(value).alias("known"), F.sum(value).alias("total"), F.bool_or(F.minute("ts") == 0).alias("minute0"))
    later = Window.partitionBy("series_id", "hour").orderBy("received_at")
    so_far = later.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, known, total = (F.sum(c).over(so_far) for c in ("rows", "known", "total"))
    return deliveries.select(
        "series_id", F.col("hour").alias("ts"), F.col("received_at").alias("known_from"), F.lead("received_at").over(later).alias("known_to"),
        n.alias("n"), F.when(n >= min_count, F.try_divide(total, known)).alias("value"), F.bool_or("minute0").over(so_far).alias("anchored"),
    ).filter("anchored").drop("anchored")


def on_the_hour(readings: DataFrame) -> DataFrame:
    """Readings taken at minute 0 (any second), NaN as NULL; repeats stay."""
    return clean_values(readings).filter(F.minute("ts") == 0)


def attach_hourly_mean(readings: DataFrame, min_count: int = 4) -> DataFrame:
    """Each minute-0 reading with the mean of its hour (NULL below ``min_count`` rows).

    The hour's statistics come from a partially aggregated group-by, then join back to
    the minute-0 readings. A hot hour with many copies is thus combined map-side, and its
    join partition can be split by adaptive skew handling since the other side holds one
    row per hour.
    """
    stats = hourly_stats(readings).select(
        "series_id", F.col("ts").alias("_hour"),
        F.when(F.col("n") >= min_count, F.col("mean")).alias("hour_mean"),
    )
    anchors = on_the_hour(readings).select("series_id", "ts", "value", hour_start("ts").alias("_hour"))
    return anchors.join(stats, ["series_id", "_hour"]).select("series_id", "ts", "value", "hour_mean")


def dedupe_first_reading(readings: DataFrame) -> DataFrame:
    """One reading per ``(series_id, ts)``: the earliest delivered.

    Ties on ``received_at`` go to the smallest value, NULL (and NaN) last. Written as a
    first-row-per-key ranking, which Spark plans as a group limit applied partially
    before the shuffle and again after it, so repeated deliveries collapse map-side.
    """
    first = Window.partitionBy("series_id", "ts").orderBy("received_at", F.col("value").asc_nulls_last())
    return (
        clean_values(readings)
        .withColumn("_rank", F.row_number().over(first))
        .filter(F.col("_rank") == 1)
        .select("series_id", "area_code", "ts", "value", "received_at")
    )


def utc_hour_parts(readings: DataFrame) -> DataFrame:
    """The UTC date text, hour and minute each reading is grouped on."""
    return clean_values(readings).select(
        "series_id", "ts", "value",
        F.date_format("ts", "yyyy-MM-dd").alias("utc_date"),
        F.hour("ts").cast("int").alias("utc_hour"),
        F.minute("ts").cast("int").alias("utc_minute"),
    )
