"""Backfill request planning: contiguous fixed-length slices and their query strings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_STEP = dt.timedelta(days=180)


def _micros(delta: dt.timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def time_slices(
    ranges: DataFrame,
    now: Column,
    step: dt.timedelta = SLICE_STEP,
    start_col: str = "backfill_from",
    end_col: str = "backfill_to",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Split each ``[start, end)`` range (NULL end = ``now``) into slices of ``step``.

    Slice k starts at ``start + k * step`` for every such start before the end and ends at
    the lesser of ``start + (k + 1) * step`` and the end. A range with ``start >= end``
    yields no slices. Output: ``series_id, slice_no, slice_start, slice_end`` and the
    ``carry`` columns.
    """
    step_us = _micros(step)
    start_us = F.unix_micros(F.col(start_col))
    end_us = F.unix_micros(F.coalesce(F.col(end_col), now))
    n = F.floor((end_us - start_us - 1) / F.lit(step_us)).cast("int") + 1
    with_n = ranges.select(
        "series_id", *carry, start_us.alias("_s"), end_us.alias("_e"), n.alias("_n")
    ).filter(F.col("_s") < F.col("_e"))
    sliced = with_n.select(
        "series_id", *carry, "_s", "_e", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("slice_no")
    )
    first = F.col("_s") + F.col("slice_no").cast("long") * F.lit(step_us)
    return sliced.select(
        "series_id",
        F.col("slice_no").cast("int").alias("slice_no"),
        F.timestamp_micros(first).alias("slice_start"),
        F.timestamp_micros(F.least(first + F.lit(step_us), F.col("_e"))).alias("slice_end"),
        *carry,
    )


def request_query(kind: Column, start: Column, end: Column, offset_hours: int = 2) -> Column:
    """``type=<kind>&start_date=<S>&end_date=<E>`` with S and E at a fixed ``+HH:00`` offset.

    The plus sign of the offset is percent-escaped; the colon is not.
    """
    suffix = f"%2B{offset_hours:02d}:00"

    def render(c: Column) -> Column:
        local = F.timestamp_add("HOUR", F.lit(offset_hours), c)
        return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(suffix))

    return F.concat(
        F.lit("type="), kind, F.lit("&start_date="), render(start), F.lit("&end_date="), render(end)
    )


def request_manifest(series: DataFrame, now: Column, step: dt.timedelta = SLICE_STEP) -> DataFrame:
    """One API query string per planned slice, using each series' stored kind."""
    slices = time_slices(series, now, step, carry=("kind",))
    return slices.select(
        "series_id", "slice_no",
        request_query(F.col("kind"), F.col("slice_start"), F.col("slice_end")).alias("query"),
    )


def uncovered(ranges: DataFrame, covers: DataFrame) -> DataFrame:
    """The longest stretches of each series' range ``[start, end)`` that no range of ``covers`` touches.

    Both hold ``series_id, start, end``; ranges that do not end after their start count for nothing. Other columns of
    ``ranges``, which has one row a series, are kept.
    """
    ranges = ranges.filter(F.col("start") < F.col("end"))
    inside = covers.filter(F.col("start") < F.col("end")).select("series_id", F.col("start").alias("_from"), F.col("end").alias("_to"))
    inside = ranges.join(inside, "series_id").filter("_from < end and _to > start")
    # The end of the range closes its last stretch.
    stops = inside.unionByName(ranges.withColumns({"_from": F.col("end"), "_to": F.col("end")}))
    earlier = Window.partitionBy("series_id").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    since = F.greatest("start", F.max("_to").over(earlier))
    return stops.withColumn("start", since).withColumn("end", F.col("_from")).filter(F.col("start") < F.col("end")).drop("_from", "_to")


def refetch_plan(series: DataFrame, responses: DataFrame, answered: DataFrame, now: Column, step: dt.timedelta = SLICE_STEP) -> DataFrame:
    """Requests for all that is missing: ``series_id, slice_start, slice_end, attempts, query``.

    ``answered`` holds the ``response_id`` of the responses that brought data; the others' ranges are asked for again.
    ``attempts`` counts the earlier requests, whatever their outcome, that overlap the slice.
    """
    asked = responses.select("response_id", "series_id", F.col("slice_start").alias("start"), F.col("slice_end").alias("end"))
    wanted = series.select("series_id", "kind", F.col("backfill_from").alias("start"), F.coalesce("backfill_to", now).alias("end"))
    gaps = uncovered(wanted, asked.join(answered, "response_id", "left_semi"))
    slices = time_slices(gaps, now, step, "start", "end", carry=("kind",)).alias("s")
    overlap = F.expr("s.series_id = r.series_id and r.start < r.end and r.start < s.slice_end and r.end > s.slice_start")
    return slices.join(asked.alias("r"), overlap, "left").groupBy("s.series_id", "slice_start", "slice_end", "kind").agg(
        F.count("response_id").alias("attempts")).select(
        "series_id", "slice_start", "slice_end", "attempts", request_query(F.col("kind"), F.col("slice_start"), F.col("slice_end")).alias("query"))
