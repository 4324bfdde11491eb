"""Row windows the dashboard and forecasters read: latest rows, trailing ranges, periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import small_side

DASHBOARD_DAYS = (7, 30, 90)


def latest_rows(df: DataFrame, n: int = 168, keys=("series_id",)) -> DataFrame:
    """Each series' ``n`` latest rows with ``rank`` 1 for the latest; fewer if it is short.

    A ranking window with a limit, which Spark turns into a per-partition group limit
    before the sort, so only ``n`` rows per series survive the window.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def tail_days(df: DataFrame, days=DASHBOARD_DAYS, keys=("series_id",)) -> DataFrame:
    """For each window length, each series' last ``24 * days`` rows, counted as rows."""
    ranked = latest_rows(df, 24 * max(days), keys)
    lengths = F.array(*[F.lit(d) for d in sorted(days)])
    return ranked.select(
        F.explode(F.filter(lengths, lambda d: F.col("rank") <= d * 24)).alias("days"),
        *keys, "ts", *[c for c in df.columns if c not in (*keys, "ts")],
    )


def trailing_duration(df: DataFrame, duration: dt.timedelta = dt.timedelta(days=30), keys=("series_id",)) -> DataFrame:
    """Rows at or after each series' last timestamp minus ``duration``."""
    last = F.max("ts").over(Window.partitionBy(*keys))
    seconds = int(duration.total_seconds())
    return df.withColumn("_last", last).filter(
        F.col("ts") >= F.timestamp_add("SECOND", F.lit(-seconds), F.col("_last"))
    ).drop("_last")


def range_join(
    df: DataFrame, ranges: DataFrame, lo: str, hi: str, hi_inclusive: bool, broadcast_limit: int | None = None,
) -> DataFrame:
    """Rows of ``df`` with ``lo <= ts <= hi`` (or ``< hi``), once per matching range.

    A range table of checked small size is broadcast and probed by every task, so the
    stored rows are never shuffled. A larger one is cut into the UTC days it covers and
    equi-joined on the day, so each row meets only the ranges that overlap its day.
    """
    side, ok = small_side(ranges) if broadcast_limit is None else small_side(ranges, broadcast_limit)
    upper = (df.ts <= side[hi]) if hi_inclusive else (df.ts < side[hi])
    if ok:
        return df.join(side, (df.ts >= side[lo]) & upper).drop(lo, hi)
    days = ranges.withColumn(
        "_day", F.explode(F.sequence(F.to_date(F.col(lo)), F.to_date(F.col(hi))))
    ).filter(F.col(hi) >= F.col(lo))
    keyed = df.withColumn("_day", F.to_date("ts"))
    joined = keyed.join(days, "_day")
    cond = (F.col("ts") >= F.col(lo)) & ((F.col("ts") <= F.col(hi)) if hi_inclusive else (F.col("ts") < F.col(hi)))
    return joined.filter(cond).drop("_day", lo, hi)


def in_period(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows with ``start_ts <= ts <= end_ts``, once per matching period."""
    return range_join(df, periods.select("period", "start_ts", "end_ts"), "start_ts", "end_ts", True)


def context_before(df: DataFrame, periods: DataFrame, hours: int = 168) -> DataFrame:
    """Rows in ``[start_ts - hours, start_ts)`` of each period."""
    p = periods.select(
        "period", F.timestamp_add("HOUR", F.lit(-hours), F.col("start_ts")).alias("_lo"),
        F.col("start_ts").alias("_hi"),
    )
    return range_join(df, p, "_lo", "_hi", False)


def interval_band(predictions: DataFrame, keys=("series_id",)) -> DataFrame:
    """Outline of the forecast band: q90 forward in time, then q10 backward.

    With rows ``i = 1..n`` per series in time order, vertex ``i`` carries q90 and vertex
    ``2n + 1 - i`` carries q10.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    ranked = predictions.select(
        *keys, "ts", "q10", "q90",
        F.row_number().over(w).alias("_i"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"),
    )
    sides = F.array(
        F.struct(F.col("_i").alias("vertex"), F.lit("q90").alias("side"), F.col("q90").alias("bound")),
        F.struct((2 * F.col("_n") + 1 - F.col("_i")).alias("vertex"), F.lit("q10").alias("side"),
                 F.col("q10").alias("bound")),
    )
    return ranked.select(*keys, "ts", F.inline(sides)).select(
        *keys, F.col("vertex").cast("int").alias("vertex"), "ts", "side", "bound"
    )
