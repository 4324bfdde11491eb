"""Regular hourly grids and gap filling.

Every operator here runs inside windows partitioned by ``series_id`` and ordered by time,
so a whole chain (grid, weekly fill, interpolation, lags) costs one shuffle. The grid is
built from the data itself: each stored hour emits the missing hours up to the next
stored one, so no per-series bounds table has to be joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import epoch_hours, one_hour

SEASON = 168


def series_window(keys=("series_id",)):
    return Window.partitionBy(*keys).orderBy("ts")


def densify(
    df: DataFrame,
    value_col: str = "value",
    flag_col: str = "stored",
    keys=("series_id",),
) -> DataFrame:
    """Every hour from each series' first to last row; absent hours get a NULL value.

    Output: ``*keys, ts, <value_col>, <flag_col>`` where the flag tells whether the hour
    was present in ``df``. Rows must be unique per key and hour.
    """
    w = series_window(keys)
    with_next = df.select(*keys, "ts", value_col, F.lead("ts").over(w).alias("_next"))
    stop = F.greatest(F.coalesce(F.col("_next") - one_hour(), F.col("ts")), F.col("ts"))
    spans = with_next.select(
        *keys, "ts", value_col,
        F.posexplode(F.sequence(F.col("ts"), stop, one_hour())).alias("_i", "_t"),
    )
    return spans.select(
        *keys,
        F.col("_t").alias("ts"),
        F.when(F.col("_i") == 0, F.col(value_col)).alias(value_col),
        (F.col("_i") == 0).alias(flag_col),
    )


def seasonal_fill(grid: DataFrame, period: int = SEASON, keys=("series_id",)) -> DataFrame:
    """``*keys, ts, value, filled``: one pass of 'same hour last week', not chained."""
    earlier = F.lag("value", period).over(series_window(keys))
    return grid.select(
        *keys, "ts",
        F.coalesce(F.col("value"), earlier).alias("value"),
        (F.col("value").isNull() & earlier.isNotNull()).alias("filled"),
    )


def _neighbours(value: str, keys) -> tuple[Column, Column]:
    """Nearest known (time, value) at or before, and at or after, each row."""
    known = F.when(F.col(value).isNotNull(), F.struct(epoch_hours("ts").alias("t"), F.col(value).alias("v")))
    running = Window.unboundedPreceding, Window.currentRow
    before = F.last(known, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("ts").rowsBetween(*running)
    )
    # A descending running frame, not a following frame: the latter is quadratic.
    after = F.last(known, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(F.col("ts").desc()).rowsBetween(*running)
    )
    return before, after


def interpolate(df: DataFrame, value: str = "value", keys=("series_id",), method_col: str | None = None) -> DataFrame:
    """Fill NULLs of ``value`` on a grid by straight lines in time between known values.

    ``p + (n - p) * (t - tp) / (tn - tp)`` between known neighbours ``p`` and ``n``; after
    the last known value it repeats; before the first it stays NULL. Gap length is
    unlimited and known values never change.
    """
    before, after = _neighbours(value, keys)
    staged = df.select("*", before.alias("_p"), after.alias("_n"))
    t = epoch_hours("ts")
    p, n = F.col("_p"), F.col("_n")
    line = p.v + (n.v - p.v) * (t - p.t) / (n.t - p.t)
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(p.isNotNull() & n.isNotNull(), line)
        .when(p.isNotNull(), p.v)
    )
    out = staged.withColumn(value, filled)
    if method_col:
        how = (
            F.when(F.col("_p").isNotNull() & (F.col("_p.t") == t), F.lit("known"))
            .when(p.isNotNull() & n.isNotNull(), F.lit("linear"))
            .when(p.isNotNull(), F.lit("carried"))
            .otherwise(F.lit("missing"))
        )
        out = out.withColumn(method_col, how)
    return out.drop("_p", "_n")


def clean_series(
    hourly: DataFrame,
    weekly_fill: bool = True,
    period: int = SEASON,
    keys=("series_id",),
) -> DataFrame:
    """Hourly rows -> full grid -> week-ago fill -> linear interpolation, with provenance.

    ``hourly`` holds ``*keys, ts, value`` (value may be NULL). Output:
    ``*keys, ts, value, fill_method`` with fill_method ``observed``, ``seasonal``,
    ``linear``, ``carried`` or ``missing``.
    """
    grid = densify(hourly.select(*keys, "ts", "value"), keys=keys)
    if weekly_fill:
        earlier = F.lag("value", period).over(series_window(keys))
        grid = grid.select(
            *keys, "ts",
            F.coalesce(F.col("value"), earlier).alias("value"),
            F.when(F.col("value").isNotNull(), F.lit("observed"))
            .when(earlier.isNotNull(), F.lit("seasonal"))
            .alias("_source"),
        )
    else:
        grid = grid.select(
            *keys, "ts", "value",
            F.when(F.col("value").isNotNull(), F.lit("observed")).alias("_source"),
        )
    filled = interpolate(grid, keys=keys, method_col="_how")
    return filled.select(
        *keys, "ts", "value",
        F.coalesce(F.col("_source"), F.col("_how")).alias("fill_method"),
    )
