"""Grid, week-ago fill, interpolation and features for series of any length.

The per-series operators in :mod:`wattline.operators.grid` and
:mod:`wattline.operators.features` hold one whole series in one task, which suits series
bounded by their time span. These variants partition by ``(series_id, block)``, where a
block is ``block_hours`` of time, so no task ever holds more than one block of one series:

- the grid fills gaps inside a block with ``lead``; a block's last row takes the first
  stored hour of the next non-empty block from a per-block summary table;
- lags and rolling frames see a halo, the last ``HALO`` grid hours of the previous block
  copied into the next, so every lookback of up to 336 rows is inside the partition;
- interpolation takes its neighbours inside the block, or else the last (first) known
  value of earlier (later) blocks from the summary table, so gaps of any length work.

Summary tables hold one row per series and block; the windows over them are per series
but see only ``span / block_hours`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import epoch_hours, one_hour
from wattline.operators import features as feat

HALO = 336
BLOCK_HOURS = 24 * 30


def block_of(ts: str | Column, block_hours: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(block_hours * 3_600_000_000)).cast("long")


def block_start(block: Column, block_hours: int) -> Column:
    return F.timestamp_micros(block * F.lit(block_hours * 3_600_000_000))


def densify(df: DataFrame, block_hours: int = BLOCK_HOURS, value_col: str = "value",
            flag_col: str = "stored") -> DataFrame:
    """As :func:`wattline.operators.grid.densify`, partitioned by series and time block."""
    rows = df.select("series_id", "ts", value_col, block_of("ts", block_hours).alias("_b"))
    summary = rows.groupBy("series_id", "_b").agg(F.min("ts").alias("_lo"))
    following = summary.select(
        "series_id", "_b", F.lead("_lo").over(Window.partitionBy("series_id").orderBy("_b")).alias("_next_lo")
    )
    inside = Window.partitionBy("series_id", "_b").orderBy("ts")
    linked = rows.join(following, ["series_id", "_b"]).select(
        "series_id", "ts", value_col, F.coalesce(F.lead("ts").over(inside), F.col("_next_lo")).alias("_next")
    )
    stop = F.greatest(F.coalesce(F.col("_next") - one_hour(), F.col("ts")), F.col("ts"))
    spans = linked.select(
        "series_id", value_col, F.posexplode(F.sequence(F.col("ts"), stop, one_hour())).alias("_i", "_t")
    )
    return spans.select(
        "series_id", F.col("_t").alias("ts"),
        F.when(F.col("_i") == 0, F.col(value_col)).alias(value_col),
        (F.col("_i") == 0).alias(flag_col),
    )


def with_halo(grid: DataFrame, block_hours: int = BLOCK_HOURS, halo: int = HALO) -> DataFrame:
    """Each grid row in its own block, plus a copy in the next block when it lies in the
    last ``halo`` hours of its block. Adds ``_pb`` (partition block) and ``_halo``."""
    if block_hours < halo:
        raise ValueError("block_hours must be at least the halo")
    b = block_of("ts", block_hours)
    near_end = F.col("ts") >= F.timestamp_add("HOUR", F.lit(-halo), block_start(b + 1, block_hours))
    copies = F.when(near_end, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return grid.select("*", b.alias("_own"), F.explode(copies).alias("_halo")).withColumn(
        "_pb", F.col("_own") + F.col("_halo").cast("long")
    ).drop("_own")


def _block_window():
    return Window.partitionBy("series_id", "_pb").orderBy("ts")


def lag_and_rolling(grid: DataFrame, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Grid rows with the five lags and three rolling features, computed per block."""
    w = _block_window()
    haloed = with_halo(grid.select("series_id", "ts", "value"), block_hours)
    cols = {f"lag_{n}": F.lag("value", n).over(w) for n in feat.LAGS}
    for name, n in feat.ROLLING_MEANS:
        frame = w.rowsBetween(-n, -1)
        cols[name] = F.when(F.count("value").over(frame) == n, F.avg("value").over(frame))
    for name, n in feat.ROLLING_STDS:
        frame = w.rowsBetween(-n, -1)
        cols[name] = F.when(F.count("value").over(frame) == n, F.stddev_samp("value").over(frame))
    return haloed.select("series_id", "ts", "value", "_halo", *[c.alias(n) for n, c in cols.items()]).filter(
        ~F.col("_halo")
    ).drop("_halo")


def build_features(history: DataFrame, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """As :func:`wattline.operators.features.build_features`, for series of any length."""
    windowed = lag_and_rolling(densify(history.select("series_id", "ts", "value"), block_hours), block_hours)
    complete = windowed.dropna(subset=[feat.TARGET, *feat.WINDOWED])
    return feat._with_derived(complete, feat.cal.LOCAL_TZ, ("series_id",))


def seasonal_fill(grid: DataFrame, block_hours: int = BLOCK_HOURS, period: int = 168) -> DataFrame:
    """``series_id, ts, value, filled``: one pass of 'same hour last week', per block."""
    w = _block_window()
    earlier = F.lag("value", period).over(w)
    haloed = with_halo(grid.select("series_id", "ts", "value"), block_hours, max(period, 1))
    return haloed.select(
        "series_id", "ts", "_halo",
        F.coalesce(F.col("value"), earlier).alias("value"),
        (F.col("value").isNull() & earlier.isNotNull()).alias("filled"),
    ).filter(~F.col("_halo")).drop("_halo")


def interpolate(grid: DataFrame, block_hours: int = BLOCK_HOURS, value: str = "value") -> DataFrame:
    """As :func:`wattline.operators.grid.interpolate` (with ``fill`` = known, linear,
    carried or missing), with neighbours across blocks taken from per-block summaries."""
    t = epoch_hours("ts")
    known = F.when(F.col(value).isNotNull(), F.struct(t.alias("t"), F.col(value).alias("v")))
    rows = grid.withColumn("_b", block_of("ts", block_hours))
    summary = rows.groupBy("series_id", "_b").agg(
        F.max_by(known, F.when(known.isNotNull(), F.col("ts"))).alias("_last"),
        F.min_by(known, F.when(known.isNotNull(), F.col("ts"))).alias("_first"),
    )
    per_series = Window.partitionBy("series_id").orderBy("_b")
    back = Window.partitionBy("series_id").orderBy(F.col("_b").desc())
    bridges = summary.select(
        "series_id", "_b",
        F.last("_last", ignorenulls=True).over(per_series.rowsBetween(Window.unboundedPreceding, -1)).alias("_pb_prev"),
        F.last("_first", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("_pb_next"),
    )
    inside = Window.partitionBy("series_id", "_b").orderBy("ts")
    inside_back = Window.partitionBy("series_id", "_b").orderBy(F.col("ts").desc())
    running = (Window.unboundedPreceding, Window.currentRow)
    staged = rows.join(bridges, ["series_id", "_b"]).select(
        "*",
        F.coalesce(F.last(known, ignorenulls=True).over(inside.rowsBetween(*running)), F.col("_pb_prev")).alias("_p"),
        F.coalesce(F.last(known, ignorenulls=True).over(inside_back.rowsBetween(*running)), F.col("_pb_next")).alias("_n"),
    )
    p, n = F.col("_p"), F.col("_n")
    line = p.v + (n.v - p.v) * (t - p.t) / (n.t - p.t)
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(p.isNotNull() & n.isNotNull(), line)
        .when(p.isNotNull(), p.v)
    )
    how = (
        F.when(F.col(value).isNotNull(), F.lit("known"))
        .when(p.isNotNull() & n.isNotNull(), F.lit("linear"))
        .when(p.isNotNull(), F.lit("carried"))
        .otherwise(F.lit("missing"))
    )
    keep = [c for c in grid.columns if c != value]
    return staged.select(*keep, filled.alias(value), how.alias("fill"))


def clean_series(hourly: DataFrame, block_hours: int = BLOCK_HOURS, weekly_fill: bool = True) -> DataFrame:
    """As :func:`wattline.operators.grid.clean_series`, for series of any length."""
    g = densify(hourly.select("series_id", "ts", "value"), block_hours)
    if weekly_fill:
        filled = seasonal_fill(g, block_hours).select(
            "series_id", "ts", "value",
            F.when(~F.col("filled") & F.col("value").isNotNull(), F.lit("observed"))
            .when(F.col("filled"), F.lit("seasonal")).alias("_source"),
        )
    else:
        filled = g.select(
            "series_id", "ts", "value",
            F.when(F.col("value").isNotNull(), F.lit("observed")).alias("_source"),
        )
    out = interpolate(filled, block_hours)
    return out.select("series_id", "ts", "value", F.coalesce("_source", "fill").alias("fill_method"))
