"""Tree-model features over each series' hourly grid.

All lags and rolling frames count grid rows, which on a gap-free grid are hours. They
share one window specification, so Spark computes them after a single shuffle and sort.
Rolling frames end one row before the current hour, so a row never sees its own value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import calendar as cal
from wattline.operators.grid import densify, series_window

LAGS = (24, 48, 72, 168, 336)
ROLLING_MEANS = (("rolling_24h", 24), ("rolling_7d", 168))
ROLLING_STDS = (("rolling_24h_std", 24),)
LAG_DIFFS = (("diff_24_48", 24, 48), ("diff_24_168", 24, 168))

# The 19 model inputs, in the order the models see them.
FEATURES = (
    "hour_sin", "hour_cos", "month_sin", "month_cos", "dow_sin", "dow_cos",
    "day_of_year", "is_weekend", "is_holiday",
    "lag_24", "lag_48", "lag_72", "lag_168", "lag_336",
    "rolling_24h", "rolling_7d", "rolling_24h_std",
    "diff_24_48", "diff_24_168",
)
TARGET = "value"
# Training rows end before 2025-01-01 00:00 Paris time.
SPLIT_AT = dt.datetime(2025, 1, 1)


def lag_columns(lags=LAGS, keys=("series_id",)) -> dict[str, Column]:
    w = series_window(keys)
    return {f"lag_{n}": F.lag("value", n).over(w) for n in lags}


def rolling_columns(means=ROLLING_MEANS, stds=ROLLING_STDS, keys=("series_id",)) -> dict[str, Column]:
    """Trailing means and sample deviations of the previous n rows; NULL unless all n are known."""
    out = {}
    for name, n in means:
        frame = series_window(keys).rowsBetween(-n, -1)
        out[name] = F.when(F.count("value").over(frame) == n, F.avg("value").over(frame))
    for name, n in stds:
        frame = series_window(keys).rowsBetween(-n, -1)
        out[name] = F.when(F.count("value").over(frame) == n, F.stddev_samp("value").over(frame))
    return out


def diff_columns(diffs=LAG_DIFFS) -> dict[str, Column]:
    return {name: F.col(f"lag_{a}") - F.col(f"lag_{b}") for name, a, b in diffs}


def calendar_columns(tz: str = cal.LOCAL_TZ, local: Column | None = None) -> dict[str, Column]:
    return cal.calendar_parts("ts", tz, local)


def cyclic_columns(tz: str = cal.LOCAL_TZ, local: Column | None = None) -> dict[str, Column]:
    parts = cal.calendar_parts("ts", tz, local)
    out = {}
    for name, part, period in (("hour", parts["hour"], 24), ("month", parts["month"], 12), ("dow", parts["dow"], 7)):
        out[f"{name}_sin"], out[f"{name}_cos"] = cal.cyclic(part, period)
    return out


def holiday_columns(tz: str = cal.LOCAL_TZ, local: Column | None = None) -> dict[str, Column]:
    day = cal.local_date("ts", tz) if local is None else F.to_date(local)
    return {"local_date": day, "is_holiday": cal.is_holiday(day)}


def add_lags(grid: DataFrame, lags=LAGS, keys=("series_id",)) -> DataFrame:
    return grid.select("*", *[c.alias(n) for n, c in lag_columns(lags, keys).items()])


def add_rolling(grid: DataFrame, keys=("series_id",)) -> DataFrame:
    return grid.select("*", *[c.alias(n) for n, c in rolling_columns(keys=keys).items()])


WINDOWED = ("lag_24", "lag_48", "lag_72", "lag_168", "lag_336", "rolling_24h", "rolling_7d", "rolling_24h_std")


def _windowed(history: DataFrame, keys) -> DataFrame:
    grid = densify(history.select(*keys, "ts", "value"), keys=keys)
    return grid.select(
        *keys, "ts", "value",
        *[c.alias(n) for n, c in lag_columns(keys=keys).items()],
        *[c.alias(n) for n, c in rolling_columns(keys=keys).items()],
    )


def _with_derived(windowed: DataFrame, tz: str, keys) -> DataFrame:
    """Calendar, cyclic, holiday and difference features from one local-time conversion."""
    staged = windowed.withColumn("_local", cal.local_time("ts", tz))
    local = F.col("_local")
    derived = {
        **cyclic_columns(tz, local), **calendar_columns(tz, local), **holiday_columns(tz, local), **diff_columns(),
    }
    return staged.select(*keys, "ts", "value", *[derived[n].alias(n) if n in derived else F.col(n) for n in FEATURES])


def feature_table(history: DataFrame, tz: str = cal.LOCAL_TZ, keys=("series_id",)) -> DataFrame:
    """Grid of each stored series with the target and all 19 features, incomplete rows kept."""
    return _with_derived(_windowed(history, keys), tz, keys)


def build_features(history: DataFrame, tz: str = cal.LOCAL_TZ, keys=("series_id",)) -> DataFrame:
    """One row per series and hour with the target and every feature present.

    Only the target and the windowed features can be NULL, so incomplete rows are
    dropped before the calendar features are derived for the rows that remain.
    """
    complete = _windowed(history, keys).dropna(subset=[TARGET, *WINDOWED])
    return _with_derived(complete, tz, keys)


def split_instant(at: dt.datetime = SPLIT_AT, tz: str = cal.LOCAL_TZ) -> Column:
    """The UTC instant of local midnight ``at`` in ``tz``, whatever zone the Python process is in."""
    return F.to_utc_timestamp(F.lit(at.isoformat(" ")).cast("timestamp"), tz)


def time_split(features: DataFrame, at: dt.datetime = SPLIT_AT, tz: str = cal.LOCAL_TZ) -> DataFrame:
    """Adds ``part``: 'train' before the local cut, 'test' from it on."""
    return features.withColumn(
        "part", F.when(F.col("ts") < split_instant(at, tz), F.lit("train")).otherwise(F.lit("test"))
    )


def expanding_folds(train: DataFrame, n_splits: int = 5, keys=("series_id",)) -> DataFrame:
    """Time-ordered folds per series: with n rows and t = n div (n_splits + 1), fold k
    validates the t rows from position n - (n_splits - k) * t and trains on all before.

    Output: ``*keys, fold, ts, role``. Series with fewer than ``n_splits + 1`` rows get none.
    """
    w = series_window(keys)
    ranked = train.select(
        *keys, "ts",
        (F.row_number().over(w) - 1).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"),
    )
    t = F.floor(F.col("_n") / F.lit(n_splits + 1))
    folds = ranked.withColumn("_t", t).filter(F.col("_t") > 0).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("fold")
    )
    start = F.col("_n") - (F.lit(n_splits) - F.col("fold")) * F.col("_t")
    role = (
        F.when(F.col("_pos") < start, F.lit("train"))
        .when(F.col("_pos") < start + F.col("_t"), F.lit("validate"))
    )
    return folds.select(*keys, F.col("fold").cast("int").alias("fold"), "ts", role.alias("role")).filter(
        F.col("role").isNotNull()
    )


def assemble_arrays(features: DataFrame, names=FEATURES, target: str = TARGET) -> DataFrame:
    """``features`` as an ordered array of doubles and ``label`` from the target."""
    return features.select(
        "*",
        F.array(*[F.col(n).cast("double") for n in names]).alias("features_array"),
        F.col(target).alias("label"),
    )
