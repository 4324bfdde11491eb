"""Seasonal-naive forecasts, backtests over past origins, and user-supplied forecasters.

A forecast is anchored at a series' last context hour ``L``. Its context is the 168
hours ending at ``L``; it is used only when all 168 hours are stored with values. Step
``k`` (1..48) predicts ``L + k h`` by the value at ``L + k h - 168 h``; the 10% and 90%
bounds add the spread of the context's 24-hour differences around their median.

Contexts are cut from bounded stretches of a series, whatever its length or the number of
origins. Stored hours move to their stretch once or twice, not once for every context that
they are in, and the stretches spread evenly over the cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTEXT = 168
HORIZON = 48
SEASON = 168
DIFF_LAG = 24
QUANTILES = (0.1, 0.5, 0.9)
MODEL_NAME = "seasonal-naive"
HORIZON_LABEL = "H+48"
HOUR_US = 3_600_000_000


def context_rows(history: DataFrame, anchors: DataFrame, context: int = CONTEXT) -> DataFrame:
    """Stored rows of each anchor's context: ``series_id, origin, i, ts, value``.

    ``anchors`` holds ``series_id, origin, last_ts``; ``i`` counts hours back from
    ``last_ts`` (0 is the last context hour). Absent hours simply have no row.
    """
    keys = anchors.select(
        "series_id", "origin", "last_ts", F.explode(F.sequence(F.lit(0), F.lit(context - 1))).alias("i")
    ).withColumn("ts", F.timestamp_add("HOUR", -F.col("i"), F.col("last_ts")))
    return keys.join(history.select("series_id", "ts", "value"), ["series_id", "ts"])


def _contexts(history: DataFrame, anchors: DataFrame, context: int) -> DataFrame:
    """Each anchor with ``rows``, its context's stored hours as an array of ``(at, value)``, the oldest first.

    Hours and anchors meet in stretches of a series twice as long as a context. Hours late in a
    stretch are in the next one too, so that every context lies whole in the stretch of its anchor.
    """
    at, last = F.unix_micros("ts"), F.unix_micros("last_ts")

    def stretch(at: Column) -> Column:
        return F.floor(at / F.lit(2 * context * HOUR_US))

    stored = history.filter(F.col("series_id").isNotNull() & F.col("ts").isNotNull()).select(
        "series_id", F.explode(F.sequence(stretch(at), stretch(at + F.lit((context - 1) * HOUR_US)))).alias("stretch"),
        F.struct(at.alias("at"), "value").alias("hour"),
    )
    wanted = anchors.select("series_id", stretch(last).alias("stretch"), F.struct("origin", "last_ts").alias("anchor"))
    # Lists built before the move would have each task sort all that it reads, and so would few large parts after it.
    parts = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moved = stored.unionByName(wanted, allowMissingColumns=True).repartition(parts, "series_id", "stretch")
    met = moved.groupBy("series_id", "stretch").agg(
        F.sort_array(F.collect_list("hour")).alias("hours"), F.collect_list("anchor").alias("anchors")
    )
    return met.select("series_id", "hours", F.inline("anchors")).select(
        "series_id", "origin", "last_ts",
        F.filter("hours", lambda h: (last - h["at"]).between(0, (context - 1) * HOUR_US) & ((last - h["at"]) % HOUR_US == 0))
        .alias("rows"),
    )


def _quantile(ordered: Column, size: int, q: float) -> Column:
    """The ``q`` quantile of a sorted array of ``size`` values, on a straight line between neighbours."""
    place = (size - 1) * q
    low, high = ordered[int(place)], ordered[min(int(place) + 1, size - 1)]
    between = F.lit(int(place) + 1 - place) * low + F.lit(place - int(place)) * high
    return F.when((low == high) | F.lit(place == int(place)), low).otherwise(between)


def seasonal_naive(
    history: DataFrame,
    anchors: DataFrame,
    context: int = CONTEXT,
    horizon: int = HORIZON,
    quantiles=QUANTILES,
) -> tuple[DataFrame, DataFrame]:
    """Forecast rows and skipped anchors for every ``(series_id, origin, last_ts)``.

    Forecasts: ``series_id, origin, step, ts, predicted_value, q10, q50, q90``.
    Skipped: ``series_id, origin, last_ts, present, known, reason``.
    """
    values = F.col("rows.value")
    seen = _contexts(history, anchors, context).select(
        "*", F.size("rows").cast("long").alias("present"), F.size(F.array_compact(values)).cast("long").alias("known")
    )
    diffs = context - DIFF_LAG
    later, earlier = F.slice(values, DIFF_LAG + 1, diffs), F.slice(values, 1, diffs)
    back = F.unix_micros("last_ts") - F.col("at")
    lo, mid, hi = (_quantile(F.col("diffs"), diffs, q) for q in quantiles)
    forecasts = seen.filter((F.col("present") == context) & (F.col("known") == context)).select(
        "series_id", "origin", "last_ts", "rows",
        F.sort_array(F.zip_with(later, earlier, lambda a, b: a - b)).alias("diffs"),
    ).select(
        "series_id", "origin", "last_ts", lo.alias("lo"), mid.alias("mid"), hi.alias("hi"),
        F.inline(F.slice("rows", 1, horizon)),
    ).select(
        "series_id", "origin",
        (F.lit(SEASON) - back / F.lit(HOUR_US)).cast("int").alias("step"),
        F.timestamp_micros(F.col("at") + F.lit(SEASON * HOUR_US)).alias("ts"),
        F.col("value").alias("predicted_value"),
        (F.col("value") + F.col("lo") - F.col("mid")).alias("q10"),
        F.col("value").alias("q50"),
        (F.col("value") + F.col("hi") - F.col("mid")).alias("q90"),
    )
    skipped = seen.filter((F.col("present") < context) | (F.col("known") < context)).select(
        "series_id", "origin", "last_ts", "present", "known",
        F.when(F.col("present") < context, F.lit(f"context is not {context} consecutive stored hours"))
        .otherwise(F.lit("context holds a NULL value")).alias("reason"),
    )
    return forecasts, skipped


def latest_anchors(history: DataFrame) -> DataFrame:
    """One anchor per series at its latest stored hour."""
    return history.groupBy("series_id").agg(F.max("ts").alias("last_ts")).withColumn("origin", F.col("last_ts"))


def backtest_anchors(history: DataFrame, first_origin: Column, end: Column, every_hours: int = 48) -> DataFrame:
    """Anchors for origins ``first_origin + every_hours * j`` up to ``end``.

    For each origin the anchor is the series' last stored hour at or before it. Only the last
    row before each origin can be one, so the others go first. Each row left hands out the
    origins between itself and the next one, with no join between rows and origins.
    """
    step = every_hours * HOUR_US
    w = Window.partitionBy("series_id").orderBy("ts")
    o0, e = F.unix_micros(first_origin), F.unix_micros(end)
    t = F.unix_micros("ts")
    following = F.greatest(F.ceil((t - o0) / F.lit(step)), F.lit(0)).cast("long")
    last = history.filter("ts is not null").groupBy("series_id", following.alias("_following")).agg(F.max("ts").alias("ts"))
    rows = last.select("series_id", "ts").unionByName(history.filter("ts is null").select("series_id", "ts"))
    marked = rows.select("series_id", "ts", F.lead("ts").over(w).alias("_next"))
    until = F.least(F.coalesce(F.unix_micros("_next") - 1, e), e)
    j_hi = F.floor((until - o0) / F.lit(step)).cast("long")
    spans = marked.select("series_id", "ts", following.alias("_lo"), j_hi.alias("_hi")).filter(
        F.col("_lo") <= F.col("_hi")
    )
    return spans.select(
        "series_id", F.col("ts").alias("last_ts"), F.explode(F.sequence("_lo", "_hi")).alias("_j")
    ).select(
        "series_id", F.timestamp_micros(o0 + F.col("_j") * F.lit(step)).alias("origin"), "last_ts"
    )


def prediction_rows(forecasts: DataFrame, run_at: Column, model_name: str = MODEL_NAME) -> DataFrame:
    """Forecast rows shaped for the predictions table."""
    return forecasts.select(
        "series_id", "ts", "predicted_value", "q10", "q90",
        F.lit(model_name).alias("model_name"), F.lit(HORIZON_LABEL).alias("horizon"),
        F.col("step").cast("int").alias("step"), run_at.alias("prediction_date"),
    )


# ---- user-supplied forecasters -------------------------------------------------------

FORECAST_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("predicted_value", T.DoubleType()),
    T.StructField("q10", T.DoubleType()),
    T.StructField("q50", T.DoubleType()),
    T.StructField("q90", T.DoubleType()),
    T.StructField("model_name", T.StringType()),
])


class SeasonalNaiveForecaster:
    """A forecaster with the supplied-model interface, computed in pandas.

    ``predict(context, horizon, quantiles)`` takes one series' context sorted by ``ts``
    (columns ``ts, value``) and returns ``ts, predicted_value, q10, q50, q90``.
    It mirrors :func:`seasonal_naive`, so the two paths check each other.
    """

    name = MODEL_NAME

    def predict(self, context: pd.DataFrame, horizon: int, quantiles) -> pd.DataFrame:
        values = context["value"].to_numpy(dtype=float)
        last = context["ts"].iloc[-1]
        steps = np.arange(1, horizon + 1)
        point = values[len(values) - SEASON + steps - 1]
        diffs = values[DIFF_LAG:] - values[:-DIFF_LAG]
        q = np.quantile(diffs, quantiles)
        return pd.DataFrame({
            "ts": [last + pd.Timedelta(hours=int(k)) for k in steps],
            "predicted_value": point,
            "q10": point + q[0] - q[1],
            "q50": point,
            "q90": point + q[2] - q[1],
        })


_LOADED: dict[str, object] = {}


def _load_once(token: str, factory: Callable[[], object]):
    """One model instance per Python worker and forecast call, however many series it serves."""
    if token not in _LOADED:
        _LOADED.clear()
        _LOADED[token] = factory()
    return _LOADED[token]


def supplied_forecast(
    contexts: DataFrame,
    factory: Callable[[], object] = SeasonalNaiveForecaster,
    context: int = CONTEXT,
    horizon: int = HORIZON,
    quantiles=QUANTILES,
) -> DataFrame:
    """Run a user-supplied forecaster on each series' context rows (``series_id, ts, value``).

    Series whose context is short, has a gap or holds a NULL are skipped, as for the
    native model. Each group is one series' context (at most ``context`` rows), moved to
    the Python worker as an Arrow batch.
    """

    token = uuid.uuid4().hex

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        ts = pd.to_datetime(pdf["ts"])
        complete = (
            len(pdf) == context
            and pdf["value"].notna().all()
            and (ts.iloc[-1] - ts.iloc[0]) == pd.Timedelta(hours=context - 1)
        )
        if not complete:
            return pd.DataFrame(columns=[f.name for f in FORECAST_SCHEMA.fields])
        model = _load_once(token, factory)
        out = model.predict(pdf.assign(ts=ts)[["ts", "value"]].reset_index(drop=True), horizon, list(quantiles))
        out.insert(0, "series_id", pdf["series_id"].iloc[0])
        out.insert(1, "step", np.arange(1, horizon + 1, dtype="int32"))
        out["model_name"] = getattr(model, "name", type(model).__name__)
        return out[[f.name for f in FORECAST_SCHEMA.fields]]

    return contexts.select("series_id", "ts", "value").groupBy("series_id").applyInPandas(run, FORECAST_SCHEMA)


def default_backtest_origins(history: DataFrame) -> tuple[Column, Column]:
    """First origin one week after the earliest stored day, last at the latest stored hour."""
    from wattline.sources.tables import scalar_instant

    first = scalar_instant(history, how="min")
    return F.timestamp_add("DAY", F.lit(7), F.date_trunc("day", first)), scalar_instant(history)
