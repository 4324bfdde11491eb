"""One linear forecaster for all series, learned from their history by least absolute errors.

An origin is an hour with 168 known hours up to it, its context. Everything is measured in units of the context's mean
absolute value, so that series of any size share the weights. For each of the 48 steps after the origin the model predicts
how far the value will be from the one a week before. With all weights 0 it repeats last week.

The weights follow from a few passes over the examples. In each, every task adds up products of its inputs, a table whose
size depends on the model alone, and only these sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import calendar as cal
from wattline.functions.columns import nan_to_null
from wattline.operators.forecast import CONTEXT, HORIZON, context_rows, latest_anchors
from wattline.sources.ledger import Ledger

DAY = 24
STEPS = np.arange(1, HORIZON + 1)
# Origins are turned into inputs so many at a time, about 15 KB each.
SLICE = 1_000

INPUTS = (
    *[f"same_hour_{7 - k}_days_before" for k in range(1, 7)],
    *[f"mean_of_day_{k}" for k in range(1, 7)],
    "last_change", "change_before", "hour_earlier", "hour_later", "mean",
    *[f"weekday_{d}" for d in range(7)],
    "holiday", "holiday_last_week", "holiday_as_sunday", "holiday_last_week_as_recent",
    *[f"recent_on_weekday_{d}" for d in range(7)],
    "year_sin", "year_cos",
)


@dataclass(frozen=True)
class LinearParams:
    """``passes`` over the examples; ``ridge`` draws the weights towards last week's value; errors below ``floor`` count alike."""

    passes: int = 12
    ridge: float = 1e-4
    floor: float = 1e-3


@dataclass(frozen=True)
class LinearForecaster:
    """``weights``: a row for each step, a column for each of ``INPUTS``; ``low`` and ``high``: error quantiles of each step."""

    weights: np.ndarray
    low: np.ndarray
    high: np.ndarray
    params: LinearParams = LinearParams()

    def save(self, tables: Ledger, run: str, **changes) -> None:
        """Publish the model as the tables ``model_weights`` and ``model_bands`` and its parameters as the run's note.

        ``changes`` to other tables appear with it. A stop before the end leaves the model saved last.
        """
        spark = tables.spark
        weights = [(int(s), name, float(w)) for s, row in zip(STEPS, self.weights) for name, w in zip(INPUTS, row)]
        bands = [(int(s), float(a), float(b)) for s, a, b in zip(STEPS, self.low, self.high)]
        model = {"model_weights": spark.createDataFrame(weights, "step int, input string, weight double").coalesce(1),
                 "model_bands": spark.createDataFrame(bands, "step int, low double, high double").coalesce(1)}
        tables.publish(run, note={"linear_forecaster": asdict(self.params)}, anew=model | changes.pop("anew", {}), **changes)

    @classmethod
    def load(cls, tables: Ledger) -> LinearForecaster:
        held = {(r.step, r.input): r.weight for r in tables.read("model_weights").collect()}
        bands = sorted(tables.read("model_bands").collect())
        return cls(np.array([[held[s, name] for name in INPUTS] for s in STEPS.tolist()]), np.array([b.low for b in bands]),
                   np.array([b.high for b in bands]), LinearParams(**tables.note()["linear_forecaster"]))


def _times(origin: Column) -> dict[str, Column]:
    """What the inputs need to know of the time of an origin: local hour, weekday, day of the year and holidays around it."""
    local = cal.local_time(origin)
    day = F.to_date(local)
    return {"hour": F.hour(local), "weekday": F.weekday(local), "day_of_year": F.dayofyear(local),
            "holidays": F.array(*[cal.is_holiday(F.date_add(day, k)) for k in range(-7, 3)])}


def _usable(context: Column) -> Column:
    return F.forall(context, lambda x: x.isNotNull()) & F.exists(context, lambda x: x != 0)


def examples(history: DataFrame) -> DataFrame:
    """``series_id, origin, context, targets`` and the origin's times, for every usable origin at 00:00 UTC.

    History is cut into days that end at midnight, that hour included. A context is seven whole days and the targets are the
    next two, so each stored hour moves once, as part of its day. Unknown targets are NULL.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)) - 1
    slots = history.filter("minute(ts) = 0 and second(ts) = 0").select(
        "series_id", F.floor(hour / DAY).alias("day"), F.pmod(hour, F.lit(DAY)).alias("slot"), nan_to_null("value").alias("value"))
    days = slots.groupBy("series_id", "day").agg(
        F.array(*[F.max(F.when(F.col("slot") == i, F.col("value"))) for i in range(DAY)]).alias("hours"))
    order = Window.partitionBy("series_id").orderBy("day")
    near = {k: F.first("hours").over(order.rangeBetween(k, k)) for k in (*range(-6, 0), 1, 2)}
    unknown = F.array_repeat(F.lit(None).cast("double"), DAY)
    origins = days.select(
        "series_id", F.timestamp_seconds((F.col("day") + 1) * 86_400).alias("origin"),
        F.flatten(F.array(*[near[k] for k in range(-6, 0)], F.col("hours"))).alias("context"),
        F.flatten(F.array(*[F.coalesce(near[k], unknown) for k in (1, 2)])).alias("targets"))
    return origins.filter(F.col("context").isNotNull() & _usable(F.col("context"))).withColumns(_times(F.col("origin")))


def latest_contexts(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contexts up to each series' latest stored hour, as in :func:`examples`, and ``series_id, last_ts, reason`` of unusable ones."""
    anchors = latest_anchors(history)
    hours = context_rows(history.withColumn("value", nan_to_null("value")), anchors)
    hours = hours.groupBy("series_id", "origin", "i").agg(F.max("value").alias("value"))
    found = hours.groupBy("series_id", "origin").agg(F.sort_array(F.collect_list(F.struct((-F.col("i")).alias("at"), "value"))).alias("hours"))
    found = found.withColumn("context", F.col("hours.value")).drop("hours")
    reason = (F.when(F.size("context") < CONTEXT, f"context is not {CONTEXT} consecutive stored hours")
              .when(F.exists("context", lambda x: x.isNull()), "context holds a NULL value")
              .when(~_usable(F.col("context")), "context holds only zeros"))
    found = found.withColumn("reason", reason)
    usable = found.filter("reason is null").drop("reason").withColumns(_times(F.col("origin")))
    return usable, found.filter("reason is not null").select("series_id", F.col("origin").alias("last_ts"), "reason")


def inputs(context: np.ndarray, hour: np.ndarray, weekday: np.ndarray, day_of_year: np.ndarray, holidays: np.ndarray) -> np.ndarray:
    """The inputs of each origin and step, for contexts in their own units."""
    rows, at = np.arange(len(context))[:, None], STEPS - 1
    later = (hour[:, None] + STEPS) // DAY  # days from the origin's to the target's
    day = (weekday[:, None] + later) % 7
    last_week = context[:, at]
    same_hour = [context[:, np.minimum(at + DAY * k, CONTEXT - 1)] - last_week for k in range(1, 7)]
    same_hour[5] = np.where(at < DAY, same_hour[5], 0.0)  # yesterday's value is not known for the second day
    recent = np.where(at < DAY, same_hour[5], same_hour[4])
    means = context.reshape(-1, 7, DAY).mean(axis=2)
    every = np.ones_like(last_week)
    today, week_before = holidays[rows, later + 7], holidays[rows, later]
    sunday = context[rows, at + DAY * np.minimum((6 - day) % 7, 5)] - last_week
    angle = 2 * np.pi * day_of_year[:, None] / 365.25
    return np.stack([
        *same_hour,
        *[(means[:, k] - means[:, 0])[:, None] * every for k in range(1, 7)],
        *[(context[:, -k] - context[:, -k - DAY])[:, None] * every for k in (1, 2)],
        context[:, np.maximum(at - 1, 0)] - last_week, context[:, at + 1] - last_week, context.mean(axis=1)[:, None] - last_week,
        *[(day == d) * 1.0 for d in range(7)],
        today, week_before, today * sunday, week_before * recent,
        *[(day == d) * recent for d in range(7)],
        np.sin(angle) * every, np.cos(angle) * every,
    ], axis=2)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, their scale, last week's values and inputs in that scale), some rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            part = batch.slice(start, SLICE)
            context = np.asarray(part.column("context").flatten(), float).reshape(len(part), CONTEXT)
            scale = np.abs(context).mean(axis=1)
            context = context / scale[:, None]
            times = [np.asarray(part.column(c)) for c in ("hour", "weekday", "day_of_year")]
            holidays = np.asarray(part.column("holidays").flatten(), float).reshape(len(part), -1)
            yield part, scale, context[:, : HORIZON], inputs(context, *times, holidays)


def _targets(part: pa.RecordBatch, scale: np.ndarray) -> np.ndarray:
    """Targets in their context's scale; NaN where unknown."""
    return part.column("targets").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(part), HORIZON) / scale[:, None]


def _improved(train: DataFrame, weights: np.ndarray, params: LinearParams) -> np.ndarray:
    """Weights with smaller absolute errors: least squares in which each example counts by one over its present error."""
    size = len(INPUTS)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((HORIZON, size, size + 1))
        for part, scale, last_week, x in _read(batches):
            change = _targets(part, scale) - last_week
            error = np.abs(change - np.einsum("nsp,sp->ns", x, weights))
            counts = np.where(np.isfinite(error), 1 / np.maximum(error, params.floor), 0.0)
            x, change = x.transpose(1, 2, 0), np.nan_to_num(change).T
            weighted = x * counts.T[:, None, :]
            total[:, :, :size] += weighted @ x.transpose(0, 2, 1)
            total[:, :, size] += (weighted @ change[:, :, None])[:, :, 0]
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(STEPS, pa.int32()), pa.array([t.tobytes() for t in total])], names=["step", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for step, sums in zip(batch.column("step").to_pylist(), batch.column("sums").to_pylist()):
                total[step] = total.get(step, 0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], names=["step", "sums"])

    schema, better = "step int, sums binary", np.zeros_like(weights)
    for step, sums in train.mapInArrow(products, schema).repartition("step").mapInArrow(added, schema).collect():
        sums = np.frombuffer(sums).reshape(size, size + 1)
        pull = params.ridge * np.trace(sums[:, :size]) / size
        better[step - 1] = np.linalg.solve(sums[:, :size] + (pull + 1e-12) * np.eye(size), sums[:, size])
    return better


def errors(rows: DataFrame, model: LinearForecaster) -> DataFrame:
    """``series_id, origin, step, error, naive_error`` for every known target: value less prediction in the context's scale."""
    weights = model.weights

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scale, last_week, x in _read(batches):
            naive = _targets(part, scale) - last_week
            row, step = np.nonzero(~np.isnan(naive))
            error = naive - np.einsum("nsp,sp->ns", x, weights)
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c).take(pa.array(row)) for c in ("series_id", "origin")], pa.array(step + 1, pa.int32()),
                 pa.array(error[row, step]), pa.array(naive[row, step])], names=["series_id", "origin", "step", "error", "naive_error"])

    return rows.mapInArrow(compare, "series_id string, origin timestamp, step int, error double, naive_error double")


def fit(train: DataFrame, params: LinearParams = LinearParams()) -> LinearForecaster | None:
    """The forecaster learned from the known targets of ``train``; None if there are none.

    A step that does no better than last week's value on the examples keeps to that value.
    """
    weights, none = np.zeros((HORIZON, len(INPUTS))), np.zeros(HORIZON)
    for _ in range(params.passes):
        weights = _improved(train, weights, params)
    scored = errors(train, LinearForecaster(weights, none, none)).groupBy("step").agg(
        F.avg(F.abs("error")).alias("learned"), F.avg(F.abs("naive_error")).alias("naive"),
        *[F.percentile_approx(c, [0.1, 0.9], 1_000).alias(f"{c}s") for c in ("error", "naive_error")]).collect()
    if not scored:
        return None
    low, high = np.zeros(HORIZON), np.zeros(HORIZON)
    for r in scored:
        better = r.learned < r.naive
        low[r.step - 1], high[r.step - 1] = r.errors if better else r.naive_errors
        if not better:
            weights[r.step - 1] = 0
    return LinearForecaster(weights, low, high, params)


def forecast(contexts: DataFrame, model: LinearForecaster) -> DataFrame:
    """``series_id, origin, step, ts, predicted_value, q10, q50, q90`` for the 48 hours after each context."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scale, last_week, x in _read(batches):
            value = last_week + np.einsum("nsp,sp->ns", x, model.weights)
            row = pa.array(np.repeat(np.arange(len(part)), HORIZON))
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c).take(row) for c in ("series_id", "origin")], pa.array(np.tile(STEPS, len(part)), pa.int32()),
                 *[pa.array(((value + band) * scale[:, None]).ravel()) for band in (0, model.low, model.high)]],
                names=["series_id", "origin", "step", "predicted_value", "q10", "q90"])

    rows = contexts.mapInArrow(predict, "series_id string, origin timestamp, step int, predicted_value double, q10 double, q90 double")
    return rows.select("series_id", "origin", "step", F.timestamp_add("HOUR", F.col("step"), F.col("origin")).alias("ts"),
                       "predicted_value", "q10", F.col("predicted_value").alias("q50"), "q90")
