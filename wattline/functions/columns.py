"""Scalar column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def col_or(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def nan_to_null(c: str | Column) -> Column:
    """NaN and NULL both mean 'missing'; keep only NULL."""
    c = col_or(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def hour_start(c: str | Column = "ts") -> Column:
    """The UTC hour an instant falls in."""
    return F.date_trunc("hour", col_or(c))


def epoch_hours(c: str | Column) -> Column:
    """Hours since the epoch, as a double, for time-weighted arithmetic."""
    return F.unix_micros(col_or(c)).cast("double") / 3.6e9


def percent_error_mean(pred: Column, actual: Column) -> Column:
    """100 x mean(|pred - actual| / actual), dividing by the signed actual, halves to even."""
    return F.bround(F.avg(F.abs(pred - actual) / actual) * 100.0, 2)
