"""Refresh many arrival batches of readings in one pass, with the result of refreshing after each.

What a refresh stores depends on when it runs: each one starts at the mark that the last one left, sees what had arrived by
then and never corrects it later. Series do not touch each other, so every series goes through its batches by itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

SCHEMA = "series_id string, arrived date, ts timestamp, value double, offered long, inserted long, held_back long"


@dataclass
class SeriesRefresh:
    """One series' refreshes; times are microseconds since the epoch. ``stored`` are its hours from the first cut on."""

    t: np.ndarray
    value: np.ndarray
    batch: np.ndarray
    stored: set
    mark: int | None
    hold_back: bool = False
    inserted: list = field(default_factory=list)  # (batch, hour, value)
    report: list = field(default_factory=list)  # (batch, offered, inserted, held back)

    def run(self) -> SeriesRefresh:
        order = np.argsort(self.t, kind="stable")
        self.t, self.value, self.batch = self.t[order], self.value[order], self.batch[order]
        for batch in np.unique(self.batch):
            self._refresh(batch)
        return self

    def _refresh(self, batch: int) -> None:
        start = 0 if self.mark is None else np.searchsorted(self.t, (self.mark // DAY - 1) * DAY)
        arrived = self.batch[start:] <= batch
        t, value = self.t[start:][arrived], self.value[start:][arrived]
        if not len(t):
            return
        hours, first, n = np.unique(t // HOUR, return_index=True, return_counts=True)
        known = np.add.reduceat(~np.isnan(value), first, dtype=np.int64)
        mean = np.add.reduceat(np.nan_to_num(value), first) / np.maximum(known, 1)
        on_hour = np.logical_or.reduceat(t // MINUTE % 60 == 0, first)
        full = on_hour & (n >= 4) & (known > 0)
        if not full.any():
            return
        last, last_known = hours[on_hour][-1], hours[full][-1]
        end = last_known if self.hold_back else last
        grid = np.arange(hours[full][0], end + 1)
        new = np.array([h for h in grid if h * HOUR not in self.stored], np.int64)
        values = np.interp(new, hours[full], mean[full])  # repeats the last known value after it
        self.inserted += zip([batch] * len(new), new * HOUR, values)
        self.report.append((batch, len(grid), len(new), last - end))
        if len(new):
            self.stored.update((new * HOUR).tolist())
            self.mark = max(int(new[-1]) * HOUR, self.mark or int(new[-1]) * HOUR)


def refresh_arrivals(
    readings: DataFrame, history: DataFrame, marks: DataFrame, days: list[int], clocks: list[int], hold_back: bool = False,
) -> DataFrame:
    """Hours that refreshes after each of the arrival dates ``days`` insert, and a report row for each refresh that offers any.

    ``readings`` (series_id, ts, value, received_at) hold all that had arrived, from each series' first cut on; ``days`` are
    UTC dates as days since the epoch and ``clocks`` the latest arrival up to each, in microseconds. What arrived earlier
    counts from the first one. ``marks`` (series_id, mark) name the series' latest stored hours and ``history`` their stored
    hours since the cut. Inserted hours have ``ts`` and ``value``; reports have ``offered``, ``inserted``, ``held_back``.
    """

    def run(key: tuple, new: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        t = new["t"].to_numpy(np.int64)
        # A reading counts from its arrival on, but not before its own time has come.
        batch = np.maximum(np.searchsorted(days, new["day"].to_numpy(np.int64)), np.searchsorted(clocks, t))
        due, mark = batch < len(days), new["mark"].iloc[0] if len(new) else None
        series = SeriesRefresh(t[due], new["value"].to_numpy(float)[due], batch[due], set(stored["t"].tolist()),
                               None if pd.isna(mark) else int(mark), hold_back).run()
        hours = pd.DataFrame(series.inserted, columns=["batch", "ts", "value"])
        reports = pd.DataFrame(series.report, columns=["batch", "offered", "inserted", "held_back"])
        out = pd.concat([hours, reports], ignore_index=True).reindex(columns=["batch", "ts", "value", "offered", "inserted", "held_back"])
        out.insert(0, "series_id", key[0])
        out.insert(1, "arrived", pd.to_datetime(np.array(days, np.int64)[out.pop("batch").to_numpy(np.int64)], unit="D").date)
        out["ts"] = pd.to_datetime(out["ts"].astype("Int64"), unit="us")
        return out.astype({c: "Int64" for c in ("offered", "inserted", "held_back")})

    # Floor keeps whole microseconds; marks and readings travel together so that one shuffle places both.
    new = readings.join(marks, "series_id", "left").select(
        "series_id", F.unix_micros("ts").alias("t"), "value", F.unix_date(F.to_date("received_at")).cast("long").alias("day"), F.unix_micros("mark").alias("mark"))
    stored = history.select("series_id", F.unix_micros("ts").alias("t"))
    return new.groupBy("series_id").cogroup(stored.groupBy("series_id")).applyInPandas(run, SCHEMA)
