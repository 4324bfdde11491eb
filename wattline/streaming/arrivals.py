"""History kept current from a stream of readings, refreshed once for every date of arrival.

Two tables live under the folder of a refresh: ``landed``, the readings as they came, and ``history`` with its marks and
reports. Both only change as a whole (:mod:`wattline.sources.ledger`). A file of the feed is landed under its own name, so
that a file delivered again takes its old place, and history remembers the last date it has taken in; a job stopped at any
point goes on from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.columns import nan_to_null
from wattline.operators.arrivals import refresh_arrivals
from wattline.plans.refresh import high_water_marks, refresh_cut
from wattline.schemas import HISTORY, READINGS
from wattline.session import ensure_utc, work_dir
from wattline.sources.ledger import Ledger
from wattline.sources.tables import read_table
from wattline.streaming.jobs import _run, feed_stream, table_glob

EPOCH = dt.date(1970, 1, 1)
MARKS = T.StructType([T.StructField("series_id", T.StringType()), T.StructField("mark", T.TimestampType())])
REPORT = "refresh_report"


class ArrivalRefresh:
    """Lands readings and refreshes history by their dates of arrival, under ``path``."""

    def __init__(self, spark: SparkSession, path: str, hold_back: bool = False):
        ensure_utc(spark)
        self.spark, self.hold_back = spark, hold_back
        self.landed = Ledger(spark, f"{path}/landed", ("arrived", "file"))
        self.history = Ledger(spark, f"{path}/history")

    def begin(self, history: DataFrame) -> None:
        """Start from stored rows, unless this folder has a history already."""
        if self.history.last_run() is None:
            self.history.publish("begin", {"history": history, "marks": high_water_marks(history)}, note={"through": None, "clock": None})

    def land(self, batch: DataFrame) -> None:
        """Take in whole files of readings, given with their ``file``."""
        self.landed.publish("land", {"readings": batch.withColumn("arrived", F.date_format("received_at", "yyyy-MM-dd"))})

    def refresh(self, close: bool) -> None:
        """Refresh for each date of arrival not yet taken in; the latest one stays open for more files unless ``close``.

        Readings that land after their date was taken in count from the next date on.
        """
        note = self.history.note()
        parts = {p: p.split("/")[0].removeprefix("arrived=") for p in self.landed.parts("readings")}
        days = sorted({day for day in parts.values() if note["through"] is None or day > note["through"]})
        days = days if close else days[:-1]
        if not days:
            return
        so_far = self.landed.read("readings", READINGS, [p for p, day in parts.items() if day <= days[-1]])
        new = self.landed.read("readings", READINGS, [p for p, day in parts.items() if day in set(days)])
        # The clock of each refresh: the latest arrival so far.
        latest = dict(new.groupBy(F.date_format("received_at", "yyyy-MM-dd")).agg(F.max(F.unix_micros("received_at"))).collect())
        clocks, clock = [], note["clock"] or 0
        for day in days:
            clock = max(clock, latest[day])
            clocks.append(clock)

        # Only series with something new can gain hours: new arrivals, or readings whose time had not come.
        early = so_far.filter(F.col("ts") > F.timestamp_micros(F.lit(note["clock"] or 0)))
        marks = self.history.read("marks", MARKS)
        active = new.select("series_id").unionByName(early.select("series_id")).distinct().join(marks, "series_id", "left").persist()
        held = None
        try:
            unmarked, lower = active.agg(F.count_if(F.col("mark").isNull()), F.min(F.unix_micros(refresh_cut(F.col("mark"))))).first()
            recent, months = so_far, self.history.parts("history")
            if lower is not None:
                first = dt.datetime.fromtimestamp(lower / 1e6, dt.UTC)
                months = [m for m in months if m >= f"month={first:%Y-%m}"]
                if not unmarked:
                    recent = recent.filter(F.col("ts") >= F.timestamp_micros(F.lit(lower)))
            cut = refresh_cut(F.col("mark"))
            recent = recent.withColumn("value", nan_to_null("value")).join(active, "series_id").filter(F.col("mark").isNull() | (F.col("ts") >= cut)).drop("mark")
            stored = self.history.read("history", HISTORY, months).join(active, "series_id").filter(F.col("ts") >= cut)
            numbers = [(dt.date.fromisoformat(day) - EPOCH).days for day in days]
            held = refresh_arrivals(recent, stored, active, numbers, clocks, self.hold_back).persist()
            inserted = held.filter("ts is not null").select("series_id", "ts", "value", F.lit("feed").alias("source"))
            gained = inserted.groupBy("series_id").agg(F.max("ts").alias("new_mark"))
            after = marks.join(gained, "series_id", "full_outer").select("series_id", F.greatest("mark", "new_mark").alias("mark"))
            report = held.filter("ts is null").select("series_id", "arrived", "offered", "inserted", "held_back")
            self.history.publish(days[-1], {"marks": after}, {"history": inserted, REPORT: report}, note={"through": days[-1], "clock": clock})
        finally:
            active.unpersist()
            if held is not None:
                held.unpersist()

    def run(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None, close: bool = True) -> None:
        """Take in all files at ``source`` that the checkpoint has not seen, then stop; ``close`` ends the latest date too."""
        def each(batch: DataFrame, _: int) -> None:
            self.land(batch)
            self.refresh(close=False)

        name = F.substring(F.sha2(F.col("_metadata.file_path"), 256), 1, 16)
        stream = feed_stream(self.spark, source, max_files_per_trigger).select("*", name.alias("file"))
        _run(stream.writeStream.foreachBatch(each), checkpoint)
        self.refresh(close)


def _refreshed(spark: SparkSession, root: str, hold_back: bool, run: str | None) -> DataFrame:
    path = work_dir(spark, "arrival-refresh", run)
    job = ArrivalRefresh(spark, path, hold_back)
    job.begin(read_table(spark, root, "history"))
    job.run(table_glob(root, "readings"), f"{path}/checkpoint")
    return job.history.read("history", HISTORY)


def refresh_by_arrival(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """History after refreshes from the readings stream, one for each date on which readings arrived."""
    return _refreshed(spark, root, False, run)


def refresh_by_arrival_hold_back(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """As :func:`refresh_by_arrival`; hours after a series' last full hour wait for a later date."""
    return _refreshed(spark, root, True, run)
