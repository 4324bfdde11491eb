"""Find false meter values in a feed: outages, meters that repeat one value, and values in a wrong unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.hourly import dedupe_first_reading

OUTAGE = "interval 1 hour"
STUCK_READINGS = 8
SLIP_FACTOR = 100.0


def suspicious_readings(readings: DataFrame, outage: str = OUTAGE, stuck: int = STUCK_READINGS, slip: float = SLIP_FACTOR) -> DataFrame:
    """The readings that open, close or are part of an incident, with what makes them so.

    Of several readings of one instant the first received counts; readings without a value do not. Output: ``series_id, ts,
    value``; ``after``, the reading before an outage that ends here; ``run_start, run_end, run``, the longest run of equal
    values around a reading if it has at least ``stuck`` readings; ``slipped``, whether the value is more than ``slip`` times
    the series' median. The readings move once, by series.
    """
    known = readings.filter("value is not null and not isnan(value)").repartition("series_id")
    series = Window.partitionBy("series_id")
    back = series.orderBy("ts")
    rows = dedupe_first_reading(known).select(
        "series_id", "ts", "value", F.lag("ts").over(back).alias("before"),
        F.lag("value").over(back).eqNullSafe(F.col("value")).alias("same"),
        F.median(F.abs("value")).over(series).alias("median"))
    rows = rows.withColumn("run_start", F.last(F.when(~F.col("same"), F.col("ts")), ignorenulls=True).over(back))
    equal = Window.partitionBy("series_id", "run_start")
    rows = rows.withColumns({"run_end": F.max("ts").over(equal), "run": F.count("*").over(equal)})
    long = F.col("run") >= stuck
    return rows.select(
        "series_id", "ts", "value",
        F.when(F.col("ts") > F.col("before") + F.expr(outage), F.col("before")).alias("after"),
        *[F.when(long, F.col(c)).alias(c) for c in ("run_start", "run_end", "run")],
        ((F.col("median") > 0) & (F.abs("value") > slip * F.col("median"))).alias("slipped"),
    ).filter("after is not null or run is not null or slipped")


def incidents(suspicious: DataFrame) -> DataFrame:
    """``series_id, kind, start_ts, end_ts, readings``: each outage, stuck run and slipped value once."""

    def incident(found, kind: str, start: str, end: str, readings):
        fields = F.lit(kind).alias("kind"), F.col(start).alias("start_ts"), F.col(end).alias("end_ts"), readings.cast("long").alias("readings")
        return F.when(found, F.struct(*fields))

    found = F.array(
        incident(F.col("after").isNotNull(), "outage", "after", "ts", F.lit(0)),
        incident(F.col("run_start") == F.col("ts"), "stuck", "run_start", "run_end", F.col("run")),
        incident(F.col("slipped"), "slip", "ts", "ts", F.lit(1)))
    return suspicious.select("series_id", F.inline(F.array_compact(found)))


def screened(readings: DataFrame, suspicious: DataFrame) -> DataFrame:
    """``readings`` with ``kinds``: the incidents (stuck, slip) that each is part of, or repeats a part of exactly."""
    kinds = F.array_compact(F.array(F.when(F.col("run").isNotNull(), F.lit("stuck")), F.when(F.col("slipped"), F.lit("slip"))))
    false = suspicious.filter("run is not null or slipped").select("series_id", "ts", "value", kinds.alias("kinds"))
    return readings.join(false, ["series_id", "ts", "value"], "left").select(
        *[readings[c] for c in readings.columns], F.coalesce("kinds", F.array().cast("array<string>")).alias("kinds"))
