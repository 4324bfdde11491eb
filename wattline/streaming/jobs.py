"""Streaming jobs over the readings feed, each resumable from its checkpoint.

Every job reads the feed with a declared schema, processes each micro-batch in
``foreachBatch`` and keeps progress in a checkpoint under ``spark.checkpoint.dir``. A
stopped job restarted on the same folder continues where it stopped; a batch replayed
after a failure merges to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.columns import hour_start, nan_to_null
from wattline.operators import hourly
from wattline.schemas import HISTORY, READINGS
from wattline.session import ensure_utc, work_dir
from wattline.streaming.keyed_store import ROWS, merge_batch, open_store, read_store
from wattline.sources.tables import table_path

READING_COLUMNS = [f.name for f in READINGS.fields]
HOURLY_COLUMNS = ["series_id", "ts", "n", "n_known", "total", "has_minute0"]


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The readings feed as a stream; ``source`` is a folder or a glob of Parquet files."""
    reader = spark.readStream.schema(READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_glob(root: str, name: str) -> str:
    """A stream path matching the table whether it is one file or a folder of files."""
    return table_path(root, name)[:-1] + "[t]"


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def land_readings(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, buckets: int = 4, spread: int = 1,
):
    """Land the feed into a keyed raw store: one row per (series_id, ts), first delivered."""
    rows = open_store(spark, store)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(rows, batch, hourly.dedupe_first_reading, READING_COLUMNS, buckets, spread)

    stream = feed_stream(spark, source, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(each), checkpoint, available_now)


def land_readings_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Run the landing stream over the readings table to its end; return the raw store."""
    ensure_utc(spark)
    base = work_dir(spark, "land-readings", run)
    land_readings(spark, table_glob(root, "readings"), f"{base}/store", f"{base}/checkpoint")
    return read_store(spark, f"{base}/store", READING_COLUMNS)


def latest_totals(rows: DataFrame) -> DataFrame:
    """Per key the row of the latest batch (totals only grow, so it is the largest n)."""
    pick = F.max_by(F.struct(*[c for c in HOURLY_COLUMNS if c not in ("series_id", "ts")]), F.col("n"))
    return rows.groupBy("series_id", "ts").agg(pick.alias("_r")).select("series_id", "ts", "_r.*")


def hourly_means(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Streaming hourly totals per series; late readings of any age update their hour.

    Spark's state store keeps the running count, non-NULL count, sum and minute-0 flag of
    each hour; each batch upserts the hours it changed into a keyed store.
    """
    hours = open_store(spark, store)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(hours, batch, latest_totals, HOURLY_COLUMNS)

    totals = hourly_totals(feed_stream(spark, source, max_files_per_trigger))
    return _run(totals.writeStream.outputMode("update").foreachBatch(each), checkpoint, available_now)


def hourly_totals(readings: DataFrame) -> DataFrame:
    """Running totals of each series' hours, from which :func:`hourly_from_totals` makes their means."""
    value = nan_to_null("value")
    return readings.groupBy("series_id", hour_start("ts").alias("ts")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(value).alias("n_known"),
        F.sum(value).alias("total"),
        F.max((F.minute("ts") == 0).cast("int")).alias("_m0"),
    ).withColumn("has_minute0", F.col("_m0") == 1).drop("_m0")


def hourly_from_totals(totals: DataFrame, min_count: int = 4) -> DataFrame:
    mean = F.col("total") / F.col("n_known")
    return totals.select(
        "series_id", "ts", "n", "has_minute0",
        F.when((F.col("n") >= min_count) & F.col("has_minute0") & (F.col("n_known") > 0), mean).alias("value"),
    )


def hourly_mean_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Run the streaming hourly means over the readings table to its end; return them."""
    ensure_utc(spark)
    base = work_dir(spark, "hourly-stream", run)
    hourly_means(spark, table_glob(root, "readings"), f"{base}/store", f"{base}/checkpoint")
    return hourly_from_totals(read_store(spark, f"{base}/store", HOURLY_COLUMNS))


def _all_copies_once(rows: DataFrame) -> DataFrame:
    """Distinct delivered readings: replays collapse, re-deliveries stay."""
    return rows.dropDuplicates(READING_COLUMNS)


def refresh_stream(
    spark: SparkSession, source: str, history_path: str, raw_store: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, buckets: int = 4, hold_back: bool = True,
):
    """On each arrival batch: store the new readings, then refresh the series that received
    readings from their stored readings and append the hours it adds to history.

    Hours after a series' last hour with its own value wait for a later batch; without
    ``hold_back`` they are stored at once, repeating the hour before for good.

    Series without new readings would offer nothing new, so each batch reads the raw store
    only for the buckets of its series and from their earliest refresh cut on (pruned
    partitions), and the work per batch follows the batch, not the whole store.
    """
    from wattline.plans.refresh import high_water_marks, refresh_cut, refresh_from_readings
    from wattline.sources.tables import scalar_instant

    store = open_store(spark, raw_store)

    def each(batch: DataFrame, batch_id: int) -> None:
        touched = merge_batch(store, batch, _all_copies_once, READING_COLUMNS, buckets)
        arrived = batch.select("series_id").distinct().persist()
        try:
            history = spark.read.schema(HISTORY).parquet(history_path)
            marks = high_water_marks(history).join(arrived, "series_id", "left_semi")
            unmarked = arrived.join(marks, "series_id", "left_anti").limit(1).count() > 0
            in_buckets = {p.split("/")[1] for p in touched}
            parts = [p for p in store.parts(ROWS) if p.split("/")[1] in in_buckets]
            if not unmarked:
                first = marks.select(F.date_format(refresh_cut(F.col("mark")), "yyyy-MM-dd").alias("day")).agg(F.min("day")).first()[0]
                parts = [p for p in parts if first is None or p.split("/")[0] >= f"day={first}"]
            raw = store.read(ROWS, READINGS, parts)
            readings = raw.select(*READING_COLUMNS).join(arrived, "series_id", "left_semi")
            result = refresh_from_readings(history, readings, scalar_instant(readings, "received_at"), hold_back)
            result.inserted.select(*[f.name for f in HISTORY.fields]).write.mode("append").parquet(history_path)
        finally:
            arrived.unpersist()

    stream = feed_stream(spark, source, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(each), checkpoint, available_now)


def refresh_history_stream(spark: SparkSession, root: str, run: str | None = None, hold_back: bool = True) -> DataFrame:
    """Keep a copy of history current from the readings stream; return it at the end."""
    from wattline.sources.tables import read_table

    ensure_utc(spark)
    base = work_dir(spark, "refresh-stream", run)
    history_path = f"{base}/history"
    read_table(spark, root, "history").write.mode("overwrite").parquet(history_path)
    refresh_stream(spark, table_glob(root, "readings"), history_path, f"{base}/raw", f"{base}/checkpoint", hold_back=hold_back)
    return spark.read.schema(HISTORY).parquet(history_path)


# Equivalent SQL (DuckDB dialect): what the streams hold once the whole feed has been read.

def _land_sql() -> str:
    from wattline.plans.cleaning import DEDUPE_FIRST_READING_SQL

    return DEDUPE_FIRST_READING_SQL


def _hourly_stream_sql() -> str:
    from wattline.plans.cleaning import HOURLY_STATS_SQL

    return f"""
SELECT series_id, ts, n, has_minute0, CASE WHEN n >= 4 AND has_minute0 THEN mean END AS value
FROM ({HOURLY_STATS_SQL})
"""


LAND_READINGS_STREAM_SQL = _land_sql()
HOURLY_MEAN_STREAM_SQL = _hourly_stream_sql()
