"""A keyed table that micro-batches merge into, rewriting only the partitions they touch.

Rows are partitioned by UTC day of ``ts`` and a hash bucket of ``series_id``. Merging a batch reads the partitions it
touches, resolves each key among stored and new rows and publishes the result as new folders of these partitions
(:mod:`wattline.sources.ledger`). Resolving is deterministic and the live partitions are never overwritten, so a batch
that was stopped at any point, or comes again under another checkpoint, merges to the same content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources.ledger import Ledger

PARTITIONS = ("day", "bucket")
ROWS = "rows"


def with_partitions(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("day", F.date_format("ts", "yyyy-MM-dd")).withColumn(
        "bucket", F.pmod(F.xxhash64("series_id"), F.lit(buckets)).cast("int")
    )


def open_store(spark: SparkSession, path: str) -> Ledger:
    return Ledger(spark, path, PARTITIONS)


def merge_batch(
    store: Ledger,
    batch: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    columns: list[str],
    buckets: int = 4,
    spread: int = 1,
) -> list[str]:
    """Merge ``batch`` into the store; ``resolve`` keeps one row per key. Returns the partitions it touched.

    A store keeps the number of ``buckets`` it was begun with. ``spread`` > 1 writes each partition in so many tasks, so
    that a hot day (a large replay or backfill) is not one task's work.
    """
    buckets = store.note() or buckets
    new = with_partitions(batch.select(*columns), buckets).persist()
    try:
        touched = store.touched(new)
        if touched:
            rows = new.select(*columns)
            if store.has(ROWS):
                rows = store.read(ROWS, rows.schema, touched).unionByName(rows)
            store.publish("merge", {ROWS: with_partitions(resolve(rows), buckets)}, note=buckets, spread=spread)
        return touched
    finally:
        new.unpersist()


def read_store(spark: SparkSession, path: str, columns: list[str], parts: list[str] | None = None) -> DataFrame:
    return open_store(spark, path).read(ROWS, parts=parts).select(*columns)
