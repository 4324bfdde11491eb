"""Projected, schema-declared scans of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "history")


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "predictions")


def scalar_instant(df: DataFrame, column: str = "ts", how: str = "max"):
    """One instant read from the data (e.g. the latest stored hour) as a literal Column.

    Only the single value crosses to the driver, as epoch microseconds, so the result
    does not depend on the driver's local time zone.
    """
    from pyspark.sql import functions as F

    agg = {"max": F.max, "min": F.min}[how]
    micros = df.agg(agg(F.unix_micros(F.col(column)))).first()[0]
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(int(micros)))


def write_partitioned(df: DataFrame, path: str, partition_by=("month",), mode: str = "append") -> None:
    """Write a keyed table as Parquet partitioned by ``partition_by`` (month of ts by default)."""
    from pyspark.sql import functions as F

    out = df
    if "month" in partition_by and "month" not in df.columns:
        out = df.withColumn("month", F.date_format("ts", "yyyy-MM"))
    out.write.mode(mode).partitionBy(*partition_by).parquet(path)


def overwrite_touched_partitions(
    spark: SparkSession, changed: DataFrame, path: str, staging: str, partition_by=("month",)
) -> None:
    """Rewrite only the partitions that hold changed rows.

    ``changed`` must be the complete new content of every partition it touches. It is
    written to ``staging`` first, because a table cannot be overwritten while the same
    job reads it; the staged partitions then replace the live ones dynamically.
    """
    write_partitioned(changed, staging, partition_by, mode="overwrite")
    staged = spark.read.parquet(staging)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    remove_path(spark, staging)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run (a staging area)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
