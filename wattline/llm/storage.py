"""Intermediate tables in the shared folder, so that a lost executor costs one stage and not the whole lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattline.session import work_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The folder is new for each call and goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"text/{name}")
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
