"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables at or under this many rows may be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def build_session(
    app: str = "wattline",
    master: str | None = None,
    shuffle_partitions: int = 200,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings these jobs are written for.

    UTC session time; adaptive execution that coalesces small shuffle partitions and
    splits skewed join partitions; RocksDB for streaming state, so per-hour aggregates
    of a long-running stream do not live on the JVM heap.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        **(extra or {}),
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All jobs treat timestamps as UTC instants; hour and day arithmetic needs a UTC session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs keep their state under it.

    On a cluster the setting must name storage every executor reaches. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="wattline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/wattline/{job}/{run or uuid.uuid4().hex}"


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` only after checking that it holds at most ``limit`` rows.

    Returns the (possibly hinted) frame and whether it was broadcast, so callers can
    take a shuffle-based path for larger inputs.
    """
    n = df.limit(limit + 1).count()
    if n <= limit:
        return F.broadcast(df), True
    return df, False
