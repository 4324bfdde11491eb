"""Cut a corpus into shards of near equal bytes with a k-d tree over document metadata."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wattline.llm.storage import materialize

# A row's place along a dimension is a 48-bit number: 16 bits of coordinate, then 32 bits that tell equal ones apart.
COORDINATE_BITS, KEY_BITS, STEP_BITS = 16, 48, 12
# Rows of a shard are numbered in blocks of about this many.
BLOCK_ROWS = 100_000


def _coordinate(df: DataFrame, column: str):
    """A metadata column as a number; text takes the place of its hash, a null the lowest place."""
    if df.schema[column].dataType.typeName() in ("string", "boolean", "binary", "date", "timestamp"):
        return F.coalesce(F.pmod(F.xxhash64(column), F.lit(1 << 40)).cast("double"), F.lit(0.0))
    return F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0))


def _medians(points: DataFrame, name: str) -> DataFrame:
    """(node, cut): the smallest key at which half the node's bytes are reached, read off ever finer histograms."""
    found = points.groupBy("node").agg(F.sum("size").alias("total")).withColumns(
        {"cut": F.lit(0).cast("long"), "before": F.lit(0).cast("long")})
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        bins = points.join(F.broadcast(found), "node").filter(F.shiftright("key", shift + STEP_BITS) == F.col("cut"))
        bins = bins.groupBy("node", "total", "before", F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("size"))
        so_far = F.col("before") + F.sum("size").over(W.partitionBy("node").orderBy("bin"))
        bins = bins.withColumn("upto", so_far).filter("2 * upto >= total")
        first = F.min_by(F.struct("upto", "size"), "bin")
        found = bins.groupBy("node", "total").agg(F.min("bin").alias("cut"), first.alias("at")).select(
            "node", "total", "cut", (F.col("at.upto") - F.col("at.size")).alias("before"))
        found = materialize(found, name)
    return found.select("node", "cut")


def shard_documents(docs: DataFrame, dimensions: list[str], target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows that carry their ``size`` in bytes.

    Each node of the tree is cut at the weighted median of its widest dimension until leaves hold at most about
    ``target_bytes``; or give ``shards``, a power of two. Equal coordinates are told apart by a hash of the row, so a
    value that holds most rows is cut like any other. Rows are numbered without gaps from 0 in each shard. Nulls take
    the lowest place, repeated rows stay, and an empty table gives an empty result. Columns ``shard`` and ``slot`` that
    are there already are replaced.
    """
    kept = docs.drop("shard", "slot").columns
    tie = F.pmod(F.xxhash64(*docs.columns), F.lit(1 << (KEY_BITS - COORDINATE_BITS)))
    places = [_coordinate(docs, c).alias(f"_at{i}") for i, c in enumerate(dimensions)]
    points = materialize(docs.select(F.struct(*kept).alias("of"), "size", tie.alias("_tie"), *places), "points")
    at = [f"_at{i}" for i in range(len(dimensions))]
    whole = points.agg(F.count("*").alias("rows"), F.sum("size").alias("size"), *(F.min(c).alias(f"lo{c}") for c in at),
                       *(F.max(c).alias(f"hi{c}") for c in at)).first()
    depth = int(math.log2(shards)) if shards else max(0, math.ceil(math.log2(max(1, (whole["size"] or 0) / target_bytes))))
    top = (1 << COORDINATE_BITS) - 1
    points = points.withColumns({
        c: ((F.col(c) - F.lit(whole[f"lo{c}"])) / F.lit((whole[f"hi{c}"] - whole[f"lo{c}"]) or 1.0) * top).cast("long")
        for c in at if whole["rows"]}).withColumn("node", F.lit(1).cast("long"))
    for level in range(depth):
        widest = F.greatest(*(F.struct((F.max(c) - F.min(c)).alias("width"), F.lit(-i).alias("i")) for i, c in enumerate(at)),
                            F.struct(F.lit(-1).cast("long").alias("width"), F.lit(1).alias("i")))
        axes = materialize(points.groupBy("node").agg((-widest["i"]).alias("axis")), "axes")
        coordinate = F.element_at(F.array(*at), F.col("axis") + 1)
        keyed = points.join(F.broadcast(axes), "node").withColumn(
            "key", F.shiftleft(coordinate, KEY_BITS - COORDINATE_BITS) + F.col("_tie")).drop("axis")
        cuts = _medians(keyed, f"cuts{level}")
        points = keyed.join(F.broadcast(cuts), "node").withColumn(
            "node", F.col("node") * 2 + (F.col("key") > F.col("cut")).cast("long")).drop("key", "cut")
    blocks = max(1, math.ceil(whole["rows"] / BLOCK_ROWS))
    placed = points.withColumns({"shard": (F.col("node") - (1 << depth)).cast("int"), "_block": F.pmod("_tie", F.lit(blocks))})
    before = F.sum("count").over(W.partitionBy("shard").orderBy("_block")) - F.col("count")
    starts = placed.groupBy("shard", "_block").count().withColumn("_before", before).drop("count")
    inside = F.row_number().over(W.partitionBy("shard", "_block").orderBy("_tie")) - 1
    placed = placed.withColumn("_inside", inside).join(starts, ["shard", "_block"])
    return placed.select("of.*", "shard", (F.col("_before") + F.col("_inside")).alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, cut by size, source, language and id."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "source", "lang")
    placed = shard_documents(docs, ["size", "source", "lang", "doc_id"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
