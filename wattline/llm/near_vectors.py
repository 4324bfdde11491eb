"""Near-duplicate embeddings: Euclidean p-stable hashing finds candidates, exact cosines decide.

For vectors of length one, cosine c means distance sqrt(2 - 2c). Quantised Gaussian projections put vectors at that
distance in one bucket with a known probability, so table count and key length follow from the number of vectors and
the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.cells import local_components, pair_cells, whole_cells
from wattline.llm.components import connected_components
from wattline.llm.storage import materialize

# Width of a projection's quantisation step, and how many unrelated vectors a bucket should hold.
STEP = 1.0
BUCKET_ROWS = 30
# Larger buckets are split into parts of about this many vectors, and pairs of parts are compared apart.
PART_ROWS = 1_000


def collision(distance: float, step: float = STEP) -> float:
    """Chance that one quantised Gaussian projection agrees for two vectors at ``distance``."""
    r = step / distance
    tail = 2 * (0.5 * math.erfc(r / math.sqrt(2)))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan_tables(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """(projections per key, tables) that keep unrelated vectors apart and reach ``recall`` at the threshold."""
    near, far = collision(math.sqrt(2 - 2 * cosine)), collision(math.sqrt(2))
    width = max(2, math.ceil(math.log(max(rows / BUCKET_ROWS, 2)) / -math.log(far)))
    return width, math.ceil(math.log(1 - recall) / math.log(1 - near**width))


def _bucket_keys(unit: np.ndarray, width: int, tables: int) -> np.ndarray:
    """32-bit bucket of every row in every table; the projections depend on the dimension alone."""
    rng = np.random.default_rng([unit.shape[1], width, tables])
    cells = np.floor((unit @ rng.normal(size=(unit.shape[1], width * tables)) + rng.uniform(0, STEP, width * tables)) / STEP)
    cells = cells.astype(np.int64).reshape(len(unit), tables, width).astype(np.uint64)
    factors = rng.integers(1, 2**63, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = (cells * factors).sum(axis=2, dtype=np.uint64)
    return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)).astype(np.int32)


def _hashed(vectors: DataFrame, width: int, tables: int) -> DataFrame:
    """(node, copies, unit, keys) of usable vectors."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(np.asarray(batch.column(2).offsets))
            flat = np.asarray(batch.column(2).flatten())
            starts = np.concatenate(([0], np.cumsum(sizes)))
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                unit = flat[starts[rows][:, None] + np.arange(dim)]
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                keys = _bucket_keys(unit, width, tables)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(t)) for x, t in ((unit, pa.float64()), (keys, pa.int32()))]
                yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(rows)) for i in (0, 1)] + lists, names=["node", "copies", "unit", "keys"])

    return vectors.select("node", "copies", "vector").mapInArrow(project, "node long, copies long, unit array<double>, keys array<int>")


def _links_in_cell(cell: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(links of each row, label of its component) among the rows of one cell.

    A pair that shares the bucket of an earlier table too is linked but not counted again.
    """
    rows, table = len(cell), cell["table"][0].as_py()
    unit, keys = (np.asarray(cell[c].combine_chunks().flatten()).reshape(rows, -1) for c in ("unit", "keys"))
    copies, low, every = np.asarray(cell["copies"]), np.asarray(cell["low"]), np.arange(rows)
    within = cell["within"][0].as_py()
    a, b = (every, every) if within else (every[low], every[~low])
    close = unit[a] @ unit[b].T >= cosine
    new = close & (a[:, None] != b[None, :])
    for earlier in range(table if new.any() else 0):
        new &= keys[a, earlier][:, None] != keys[b, earlier][None, :]
    links = np.zeros(rows, np.int64)
    links[a] = new @ copies[b]
    if not within:
        links[b] = copies[a] @ new
    return links, local_components(close, a, b, rows)


def near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95, recall: float = 0.99,
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row: its linked vectors, its group's smallest id, whether it is that.

    Two vectors are linked when their cosine in double precision reaches ``cosine``; a pair at the threshold is found
    with probability ``recall``, closer ones more surely, and none below it is linked. Equal vectors are one node with a
    number of copies. Vectors that are null, empty, zero or hold a null or non-finite number have no links; vectors of
    different length are never linked. A null id gets a result of its own like any other row.
    """
    wide = F.transform(vector_column, lambda x: x.cast("double") + F.lit(0.0))
    usable = F.expr(f"coalesce(size(_v) > 0 and forall(_v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(_v, x -> x != 0), false)")
    rows = vectors.select(F.col(id_column).alias("id"), wide.alias("_v"))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("_v")))
    known = rows.filter("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("_v").alias("vector"))
    known = materialize(known, "vectors")
    width, tables = plan_tables(known.count(), cosine, recall)
    hashed = materialize(_hashed(known, width, tables), "hashed")

    places = hashed.select("node", F.size("unit").alias("dim"), F.posexplode("keys").alias("table", "key"))
    cells = pair_cells(places, ["dim", "table", "key"], PART_ROWS)
    filled = cells.join(hashed, "node").repartition("cell").sortWithinPartitions("cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for cell in whole_cells(batches):
            links, label = _links_in_cell(cell, cosine)
            node, some = np.asarray(cell["node"]), np.flatnonzero((links > 0) | (label != np.arange(len(cell))))
            found.append((node[some], links[some], node[label[some]]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "links", "root"])

    found = materialize(filled.mapInArrow(compare, "node long, links long, root long"), "vector_links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = known.select("node", "copies").join(counts, "node", "left").join(groups, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    placed = rows.select("id", "node").join(nodes, "node", "left")
    names = placed.filter("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return placed.join(names, "component", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with the number of others at cosine 0.95 or more, and its group."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
