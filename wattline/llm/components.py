"""Connected components of a graph given as links, by alternating stars; no part of the graph leaves the executors.

Before each round every task joins up the links it holds, a bounded number at a time, so that long chains need few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.storage import materialize
from wattline.llm.workers import releasing

# A task joins up about this many links at a time.
JOINED_LINKS = 1_000_000


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a`` to ``b``, sorted, and the smallest node that each reaches."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y, root = ends[: len(a)], ends[len(a):], np.arange(len(nodes))
    while (root[x] != root[y]).any():
        low = np.minimum(root[x], root[y])
        for end in (x, y):
            np.minimum.at(root, root[end], low)
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _joined(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes: each to the smallest one that it reaches within a task's share of ``links``."""

    @releasing
    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            nodes, roots = smallest_reached(*(np.concatenate([np.asarray(h.column(c)) for h in held]) for c in "ab"))
            some = nodes != roots
            return pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(roots[some])], names=["a", "b"])

        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= JOINED_LINKS:
                yield stars(held)
                held = []
        if held:
            yield stars(held)

    return links.select("a", "b").mapInArrow(join_up, "a long, b long")


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node hands itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    passed = links.join(least, "a").filter("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return passed.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, or only links to larger ones."""
    up, down = F.lit(1).alias("up"), F.lit(1).alias("down")
    ends = links.select(F.col("a").alias("node"), up, F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), down))
    nodes = ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles"))
    return not nodes.agg(F.count_if(F.col("roles") > 1)).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); the component is its smallest node.

    Links to oneself and repeated links are allowed; links with a null end are ignored. Where a node has very many links,
    their joins rely on adaptive execution to split them.
    """
    links = materialize(_joined(links.filter("a is not null and b is not null and a != b")), "links")
    links = materialize(_joined(links).distinct(), "links")  # written by few tasks, which hold larger shares
    while not _are_stars(links):
        links = materialize(_joined(materialize(_small_star(_large_star(links)), "links")).distinct(), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
