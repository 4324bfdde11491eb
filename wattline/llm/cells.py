"""Compare all rows of a group with each other without one task holding the group and without making rows of pairs.

A group is dealt into parts of bounded size. Every two parts, and every part with itself, meet in a cell of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_cells(members: DataFrame, group: list[str], part_rows: int) -> DataFrame:
    """``members`` (node and the ``group`` columns) with ``cell``, ``within`` and ``low``, a row for each cell it is in.

    ``within``: the cell compares one part with itself; otherwise it compares its ``low`` rows with the others. Groups of
    one row are left out.
    """
    sizes = members.groupBy(*group).agg(F.count("*").alias("rows")).filter("rows > 1")
    sizes = sizes.withColumn("parts", F.ceil(F.col("rows") / part_rows).cast("int")).drop("rows")
    dealt = members.join(sizes, group).withColumn("part", F.expr("int(pmod(xxhash64(node, 1), parts))"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    cell = F.xxhash64(*group, F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select(*members.columns, cell.alias("cell"), (F.col("part") == F.col("other")).alias("within"),
                        (F.col("part") <= F.col("other")).alias("low"))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, from batches sorted by cell."""
    held = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        cells = np.asarray(held["cell"].combine_chunks())
        borders = [0, *(np.flatnonzero(np.diff(cells)) + 1)]
        for a, b in zip(borders[:-1], borders[1:]):
            yield held.slice(a, b - a)
        held = held.slice(borders[-1])  # this cell may go on in the next batch
    if held is not None and len(held):
        yield held


def local_components(close: np.ndarray, a: np.ndarray, b: np.ndarray, rows: int) -> np.ndarray:
    """Label each of ``rows`` rows with the smallest row that it reaches, where ``close`` links rows ``a`` to rows ``b``."""
    label = np.arange(rows)
    while len(a) and len(b):
        old = label.copy()
        label[a] = np.minimum(label[a], np.where(close, label[b][None, :], rows).min(axis=1))
        label[b] = np.minimum(label[b], np.where(close, label[a][:, None], rows).min(axis=0))
        if (old == label).all():
            break
    return label
