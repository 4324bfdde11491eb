"""Near-duplicate documents by an exact set-similarity join on word shingles with PartEnum signatures.

Sets are put in size bands, each as wide as the similarity allows two partners' sizes to differ. Within a band, similar
sets differ in at most k shingles. Cutting the shingle domain into k + 1 partitions leaves one in which they agree, so
the hash of each partition's shingles is a signature and similar sets share at least one. Sets that share a signature are
then compared by small bitmaps, which tell how much they can have in common at most, and what is left by the shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wattline.llm.cells import local_components, pair_cells, whole_cells
from wattline.llm.components import connected_components
from wattline.llm.hashing import mix, shingle_sets
from wattline.llm.storage import materialize
from wattline.llm.workers import releasing
from wattline.session import small_side

# Lists of candidates up to this many rows are sent to every task instead of moving the texts.
CANDIDATE_LIMIT = 1_000_000
# Larger groups of candidates are compared in parts of about this many sets, and so many shingles or bits at a time.
PART_SETS = 500
PART_SHINGLES = 4_096
# Results of so many texts are held at a time.
PART_TEXTS = 1_000


@lru_cache(maxsize=100_000)
def size_band(size: int, percent: int) -> tuple[int, int, int]:
    """(number of the band that holds ``size``, its largest size, that of the next band)."""
    band, start = 0, 1
    while True:
        following = start * 100 // percent + 1
        if size < following:
            return band, following - 1, following * 100 // percent
        band, start = band + 1, following


def _band_signatures(shingles: np.ndarray, sums: np.ndarray, band: int, largest: int, percent: int) -> np.ndarray:
    parts = (100 - percent) * 2 * largest // (100 + percent) + 1
    step = (2**64 - 1) // parts
    borders = np.arange(parts, dtype=np.uint64) * np.uint64(step)
    at = np.append(np.searchsorted(shingles, borders), len(shingles))
    salt = mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32))
    signatures = mix(sums[at[1:]] - sums[at[:-1]] + salt)
    empty = np.flatnonzero(at[1:] == at[:-1])
    if not len(empty):
        return signatures
    # Very many sets share an empty partition. If only such ones agree, at most one shingle differs in the partition
    # after one of them, so one of its halves agrees as well: the second level of the enumeration.
    after = (empty + 1) % parts
    middle = np.searchsorted(shingles, borders[after] + np.uint64(step // 2))
    halves = [sums[middle] - sums[at[after]], sums[at[after + 1]] - sums[middle]]
    halves = [mix(h + salt[empty] + np.uint64(i + 1)) for i, h in enumerate(halves)]
    return np.concatenate([np.delete(signatures, empty), *halves])


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set; sets with 100 * intersection >= percent * union share at least one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
    band, largest, next_largest = size_band(len(shingles), percent)
    return np.unique(np.concatenate([
        _band_signatures(shingles, sums, band, largest, percent),
        _band_signatures(shingles, sums, band + 1, next_largest, percent)]))


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each shingle among a power of two of at least twice as many; half of it folded on the other is one half as large."""
    size = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    held = np.zeros(size, bool)
    held[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(held, bitorder="little").tobytes()


def _unpacked(bitmaps: pa.Array, rows: np.ndarray, size: int) -> np.ndarray:
    """The bitmaps of ``rows``, which are equally large, folded to ``size`` bytes."""
    maps = np.frombuffer(b"".join(bitmaps.take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), -1)
    while maps.shape[1] > size:
        half = maps.shape[1] // 2
        maps = maps[:, :half] | maps[:, half:]
    return maps


def _can_be_similar(both: np.ndarray, bits_a: np.ndarray, bits_b: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` shingles can be similar enough, by the bits they have, together and each."""
    most = np.minimum(both + np.minimum(a - bits_a, b - bits_b), np.minimum(a, b))
    return 100 * most >= percent * (a + b - most)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(start, PART_TEXTS) for start in range(0, len(batch), PART_TEXTS))


def _sets(docs: DataFrame, id_column: str, text_column: str, width: int, percent: int) -> DataFrame:
    """(id, n_shingles, set: hash of the whole set, signatures, bits: its bitmap)."""

    @releasing
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sizes, keys, found, bits = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                keys.append(mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s))]))[0].astype(np.int64) if len(s) else None)
                found.append(signatures(s, percent).view(np.int64) if len(s) else s.view(np.int64))
                bits.append(bitmap(s))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), lists, pa.array(bits, pa.binary())],
                names=["id", "n_shingles", "set", "signatures", "bits"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string")).mapInArrow(
        digest, f"id {kind}, n_shingles long, set long, signatures array<long>, bits binary")


def _shared_signatures(nodes: DataFrame) -> DataFrame:
    """(signature, set, first) where several sets of rows (set, signatures) share a signature; ``first`` is one of them."""
    same = W.partitionBy("signature")
    members = nodes.select(F.explode("signatures").alias("signature"), "set")
    members = members.withColumns({"first": F.min("set").over(same), "last": F.max("set").over(same)})
    return members.filter("first != last").select("signature", "set", "first")


def _groups_once(members: DataFrame) -> DataFrame:
    """``members`` (node, signature, ...) with groups of the same nodes as one, under a hash of their nodes."""
    return members.withColumn("signature", F.bit_xor(F.xxhash64("node")).over(W.partitionBy("signature"))).distinct()


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that can be similar enough, by the sizes and bitmaps in ``nodes``."""

    @releasing
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_a, of_b = batch.column("bits_a"), batch.column("bits_b")
            a, b = np.asarray(batch.column("n_a")), np.asarray(batch.column("n_b"))
            wide_a, wide_b = (np.asarray(pc.binary_length(x)) for x in (of_a, of_b))
            kept = np.zeros(len(batch), bool)
            for x, y in {*zip(wide_a.tolist(), wide_b.tolist())}:
                rows = np.flatnonzero((wide_a == x) & (wide_b == y))
                left, right = _unpacked(of_a, rows, min(x, y)), _unpacked(of_b, rows, min(x, y))
                both, bits_a, bits_b = (np.bitwise_count(m).sum(axis=1, dtype=np.int64) for m in (left & right, left, right))
                kept[rows] = _can_be_similar(both, bits_a, bits_b, a[rows], b[rows], percent)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("set").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
        if side == "b":
            pairs = pairs.filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return pairs.mapInArrow(compare, "a long, b long")


def _possible_elsewhere(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all ``members`` (node, signature, component, n, bits) that can be similar to one of the same
    signature but of another component."""

    @releasing
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_cells(batches):
            maps, size, component = cell["bits"].combine_chunks(), np.asarray(cell["n"]), np.asarray(cell["component"])
            wide = np.asarray(pc.binary_length(maps))
            bits = np.zeros((len(cell), wide.min()), np.uint8)
            for w in np.unique(wide):
                rows = np.flatnonzero(wide == w)
                bits[rows] = _unpacked(maps, rows, wide.min())
            both = np.zeros((len(cell), len(cell)), np.float32)
            for start in range(0, bits.shape[1], PART_SHINGLES // 8):
                part = np.unpackbits(bits[:, start : start + PART_SHINGLES // 8], axis=1).astype(np.float32)
                both += part @ part.T
            own = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
            near = _can_be_similar(both, own[:, None], own, size[:, None], size, percent) & (component[:, None] != component)
            every, node = np.arange(len(cell)), np.asarray(cell["node"])
            label = local_components(near, every, every, len(cell))
            some = np.flatnonzero(label != every)
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[label[some]])], names=["a", "b"])

    cells = pair_cells(members.select("node", "signature"), ["signature"], PART_SETS)
    filled = cells.join(members, ["node", "signature"]).repartition("cell").sortWithinPartitions("cell")
    return filled.mapInArrow(compare, "a long, b long").distinct()


def _shingles(docs: DataFrame, width: int) -> DataFrame:
    """(set, shingles) for rows of (set, text)."""

    @releasing
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["set", "shingles"])

    return docs.select("set", "text").mapInArrow(read, "set long, shingles array<long>")


def _shingles_of(pairs: DataFrame, kept: DataFrame, docs: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """(set, shingles) for the sets of ``pairs`` (a, b), read from one document of each."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = wanted.join(kept.select("set", F.col("id").alias("_id")), "set").groupBy("set").agg(F.min("_id").alias("_id"))
    wanted, _ = small_side(wanted, CANDIDATE_LIMIT)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text")).join(wanted, "_id")
    return materialize(_shingles(texts, width), "shingles")


def _similar(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough, by their shingles."""
    for side in "ab":
        pairs = pairs.join(shingles.select(F.col("set").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    common: Column = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _links_among(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each group, for rows of (node, group, shingles)."""

    def common(held: list[np.ndarray]) -> np.ndarray:
        """How many shingles any two of the sets share."""
        _, which, times = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(held)), [len(s) for s in held]), times[which] > 1
        which, row = (np.cumsum(times > 1) - 1)[which[shared]], row[shared]
        order = np.argsort(which, kind="stable")
        which, row, total = which[order], row[order], np.zeros((len(held), len(held)), np.float32)
        for start in range(0, int(which[-1]) + 1 if len(which) else 0, PART_SHINGLES):
            a, b = np.searchsorted(which, [start, start + PART_SHINGLES])
            part = np.zeros((len(held), PART_SHINGLES), np.float32)
            part[row[a:b], which[a:b] - start] = 1
            total += part @ part.T
        return total

    @releasing
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_cells(batches):
            held = [np.asarray(s.values) for s in cell["shingles"]]
            shared, sizes = common(held).astype(np.int64), np.array([len(s) for s in held])
            every, low = np.arange(len(cell)), np.asarray(cell["low"])
            a, b = (every, every) if cell["within"][0].as_py() else (every[low], every[~low])
            similar = (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))[np.ix_(a, b)]
            label, node = local_components(similar, a, b, len(cell)), np.asarray(cell["node"])
            some = np.flatnonzero(label != every)
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[label[some]])], names=["a", "b"])

    cells = pair_cells(sets.select("node", "group"), ["group"], PART_SETS).drop("group")
    filled = cells.join(sets.drop("group"), "node").repartition("cell").sortWithinPartitions("cell")
    return filled.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80,
) -> DataFrame:
    """(id, n_shingles, component_id) for every row; a component is named by its smallest id.

    Two documents are linked when 100 * intersection >= percent * union of their sets of ``width``-word shingles, and
    no such link is lost. Documents with the same set are one node, so copies cost nothing further. Sets that share a
    signature are first compared with one of them; only sets that this leaves in different components, and whose bitmaps
    allow more, are compared with all they may be chained to, part by part. Null, empty and blank texts have no shingles and stay alone. Rows with equal ids are one document
    with several texts; a null id gets a null component unless a copy has an id.
    """
    kept = materialize(_sets(docs, id_column, text_column, width, percent), "sets")
    nodes = kept.filter("n_shingles > 0").groupBy("set").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("signatures", "bits")], F.first("n_shingles").alias("n"))
    members = materialize(_shared_signatures(nodes), "candidates")
    maps = materialize(members.select("set").distinct().join(nodes.drop("signatures", "id"), "set"), "bitmaps")

    to_first = members.filter("set != first").select(F.col("set").alias("a"), F.col("first").alias("b")).distinct()
    possible = materialize(_possible(to_first, maps, percent), "possible")
    shingles = _shingles_of(possible, kept, docs, id_column, text_column, width)
    found = materialize(_similar(possible, shingles, percent), "links_to_first")
    groups = materialize(connected_components(found), "groups")
    rest = members.filter("set != first").join(groups, members["set"] == groups["node"], "left").select(
        "signature", F.col("set").alias("node"), F.coalesce("component", "set").alias("component"))
    same = W.partitionBy("signature")
    rest = rest.withColumns({"low": F.min("component").over(same), "high": F.max("component").over(same)}).filter("low != high")
    rest = _groups_once(rest.select("signature", "node", "component")).join(maps.withColumnRenamed("set", "node"), "node")
    elsewhere = materialize(_possible_elsewhere(materialize(rest, "apart"), percent), "possible_elsewhere")
    elsewhere = materialize(connected_components(elsewhere), "chained")  # far fewer rows: a set has links under many signatures
    shingles = _shingles_of(elsewhere.toDF("a", "b"), kept, docs, id_column, text_column, width)
    among = elsewhere.join(shingles, F.col("node") == F.col("set")).select("node", F.col("component").alias("group"), "shingles")
    groups = connected_components(found.unionByName(materialize(_links_among(among, percent), "links_among")))

    named = kept.join(groups, kept["set"] == groups["node"], "left").select(
        "id", "n_shingles", F.coalesce("component", "set").alias("component"))
    names = named.filter("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(names, "component", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Documents without words stay, as do rows without an id; fully repeated rows become one.
    """
    groups = near_duplicates(docs, id_column, text_column, **options)
    dropped = groups.filter(f"component_id != `{id_column}`").select(id_column).distinct()
    text = F.coalesce(F.col(text_column), F.lit(""))
    rest = docs.join(dropped, id_column, "left_anti")
    once = rest.filter(F.col(id_column).isNotNull()).withColumn("_text", F.xxhash64(text)).dropDuplicates([id_column, "_text"])
    return once.select(*docs.columns).unionByName(rest.filter(F.col(id_column).isNull()))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their distinct three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=90)
