"""How far the sources of a language differ in their words, exactly, over all pairs of sources.

Every source gives each common term of its language a smoothed integer share. Two sources' divergence is a sum over all
terms, but most sources lack most terms, so the sum is taken apart: what two sources without any terms would have, what
one source's own terms change, and a correction for the terms that both hold. The corrections come from a frequent-pattern
tree: each term is a row of the sources that hold it with their shares, in source order; equal rows are one row with a
multiplicity, rows with a common beginning share their nodes, and each node meets each of its ancestors once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wattline.llm.storage import materialize
from wattline.session import small_side

SCALE = 1_000_000_000
# Pairs of a node and an ancestor that are worked on at once.
PAIRS_AT_ONCE = 1 << 20

# Terms are runs of letters; bytes of characters outside ASCII count as letters, A-Z as a-z.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n: occurrences, documents) summed over parts of ``docs`` (lang, source, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict = defaultdict(lambda: (Counter(), Counter()))
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.translate(_LETTERS).split()
                occurrences, documents = groups[lang, source]
                occurrences.update(words)
                documents.update(set(words))
            for (lang, source), (occurrences, documents) in groups.items():
                rows = len(occurrences)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, rows), pa.repeat(source, rows), pa.array(list(occurrences), pa.binary()).cast(pa.string()),
                     pa.array(list(occurrences.values()), pa.int64()), pa.array([documents[t] for t in occurrences], pa.int64())],
                    names=["lang", "source", "term", "n", "documents"])

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term string, n long, documents long")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)) in whole numbers; null without terms."""
    return F.expr("1 + (cast({scale} as decimal(20,0)) * cast({n} + 2 as decimal(18,0))) div nullif({total} + 2 * {terms}, 0)".format(
        scale=SCALE, n=n, total=total, terms=terms)).cast("long")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def _f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _tree_corrections(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(lang, a, b, value) from sorted rows (lang, path: sources with share and empty share, times)."""
    path = batch.column("path")
    items, offsets = path.flatten(), np.asarray(path.offsets).astype(np.int64)
    start, size = offsets[:-1] - offsets[0], np.diff(offsets)
    names = items.field("source").dictionary_encode()
    source, share, empty = np.asarray(names.indices).astype(np.int64), np.asarray(items.field("p")), np.asarray(items.field("empty"))
    langs = batch.column("lang").dictionary_encode()
    lang, times = np.asarray(langs.indices).astype(np.int64), np.asarray(batch.column("times"))

    row = np.repeat(np.arange(len(size)), size)
    depth = np.arange(len(source)) - start[row]
    # An item continues the row above if that row has the same item there and all items before it agree as well.
    above = np.where((row > 0) & (depth < size[row - 1]), start[row - 1] + depth, -1)
    same = (above >= 0) & (source == source[above]) & (share == share[above]) & (lang[row] == lang[row - 1])
    parted = np.minimum.reduceat(np.where(same, len(source), depth), start)
    new = depth >= parted[row]
    # By depth, then row, a shared item follows the one it shares its node with.
    by_depth = np.argsort(depth, kind="stable")
    first = np.flatnonzero(new[by_depth])
    held = np.add.reduceat(times[row[by_depth]], first)
    nodes = by_depth[first]

    sums: Counter = Counter()
    ends = np.cumsum(depth[nodes])
    cut = 0
    while cut < len(nodes):
        last = max(cut + 1, int(np.searchsorted(ends, (ends[cut - 1] if cut else 0) + PAIRS_AT_ONCE, "right")))
        some, count = nodes[cut:last], depth[nodes[cut:last]]
        b = np.repeat(some, count)
        a = start[row[b]] + np.arange(len(b)) - np.repeat(np.cumsum(count) - count, count)
        value = _f(share[a], share[b]) - _f(share[a], empty[b]) - _f(empty[a], share[b]) + _f(empty[a], empty[b])
        key, which = np.unique((lang[row[b]] * len(names.dictionary) + source[a]) * len(names.dictionary) + source[b], return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, which, value * np.repeat(held[cut:last], count))
        sums.update(dict(zip(key.tolist(), total.tolist())))
        cut = last
    key, width = np.array(list(sums), np.int64), max(1, len(names.dictionary))
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(key // width**2)), names.dictionary.take(pa.array(key // width % width)),
         names.dictionary.take(pa.array(key % width)), pa.array(list(sums.values()), pa.int64())],
        names=["lang", "a", "b", "value"])


def _shared_terms(shares: DataFrame) -> DataFrame:
    """(lang, a, b, value): what the terms that two sources both hold add to the rest of their divergence."""

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _tree_corrections(batch)

    rows = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "empty"))).alias("path"))
    rows = rows.filter("size(path) > 1").groupBy("lang", "path").agg(F.count("*").alias("times"))
    sorted_rows = materialize(rows, "term_rows").repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    return sorted_rows.mapInArrow(correct, "lang string, a string, b string, value long")


def source_divergence(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
    min_documents: int = 10, top_terms: int = 10,
) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the others.

    Part ``pair`` has a row for every other source of the language; part ``term`` the ``top_terms`` terms that the source
    uses more than its language does. ``rank`` counts from 1 in each part, the largest value first, then by item. Only
    terms in at least ``min_documents`` documents of the language count. A null text, language or source counts as empty;
    a source without terms is compared all the same, and pairs of a language without common terms have the value 0.
    Repeated rows count as often as they stand there; other columns are not read.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in
                         (("lang", lang_column), ("source", source_column), ("text", text_column))])
    term = W.partitionBy("lang", "term")
    counts = _term_counts(docs).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    counts = counts.withColumns({"spread": F.sum("documents").over(term), "of_lang": F.sum("n").over(term), "first": F.min("source").over(term)})
    kept = materialize(counts.filter(F.col("spread") >= min_documents).drop("documents", "spread"), "terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("source") == F.col("first")).alias("firsts"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0)
    lang = W.partitionBy("lang")
    groups = groups.withColumns({"terms": F.sum("firsts").over(lang), "lang_total": F.sum("total").over(lang)})
    groups = materialize(groups.withColumn("empty", _share("0", "total", "terms")), "sources")
    near, _ = small_side(groups)

    shares = kept.join(near, ["lang", "source"]).withColumns({"p": _share("n", "total", "terms"), "q": _share("of_lang", "lang_total", "terms")})
    shares = materialize(shares.select("lang", "source", "term", "p", "q", "empty"), "shares")
    more = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))

    other = near.select("lang", F.col("source").alias("other"), F.col("empty").alias("other_empty"), "terms")
    own = shares.groupBy("lang", "source", "p", "empty").agg(F.count("*").alias("times")).join(other, "lang").filter("source != other")
    own = own.select("lang", F.least("source", "other").alias("a"), F.greatest("source", "other").alias("b"),
                     (F.col("times") * (_distance("p", "other_empty") - _distance("empty", "other_empty"))).alias("value"))
    base = groups.select("lang", "source", "empty").join(other, "lang").filter("source < other").select(
        "lang", F.col("source").alias("a"), F.col("other").alias("b"), F.coalesce(F.col("terms") * _distance("empty", "other_empty"), F.lit(0)).alias("value"))
    pairs = base.unionByName(own).unionByName(_shared_terms(shares)).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", "value", both).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(more.withColumn("rank", rank).filter(F.col("rank") <= top_terms))


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every source of ``documents`` against the others of its language, and the terms that set it apart."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))


# The same in DuckDB's SQL, pair by pair and term by term.
DIVERGING_SOURCES_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
w AS (SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
k AS (SELECT lang, term, count(*) AS of_lang FROM w GROUP BY 1, 2 HAVING count(DISTINCT doc_id) >= 10),
g AS (SELECT DISTINCT lang, source FROM d),
v AS (SELECT lang, count(*)::HUGEINT AS terms, sum(of_lang)::HUGEINT AS lang_total FROM k GROUP BY 1),
c AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM w SEMI JOIN k USING (lang, term) GROUP BY 1, 2, 3),
t AS (SELECT lang, source, sum(n)::HUGEINT AS total FROM c GROUP BY 1, 2),
s AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
    1 + 1000000000 * (coalesce(c.n, 0) + 2) // (coalesce(t.total, 0) + 2 * terms) AS p,
    1 + 1000000000 * (k.of_lang::HUGEINT + 2) // (lang_total + 2 * terms) AS q
  FROM g JOIN k USING (lang) JOIN v USING (lang) LEFT JOIN t USING (lang, source) LEFT JOIN c USING (lang, source, term)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
    coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM s x JOIN s y USING (lang, term)
              WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value FROM s WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
  FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
