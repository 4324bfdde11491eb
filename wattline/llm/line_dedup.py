"""Remove passages of lines that other documents hold as well, in content-defined chunks.

A hash rolling over the last line hashes decides where a chunk ends, so the same lines are cut alike wherever they
stand. A line of eight words or more is a chunk of its own. Among shorter lines a passage's outer chunks may reach beyond it;
so every two neighbouring lines, one of them short, are compared as well, which carries a passage line by line to its ends.
Chunks with equal hashes are compared byte by byte before one of them goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wattline.llm.hashing import chain, text_blocks, word_hashes
from wattline.llm.storage import materialize
from wattline.llm.workers import releasing
from wattline.session import small_side

# Lines of at least so many words are chunks of their own; among shorter ones every second place is a border.
LONG_LINE_WORDS = 8
ROLLING_LINES = 2
BORDER_BITS = 1
# Neighbouring repeated chunks go when they hold at least so many words together.
PASSAGE_WORDS = 30
REPEATED_LIMIT = 1_000_000
CHUNK = "line int, lines int, word int, words int, hash long"


def _chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first line, lines, first word, words, hash, start, end) of each chunk and pair of lines of a block of texts.

    Lines without words belong to no chunk, or lie within one; they end none.
    """
    size = len(data)
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate((bounds[:-1][np.diff(bounds) > 0], breaks + 1)))
    start = start[start < size]
    text = np.searchsorted(bounds, start, "right") - 1
    _, hashes, at, _ = word_hashes(data, bounds)
    word = np.searchsorted(at, np.append(start, size))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chain(hashes, 1) * (np.arange(len(hashes), dtype=np.uint64) * 2 + 1), dtype=np.uint64)))
    plain = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chain(hashes, 1), dtype=np.uint64)))
    # Sum of (2 * place in the line + 1) * hash, freed of where the line stands.
    line = (sums[word[1:]] - sums[word[:-1]]) - np.uint64(2) * word[:-1].astype(np.uint64) * (plain[word[1:]] - plain[word[:-1]])
    some = np.flatnonzero(np.diff(word))
    number = (np.arange(len(start)) - np.searchsorted(text, text))[some]
    line, words, text, start, end = chain(line[some], 1), np.diff(word)[some], text[some], start[some], np.append(start, size)[some + 1]
    word = word[some] - np.searchsorted(at, bounds)[text]
    rolling = np.concatenate((line[: ROLLING_LINES - 1], chain(line, ROLLING_LINES)))
    begins = np.flatnonzero(np.diff(text, prepend=-1))
    rolling[begins] = line[begins]
    ends = (words >= LONG_LINE_WORDS) | (rolling & np.uint64((1 << BORDER_BITS) - 1) == 0)
    ends[:-1] |= (words[1:] >= LONG_LINE_WORDS) | (text[1:] != text[:-1])
    ends[-1:] = True
    last = np.flatnonzero(ends)
    first = np.concatenate(([0], last[:-1] + 1)).astype(np.int64)[: len(last)]
    total = np.add.reduceat(words, first) if len(first) else words
    order = (np.arange(len(line)) - np.repeat(first, last - first + 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    key = chain(np.add.reduceat(line * order, first), 1) if len(first) else line
    pair = np.flatnonzero((text[1:] == text[:-1]) & (np.minimum(words[1:], words[:-1]) < LONG_LINE_WORDS))
    key = np.concatenate((key, chain(line, 2)[pair]))
    total = np.concatenate((total, words[pair] + words[pair + 1]))
    first, last = np.concatenate((first, pair)), np.concatenate((last, pair + 1))
    return text[first], number[first], number[last] - number[first] + 1, word[first], total, key, start[first], end[last]


def _without_blank_lines(chunk: bytes) -> bytes:
    return b"\n".join(x for x in chunk.split(b"\n") if x.strip())


def _read_chunks(docs: DataFrame, with_text: bool) -> DataFrame:
    """The chunks of rows of (_doc, text)."""

    @releasing
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                text, *numbers, key, start, end = _chunks(data, bounds)
                columns = [batch.column(0).take(pa.array(first + text)), *(pa.array(x.astype(np.int32)) for x in numbers), pa.array(key.view(np.int64))]
                if with_text:
                    whole = data.tobytes()
                    columns.append(pa.array([_without_blank_lines(whole[a:b]) for a, b in zip(start.tolist(), end.tolist())], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["_doc", "line", "lines", "word", "words", "hash", *["chunk"] * with_text])

    return docs.select("_doc", "text").mapInArrow(read, f"_doc struct<late:boolean,id:{docs.schema['_doc'].dataType['id'].dataType.simpleString()},key:bigint>, {CHUNK}" + ", chunk binary" * with_text)


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", passage_words: int = PASSAGE_WORDS,
    keep_emptied: bool = True,
) -> DataFrame:
    """``docs`` with every repeated passage left only where it stands first, by document id and line.

    A passage is a run of neighbouring chunks that stand earlier somewhere, with ``passage_words`` words together;
    shorter repeats such as a licence line stay. Other lines and columns stay as they are, and so do null, empty and
    blank texts; a document that held nothing else has a blank text, or goes unless ``keep_emptied``. Rows equal in id and text count as one document.
    """
    text = F.col(text_column).cast("string")
    key = F.xxhash64(F.col(id_column), text)
    keyed = docs.select(F.struct(F.col(id_column).isNull().alias("late"), F.col(id_column).alias("id"), key.alias("key")).alias("_doc"), text.alias("text"))
    counted = _read_chunks(keyed, with_text=False).groupBy("hash").agg(F.count("*").alias("times"))
    repeated, _ = small_side(materialize(counted.filter("times > 1").select("hash"), "repeated"), REPEATED_LIMIT)
    chunks = materialize(_read_chunks(keyed, with_text=True).join(repeated, "hash"), "chunks")

    place = F.struct("_doc", "line")
    # Equal hashes may differ in case or white space; each form has a first place of its own.
    first = chunks.groupBy("hash", "chunk").agg(F.min(place).alias("first"))
    later = chunks.join(first, ["hash", "chunk"]).filter(place != F.col("first"))
    later = later.select(F.col("_doc.key").alias("_key"), "line", "lines", "word", "words").distinct()
    # A run goes on while no word lies between its chunks; blank lines hold none.
    inside = W.partitionBy("_key").orderBy("word", "words")
    before = F.max(F.col("word") + F.col("words")).over(inside.rowsBetween(W.unboundedPreceding, -1))
    later = later.withColumn("begins", F.when(F.col("word") <= before, 0).otherwise(1)).withColumn("run", F.sum("begins").over(inside.rowsBetween(W.unboundedPreceding, 0)))
    runs = later.groupBy("_key", "run").agg(
        F.min("line").alias("line"), F.max(F.col("line") + F.col("lines") - 1).alias("last"), (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("together"))
    lines = F.flatten(F.collect_list(F.sequence("line", "last")))
    gone = materialize(runs.filter(F.col("together") >= passage_words).groupBy("_key").agg(lines.alias("_gone")), "passages")
    gone, few = small_side(gone, REPEATED_LIMIT)
    joined = docs.withColumn("_key", key).join(gone if few else gone.hint("shuffle_hash"), "_key", "left")
    left = F.expr(f"array_join(filter(split(`{text_column}`, '\\n'), (x, i) -> not array_contains(_gone, i)), '\\n')")
    result = joined.withColumn(text_column, F.when(F.col("_gone").isNull(), F.col(text_column)).otherwise(left))
    if not keep_emptied:
        result = result.filter(F.col("_gone").isNull() | F.col(text_column).rlike(r"\S"))
    return result.select(*docs.columns)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents, each passage of lines that repeats across them kept once."""
    return remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
