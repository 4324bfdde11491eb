"""Pack tokenised documents into training sequences of fixed length by the sum-of-squares rule."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.workers import releasing

SEQUENCE_TOKENS = 1024
# How the byte-level encoding splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text that is one token by itself, with its id.
SPECIAL = {"<|endoftext|>": 50256}
PACKED = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache(maxsize=1)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file, read once a Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


class Windows:
    """Partly filled sequences by fill level; a piece goes where the sum of squared level counts ends up least."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.counts = np.zeros(length + 1, dtype=np.int64)
        self.levels: list[list[list]] = [[] for _ in range(length)]

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Number a finished sequence; a piece is (document, start, its tokens in all, ids)."""
        offset = 0
        for doc, start, total, ids in pieces:
            yield doc, start, len(ids) // 4, total, self.next_id, offset, ids
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        """Whole sequences of a long document stand alone; the rest is placed. Yields what got full."""
        total, step = len(ids) // 4, 4 * self.length
        cut = len(ids) // step * step
        for at in range(0, cut, step):
            yield from self.close([(doc, at // 4, total, ids[at : at + step])])
        size = (len(ids) - cut) // 4
        if not size:
            return
        # Change of the sum when a window moves from level h to h + size; new and full windows count in no level.
        change = 2 * (self.counts[size:] - self.counts[: self.length + 1 - size]) + 2
        change[0] -= 1
        change[-1] -= 1
        change[1:][self.counts[1 : self.length + 1 - size] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        window = self.levels[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append((doc, cut // 4, total, ids[cut:]))
        if level + size == self.length:
            yield from self.close(window)
        else:
            self.levels[level + size].append(window)
            self.counts[level + size] += 1

    def finish(self) -> Iterator[tuple]:
        """Pour the windows that stayed open into one another, cutting at the border; at most one is left to pad."""
        window, room = [], 4 * self.length
        for doc, start, total, ids in chain.from_iterable(w for level in self.levels for w in level):
            while ids:
                part, ids = ids[:room], ids[room:]
                window.append((doc, start, total, part))
                start, room = start + len(part) // 4, room - len(part)
                if not room:
                    yield from self.close(window)
                    window, room = [], 4 * self.length
        if window:
            yield from self.close(window)


def pack_documents(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
    length: int = SEQUENCE_TOKENS, end_id: int = 0,
) -> DataFrame:
    """One row per piece: where it comes from (start, length, doc_tokens), where it goes (sequence_id, offset), its ids.

    ``tokenizer`` is a rank file of a byte-level encoding. A document is its token ids and then ``end_id``; a null or empty text is ``end_id`` alone. Each partition packs
    what it reads in one pass, with no shuffle, and pads at most one sequence. Repeated rows and null ids are packed
    like any other; other columns are left out. Ids are little-endian unsigned 32-bit, as training loaders map them.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_column].dataType.simpleString()

    @releasing
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoding(tokenizer)
        windows = Windows(length, TaskContext.get().partitionId() << 40)
        schema, held, size = None, [], 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

        def rows() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                schema = schema or pa.schema([
                    (id_column, batch.schema.field(0).type), *((n, pa.int64()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")),
                    ("ids", pa.binary())])
                for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                    ids = words.encode_to_numpy(text or "", allowed_special="all").astype("<u4")
                    yield from windows.add(doc, ids.tobytes() + end)
            yield from windows.finish()

        for row in rows():
            held.append(row)
            size += len(row[-1])
            if size > 8 << 20:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return docs.select(id_column, F.col(text_column).cast("string")).mapInArrow(pack, f"`{id_column}` {kind}, {PACKED}")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
