"""The language of texts, from word pieces whose probabilities are learned for each language.

Words are cut into pieces of a public vocabulary. No one way of cutting is right, so a word's probability in a language is
the sum over all of them, by a forward recursion over its bytes; the same recursion run both ways gives the expected piece
counts from which the probabilities are learned. A text's language is the one that makes all its words most likely.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.hashing import mix
from wattline.llm.storage import materialize

UNKNOWN = "und"
# A byte less and its leading space, words are read in stretches of this many; the least share keeps products above zero.
STRETCH = 31
LEAST_SHARE = 1e-9
# Numbers held in one array of the recursion.
CELLS = 1 << 21

_values = np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """Pieces by hash; ``longest`` is the number of bytes of the longest."""

    keys: np.ndarray
    longest: int

    @classmethod
    def read(cls, path: str) -> Pieces:
        """Those pieces of a byte-level rank file that lower-case words can hold, with or without the space before them."""
        with open(path, "rb") as file:
            pieces = [base64.b64decode(line.split()[0]) for line in file if line.strip()]
        return cls.of([p for p in pieces if all(b >= 128 or 97 <= b <= 122 for b in p.removeprefix(b" "))])

    @classmethod
    def of(cls, pieces: list[bytes]) -> Pieces:
        """Single bytes are always among the pieces, so that every word can be cut."""
        pieces = [p for p in {*pieces, *(bytes([b]) for b in range(256))} if 0 < len(p) <= STRETCH + 1]
        keys = [_hashes(np.frombuffer(p, np.uint8)[None, :], len(p))[0, 0] for p in pieces]
        return cls(np.unique(np.array(keys, np.uint64)), max(map(len, pieces)))

    def find(self, words: np.ndarray) -> list[np.ndarray]:
        """For each length from 1: the piece that starts at each byte of ``words`` (equally long); the last number is none."""
        found = []
        for size in range(1, min(self.longest, words.shape[1]) + 1):
            hashes = _hashes(words, size)
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            found.append(np.where(self.keys[at] == hashes, at, len(self.keys)))
        return found


def _hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each byte of each word."""
    out = np.zeros((len(words), words.shape[1] - size + 1), np.uint64)
    for i in range(size):
        out = out * _BASE + _values[words[:, i : i + out.shape[1]]]
    return mix(out + np.uint64(size))


def _forward(found: list[np.ndarray], shares: np.ndarray) -> np.ndarray:
    """[end, word, language]: the probability of the first ``end`` bytes, over all ways to cut them."""
    size = found[0].shape[1]
    reach = np.zeros((size + 1, len(found[0]), shares.shape[1]))
    reach[0] = 1
    for end in range(1, size + 1):
        for k in range(1, min(len(found), end) + 1):
            reach[end] += reach[end - k] * shares[found[k - 1][:, end - k]]
    return reach


def _stretches(words: pa.Array, columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(index of the word, bytes with a space before them) for stretches of equal length of all ``words``."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    parts = -(-np.diff(bounds) // STRETCH)
    word = np.repeat(np.arange(len(words)), parts)
    start = bounds[word] + STRETCH * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    sizes = np.minimum(bounds[word + 1] - start, STRETCH)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        step = max(1, CELLS // ((size + 2) * columns))
        for some in np.split(rows, range(step, len(rows), step)):
            held = np.full((len(some), size + 1), 32, np.uint8)
            held[:, 1:] = data[start[some][:, None] + np.arange(size)]
            yield word[some], held


def _words(texts: pa.Array) -> pa.ListArray:
    """Lower-case runs of letters of each text; the list also holds empty strings where texts start or end without one."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), r"[^\pL]+", " ")
    return pc.split_pattern(plain, " ")


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    shares: np.ndarray  # a row for each piece and one for none, a column for each language

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for which, held in _stretches(words, len(self.languages)):
            np.add.at(out, which, np.log(_forward(self.pieces.find(held), self.shares)[-1]))
        return out


def _expected_counts(words: DataFrame, pieces: Pieces, languages: list[str], shares: np.ndarray) -> np.ndarray:
    """How often each piece occurs in rows of (lang: its number, word, n), all ways to cut them weighted by probability."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, times = np.asarray(batch.column(0)), np.asarray(batch.column(2))
            for column in np.unique(lang):
                rows = np.flatnonzero(lang == column)
                share, total = shares[:, [column]], np.zeros(len(pieces.keys) + 1)
                for which, held in _stretches(batch.column(1).take(pa.array(rows)), 1):
                    found = pieces.find(held)
                    before, after = _forward(found, share), _forward([f[:, ::-1] for f in found], share)
                    weight = times[rows[which]] / before[-1, :, 0]
                    for k, at in enumerate(found, 1):
                        for start in range(at.shape[1]):
                            rest = at.shape[1] - 1 - start
                            part = before[start, :, 0] * share[at[:, start], 0] * after[rest, :, 0] * weight
                            total += np.bincount(at[:, start], part, len(total))
                some = np.flatnonzero(total[:-1])
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(int(column)), len(some)), pa.array(some), pa.array(total[some])], names=["lang", "piece", "n"])

    summed = words.mapInArrow(count, "lang long, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(pieces.keys), len(languages)))
    counts[np.asarray(summed["piece"]), np.asarray(summed["lang"])] = np.asarray(summed["n"])
    return counts


def fit_languages(
    docs: DataFrame, pieces: Pieces, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
    documents: int = 5_000, rounds: int = 3,
) -> LanguageModel:
    """Learn piece probabilities for each language that ``docs`` are labelled with.

    A language with more than ``documents`` documents is learned from about so many, chosen by a hash of their ids. Rows
    without a language are left out. What goes to the driver is bounded by pieces times languages.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(lang_column).cast("string").alias("lang"))
    rows = docs.filter("lang is not null").groupBy("lang").agg(F.count("*").alias("rows"), F.count_if(F.expr(r"text rlike '\\p{L}'")).alias("full"))
    held = {r["lang"]: r["rows"] for r in rows.filter("full > 0").collect()}
    languages = sorted(held)
    shares = np.full((len(pieces.keys) + 1, len(languages)), 1 / len(pieces.keys))
    shares[-1] = 0
    if not languages:
        return LanguageModel(languages, pieces, shares)

    table = docs.sparkSession.createDataFrame([(lang, i, documents / held[lang]) for i, lang in enumerate(languages)], "lang string, number long, part double")
    chosen = docs.join(F.broadcast(table), "lang").filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.col("part") * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _words(batch.column(1))
            lang = np.repeat(np.asarray(batch.column(0)), np.diff(np.asarray(words.offsets)))
            rows = pa.table({"lang": lang, "word": words.flatten()}).group_by(["lang", "word"]).aggregate([([], "count_all")])
            rows = rows.filter(pc.not_equal(rows["word"], "")).select(["lang", "word", "count_all"]).rename_columns(["lang", "word", "n"])
            yield from rows.cast(pa.schema({"lang": pa.int64(), "word": pa.string(), "n": pa.int64()})).to_batches()

    words = chosen.select("number", "text").mapInArrow(count, "lang long, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = materialize(words, "labelled_words")
    for _ in range(rounds):
        counts = _expected_counts(words, pieces, languages, shares) + 0.1
        shares[:-1] = np.maximum(counts / counts.sum(axis=0), LEAST_SHARE)
    return LanguageModel(languages, pieces, shares)


def predict_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with ``lang_pred`` and its probability ``score``, which replace columns of these names.

    Every word of a text counts. A null text or one without letters gets ``und`` and 0, as does every text if no language
    was learned; among equally likely languages the first by name wins.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _words(batch.column(batch.num_columns - 1))
            held = words.flatten().dictionary_encode()
            text, which = np.repeat(np.arange(len(batch)), np.diff(np.asarray(words.offsets))), np.asarray(held.indices)
            total = np.zeros((len(batch), max(1, len(model.languages))))
            for i, scores in enumerate(model.log_likelihoods(held.dictionary).T):
                total[:, i] = np.bincount(text, scores[which], len(batch))
            letters = np.bincount(text, np.asarray(pc.binary_length(held.dictionary))[which], len(batch)) > 0
            known = letters & bool(model.languages)
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names = np.array([*model.languages, UNKNOWN], object)[np.where(known, total.argmax(axis=1), -1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(np.where(known, chance, 0.0))],
                                             names=[*kept, "lang_pred", "score"])

    columns = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = T.StructType([*columns.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_column}`").cast("string").alias("_text")).mapInArrow(predict, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of all rows, by their ids, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str, pieces: str | None = None) -> DataFrame:
    """The language of every document, learned from those not held out; ``pieces`` is a byte-level rank file."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = fit_languages(docs.filter(~held_out()), Pieces.read(pieces))
    return predict_languages(docs.withColumn("held_out", held_out()), model, keep=["doc_id", "held_out"])
