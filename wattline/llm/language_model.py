"""Score texts by online context mixing: a text is predicted bit by bit, and its score is the chance of all its bits.

A text's pieces and its end are written as bits of a Huffman code. Pieces are single bytes and frequent words or parts of
words, so that a frequent word takes few bits; any text can be written, and each in one way. For every bit, counts under
several hashed contexts give predictions: the last 1 to 4 bytes, the text since the last word began and since the word
before it began. Contexts reach across words, so their order matters. The counts are those of the training texts and of the
text itself as far as it is read. A gate picks the weights that combine the predictions in the logistic domain, and a table
corrects the result; both are refined as the text is read. Every text starts from the same state, so its score depends on no
other scored text.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.hashing import mix, running_sums, text_blocks, word_hashes
from wattline.llm.storage import materialize

BYTES_BACK = (1, 2, 3, 4)
WORDS_BACK = (1, 2)
CONTEXTS = len(BYTES_BACK) + len(WORDS_BACK)
SLOT_BITS = 19
# A text's own counts have at most 2 ** OWN_BITS places under each context.
OWN_BITS = 22
# Slots of the training counts that travel in one row.
PART_SLOTS = 1 << 12
GATES = CONTEXTS + 1
LEVELS = 24
# Symbols whose bits are counted at once, few enough for the processor's cache.
SYMBOLS_AT_ONCE = 1 << 12
# Training counts weigh as at most so many bits seen, and a bit of the text itself as so many.
TRAINED_LIMIT = 60
OWN_WEIGHT = 2
# Counts are kept in quarters.
UNIT = 4
START_WEIGHT = 0.3
RATE = 0.5
# Texts of about so many bytes together are read side by side.
GROUP_BYTES = 1 << 17
# Texts of like length are looked for among so many bytes.
BLOCK_BYTES = 1 << 21
# What a text teaches is taken in after so many bytes at least and at most; in between, after a sixteenth of what is read.
LEAST_STEP, MOST_STEP = 32, 1024
# Words with the highest counts, at most so many, are sent to every task; the others are joined.
FREQUENT_WORDS = 300_000
END = 256
# Pieces have at most so many bytes, and at most so many of them are known besides the single bytes.
LONGEST = 8
MOST_PIECES = 1 << 12
# Runs of letters are cut into pieces in stretches of so many bytes.
STRETCH = 32
RESULTS = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
NODES = np.random.default_rng(11).integers(0, 2**32, 2 * (END + 1 + MOST_PIECES), dtype=np.uint32)

# Bytes that may stand in a piece with others; white space may only begin one. A-Z stand alone, as hashes take them for a-z.
_joins = np.zeros(256, bool)
_joins[48:58] = _joins[97:123] = _joins[128:] = True
_space = np.zeros(256, bool)
_space[[9, 10, 13, 32]] = True


@dataclass
class BitCode:
    """Huffman code of the symbols: each symbol's bits and the hashes of the tree nodes where they are decided."""

    offset: np.ndarray
    length: np.ndarray
    bits: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> BitCode:
        heap = [(int(c) + 1, i, i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        parent: dict[int, tuple[int, int]] = {}
        node = len(counts)
        while len(heap) > 1:
            (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[left], parent[right] = (node, 0), (node, 1)
            heapq.heappush(heap, (a + b, node, node))
            node += 1
        paths = []
        for symbol in range(len(counts)):
            path, at = [], symbol
            while at in parent:
                at, bit = parent[at]
                path.append((at, bit))
            paths.append(path[::-1])
        length = np.array([len(p) for p in paths])
        flat = np.array([step for p in paths for step in p])
        return cls(np.cumsum(length) - length, length, flat[:, 1], NODES[node - 1 - flat[:, 0]])

    def written(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``symbols``, bit, hash of its node) of every bit of the symbols."""
        times = self.length[symbols]
        of = np.repeat(np.arange(len(symbols)), times)
        step = np.arange(len(of)) + np.repeat(self.offset[symbols] - np.cumsum(times) + times, times)
        return of, self.bits[step], self.nodes[step]


def cut(data: np.ndarray, bounds: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, symbol) of each piece of a block of texts; ``pieces`` are the sorted hashes of those longer than a byte.

    A run of letters and the white space before it is cut from its start on, each time after the longest piece that fits.
    """
    joins, edge = _joins[data], np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = edge[:-1] | ~joins
    starts[1:] |= ~(joins | _space[data])[:-1]
    start = np.flatnonzero(starts)
    size = np.diff(start, append=len(data))
    times = -(-size // STRETCH)
    if len(times) and times.max() > 1:
        start = np.repeat(start - STRETCH * (np.cumsum(times) - times), times) + STRETCH * np.arange(times.sum())
        size = np.diff(start, append=len(data))
    sums, inverse = running_sums(data)
    # Runs that occur again and again are cut once; A is not a here.
    keys = (sums[start + size] - sums[start]) * inverse[start] + data[start]
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    first, of = order[new], np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    run, at, end, found = np.arange(len(first)), start[first], (start + size)[first], []
    while len(run):
        symbol, step = data[at].astype(np.int64), np.ones(len(at), np.int64)
        left = np.arange(len(at)) if len(pieces) else run[:0]
        for n in range(LONGEST, 1, -1):
            fits = left[at[left] + n <= end[left]]
            hashes = (sums[at[fits] + n] - sums[at[fits]]) * inverse[at[fits]]
            place = np.minimum(np.searchsorted(pieces, hashes), len(pieces) - 1)
            hit = pieces[place] == hashes
            symbol[fits[hit]], step[fits[hit]] = END + 1 + place[hit], n
            left = left[step[left] == 1]
        found.append((run, at - start[first][run], symbol))
        at = at + step
        more = at < end
        run, at, end = run[more], at[more], end[more]
    if not found:
        return start, start
    run, within, symbol = map(np.concatenate, zip(*found))
    order = np.argsort(run, kind="stable")
    times = np.bincount(run)
    places = (np.cumsum(times) - times)[of]
    times = times[of]
    places = order[np.repeat(places - np.cumsum(times) + times, times) + np.arange(times.sum())]
    return np.repeat(start, times) + within[places], symbol[places]


def learned_pieces(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sorted hashes of the pieces that write words best: ``words`` holds the first bytes of each in a row, then zeros."""
    data = np.concatenate((np.full((len(words), 1), 32, np.uint8), words), axis=1)
    bounds = np.append(0, np.cumsum((data > 0).sum(axis=1)))
    data = data[data > 0]
    counts = np.repeat(counts, np.diff(bounds)).astype(np.float64)
    # A piece may go as far as letters do.
    stops = np.append(np.flatnonzero(~_joins[data]), len(data))
    end = stops[np.searchsorted(stops, np.arange(len(data)), "right")]
    sums, inverse = running_sums(data)
    hashes, worth = [], []
    for n in range(2, LONGEST + 1):
        at = np.flatnonzero((np.arange(len(data)) + n <= end) & (_joins | _space)[data])
        keys, of = np.unique((sums[at + n] - sums[at]) * inverse[at], return_inverse=True)
        hashes.append(keys)
        worth.append(np.bincount(of, counts[at], len(keys)) * (n - 1))
    hashes, worth = np.concatenate(hashes), np.concatenate(worth)
    for most in (4 * MOST_PIECES, 2 * MOST_PIECES, MOST_PIECES):
        hashes = np.sort(hashes[np.argsort(-worth, kind="stable")[:most]])
        at, symbol = cut(data, bounds, hashes)
        worth = np.bincount(symbol, counts[at], END + 1 + len(hashes))[END + 1 :]
    return hashes[worth > 0]


class Texts:
    """A block of texts in pieces, each with its text, its place in it and the hashes of its contexts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, pieces: np.ndarray):
        at, symbol = cut(data, bounds, pieces)
        ends = np.searchsorted(at, bounds[1:])
        at, self.symbol = np.insert(at, ends, bounds[1:]), np.insert(symbol, ends, END)
        self.borders = np.append(0, ends + np.arange(1, len(bounds)))
        first = np.repeat(bounds[:-1], np.diff(self.borders))
        self.place = at - first
        sums, inverse = running_sums(data)
        start = word_hashes(data, bounds)[2]
        words = np.searchsorted(start, at) + max(WORDS_BACK)
        start = np.concatenate((np.zeros(max(WORDS_BACK), np.int64), start))
        self.contexts = np.empty((CONTEXTS, len(at)), np.uint32)
        for i, since in enumerate([*(at - n for n in BYTES_BACK), *(start[words - n] for n in WORDS_BACK)]):
            since = np.maximum(since, first)
            self.contexts[i] = mix((sums[at] - sums[since]) * inverse[since] + np.uint64(i)) >> np.uint64(32)


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Where the training counts of hashes lie under their context."""
    return (hashes >> np.uint32(32 - SLOT_BITS)).astype(np.int64)


class Mixer:
    """Reads texts side by side. Each has its own counts, weights and table, which it refines as its bits come.

    Zeros and ones are counted in the two halves of one number, so that one look-up gets both. A text's own counts have one
    or two places a byte under each context, which it shares with no other text.
    """

    def __init__(self, trained: np.ndarray, sizes: np.ndarray):
        self.trained, texts = trained, len(sizes)
        places = np.minimum(np.frexp(sizes)[1], OWN_BITS)
        ends = np.cumsum(1 << places.astype(np.int64))
        self.first, self.shift = ends - (1 << places.astype(np.int64)), (32 - places).astype(np.uint32)
        self.own = np.zeros((CONTEXTS, ends[-1]), np.uint64)
        self.weights = np.full((CONTEXTS, texts * GATES), START_WEIGHT, np.float32)
        middle = 1 / (1 + np.exp(-(np.arange(LEVELS) - LEVELS / 2 + 0.5) / 2))
        self.table = np.tile(np.stack([1 - middle, middle], axis=1) * 20, (texts * GATES, 1))

    def inputs(self, text: np.ndarray, bits: np.ndarray, hashes: Iterator[np.ndarray], steps: np.ndarray) -> np.ndarray:
        """What each context says of each bit: the log odds of all that was counted before the bit's step."""
        inputs = np.empty((CONTEXTS, len(bits)), np.float32)
        first, shift = self.first[text], self.shift[text]
        for own, trained, hashed, x in zip(self.own, self.trained, hashes, inputs):
            place, counts = (hashed >> shift) + first, np.empty(len(bits), np.uint64)
            side = place * 2 + bits
            for a, b in zip(steps[:-1], steps[1:]):
                own.take(place[a:b], out=counts[a:b], mode="clip")
                np.add.at(own.view(np.uint32), side[a:b], np.uint32(OWN_WEIGHT * UNIT))
            both = counts.view(np.uint32) + trained.take(_slots(hashed)).view(np.uint8)
            both = both.astype(np.float32) + np.float32(0.1 * UNIT)
            np.log(both[1::2] / both[::2], out=x)
        return inputs

    def read(self, gate: np.ndarray, bits: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Chance of each bit, all predicted before any is learned from."""
        mixed = np.zeros(len(bits), np.float32)
        for weights, x in zip(self.weights, inputs):
            mixed += weights.take(gate) * x
        mixed = np.clip(mixed.astype(np.float64), -12, 12)
        level = (mixed * 2 + (gate * LEVELS + LEVELS // 2)).astype(np.int64)
        level = np.clip(level, gate * LEVELS, gate * LEVELS + LEVELS - 1)
        mixed = 1 / (1 + np.exp(-mixed))
        zeros, ones = self.table[:, 0].take(level), self.table[:, 1].take(level)
        one = 0.75 * mixed + 0.25 * ones / (zeros + ones)

        error, n = (bits - mixed).astype(np.float32), self.weights.shape[1]
        rate = RATE / (np.bincount(gate, minlength=n) + 100.0)
        for weights, x in zip(self.weights, inputs):
            weights += rate * np.bincount(gate, error * x, n)
        np.add.at(self.table.reshape(-1), level * 2 + bits, 1.0)
        return np.abs(one - 1 + bits)


def text_scores(data: np.ndarray, bounds: np.ndarray, pieces: np.ndarray, code: BitCode, trained: np.ndarray) -> np.ndarray:
    """log10 probability of each text of a block."""
    block, scores, sizes = Texts(data, bounds, pieces), np.zeros(len(bounds) - 1), np.diff(bounds) + 1
    steps = [0]
    while steps[-1] < sizes.max():
        steps.append(steps[-1] + min(max(steps[-1] // 16, LEAST_STEP), MOST_STEP))
    # Texts of like length are read together, the longest first.
    order = np.argsort(-sizes, kind="stable")
    for texts in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // GROUP_BYTES)) + 1):
        count, mixer = np.diff(block.borders)[texts], Mixer(trained, sizes[texts])
        text = np.repeat(np.arange(len(texts)), count)
        at = np.arange(len(text)) + np.repeat(block.borders[texts] - np.cumsum(count) + count, count)
        step = (np.searchsorted(steps, block.place[at], "right") - 1).astype(np.int32)
        turn = np.argsort(step, kind="stable")
        text, at = text[turn], at[turn]
        first = np.flatnonzero(np.diff(step[turn], prepend=-1))
        # A very long text is read in several parts, each of whole steps, so that memory is bounded.
        for part in np.split(first, np.flatnonzero(np.diff(first // GROUP_BYTES)) + 1):
            end = np.append(first, len(at))[np.searchsorted(first, part[-1]) + 1]
            now = at[part[0] : end]
            of, bits, nodes = code.written(block.symbol[now])
            borders = np.searchsorted(of, np.append(part, end) - part[0])
            whose = text[part[0] : end][of]
            inputs = mixer.inputs(whose, bits, (context[now].take(of) + nodes for context in block.contexts), borders)
            # The gate tells how many contexts lean to a side.
            gate, chances = whose * GATES, np.empty(len(of))
            for x in inputs:
                gate += x != 0
            for a, b in zip(borders[:-1], borders[1:]):
                chances[a:b] = mixer.read(gate[a:b], bits[a:b], inputs[:, a:b])
            scores[texts] += np.bincount(whose, np.log10(chances), len(texts))
    return scores


def count_bits(data: np.ndarray, bounds: np.ndarray, pieces: np.ndarray, code: BitCode, seen: np.ndarray) -> None:
    """Add the bits of a block of texts to ``seen``, the zeros and ones in each place of each context."""
    block = Texts(data, bounds, pieces)
    for context, counts in zip(block.contexts, seen):
        # What follows a context again and again is written as bits once.
        keys = np.sort((context.astype(np.uint64) << np.uint64(32)) | block.symbol.astype(np.uint64))
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        times = np.diff(first, append=len(keys)).astype(np.uint32)
        hashes, symbols = (keys[first] >> np.uint64(32)).astype(np.uint32), keys[first].astype(np.uint32)
        for a in range(0, len(first), SYMBOLS_AT_ONCE):
            part = slice(a, a + SYMBOLS_AT_ONCE)
            of, bits, nodes = code.written(symbols[part])
            np.add.at(counts, _slots(hashes[part].take(of) + nodes) * 2 + bits, times[part].take(of))


def _learned(texts: DataFrame, pieces: np.ndarray) -> tuple[BitCode, np.ndarray]:
    """The bit code and the counts under every context, from all training texts."""
    symbols = END + 1 + len(pieces)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(symbols, np.int64)
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0), BLOCK_BYTES):
                counts += np.bincount(cut(data, bounds, pieces)[1], minlength=symbols)
                counts[END] += len(bounds) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(symbols)), pa.array(counts)], names=["symbol", "count"])

    counts = np.zeros(symbols, np.int64)
    found = texts.mapInArrow(written, "symbol long, count long").groupBy("symbol").agg(F.sum("count").alias("count")).toArrow()
    counts[np.asarray(found["symbol"])] = np.asarray(found["count"])
    code = BitCode.of(counts)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((CONTEXTS, 2 << SLOT_BITS), np.uint32)
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0), BLOCK_BYTES):
                count_bits(data, bounds, pieces, code, seen)
        parts = seen.reshape(-1, 2 * PART_SLOTS)
        some = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([parts[i].tobytes() for i in some], pa.binary())], names=["part", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(2 * PART_SLOTS)
        for counts in parts["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.uint32)
        pairs = total.reshape(-1, 2)
        pairs *= np.minimum(1, TRAINED_LIMIT / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
        return pa.table({"part": parts["part"][:1], "counts": pa.array([np.ceil(total * UNIT).astype(np.uint8).tobytes()], pa.binary())})

    schema = "part int, counts binary"
    trained = np.zeros(((CONTEXTS << SLOT_BITS) // PART_SLOTS, PART_SLOTS), np.uint16)
    for part, counts in texts.mapInArrow(contexts, schema).groupBy("part").applyInArrow(add, schema).toLocalIterator():
        trained[part] = np.frombuffer(counts, np.uint16)
    return code, trained.reshape(CONTEXTS, -1)


def _word_counts(docs: DataFrame) -> DataFrame:
    """(hash, count in training texts, first ``LONGEST`` bytes as a number) of every distinct word of rows of (text, train)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = np.asarray(batch.column(1).cast(pa.int8()))
            for first, data, bounds in text_blocks(batch.column(0), BLOCK_BYTES):
                text, hashes, start, end = word_hashes(data, bounds)
                of = np.flatnonzero(train[first + text] == 1)
                of = of[np.argsort(hashes[of])]
                new = np.flatnonzero(np.diff(hashes[of], prepend=~hashes[of[:1]]))
                counts, of = np.diff(new, append=len(of)), of[new]
                heads = np.zeros((len(of), LONGEST), np.uint8)
                for i in range(LONGEST):
                    more = start[of] + i < end[of]
                    heads[more, i] = data[start[of[more]] + i]
                heads[(heads >= 65) & (heads <= 90)] += 32
                columns = [hashes[of].view(np.int64), counts, heads.view("<i8").ravel()]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["hash", "count", "head"])

    counted = docs.select("text", "train").mapInArrow(count, "hash long, count long, head long").groupBy("hash")
    return counted.agg(F.sum("count").alias("count"), F.max("head").alias("head"))


def _frequent(counted: DataFrame) -> tuple[pa.Table, int]:
    """The words with the highest counts, as many whole counts as fit, and their least count."""
    ranks = counted.groupBy(F.least("count", F.lit(100_000)).alias("count")).agg(F.count("*").alias("words")).orderBy(F.desc("count")).collect()
    words, least = 0, 100_001
    for rank in ranks:
        words += rank["words"]
        if words > FREQUENT_WORDS:
            break
        least = rank["count"]
    return counted.filter(F.col("count") >= least).toArrow(), least


def score_texts(docs: DataFrame, train: Column, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    Tokens are a text's words, A-Z as a-z, and one end; a null or empty text is its end alone. Rows where ``train`` is
    true are learned from, all are scored. Scores are log10 probabilities: ``base_score`` of a word count model with
    0.1 added to each count, ``score`` of the model above. Repeated rows count as often as they occur.
    Columns that have the name of a result are replaced.
    """
    marked = docs.select(F.col(text_column).cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    training = marked.filter("train").select("text")
    words = materialize(_word_counts(marked), "words")
    ends = training.count()
    known, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = known + ends, distinct + (ends > 0)
    frequent, least = _frequent(words)
    frequent = frequent.sort_by("hash")
    keys, counts = np.asarray(frequent["hash"]).view(np.uint64), np.asarray(frequent["count"])
    pieces = learned_pieces(np.asarray(frequent["head"]).astype("<i8").view(np.uint8).reshape(-1, LONGEST), counts)
    code, trained = _learned(training, pieces)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(trained)
    order = np.argsort(keys)
    lists = context.broadcast((keys[order], counts[order]))
    room = total + 0.1 * (distinct + 1)

    kept = docs.drop(text_column, *RESULTS).columns
    schema = docs.select(F.struct(*kept).alias("of"), *(F.lit(0).cast("long").alias(c) for c in ("row", "n_tokens", "known", "n_bytes")),
                         *(F.lit(0.0).alias(c) for c in ("base", "score")), F.array().cast("array<long>").alias("rare")).schema

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (common, counts), table = lists.value, shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1), BLOCK_BYTES):
                text, hashes, _, _ = word_hashes(data, bounds)
                n = len(bounds) - 1
                at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
                hit = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
                at, of = at[hit], text[hit]
                rare = pa.array(hashes[~hit].view(np.int64))
                rest = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[~hit], np.arange(n + 1)).astype(np.int32)), rare)
                # Words not looked up here count as unseen until they are joined.
                base = np.bincount(of, np.log10((counts[at] + 0.1) / 0.1), n) + math.log10((ends + 0.1) / room) + np.bincount(text, minlength=n) * math.log10(0.1 / room)
                columns = [row + np.arange(n), np.bincount(text, minlength=n) + 1, np.bincount(of, minlength=n) + (ends > 0), np.diff(bounds), base, text_scores(data, bounds, pieces, code, table)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), *map(pa.array, columns), rest], names=schema.names)
                row += n

    partly = materialize(docs.select(F.struct(*kept).alias("of"), F.col(text_column).cast("string")).mapInArrow(look_up, schema), "partly_scored")
    others = words.filter(F.col("count") < least).select("hash", F.log10((F.col("count") + 0.1) / 0.1).alias("more"))
    rest = partly.select("row", F.explode("rare").alias("hash")).join(others, "hash").groupBy("row").agg(F.count("*").alias("more_known"), F.sum("more").alias("more_base"))
    whole = partly.join(rest, "row", "left")
    return whole.select(
        "of.*", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score",
        (-F.col("score") * math.log2(10) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability, from a model that has not seen one document in ten."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(docs.withColumn("held_out", held_out), ~held_out)
