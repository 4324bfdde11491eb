"""Spelling variants: words one letter apart, each traced to the much commoner form it is probably a slip of.

Two words one letter apart differ little in how often they hold each letter: the squared distance of their letter counts is
1 if one has a letter more, else 2. Words of equal or neighbouring length are therefore compared in blocks, by one matrix
product a block, and only pairs at such a distance are compared letter by letter. Blocks also go by how many letters of two
classes a word has, since one letter more or another letter changes these by at most one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.cells import whole_cells
from wattline.llm.storage import materialize
from wattline.session import small_side

# Letters are A-Z, a-z and U+00C0 to U+00FF; one byte each in Latin-1, where all other characters become spaces.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
# Two classes of common letters, by which blocks are told apart; all others form a third.
CLASSES = ("aeiouàáâäèéêëìíîïòóôöùúûü", "hlnrst")
# From a block (length, letters of each class) to those with words one letter away; the other half is seen from there.
STEPS = [(0, 0, 0), (0, 1, 0), (0, 0, 1), (0, 1, -1), (1, 0, 0), (1, 1, 0), (1, 0, 1)]
# Words and letters of a block's part; a task holds two parts at a time.
PART_WORDS = 4_096
PART_LETTERS = 1 << 20
PAIRS_AT_ONCE = 1 << 18


def count_words(docs: DataFrame, text_column: str = "text", min_length: int = 1) -> DataFrame:
    """(word, n) for all runs of letters of at least ``min_length``, A-Z as a-z. A null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            for text in batch.column(0).to_pylist():
                words.update(text.encode("latin-1", "replace").translate(_LETTERS).split())
            held = {w.decode("latin-1"): n for w, n in words.items() if len(w) >= min_length}
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

    texts = docs.select(F.col(text_column).cast("string").alias("text")).filter("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> np.ndarray:
    """A row of letters for each of some equally long words."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    rows, size = letters.shape
    counts = np.bincount((np.arange(rows)[:, None] * 256 + letters).ravel(), minlength=rows * 256).reshape(rows, 256)
    return counts.astype(np.float32 if size < 2_000 else np.float64)  # whole numbers stay exact


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of words ``a`` and of as long or one letter longer words ``b`` that one changed or added letter tells apart."""
    size, more = a.shape[1], b.shape[1] - a.shape[1]
    of_a, of_b = _letter_counts(a), _letter_counts(b)
    used = np.flatnonzero(of_a.any(axis=0) | of_b.any(axis=0))
    of_a, of_b = of_a[:, used], of_b[:, used]
    # The squared distance |a|^2 + |b|^2 - 2ab as one product.
    left = np.column_stack([of_a, (of_a**2).sum(axis=1), np.ones(len(a), of_a.dtype)])
    right = np.column_stack([-2 * of_b, np.ones(len(b), of_b.dtype), (of_b**2).sum(axis=1)])
    i, j = np.nonzero(left @ right.T == (1 if more else 2))
    near = []
    step = max(1, PAIRS_AT_ONCE * 8 // size)
    for at in range(0, len(i), step):
        x, y = a[i[at : at + step]], b[j[at : at + step]]
        if more:
            before = np.logical_and.accumulate(x == y[:, :-1], axis=1).sum(axis=1)
            after = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(axis=1)
            near.append(before + after >= size)
        else:
            near.append((x != y).sum(axis=1) == 1)
    near = np.concatenate(near) if near else np.zeros(0, bool)
    return i[near], j[near]


def _in_cells(words: DataFrame) -> DataFrame:
    """Rows of (cell, low, word, n): every two blocks' parts that may hold near words meet in a cell, ``low`` or not by side."""
    held = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in CLASSES]
    words = words.select("word", "n", F.length("word").alias("size"), held[0].alias("x"), held[1].alias("y"))
    room = F.greatest(F.lit(1), F.least(F.lit(PART_WORDS), F.floor(F.lit(PART_LETTERS) / F.col("size"))))
    blocks = materialize(words.groupBy("size", "x", "y").agg(F.count("*").alias("rows")).select("size", "x", "y", F.ceil(F.col("rows") / room).alias("parts")), "blocks")

    steps = F.explode(F.array(*[F.struct(*[F.lit(s).alias(c) for s, c in zip(step, ("ds", "dx", "dy"))]) for step in STEPS])).alias("step")
    high = blocks.select(*[F.col(c).alias(f"high_{c}") for c in blocks.columns])
    pairs = blocks.select("*", steps).join(
        high, F.expr("size + step.ds = high_size and x + step.dx = high_x and y + step.dy = high_y"))
    pairs = pairs.withColumn("pair", F.xxhash64("size", "x", "y", "step"))
    own = F.expr("step.ds = 0 and step.dx = 0 and step.dy = 0")
    # What each block's words need to know: the pair of blocks, their side in it, and the parts across and at home.
    sides = pairs.select("size", "x", "y", "pair", own.alias("own"), F.lit(True).alias("low"), F.col("high_parts").alias("across"), "parts").unionByName(
        pairs.filter(~own).select(F.col("high_size").alias("size"), F.col("high_x").alias("x"), F.col("high_y").alias("y"), "pair",
                                  F.lit(False).alias("own"), F.lit(False).alias("low"), F.col("parts").alias("across"), F.col("high_parts").alias("parts")))
    sides, _ = small_side(sides)
    dealt = words.join(sides, ["size", "x", "y"]).withColumns({
        "part": F.expr("pmod(xxhash64(word, 1), parts)"), "other": F.explode(F.expr("sequence(0, across - 1)"))})
    # A block meets itself once for every two parts: the smaller part is the low side, and a part alone is on both.
    first = F.when(F.col("own"), F.least("part", "other")).when(F.col("low"), F.col("part")).otherwise(F.col("other"))
    second = F.when(F.col("own"), F.greatest("part", "other")).when(F.col("low"), F.col("other")).otherwise(F.col("part"))
    low = F.when(F.col("own"), F.col("part") <= F.col("other")).otherwise(F.col("low"))
    return dealt.select(F.xxhash64("pair", first, second).alias("cell"), low.alias("low"), (F.col("own") & (F.col("part") == F.col("other"))).alias("alone"), "word", "n")


def _near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): how many words are one letter away, and the commonest of them, for words with any."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_cells(batches):
            word, n = np.array(cell["word"].to_pylist(), object), np.asarray(cell["n"])
            low, alone = np.asarray(cell["low"]), cell["alone"][0].as_py()
            a = np.flatnonzero(low)
            b = a if alone else np.flatnonzero(~low)
            if not len(a) or not len(b):
                continue
            i, j = one_letter_apart(_letters(word[a]), _letters(word[b]))
            one, other = (a[i], b[j]) if alone else (np.concatenate([a[i], b[j]]), np.concatenate([b[j], a[i]]))
            # The commonest partner of each, the first in letter order among equals.
            order = sorted(range(len(one)), key=lambda k: (one[k], -n[other[k]], word[other[k]]))
            one, other = one[order], other[order]
            some, first, times = np.unique(one, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word[some], pa.string()), pa.array(times), pa.array(word[other[first]], pa.string()), pa.array(n[other[first]])],
                names=["word", "n_near", "form", "form_n"])

    cells = _in_cells(words).repartition("cell").sortWithinPartitions("cell")
    found = cells.mapInArrow(compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): the last form that following forms leads to. Each round doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        passed = roots.join(roots.select(F.col("root").alias("word")).distinct(), "word", "left_semi")
        if passed.isEmpty():
            return roots
        further, _ = small_side(passed.select(F.col("word").alias("root"), F.col("root").alias("next")))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for the words of (word, n) that are long and common enough.

    Near words differ by one letter changed, added or left out. A word's ``form`` is its commonest near word, if that is at
    least ``times`` as common, and ``root`` where following forms ends, or the word itself. Repeated words are added up;
    words with characters that :func:`count_words` takes for no letters are left out, as are nulls; other columns are not read.
    """
    words = words.filter(F.expr(r"word rlike '^[a-z\\u00C0-\\u00FF]+$'")).groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(words.filter((F.length("word") >= min_length) & (F.col("n") >= min_count)), "vocabulary")
    known = words.join(_near_words(words), "word", "left")
    formed = F.col("form_n") >= times * F.col("n")
    known = materialize(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("form")).alias("form"),
                                     F.when(formed, F.col("form_n")).alias("form_n")), "near_words")
    roots = _roots(known.filter("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
