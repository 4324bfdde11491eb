"""Operators on the words of documents: divergence of sources, languages, spelling variants."""

import os
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same
from wattline.llm.languages import UNKNOWN, Pieces, document_languages, fit_languages, predict_languages
from wattline.llm.source_divergence import DIVERGING_SOURCES_SQL, diverging_sources, source_divergence
from wattline.llm.spelling import count_words, spelling_variants

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: null, empty and very long texts, one very long word, a null language, a repeated row, clashing names."""
    texts = [None, "", "  \n", " ".join(f"word{chr(97 + i % 26)}" for i in range(60_000)), "a" * 50_000, "123 !?", "naïve Ünïcode 北京"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else "s", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, score int, word string")


def test_divergence_equals_the_same_in_sql(spark, root):
    assert_same(diverging_sources(spark, root), DIVERGING_SOURCES_SQL, root, ["lang", "source", "part", "rank"])


def test_divergence_adds_up_over_shared_and_unshared_terms(spark):
    rng = np.random.default_rng(1)
    docs = [(lang, f"s{s}", " ".join(f"t{chr(97 + t)}" for t in rng.integers(0, 3 + 4 * s, 30)))
            for lang, s in product(("x", "y"), range(6)) for _ in range(4)] + [("x", "bare", "")]
    found = {(r["lang"], r["source"], r["item"]): r["value"] for r in
             source_divergence(spark.createDataFrame(docs, "lang string, source string, text string"), min_documents=3).filter("part = 'pair'").collect()}
    want = {}
    for lang in "xy":
        own = [d for d in docs if d[0] == lang]
        spread = Counter(t for d in own for t in set(d[2].split()))
        terms = [t for t, n in spread.items() if n >= 3]
        share = {}
        for source in {d[1] for d in own}:
            n = Counter(t for d in own if d[1] == source for t in d[2].split())
            total = sum(n[t] for t in terms)
            share[source] = [1 + 10**9 * (n[t] + 2) // (total + 2 * len(terms)) for t in terms]
        for a, b in product(share, share):
            if a != b:
                want[lang, a, b] = sum((p - q) ** 2 // (p + q) for p, q in zip(share[a], share[b]))
    assert found == want


def test_divergence_of_odd_rows(spark, odd):
    found = source_divergence(odd, min_documents=1).collect()
    assert {(r["lang"], r["source"], r["item"]) for r in found if r["part"] == "pair"} == {("en", "", "s"), ("en", "s", "")}
    assert source_divergence(odd.limit(0)).count() == 0
    assert {r["value"] for r in source_divergence(odd).filter("part = 'pair' and lang = ''").collect()} <= {0}


def test_a_word_has_the_probability_of_all_its_segmentations():
    pieces = Pieces.of([b" a", b"ab", b"b", b" ab", b"abb"])
    from wattline.llm.languages import LanguageModel
    import pyarrow as pa

    known = [b" ", b"a", b"b", b" a", b"ab", b" ab", b"abb"]
    rng = np.random.default_rng(2)
    shares, weight = np.zeros((len(pieces.keys) + 1, 1)), {}
    for piece in known:
        at = pieces.find(np.frombuffer(piece, np.uint8)[None, :])[len(piece) - 1][0, 0]
        shares[at], weight[piece] = (value := rng.random()), value

    def total(rest: bytes) -> float:
        return sum(weight[p] * total(rest[len(p):]) for p in known if rest.startswith(p)) if rest else 1.0

    words = ["abb", "a", "babab"]
    found = LanguageModel(["x"], pieces, shares).log_likelihoods(pa.array(words, pa.large_string()))[:, 0]
    assert np.exp(found) == pytest.approx([total(b" " + w.encode()) for w in words])


def test_languages_of_held_out_documents(spark, root):
    found = document_languages(spark, root, PIECES).filter("held_out").join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    right, rows = found.select(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("*")).first()
    assert rows > 200 and right >= 0.99 * rows


def test_languages_of_odd_rows(spark, odd):
    # Made-up labelled texts.
    labelled = spark.createDataFrame([(1, "the word and the other words", "en"), (2, "das Wort und die anderen Wörter", "de"), (3, "???", "none"), (4, "text", None)],
                                     "doc_id int, text string, lang string")
    model = fit_languages(labelled, Pieces.read(PIECES))
    assert model.languages == ["de", "en"]
    found = predict_languages(odd, model)
    assert found.columns == ["doc_id", "text", "lang", "source", "word", "lang_pred", "score"]
    rows = found.collect()
    assert len(rows) == 8 and all((r["lang_pred"] == UNKNOWN) == (r["doc_id"] in (0, 1, 2, 5)) and 0 <= r["score"] <= 1 for r in rows)
    assert {r["lang_pred"] for r in rows if r["doc_id"] == 3} == {"en"}
    assert predict_languages(odd.limit(0), model).count() == 0
    nothing = fit_languages(labelled.limit(0), Pieces.read(PIECES))
    assert {r["lang_pred"] for r in predict_languages(odd, nothing).collect()} == {UNKNOWN}


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("aenrté"), rng.integers(3, 7))): int(10 ** rng.uniform(0, 5)) for _ in range(700)}
    kept = {w: n for w, n in words.items() if len(w) >= 4 and n >= 3}
    form, near = {}, {}
    for w in kept:
        others = [o for o in kept if one_apart(w, o)]
        best = min(others, key=lambda o: (-kept[o], o), default=None)
        near[w], form[w] = len(others), best if best and kept[best] >= 5 * kept[w] else None
    want = {}
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        want[w] = (kept[w], near[w], form[w], kept.get(form[w]), root)
    monkeypatch.setattr("wattline.llm.spelling.PART_WORDS", 7)  # so that blocks have several parts
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = spelling_variants(table, min_length=4, min_count=3).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found} == want and len(found) == len(want)
    assert max(near.values()) > 3 and any(form[w] and form[form[w]] for w in form)


def test_words_and_variants_of_odd_rows(spark, odd):
    found = {r["word"]: r["n"] for r in count_words(odd).collect()}
    assert found["naïve"] == 2 and found["Ünïcode"] == 2 and found["a" * 50_000] == 1 and found["worda"] == len(re.findall("worda", odd.filter("doc_id = 3").first()["text"]))
    long = [("b" * 3_000, 90), ("b" * 2_999, 9), ("b" * 2_999 + "c", 8), ("bbbbbb", None), (None, 7), ("not a word", 99), ("bbbbbc", 4), ("bbbbbc", 4)]
    rows = {r["word"]: r for r in spelling_variants(spark.createDataFrame(long, "word string, n long").withColumn("form", F.lit(1))).collect()}
    assert set(rows) == {"b" * 3_000, "b" * 2_999, "b" * 2_999 + "c", "bbbbbc"} and rows["bbbbbc"]["n"] == 8
    assert rows["b" * 2_999]["root"] == rows["b" * 2_999 + "c"]["root"] == "b" * 3_000 and rows["b" * 2_999]["n_near"] == 2
    assert spelling_variants(count_words(odd.limit(0))).count() == 0
