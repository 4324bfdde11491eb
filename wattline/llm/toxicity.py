"""Score texts for toxicity: a learned lexicon, matched with spelling errors, weighed by the words around each hit.

Lexicon terms are whole words or stems that stand for all their endings. They form a trie; the set of (trie node, errors)
pairs reachable after each letter is a state of a Levenshtein automaton run against it, built as words call for it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.hashing import mix, shingle_sets
from wattline.llm.workers import releasing
from wattline.session import small_side

# The lexicon and its weights are fitted on at most so many labelled texts of each kind, picked by hash.
SAMPLE_TEXTS = 2_000
MIN_TEXTS, MIN_RATIO, MAX_TERMS = 3, 4.0, 400
STEM_LETTERS = range(3, 9)
CONTEXT_WORDS = 8
QUOTED_WEIGHT = 0.25
THRESHOLD = 0.3
QUOTE_START, QUOTE_END = tuple("\"'«„“‘‹"), re.compile(r"[\"'»“”’›][.,;:!?]*$")
PART = re.compile(r"\w+")
REMEMBERED_WORDS = 100_000
# Labels up to this many rows are sent to every task instead of moving the texts.
LABEL_LIMIT = 1_000_000


def allowed_errors(term: str) -> int:
    """Short terms are too close to clean words to be matched loosely."""
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


class Lexicon:
    """Terms (text, is it a stem) found in words with up to ``allowed_errors`` letters wrong, missing or too many."""

    def __init__(self, terms: list[tuple[str, bool]]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, list[int]] = {}
        self.errors = [0]
        for i, (term, _) in enumerate(terms):
            node = 0
            for letter in term:
                self.errors[node] = max(self.errors[node], allowed_errors(term))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.errors.append(0)
                node = self.children[node][letter]
            self.errors[node] = max(self.errors[node], allowed_errors(term))
            self.ends.setdefault(node, []).append(i)
        self.start = self._closed({(0, 0)})
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.found: dict[frozenset, tuple] = {}

    def _closed(self, state: set) -> frozenset:
        """With the states that a missing letter leads to, and stems, reached for good, as (-1 - term, errors)."""
        todo = list(state)
        while todo:
            node, errors = todo.pop()
            if node < 0:
                continue
            more = [(child, errors + 1) for child in self.children[node].values()] if errors < self.errors[node] else []
            more += [(-1 - i, errors) for i in self.ends.get(node, ()) if self.terms[i][1] and errors <= allowed_errors(self.terms[i][0])]
            todo += [m for m in more if m not in state]
            state.update(more)
        return frozenset(state)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, errors in state:
            if node < 0:
                after.add((node, errors))
                continue
            if letter in self.children[node]:
                after.add((self.children[node][letter], errors))
            if errors < self.errors[node]:
                after.add((node, errors + 1))
                after.update((child, errors + 1) for child in self.children[node].values())
        return self._closed(after)

    def match(self, word: str) -> tuple[tuple[int, int], ...]:
        """(term, errors) of every term that the word spells."""
        state = self.start
        for letter in word:
            steps = self.steps.setdefault(state, {})
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if not state:
                return ()
        if state not in self.found:
            best: dict[int, int] = {}
            for node, errors in state:
                for i in [-1 - node] if node < 0 else self.ends.get(node, ()):
                    if errors <= allowed_errors(self.terms[i][0]) and errors < best.get(i, 9):
                        best[i] = errors
            self.found[state] = tuple(best.items())
        return self.found[state]


def unlike(texts: list[str]) -> list[int]:
    """Places of texts that are no near copy of an earlier one; copies would make all their words look telling."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, shingles in enumerate(shingle_sets(pa.array(texts, pa.string()), 5)):
        marks = {(k, int(mix(shingles + np.uint64(k)).min())) for k in range(3)} if len(shingles) else set()
        if not marks & seen:
            kept.append(i)
        seen |= marks
    return kept


def learn_terms(texts: list[str], toxic: np.ndarray) -> list[tuple[str, bool]]:
    """Words and stems that toxic texts hold far more often than clean ones; of one family the best."""
    counts = (Counter(), Counter())
    for text, bad in zip(texts, toxic):
        words = set(PART.findall(text.lower()))
        counts[int(bad)].update({(w[:k], True) for w in words for k in STEM_LETTERS if len(w) > k} | {(w, False) for w in words if len(w) > 2})
    clean, bad = counts
    totals = max(1, int((~toxic).sum())), max(1, int(toxic.sum()))
    tried = [(term, n) for term, n in bad.items() if n >= MIN_TEXTS]
    share = totals[1] / sum(totals)
    scored = []
    for term, n in tried:
        c = clean[term]
        if n / totals[1] < MIN_RATIO * c / totals[0]:
            continue
        # How much likelier these counts are than chance; among many terms some do well by chance alone.
        gain = n * np.log(n / (n + c) / share) + (c * np.log(c / (n + c) / (1 - share)) if c else 0)
        if gain > np.log(len(tried)):
            scored.append((gain, not term[1], len(term[0]), term))
    chosen: list[tuple[str, bool]] = []
    for *_, (text, stem) in sorted(scored, reverse=True):
        if not any(text.startswith(t) or (stem and t.startswith(text)) for t, _ in chosen):
            chosen.append((text, stem))
    return chosen[:MAX_TERMS]


@dataclass
class ToxicityModel:
    """A lexicon with the evidence of each (term, errors), and the logistic weights of a text's features."""

    terms: list[tuple[str, bool]]
    evidence: dict[tuple[int, int], float]
    weights: np.ndarray

    def reader(self) -> "TextReader":
        return TextReader(Lexicon(self.terms), self.evidence)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


class TextReader:
    """Features of whole texts; words without a hit are remembered and cost one set operation."""

    def __init__(self, lexicon: Lexicon, evidence: dict[tuple[int, int], float]):
        self.lexicon, self.evidence = lexicon, evidence
        self.clean: set[str] = set()
        self.hits: dict[str, list[tuple[int, float]]] = {}

    def _hits(self, word: str) -> list[tuple[int, float]]:
        found = (m for part in PART.findall(word) for m in self.lexicon.match(part))
        return [(m[0], self.evidence.get(m, 0.0)) for m in found if self.evidence.get(m, 0.0) > 0]

    def features(self, text: str) -> list[float]:
        """1, evidence of the distinct terms, the most evidence within a window, number of distinct terms."""
        words = text.lower().split()
        new = set(words) - self.clean
        for word in new - self.hits.keys():
            if hits := self._hits(word):
                self.hits[word] = hits
            else:
                self.clean.add(word)
        if len(self.clean) > REMEMBERED_WORDS:
            self.clean = set()
        if not new & self.hits.keys():
            return [1.0, 0.0, 0.0, 0.0]
        best: dict[int, float] = {}
        at = []
        for i, word in enumerate(words):
            for term, evidence in self.hits.get(word, ()):
                before, after = words[max(0, i - CONTEXT_WORDS) : i + 1], words[i : i + CONTEXT_WORDS + 1]
                if any(w.startswith(QUOTE_START) for w in before) and any(QUOTE_END.search(w) for w in after):
                    evidence *= QUOTED_WEIGHT
                best[term] = max(best.get(term, 0.0), evidence)
                at.append((i, evidence))
        places, weights = np.array(at).T
        sums = np.append(0.0, np.cumsum(weights))
        window = sums[np.searchsorted(places, places + CONTEXT_WORDS, "right")] - sums[:-1]
        return [1.0, min(sum(best.values()), 20.0), min(float(window.max()), 20.0), min(sum(e > 1 for e in best.values()), 5.0)]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(x.shape[1]), slope)
    return weights


def fit_toxicity(labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit on rows of (text, toxic: 0 or 1), on at most ``sample`` of each kind; rows without a label or text don't count."""
    labelled = labelled.filter("text is not null and toxic is not null").select("text", F.col("toxic").cast("int"), F.xxhash64("text").alias("key"))
    # Only hashes are sorted; the driver then gets the texts of the chosen ones.
    keys = labelled.groupBy("key").agg(F.max("toxic").alias("toxic"))
    chosen = dict(r for kind in (0, 1) for r in keys.filter(F.col("toxic") == kind).orderBy("key").limit(sample).collect())
    # Rows of an Arrow table need no Python workers to become a DataFrame.
    chosen = pa.table({"key": pa.array(chosen.keys(), pa.int64()), "toxic": pa.array(chosen.values(), pa.int32())})
    wanted = F.broadcast(labelled.sparkSession.createDataFrame(chosen))
    texts = labelled.select("key", "text").join(wanted, "key").dropDuplicates(["key"]).collect()
    rows = sorted(texts, key=lambda r: (r["toxic"], r["key"]))
    rows = [rows[i] for i in unlike([r["text"] for r in rows])]
    texts, toxic = [r["text"] for r in rows], np.array([r["toxic"] == 1 for r in rows], dtype=bool)
    terms = learn_terms(texts, toxic)
    lexicon = Lexicon(terms)
    seen = (Counter(), Counter())
    for text, bad in zip(texts, toxic):
        seen[int(bad)].update({m for w in set(PART.findall(text.lower())) for m in lexicon.match(w)})
    totals = int((~toxic).sum()) + 1, int(toxic.sum()) + 1

    def evidence(term: int, errors: int) -> float:
        clean, bad = seen[0][term, errors], seen[1][term, errors]
        if errors and not clean and not bad:  # a misspelling that the sample doesn't show
            return 0.6 * evidence(term, errors - 1)
        return float(np.log((bad + 0.5) / totals[1] / ((clean + 0.5) / totals[0])))

    weighed = {(i, e): evidence(i, e) for i, (t, _) in enumerate(terms) for e in range(allowed_errors(t) + 1)}
    model = ToxicityModel(terms, weighed, np.zeros(4))
    reader = model.reader()
    features = np.array([reader.features(t) for t in texts]).reshape(-1, 4)
    if 0 < toxic.sum() < len(texts):
        model.weights = _logistic(features, toxic.astype(float))
        # The sample holds more toxic texts than there are.
        every = dict(labelled.groupBy("toxic").count().collect())
        model.weights[0] += np.log(every[1] / every[0] * (~toxic).sum() / toxic.sum())
    else:
        model.weights[0] = -3.0
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, by the whole text. Null and empty texts get the score of a text without hits.

    A column ``toxicity`` that is there already is replaced. Only texts go to Python and only scores come back.
    """

    @F.arrow_udf("double")
    @releasing
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = model.reader()
        for batch in texts:
            features = [reader.features(t.as_py() or "") for t in batch]
            yield pa.array(model.score(np.array(features).reshape(-1, 4)))

    return docs.drop("toxicity").withColumn("toxicity", score(text_column))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the documents that ``labels`` (doc_id, toxic) covers."""
    labels, _ = small_side(labels.select("doc_id", "toxic"), LABEL_LIMIT)
    return docs.select("doc_id", "text").join(labels, "doc_id").select("text", "toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` (doc_id, text and any other columns, which stay as they are) without those whose toxicity reaches ``threshold``."""
    scored = score_toxicity(docs.select(F.struct("*").alias("of")), fit_toxicity(labelled_texts(docs, labels)), "of.text")
    return scored.filter(F.col("toxicity") < threshold).select("of.*")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels; the others tell how good it is."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").filter(~held_out)
    scored = score_toxicity(docs, fit_toxicity(labelled_texts(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
