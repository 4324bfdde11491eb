"""Parse plain-text chat transcripts into turns with a hidden Markov model over their lines, and render them canonically.

A line begins or continues a turn of some role. What it shows are a speaker marker such as ``User:``, its length and
whether it asks something. Role order, turn length and line features are counted in conversations whose roles are known;
the likeliest states of a transcript's lines give its turns, also where markers are missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
SPEAKERS = {
    "system": "system", "instructions": "system", "user": "user", "human": "user", "customer": "user", "q": "user",
    "question": "user", "assistant": "assistant", "ai": "assistant", "bot": "assistant", "model": "assistant", "agent": "assistant",
    "a": "assistant", "answer": "assistant", "gpt": "assistant"}
_names = "|".join(sorted(SPEAKERS, key=len, reverse=True))
MARKER = re.compile(rf"\s*(?:#+\s*({_names})\s*:?|\*\*({_names})\s*:?\*\*:?|<\|({_names})\|>|\[({_names})\]:?|({_names})\s*:)(?:\s+|$)", re.IGNORECASE)
# Chance that a turn's first line bears its role's marker, another role's, or none; and that a later line bears one.
MARKED, WRONG, STRAY = 0.8, 0.002, 0.001
LENGTHS = (40, 160)


def _features(text: str) -> int:
    """One of six kinds of line, by length and by whether it ends with a question mark."""
    return 2 * sum(len(text) >= n for n in LENGTHS) + text.rstrip().endswith("?")


@dataclass
class RoleModel:
    """Log chances of the first role, of the role after each, of a line going on, and of each kind of line by role."""

    first: np.ndarray
    following: np.ndarray
    go_on: np.ndarray
    kinds: np.ndarray

    def roles(self, lines: list[str]) -> list[tuple[int, bool, str]]:
        """(role, begins a turn, text without its marker) of each line."""
        n = len(ROLES)
        stay, leave = np.log(self.go_on), np.log1p(-self.go_on)
        # States 0 to n - 1 begin a turn of that role, n to 2n - 1 continue it.
        steps = np.full((2 * n, 2 * n), -1e9)
        for role in range(n):
            for state in (role, n + role):
                steps[state, :n] = leave[role] + self.following[role]
                steps[state, n + role] = stay[role]
        best, back, texts = None, [], []
        for line in lines:
            marker = MARKER.match(line)
            text = line[marker.end() :] if marker else line
            shown = np.full(2 * n, np.log(1 - MARKED))
            shown[n:] = np.log(1 - STRAY)
            if marker:
                shown[:n], shown[n:] = np.log(WRONG), np.log(STRAY)
                shown[ROLES.index(SPEAKERS[next(filter(None, marker.groups())).lower()])] = np.log(MARKED)
            shown += np.tile(self.kinds[:, _features(text)], 2)
            if best is None:
                best = shown + np.append(self.first, np.full(n, -1e9))
            else:
                paths = best[:, None] + steps
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0) + shown
            texts.append((text, line))
        state, states = int(np.argmax(best)), []
        for came in [*reversed(back), None]:
            states.append(state)
            state = int(came[state]) if came is not None else state
        return [(s % n, s < n, t[0] if s < n else t[1]) for s, t in zip(reversed(states), texts)]


def fit_roles(turns: DataFrame) -> RoleModel:
    """Count over all rows of (conv_id, turn, role, text); roles other than the known three and nulls don't count."""
    turns = turns.withColumn("role", F.lower("role"))
    before = F.lag("role").over(W.partitionBy("conv_id", F.floor(F.col("turn") / 1000)).orderBy("turn"))
    order = turns.select("role", before.alias("before")).groupBy("before", "role").count().collect()
    lines = turns.select("role", F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
    length = sum((F.char_length("line") >= n).cast("int") for n in LENGTHS)
    kind = 2 * length + F.rtrim("line").endswith("?").cast("int")
    kinds = lines.groupBy("role", kind.alias("kind")).count().collect()
    first, following, shown, begun = np.ones(3), np.ones((3, 3)), np.ones((3, 6)), np.ones(3)
    for r in order:
        if r["role"] in ROLES:
            begun[ROLES.index(r["role"])] += r["count"]
            if r["before"] in ROLES:
                following[ROLES.index(r["before"]), ROLES.index(r["role"])] += r["count"]
            elif r["before"] is None:
                first[ROLES.index(r["role"])] += r["count"]
    for r in kinds:
        if r["role"] in ROLES:
            shown[ROLES.index(r["role"]), r["kind"]] += r["count"]
    go_on = np.clip(1 - begun / np.maximum(shown.sum(axis=1), begun + 1), 0.05, 0.98)
    share = lambda x: np.log(x / x.sum(axis=-1, keepdims=True))
    return RoleModel(share(first), share(following), go_on, share(shown))


def parse_transcripts(transcripts: DataFrame, model: RoleModel, text_column: str = "text") -> DataFrame:
    """``transcripts`` with ``turns`` (role, text) and ``rendered``, each turn as ``<|role|>``, a line break and its text.

    Blank lines never begin a turn; blank lines and white space at a turn's ends go. A null or blank transcript has no
    turns and renders empty. Repeated rows stay; other columns are kept.
    """
    others = [c for c in transcripts.columns if c not in (text_column, "turns", "rendered")]
    turn = "array<struct<role:string,text:string>>"
    schema = transcripts.select(*others, F.array().cast(turn).alias("turns"), F.lit("").alias("rendered")).schema
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parse(text: str) -> list[dict[str, str]]:
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        turns: list[tuple[int, list[str]]] = []
        last = -1
        for i, (role, begins, line) in zip(full, model.roles([lines[i] for i in full]) if full else []):
            if begins:
                turns.append((role, []))
            elif i > last + 1:
                turns[-1][1].extend([""] * (i - last - 1))
            turns[-1][1].append(line)
            last = i
        return [{"role": ROLES[role], "text": "\n".join(part).strip()} for role, part in turns]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parse(t or "") for t in batch.column(len(others)).to_pylist()]
            rendered = ["".join(f"<|{t['role']}|>\n{t['text']}\n" for t in turns) for turns in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind), pa.array(rendered, pa.string())], names=schema.names)

    return transcripts.select(*others, F.col(text_column).cast("string")).mapInArrow(read, schema)
