"""Extract the main text of web pages: a conditional random field labels the leaf blocks of each page.

A page is read as blocks of text with the tags and class names above them. The chain's labels are main text or not; its
weights are fitted to labelled pages by gradient ascent on their likelihood, and Viterbi decoding picks a page's labels.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.DOTALL)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
# Their content is no text; forms' own text areas and menus count as such.
RAW = frozenset({"script", "style", "noscript", "template", "textarea", "select", "svg", "iframe", "object", "annotation", "annotation-xml"})
# An element without content if its tag ends in a slash that isn't part of an unquoted value; other names ignore the slash.
FOREIGN = frozenset({"svg", "annotation", "annotation-xml"})
SELF_CLOSED = re.compile(r"(?:^|[\s\"']|(?:^|\s)[^\s=\"']+)/\Z")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr"
    " math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace"
    " msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_BLOCK = frozenset({"p", "h1", "h2", "h3", "h4", "h5", "h6"})
SIBLINGS = {"li": "li", "dd": "dt dd", "dt": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

# Labelled pages, made up for training: one block per entry, "+" for main text, then the tags above it with their class
# names, then the kind of text: paragraph, heading, sentence, short text, link or legal line.
LABELLED_PAGES = """
- body header h1 short; - body nav ul li link; - body nav ul li link; - body div.ad sentence; + body article h1 heading; + body article p paragraph; + body article p sentence; + body article p paragraph; - body footer legal
- body nav ul li link; - body nav ul li link; - body div.ad sentence; + body article h1 heading; + body article p sentence; + body article p short; + body article p paragraph; + body article p short; - body footer legal
- head title heading; - body nav ul li link; - body nav ul li link; - body div.ad short; + body article h1 heading; + body article p paragraph; + body article p short; + body article p sentence; - body footer legal; - body footer sentence
- head title heading; - body header.site-header div.logo link; - body div.menu ul li link; + body main article header h1 heading; + body main article div.entry-content p paragraph; + body main article div.entry-content h2 heading; + body main article div.entry-content ul li sentence; - body main aside.sidebar h3 short; - body main aside.sidebar ul li link; - body section.comments div.comment p sentence; - body section.comments div.comment p paragraph; - body footer legal
- body div#cookie-notice p sentence; - body div.navbar link; - body div.navbar link; + body div#content div.post h1 heading; + body div#content div.post div.text paragraph; + body div#content div.post div.text sentence; + body div#content div.post blockquote p sentence; - body div#content form.subscribe p sentence; - body div#comments ol li p paragraph; - body div#comments ol li p sentence; - body div.footer legal
- body div.banner sentence; - body div.header short; - body div.header ul li link; + body main h1 heading; + body main p paragraph; + body main p paragraph; + body main table tr td short; + body main pre paragraph; + body main p short; - body div.related ul li link; - body div.newsletter form p sentence; - body div.copyright legal
- head title short; - body div.top-nav a link; + body div.article-body p paragraph; + body div.article-body p paragraph; - body div.article-body div.advert p sentence; + body div.article-body p sentence; + body div.article-body h3 heading; + body div.article-body p paragraph; - body div.share link; - body div.disqus div.comment-body p paragraph; - body div.foot legal
- head title heading; - body nav ul li link; - body div.ad short; + body article h1 short; + body article p short; + body article p short; + body article p legal; + body article p short; - body footer legal
- head title heading; - body nav ul li link; - body div.ad sentence; + body article h1 heading; + body article p legal; + body article p paragraph; + body article p legal; - body footer short
- body nav ul li link; - body div.ad paragraph; + body article h1 legal; + body article p sentence; + body article p link; + body article p short; - body footer p sentence; - body footer legal
- body nav link; + body article section p paragraph; - body article aside p sentence; + body article section p paragraph; - body article div.promo sentence; + body article section p short; - body article section.comments h2 short; - body article section.comments article.comment p paragraph; - body article section.comments article.comment p sentence; - body article footer legal; - body footer ul li link
- body form p short; - body form label short; - body div.breadcrumb link; + body div h1 heading; + body div p paragraph; + body div p paragraph; + body div p sentence; + body div p paragraph; - body div ul li link; - body div ul li link; - body div p legal
- body ul li link; - body ul li link; - body p link; + body h1 heading; + body p paragraph; + body p sentence; + body p paragraph; + body ol li sentence; + body ol li sentence; - body p legal
- body div.alert p sentence; - body div.consent div p paragraph; - body div.popup h2 heading; - body header nav a link; + body article h2 heading; + body article figure figcaption sentence; + body article p paragraph; + body article dl dt short; + body article dl dd sentence; - body article nav.pagination link; - body div.recommended h3 heading; - body div.recommended p sentence; - body footer p sentence
- body div.sponsored p paragraph; - body div.sidebar p paragraph; - body div.widget h4 short; - body div.widget p sentence; + body div.main div.story p paragraph; + body div.main div.story p paragraph; - body div.main div.replies p paragraph; - body div.main div.replies div.reply p sentence; - body div.bottom legal
"""
KINDS = {
    "paragraph": ("Some longer sentences stand here. " * 8, 0), "sentence": ("One plain sentence of a dozen words stands here in this block.", 0),
    "heading": ("What the page is about", 0), "short": ("Few words", 0), "link": ("Read more", 9), "legal": ("© 2024 Example Ltd. All rights reserved.", 0)}


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    link_chars: int


def read_blocks(page: str) -> list[Block]:
    """A page's blocks of text in order, white space made single spaces and character references decoded."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(tuple(n for _, names in stack for n in names), text, linked))
        parts.clear()
        linked = 0

    def leave(names: str | frozenset) -> None:
        """Close the innermost open element of these names, with all inside it."""
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in names:
                del stack[i:]
                return

    while tag := TAG.search(page, at):
        parts.append(page[at : tag.start()])
        linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        closing = bool(tag[1] or tag[4])
        if name in FOREIGN and SELF_CLOSED.search(tag[3] or tag[6] or ""):
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name in INLINE:
            in_link = not closing if name == "a" else in_link
            if name == "br":
                parts.append(" ")
        elif name:
            close()
            if closing:
                leave(frozenset({name}))
            else:
                if stack and stack[-1][0] in CLOSED_BY_BLOCK:
                    stack.pop()
                if name in SIBLINGS and stack and stack[-1][0] in SIBLINGS[name].split():
                    stack.pop()
                if name not in VOID:
                    marks = " ".join("".join(m) for m in NAMES.findall(tag[3] or tag[6] or ""))
                    stack.append((name, (name, *("." + w for w in re.findall(r"[a-z]+", marks.lower())))))
    parts.append(page[at:])
    linked += in_link * (len(page) - at)
    close()
    return blocks


def text_marks(text: str, link_chars: int) -> list[str]:
    """What a block's own text tells."""
    size = len(text)
    marks = ["size " + ("1" if size < 20 else "2" if size < 60 else "3" if size < 150 else "4"), "linked" if 2 * link_chars > size else "plain"]
    if text[-1:] in ".!?…":
        marks.append("sentence")
    if "©" in text or "all rights reserved" in text.lower():
        marks.append("legal")
    return marks


@dataclass
class BlockChain:
    """A linear-chain conditional random field with the labels 0 (other) and 1 (main text)."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    seen: dict[tuple, np.ndarray] = field(default_factory=dict)

    def scores(self, marks: tuple[str, ...]) -> np.ndarray:
        """Score of both labels for a set of marks; a set is summed once."""
        if marks not in self.seen:
            if len(self.seen) > 100_000:
                self.seen.clear()
            self.seen[marks] = sum((self.weights[m] for m in set(marks) if m in self.weights), np.zeros(2))
        return self.seen[marks]

    def label(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks."""
        (a, b), (c, d) = self.steps.tolist()
        other = main = 0.0
        back = []
        for block in blocks:
            x, y = (self.scores(block.path) + self.scores(tuple(text_marks(block.text, block.link_chars)))).tolist()
            back.append((main + c > other + a, main + d > other + b))
            other, main = max(other + a, main + c) + x, max(other + b, main + d) + y
        labels = [int(main > other)]
        for came in reversed(back[1:]):
            labels.append(int(came[labels[-1]]))
        return labels[::-1]


def fit_chain(pages: list[list[tuple[Block, int]]], rounds: int = 300, rate: float = 0.3, penalty: float = 0.01) -> BlockChain:
    """Fit to pages of labelled blocks by gradient ascent; expected counts come from forward and backward sums."""
    marks = [[{*b.path, *text_marks(b.text, b.link_chars)} for b, _ in page] for page in pages]
    place = {m: i for i, m in enumerate(sorted(set().union(*(m for page in marks for m in page))))}
    held = [np.array([[m in of for m in place] for of in page], float) for page in marks]
    truth = [np.eye(2)[[label for _, label in page]] for page in pages]
    weights, steps = np.zeros((len(place), 2)), np.zeros((2, 2))
    for _ in range(rounds):
        slope, step_slope = -penalty * weights, -penalty * steps
        for x, y in zip(held, truth):
            node, edge = np.exp(x @ weights), np.exp(steps)
            n = len(x)
            forward, backward = np.ones((n, 2)), np.ones((n, 2))
            for i in range(n):
                forward[i] = node[i] * (forward[i - 1] @ edge if i else 1)
                forward[i] /= forward[i].sum()
            for i in range(n - 2, -1, -1):
                backward[i] = edge @ (node[i + 1] * backward[i + 1])
                backward[i] /= backward[i].sum()
            chance = forward * backward
            slope = slope + x.T @ (y - chance / chance.sum(axis=1, keepdims=True)) / len(pages)
            for i in range(1, n):
                both = forward[i - 1][:, None] * edge * (node[i] * backward[i])[None, :]
                step_slope = step_slope + (np.outer(y[i - 1], y[i]) - both / both.sum()) / len(pages)
        weights, steps = weights + rate * slope, steps + rate * step_slope
    return BlockChain({m: weights[i] for m, i in place.items()}, steps)


def labelled_pages() -> list[list[tuple[Block, int]]]:
    """The training pages above as blocks."""
    pages = []
    for line in LABELLED_PAGES.strip().splitlines():
        page = []
        for entry in line.split("; "):
            label, *path, kind = entry.split()
            names = []
            for part in path:
                tag, *classes = re.findall(r"[a-z0-9]+", part)
                names += [tag, *("." + c for c in classes)]
            text, linked = KINDS[kind]
            page.append((Block(tuple(names), text, linked), int(label == "+")))
        pages.append(page)
    return pages


def extract_text(pages: DataFrame, html_column: str = "html", model: BlockChain | None = None) -> DataFrame:
    """``pages`` with the html replaced by ``text``: the main text's blocks, two line breaks between them.

    Null and empty pages, and pages without main text, give an empty text. Nothing is shortened; repeated rows stay.
    """
    model = model or fit_chain(labelled_pages())
    others = [c for c in pages.columns if c not in (html_column, "text")]
    schema = pages.select(*others, F.lit("").alias("text")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(len(others)).to_pylist():
                blocks = read_blocks(page or "")
                texts.append("\n\n".join(b.text for b, main in zip(blocks, model.label(blocks) if blocks else []) if main))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return pages.select(*others, F.col(html_column).cast("string")).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page, and its length."""
    texts = extract_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
