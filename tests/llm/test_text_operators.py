"""The text operators on small rows, odd ones included, against brute force, round trips and held-out labels."""

import math
import os
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from wattline.llm.components import connected_components
from wattline.llm.decontaminate import find_passages, remove_passages
from wattline.llm.hashing import shingle_sets
from wattline.llm.html_text import extract_text
from wattline.llm.language_model import LONGEST, BitCode, cut, learned_pieces, score_texts
from wattline.llm.line_dedup import remove_repeated_passages
from wattline.llm.near_duplicates import keep_one_of_each, near_duplicates, signatures
from wattline.llm.near_vectors import near_vectors
from wattline.llm.packing import pack_documents
from wattline.llm.sharding import shard_documents
from wattline.llm.toxicity import Lexicon, TextReader, drop_toxic, fit_toxicity, score_toxicity
from wattline.llm.transcripts import ROLES, RoleModel, parse_transcripts
from wattline.llm.workers import releasing

DOCS = "doc_id long, text string, lang string, rows long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: null, empty, blank, very long, equal texts, a repeated row, a null id, a column with a clashing name."""
    long = " ".join(f"word{i % 997}" for i in range(30_000))
    texts = [None, "", " \n ", long, "one two", "One  two", long + " more", "a" * 50_000]
    rows = [(i, t, "en", i) for i, t in enumerate(texts)] + [(4, "one two", "en", 4), (None, "one two", None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_components_follow_long_chains_and_ignore_null_ends(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for size in [*range(1, 40), 200, 900] * 3:
        a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        gone = int(size * 0.1)
        for swapped in range(gone + 1):
            b = np.unique(np.append(a[swapped:], rng.integers(0, 2**64, swapped if swapped * 20 < size else 0, dtype=np.uint64)))
            common = len(np.intersect1d(a, b))
            if 100 * common >= 90 * (len(a) + len(b) - common):
                assert len(np.intersect1d(signatures(a, 90), signatures(b, 90)))


def test_shingles_are_read_in_little_memory():
    texts = pa.array([" ".join(f"w{i}" for i in range(n, n + 500)) for n in range(1_500)])
    tracemalloc.start()
    try:
        assert {len(s) for s in shingle_sets(texts, 5)} == {496}
        assert tracemalloc.get_traced_memory()[1] < 10 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = [[f"w{x}" for x in rng.integers(0, 5000, 60)] for _ in range(6)]
    texts = [" ".join(w if rng.random() > p else "new" for w in base[i % 6]) for i, p in enumerate(np.tile([0, 0.01, 0.03, 0.06], 15))]
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, width=3, percent=80).collect()}
    assert found == dict(enumerate(group))


def test_near_duplicates_of_odd_rows(spark, odd):
    found = near_duplicates(odd, width=3, percent=90).collect()
    assert len(found) == 10
    groups = {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None}
    assert groups == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 3, 7: 7}
    kept = keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.filter("doc_id is not null").collect()) == [0, 1, 2, 3, 4, 7]
    assert near_duplicates(odd.limit(0)).count() == 0


def test_vectors_link_as_brute_force_says(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = [(c + rng.normal(size=16) * 0.05).tolist() for c in np.repeat(centres, 5, axis=0)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], vectors[0]]
    rows = list(enumerate(vectors + odd))
    found = {r[0]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    assert sum(found[i]["n_links"] for i in range(5, 100)) >= 0.95 * links[5:].sum()
    assert found[105]["component_id"] == 0 and found[105]["n_links"] == links[0] + 1
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(100, 105))


def test_packing_round_trip(spark, odd):
    from wattline.llm.packing import encoding

    pieces = pack_documents(odd.filter("doc_id not in (4)"), TOKENIZER).toPandas()
    texts = {r["doc_id"]: r["text"] for r in odd.collect()}
    for doc, own in pieces[pieces.doc_id.notna()].groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("start")["ids"]), "<u4").tolist()
        assert ids == encoding(TOKENIZER).encode_ordinary(texts[doc] or "") + [0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 1024


def test_end_of_text_is_one_token(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["One text.<|endoftext|>Another <|endoftext|>", "<|endoftext|><|endoftext|>", "<|endoftext |> isn't one", "It's  5 o'clock\n\n — déjà vu"]
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), TOKENIZER).collect()
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in pieces}
    assert found == {i: whole.encode(t, add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert found[1] == [50256, 50256, 0]


def test_shards_are_even_and_numbered_without_gaps(spark):
    from pyspark.sql import functions as F

    docs = spark.range(2_000).select("id", (F.pmod(F.xxhash64("id"), F.lit(500)) + 1).alias("size"), F.lit("one source").alias("source"))
    placed = shard_documents(docs, ["size", "source"], shards=8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 3_000
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])
    assert shard_documents(docs.limit(0), ["size"], shards=8).count() == 0


def test_passages_of_a_benchmark_are_found_and_removed(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame([
        (1, f"Before, {item.upper()}! after", 0), (2, " ".join(item.split()[:9]), 0), (3, None, 0), (4, "x y short item", 0), (4, "x y short item", 0)],
        "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "..."), (1, item)], "item_id long, text string")
    found = sorted((r["doc_id"], r["n_words"], sorted(r["hit_words"]), sorted(r["items"])) for r in find_passages(docs.drop("item_id"), benchmark).collect())
    assert found == [(1, 13, list(range(1, 12)), [1]), (2, 9, [], []), (3, 0, [], []), (4, 4, [2, 3], [2]), (4, 4, [2, 3], [2])]
    assert sorted(r["doc_id"] for r in remove_passages(docs, benchmark).collect()) == [2, 3]
    texts = {r["doc_id"]: r["text"] for r in remove_passages(docs, benchmark, whole_documents=False).collect()}
    assert re.sub(r"\W+", " ", texts[1]) == "Before after" and texts[4].split() == ["x", "y"] and texts[3] is None


def test_repeated_passages_stay_once(spark, odd):
    passage = "\n".join(" ".join(f"p{line}{i}" for i in range(12)) for line in range(5))
    docs = spark.createDataFrame(
        [(1, f"own first\n{passage}\nend", "en", 0), (2, f"{passage}\nother own line", "en", 0), (3, "All rights reserved.", "en", 0), (4, "All rights reserved.", "en", 0), (5, passage, "en", 0)], DOCS)
    texts = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    assert texts == {1: f"own first\n{passage}\nend", 2: "other own line", 3: "All rights reserved.", 4: "All rights reserved.", 5: ""}
    assert remove_repeated_passages(docs, keep_emptied=False).count() == 4
    assert remove_repeated_passages(odd).count() == 10 and remove_repeated_passages(odd.limit(0)).count() == 0


def test_each_form_of_a_passage_stays_once(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    texts = [passage.title(), passage, passage, passage.replace(" ", "  "), passage]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert found == {0: texts[0], 1: passage, 2: "", 3: texts[3], 4: ""}


def test_blank_lines_do_not_end_a_passage(spark):
    passage = "\n\n".join(" ".join(f"p{line}{i}" for i in range(12)) for line in range(5))
    docs = spark.createDataFrame([(1, f"own first\n\n{passage}\n\nend"), (2, f"other start\n\n{passage}\n\nother end")], "doc_id int, text string")
    found = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    assert found == {1: f"own first\n\n{passage}\n\nend", 2: "other start\n\n\nother end"}


def test_passages_of_short_lines_go_whole_wherever_they_stand(spark):
    def lines(name, n):
        return [" ".join(f"{name}{line}x{i}" for i in range(7)) for line in range(n)]

    rows, left = [], {}
    for case in range(40):
        for copy in range(2):
            before, shared, after = lines(f"a{case}c{copy}", 3), lines(f"s{case}", 8), lines(f"z{case}c{copy}", 3)
            rows.append((2 * case + copy, "\n".join(before + shared + after)))
            left[2 * case + copy] = "\n".join(before + shared * (copy == 0) + after)
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == left


def test_lexicon_finds_misspellings_and_endings():
    lexicon = Lexicon([("blockhead", False), ("dunder", True), ("oaf", False)])
    assert dict(lexicon.match("blockhed")) == {0: 1} and dict(lexicon.match("blockhead")) == {0: 0}
    assert dict(lexicon.match("dunderheads")) == {1: 0} and not lexicon.match("oak") and not lexicon.match("block")


def test_words_without_a_hit_take_little_memory():
    reader = TextReader(Lexicon([("dreadful", False)]), {(0, 0): 2.0})
    tracemalloc.start()
    try:
        for n in range(0, 250_000, 5_000):
            assert reader.features(" ".join(f"w{i}" for i in range(n, n + 5_000))) == [1.0, 0.0, 0.0, 0.0]
        assert tracemalloc.get_traced_memory()[1] < 16_000_000
    finally:
        tracemalloc.stop()
    assert reader.features("w1 dreadful w2")[1] == 2.0


def test_toxicity_learns_words_and_spares_quotations(spark):
    # Made-up texts; the insult is a harmless stand-in.
    rng = np.random.default_rng(4)
    plain = [" ".join(f"w{x}" for x in rng.integers(0, 300, 30)) for _ in range(200)]
    rows = [(t + (" you blockhead you" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, t in enumerate(plain)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    tests = spark.createDataFrame([(1, "a blockhead"), (2, "a blockhed"), (3, 'she said "blockhead" once'), (4, "fine"), (5, None), (6, "")], "id int, text string")
    score = {r["id"]: r["toxicity"] for r in score_toxicity(tests, model).collect()}
    assert score[1] > 0.5 and score[2] > score[4] and score[3] < score[1] and score[4] == score[5] == score[6] < 0.3


def test_columns_named_like_an_operators_own_do_no_harm(spark):
    from pyspark.sql import functions as F

    names = ["toxicity", "score", "key", "node", "of", "shard", "slot", "axis", "cut", "total", "before", "row", "base"]
    # Made-up texts; the insult is a harmless stand-in.
    texts = [f"w{i} w{i + 1}" + " you blockhead" * (i % 4 == 0) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "*", F.length("text").cast("long").alias("size"), *[F.lit(f"own {n}").alias(n) for n in names])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))

    def own(found, replaced=()):
        assert len(set(found.columns)) == len(found.columns)
        assert found.select(*[n for n in names if n not in replaced]).distinct().count() == 1
        return found

    clean = own(drop_toxic(docs, labels))
    assert clean.columns == docs.columns and clean.filter("doc_id % 4 = 0").isEmpty() and clean.count() == 60
    assert own(shard_documents(docs, ["size", "key"], shards=4), ["shard", "slot"]).select("shard").distinct().count() == 4
    assert own(score_texts(docs, F.col("doc_id") > 9), ["score"]).filter("score < 0").count() == 80
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0 and drop_toxic(docs.limit(0), labels).count() == 0


def test_toxic_documents_go_and_other_columns_stay_out_of_python(spark):
    from pyspark.sql import functions as F

    # Made-up texts; intervals cannot be passed to Python.
    text = F.concat(F.when(F.col("doc_id") % 4 == 0, "vile grumblefoot ").otherwise("kind neighbour "), F.sha2(F.col("doc_id").cast("string"), 256))
    docs = spark.range(80).select(F.col("id").alias("doc_id")).select("doc_id", text.alias("text"), F.expr("make_interval(0, 0, 0, int(doc_id))").alias("kept_for"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    clean = drop_toxic(docs, labels)
    assert clean.dtypes == docs.dtypes and clean.count() == 60
    assert clean.filter("doc_id % 4 = 0 or kept_for is null or cast(kept_for as string) <> cast(make_interval(0, 0, 0, int(doc_id)) as string)").isEmpty()


def test_a_task_leaves_no_free_memory_with_its_worker():
    def held() -> int:
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    kept = []

    def task(batches):
        rows = [bytes(1_000) for _ in range(200_000)]
        kept.extend(rows[::1_000])  # what lies between these stays with the process unless it is given back
        yield from batches

    for run, left in ((task, True), (releasing(task), False)):
        before = held()
        assert list(run(iter([1, 2]))) == [1, 2]
        assert (held() - before > 100_000_000) == left


def test_language_model_prefers_what_it_has_seen(spark, odd):
    from pyspark.sql import functions as F

    scored = score_texts(odd, F.col("doc_id") != 7).toPandas()
    assert len(scored) == 10 and scored["score"].lt(0).all() and np.isfinite(scored["score"]).all()
    assert scored.set_index("doc_id").loc[0, "n_tokens"] == 1
    assert scored["train_tokens"].nunique() == 1 and set(scored.columns) >= {"lang", "rows", "bits_per_byte"}


def test_language_model_reads_words_in_order_and_learns_on_the_way(spark):
    from pyspark.sql import functions as F

    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "field") for b in ("wall", "bank", "line", "side")]
    rng = np.random.default_rng(5)
    fresh = " ".join("".join(rng.choice(list("bcdfgaeiou"), 7)) for _ in range(40))
    texts = [" ".join(words), " ".join(words), " ".join(words[::-1]), fresh, f"{fresh} {fresh}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") == 0).collect()}
    assert found[0]["score"] == pytest.approx(found[1]["score"]) and found[1]["base_score"] == pytest.approx(found[2]["base_score"])
    assert found[1]["score"] > found[2]["score"] + 1
    assert found[4]["score"] > 1.7 * found[3]["score"]


def test_frequent_words_are_written_in_few_bits():
    words = ["the", "river", "stone", "over"]
    heads = np.array([list(w.ljust(LONGEST, "\0").encode()) for w in words], np.uint8)
    pieces = learned_pieces(heads, np.array([50, 30, 20, 10]))
    texts = ["the river over the stone", "The RIVER, overthe\n\u00fcst", "", "h", "H", "the " * 50 + "x" * 99]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.append(0, np.cumsum([len(t.encode()) for t in texts]))
    start, symbol = cut(data, bounds, pieces)
    # Every text begins with a piece of its own, and the pieces of a text tell its bytes.
    assert set(bounds[:-1]) - {len(data)} <= set(start.tolist()) and (np.diff(start) > 0).all() and start[0] == 0
    known = {}
    for a, b, piece in zip(start, np.append(start[1:], len(data)), symbol):
        assert known.setdefault(piece, data[a:b].tobytes()) == data[a:b].tobytes()
    counts = np.bincount(symbol, minlength=257 + len(pieces))
    letters = np.bincount(data, minlength=257)
    assert (counts * BitCode.of(counts).length).sum() < 0.6 * (letters * BitCode.of(letters).length).sum()


def test_a_score_depends_on_the_text_alone(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 400, n)) for n in [3, 30, 300, 3_000] * 8]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id int, text string")
    train = F.col("doc_id") % 4 != 0
    together = {r["doc_id"]: r for r in score_texts(docs.coalesce(1), train).collect()}
    apart = {r["doc_id"]: r["score"] for r in score_texts(docs.repartition(40, "doc_id"), train).collect()}
    assert apart == pytest.approx({i: r["score"] for i, r in together.items()}, rel=1e-9)

    words = [(t or "").split() + [None] for t in [*texts, None, ""]]
    counts = Counter(w for i, own in enumerate(words) if i % 4 for w in own)
    total = sum(counts.values())
    for i, own in enumerate(words):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert together[i]["base_score"] == pytest.approx(base) and together[i]["train_tokens"] == total
        assert (together[i]["n_tokens"], together[i]["n_known"]) == (len(own), sum(w in counts for w in own))


def test_main_text_without_the_rest(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            "<article><h1>A &amp; B</h1><p>First  line<br>goes on here, in one block.<p>Second part.</article><footer>&copy; Someone</footer>")
    rows = [(1, page), (2, None), (3, ""), (1, page)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in found)[0] == (1, "A & B\n\nFirst line goes on here, in one block.\n\nSecond part.")
    assert [r["text"] for r in found if r["page_id"] > 1] == ["", ""]


def test_drawings_and_formulas_leave_the_text_around_them(spark):
    page = ("<body><article><h1>About circles</h1><p>Before the drawing <svg class='icon' width=\"9\"/>stands this sentence, and after it more.</p>"
            "<p>The area is <math><semantics><mrow><mi>A</mi><mo>=</mo><mn>3</mn></mrow><annotation>A=3</annotation></semantics></math> here, as one can see, <math/>and so on.</p>"
            "<p>A last part <svg viewBox=0/><text>hidden</text></svg>ends the article about circles.</p></article></body>")
    found = extract_text(spark.createDataFrame([(1, page)], "page_id long, html string")).first()["text"]
    assert found == ("About circles\n\nBefore the drawing stands this sentence, and after it more.\n\nThe area is A=3 here, as one can see, and so on."
                     "\n\nA last part ends the article about circles.")


def test_transcript_roles_with_and_without_markers(spark):
    # Made-up chat turns.
    model = RoleModel(np.log([0.2, 0.7, 0.1]), np.log([[0.01, 0.98, 0.01], [0.01, 0.04, 0.95], [0.01, 0.95, 0.04]]), np.array([0.3, 0.2, 0.5]), np.log(np.full((3, 6), 1 / 6)))
    chats = spark.createDataFrame([(1, "User: Hello?\nAssistant: Hi.\nMore.\n\nHuman: Bye."), (2, None), (3, " ")], "id int, text string")
    found = {r["id"]: r for r in parse_transcripts(chats, model).collect()}
    assert [(t["role"], t["text"]) for t in found[1]["turns"]] == [("user", "Hello?"), ("assistant", "Hi.\nMore."), ("user", "Bye.")]
    assert found[1]["rendered"].startswith("<|user|>\nHello?\n<|assistant|>") and found[2]["turns"] == [] and found[3]["rendered"] == ""
    assert set(ROLES) == {"system", "user", "assistant"}
