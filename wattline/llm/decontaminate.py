"""Find and remove passages of benchmark items in training documents, with DataFrame functions alone.

Any run of n words holds a whole block of (n + 1) // 2 words that starts at a multiple of that length. So only every
fifth word of a document starts a lookup in the benchmark's blocks; around a hit both texts are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.storage import materialize
from wattline.session import small_side

WINDOW_WORDS = 10
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """Lower-case words of letters, digits and characters beyond ASCII; none for a null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(lowered, NO_WORD), lambda w: w != "")


def _item_blocks(items: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """Each place in an item where a document's block can match, with the item's words around it."""
    items = items.select(F.col(id_column).alias("item_id"), words(text_column).alias("item")).filter("size(item) > 0")
    items = items.withColumn("need", F.least(F.size("item"), F.lit(window))).withColumn("span", F.expr("int((need + 1) / 2)"))
    items = items.select("*", F.explode(F.expr("sequence(0, size(item) - span)")).alias("at"))
    return items.select(
        "item_id", "need", "span", F.xxhash64("span", F.expr("slice(item, at + 1, span)")).alias("key"),
        F.expr("slice(item, greatest(at + 1 - (need - span), 1), least(at, need - span))").alias("left"),
        F.expr("slice(item, at + 1, need)").alias("right"))


def _matching(ours: str, theirs: str) -> str:
    """SQL for how many leading words two lists share."""
    same = f"zip_with({ours}, {theirs}, (x, y) -> coalesce(x = y, false))"
    return f"array_position(array_append({same}, false), false) - 1"


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
    item_text: str = "text", window: int = WINDOW_WORDS,
) -> DataFrame:
    """Each row of ``docs`` without its text, with ``n_words``, ``hit_words`` (positions from 0) and ``items`` found.

    A passage is ``window`` consecutive words of an item, or all words of a shorter one. Null and empty texts have no
    words and no hits, items without words are never found, and repeated rows each keep their own result. The items'
    blocks are broadcast while they are few; beyond that the same join shuffles.
    """
    blocks = _item_blocks(benchmark, item_column, item_text, window)
    spans = sorted(r[0] for r in blocks.select("span").distinct().collect())
    blocks, _ = small_side(blocks)
    lookup = "array<struct<at:int,key:bigint>>"
    lookups = [F.expr("array(named_struct('at', -1, 'key', cast(null as bigint)))").cast(lookup)]  # keeps every document
    for n in spans:
        block = f"named_struct('at', i * {n}, 'key', xxhash64({n}, slice(_words, i * {n} + 1, {n})))"
        every = F.expr(f"transform(sequence(0, greatest(int(size(_words) / {n}), 1) - 1), i -> {block})")
        lookups.append(F.when(F.size("_words") >= n, every).otherwise(F.expr("array()")).cast(lookup))
    kept = [c for c in docs.columns if c != text_column]
    looked = docs.select(
        F.struct(F.monotonically_increasing_id().alias("row"), *kept).alias("_doc"), words(text_column).alias("_words")
    ).select("_doc", "_words", F.explode(F.concat(*lookups)).alias("_look"))
    found = looked.join(blocks, F.col("_look.key") == F.col("key"), "left").filter("key is not null or _look.at < 0")
    before = "reverse(slice(_words, greatest(_look.at + 1 - (need - span), 1), least(_look.at, need - span)))"
    found = found.withColumns({
        "_left": F.expr(_matching(before, "reverse(left)")),
        "_right": F.expr(_matching("slice(_words, _look.at + 1, need)", "right")),
    }).filter("_look.at < 0 or (_right >= span and _left + _right >= need)")
    hit = F.when(F.col("_look.at") >= 0, F.expr("sequence(_look.at - int(_left), _look.at + int(_right) - 1)"))
    first = F.when(F.col("_look.at") < 0, F.struct("_doc", F.size("_words").alias("n_words")))
    return found.select(F.col("_doc.row").alias("row"), first.alias("of"), hit.alias("hit"), "item_id").groupBy("row").agg(
        F.first("of", ignorenulls=True).alias("of"),
        F.array_distinct(F.flatten(F.collect_set("hit"))).alias("hit_words"), F.collect_set("item_id").alias("items"),
    ).select(*(F.col("of._doc")[c].alias(c) for c in kept), "of.n_words", "hit_words", "items")


def remove_passages(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True, text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold benchmark passages, or only without the words of the passages.

    Equal texts hold equal passages, so what was found is joined back by the text's hash and length. Clean documents
    stay as they are, null texts included.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keys = {"_hash": F.xxhash64(text), "_size": F.octet_length(text)}
    texts = docs.select(text_column, *(c.alias(k) for k, c in keys.items()))
    found = find_passages(texts, benchmark, text_column, **options).filter("size(hit_words) > 0")
    found = materialize(found.dropDuplicates(["_hash", "_size"]).select("_hash", "_size", "hit_words"), "passages")
    found, _ = small_side(found)
    keyed = docs.withColumns(keys)
    if whole_documents:
        return keyed.join(found, ["_hash", "_size"], "left_anti").select(*docs.columns)
    between, inside = F.split(text, WORD), F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    parts = {"_between": between, "_inside": inside}
    rest = F.expr("array_join(transform(_between, (s, i) -> if(i = 0, s, concat(if(array_contains(hit_words, i - 1), '', get(_inside, i - 1)), s))), '')")
    cleaned = keyed.join(found, ["_hash", "_size"], "left").withColumns(
        {k: F.when(F.col("hit_words").isNotNull(), c) for k, c in parts.items()})
    return cleaned.withColumn(text_column, F.when(F.col("hit_words").isNull(), F.col(text_column)).otherwise(rest)).select(*docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and which items those are."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
