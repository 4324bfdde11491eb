"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

``run(spark, folder)`` takes the folder that holds the tables ``documents``, ``labels`` and ``benchmark``. Each stage is
written to the shared checkpoint folder and read back, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattline.llm.decontaminate import remove_passages
from wattline.llm.line_dedup import remove_repeated_passages
from wattline.llm.near_duplicates import keep_one_of_each
from wattline.llm.packing import pack_documents
from wattline.llm.storage import materialize
from wattline.llm.toxicity import drop_toxic


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents whose toxicity reaches the threshold; the model learns from ``labels``."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With each passage that repeats across documents kept once; documents that held nothing else go."""
    return remove_repeated_passages(docs, keep_emptied=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold a passage of ``benchmark``."""
    return remove_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As pieces of sequences of 1,024 tokens, with their ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", clean),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over all of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
