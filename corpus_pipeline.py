"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as a written table, and
returns documents with the same columns; the last returns the pieces of packed
sequences. A stage's function takes ``(spark, docs, root)``; ``root`` holds
``documents.parquet`` and ``labels.parquet``.

Nulls, empty texts and repeated rows are handled as each operator states; an empty
table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import toxicity
from shoplens.llm.exact_duplicates import without_copies
from shoplens.llm.near_duplicates import one_of_each_group
from shoplens.llm.packing import pack
from shoplens.llm.secrets import without_secrets
from shoplens.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Learn toxicity from the labels of the raw documents and drop what scores 0.5 or more."""
    raw, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.learn(raw, labels), threshold=0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs, words=4, distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in the place of each secret; every document stays."""
    return without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise and pack into sequences of 1,024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=1024, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; what each returns is written before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline_{name}")
    return docs
