"""Ready-made jobs over ``<root>/documents.parquet`` and its neighbours: ``(spark, root) -> DataFrame``.

Each applies one operator with production parameters to the whole table and
reduces large outputs (ids, texts) to checksums that are cheap to compare.
Tokenizer files come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import quality, toxicity
from shoplens.llm.collocations import collocations
from shoplens.llm.exact_duplicates import exact_duplicates
from shoplens.llm.labelled import held_out
from shoplens.llm.licences import licences_of
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.packing import pack
from shoplens.llm.secrets import secrets_of
from shoplens.llm.sentence_pieces import encode_and_decode
from shoplens.llm.storage import new_folder
from shoplens.llm.token_files import read_tokens, write_tokens
from shoplens.llm.url_rules import ALLOW, BLOCK, Rule, judge_urls
from shoplens.llm.vector_search import nearest_vectors, quantised


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = pack(_documents(spark, root), _tokenizer("byte_bpe_50k.json"), length=1024, end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint over four-word shingles and its group within four differing bits."""
    groups = near_duplicates(_documents(spark, root), words=4, distance=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each document, how many share its text, and the text's digest."""
    return exact_duplicates(_documents(spark, root)).withColumnRenamed("digest", "text_sha256")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and list where each document lies."""
    path = new_folder(spark, "token_files")
    write_tokens(_documents(spark, root), _tokenizer("byte_bpe_50k.json"), path, end_id=0)
    size = (F.octet_length("ids") / 4).cast("long")
    return read_tokens(spark, path).select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def sentence_piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents with a SentencePiece vocabulary and sum up ids and texts."""
    encoded = encode_and_decode(_documents(spark, root), _tokenizer("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "corrected",
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How good each document is by the votes of similar labelled ones; good from 0.3 on."""
    docs = _documents(spark, root)
    scores = quality.quality_scores(docs, quality.learn(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return _decided(scores, 0.3)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is; toxic from 0.5 on."""
    docs = _documents(spark, root)
    scores = toxicity.toxicity_scores(docs, toxicity.learn(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return _decided(scores, 0.5)


def _decided(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner product for every 50th embedding, exactly."""
    vectors = quantised(spark.read.parquet(f"{root}/embeddings.parquet"), scale=256)
    return nearest_vectors(vectors, lambda vec_id: vec_id % 50 == 0, k=5)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, and how many of each pattern."""
    found = secrets_of(_documents(spark, root))
    by_pattern = [_count_of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    patterns = F.filter("spans", lambda span: span["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", *by_pattern, F.sha2(_listed(patterns), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def licence_statements(spark: SparkSession, root: str) -> DataFrame:
    """The licence families that each document names, with the place and the evidence of each statement."""
    found = licences_of(_documents(spark, root))
    return found.select("doc_id", F.array_sort(F.array_distinct("licences.family")).alias("families"), "licences")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that stand out most from their parts."""
    return collocations(_documents(spark, root), minimum=30, covered=80, top=2000)


URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page, by a short list of rules and by what these imply for other URLs."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), URL_RULES)
