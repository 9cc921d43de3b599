"""Bounded samples of labelled documents to fit classifiers on, and the rows held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import id_and_text


def held_out(doc_id: str | Column = "doc_id", folds: int = 5) -> Column:
    """True for one document in ``folds``, told by its id: no classifier learns from its label."""
    remainder = F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit("")).cast("string"))
    return remainder % folds == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents that are not held out.

    The rows are chosen by a hash of their id, so a rerun learns from the same ones.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().where(~held_out("doc_id"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return id_and_text(docs).join(chosen, "doc_id").select("text", "label")
