"""Groups of documents with the same text, in DataFrame operations only.

Each map task first reduces its own rows to one for each text. These meet by
digest, salt and text, so that a text with very many copies is merged in several
places; the few winners of its salts meet at last. Every stage groups by the text
itself, so two texts with one digest stay apart.

Texts are equal when they are identical after each run of ASCII white space is
made one space; null counts as empty. The row with the smallest ``doc_id`` stays.
Rows that repeat both id and text share one decision. A row without an id is
counted in its group, which keeps another row if it can. An empty table gives an
empty result, and columns beside ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

SALTS = 16


def one_spaced(text: str | Column) -> Column:
    """The text with each run of ASCII white space made one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _merged(rows: DataFrame, salts: int) -> DataFrame:
    """``digest, text, keep_id, group_size`` for each distinct text."""
    salted = rows.withColumn("salt", F.spark_partition_id() % salts)
    winners = salted.groupBy("digest", "salt", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("rows"))
    return winners.groupBy("digest", "text").agg(F.min("keep_id").alias("keep_id"), F.sum("rows").alias("group_size"))


def exact_duplicates(
    docs: DataFrame, *, digest: Callable[[Column], Column] = sha256, salts: int = SALTS
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for each row of ``docs``.

    ``digest`` is computed from the one-spaced text. It only decides where rows meet: a weak one makes
    the work slower, never wrong.
    """
    rows = docs.select("doc_id", one_spaced(docs["text"]).alias("text")).withColumn("digest", digest(F.col("text")))
    groups = stored(_merged(rows, salts).select("digest", "keep_id", "group_size"), "text_groups")
    shared = groups.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    if shared.isEmpty():
        found = rows.select("doc_id", "digest").join(groups, "digest")
    else:  # texts that share a digest are told apart by their content
        alone = groups.join(shared, "digest", "left_anti")
        together = rows.join(shared, "digest", "left_semi")
        found = (
            rows.select("doc_id", "digest")
            .join(alone, "digest")
            .unionByName(together.join(_merged(together, salts), ["digest", "text"]).drop("text"))
        )
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and one row of each group of equal texts.

    Of rows that repeat both id and text one stays. A row without an id stays unless another row says
    the same under an id.
    """
    found = stored(exact_duplicates(docs).select("doc_id", "keep_id", "kept", "digest"), "exact_duplicates")
    same_text = sha256(one_spaced(docs["text"])) == found["digest"]
    dropped = found.where("not kept")
    rest = docs.join(dropped, same_text & docs["doc_id"].eqNullSafe(dropped["doc_id"]), "left_anti")
    repeated = found.where("kept").groupBy("doc_id", "digest").agg(F.count("*").alias("rows")).where("rows > 1")
    if repeated.isEmpty():
        return rest
    again = sha256(one_spaced(rest["text"])) == repeated["digest"]
    once = rest.join(repeated, again & rest["doc_id"].eqNullSafe(repeated["doc_id"]), "left_anti")
    several = rest.join(repeated, again & rest["doc_id"].eqNullSafe(repeated["doc_id"]), "left_semi")
    text = one_spaced(several["text"])
    first = several.groupBy("doc_id", text.alias("same")).agg(F.min(F.struct(*several.columns)).alias("row"))
    return once.unionByName(first.select("row.*"))
