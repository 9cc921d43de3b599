"""Groups of near duplicates: documents whose SimHash fingerprints differ in a few bits.

Equal fingerprints are one node, so copies cost nothing. Each distinct
fingerprint gets some 120 keys from the Golay code (:mod:`shoplens.llm.golay`);
fingerprints in reach of each other share one. Rows that share a key are
compared, and only links that connect something new are kept, so a crowd of
similar texts adds about one link for each member instead of every pair. A key
with very many fingerprints is split into blocks, and each pair of blocks is
compared on its own: no link is lost, and no task holds more than two blocks.

A null text counts as empty; texts without words have fingerprint 0 and link
like any other. Rows with equal ids each get their row. A row without an id
belongs to its group but is never its representative; a group without any id
has a null one. An empty table gives an empty result.

Repeated fingerprints and ids in sequence take little space in files, by which
Spark judges a table, but their full size in a broadcast. So the joins of
fingerprints ask for a merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.llm import golay
from shoplens.llm.batches import id_and_text, slices
from shoplens.llm.components import connected_components
from shoplens.llm.fingerprints import add_fingerprints, fingerprint
from shoplens.llm.storage import stored

BLOCK = 1024  # fingerprints


def _add_keys(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "fingerprint", 1 << 15):
        prints = batch.column("fingerprint").to_numpy()
        rows, keys = golay.keys(prints, distance)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], ["key", "fingerprint"])


def new_links(groups: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs in the same group (equal neighbours in ``groups``) in reach of each other, enough to connect all.

    Compares each row with the next one, then the one after that, and so on, for all groups at once.
    A pair that earlier pairs connect already is left out.
    """
    label, first = np.arange(len(prints)), np.arange(len(prints))
    found = [(label[:0], label[:0])]
    for lag in range(1, len(prints)):
        first = first[first < len(prints) - lag]
        first = first[groups[first] == groups[first + lag]]
        if not len(first):
            break
        near = np.bitwise_count(prints[first] ^ prints[first + lag]) <= distance
        a, b = first[near], first[near] + lag
        new = label[a] != label[b]
        a, b = a[new], b[new]
        found.append((a, b))
        while len(a):  # give joined rows one label, the smallest
            np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
            while (label != label[label]).any():
                label = label[label]
            open_ = label[a] != label[b]
            a, b = a[open_], b[open_]
    a, b = (np.concatenate(column) for column in zip(*found))
    return prints[a], prints[b]


def _compare(batches: Iterator[pa.RecordBatch], distance: int, rows: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Links among the rows of each group; the rows come sorted by group."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def links(whole: bool) -> pa.RecordBatch:
        groups, prints = (np.concatenate(column) for column in zip(*held))
        end = len(groups) if whole else np.searchsorted(groups, groups[-1])
        held[:] = [(groups[end:], prints[end:])]
        a, b = new_links(groups[:end], prints[:end].view("u8"), distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view("i8")), pa.array(b.view("i8"))], ["a", "b"])

    for batch in batches:
        held.append((batch.column("group").to_numpy(), batch.column("fingerprint").to_numpy()))
        if sum(len(groups) for groups, _ in held) >= rows:
            yield links(whole=False)
    if held:
        yield links(whole=True)


def links_between(prints: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """``a, b``: links that connect all fingerprints at most ``distance`` bits apart. ``prints`` are distinct."""
    # Few bytes become many keys, so the work is dealt out by number of rows, not by size.
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.repartition(partitions, "fingerprint").mapInArrow(partial(_add_keys, distance=distance), "key long, fingerprint long")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: (other != own) | (blocks == 1))
    # A group is a key of 36 bits and two of its blocks, the smaller first, with 14 bits each.
    groups = F.transform(
        others,
        lambda other: F.shiftleft("key", 28) + F.shiftleft(F.least(own, other), 14) + F.greatest(own, other),
    )
    # Both sides are many times larger than the fingerprints that Spark estimates them by: neither may be broadcast.
    return (
        keyed.join(sizes.hint("merge"), "key")
        .select(F.explode(groups).alias("group"), "fingerprint")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(partial(_compare, distance=distance), "a long, b long")
    )


def _fingerprint_of(text: Column, words: int, seed: int) -> Column:
    """Only the text goes to Python, whatever other columns its row has."""

    @F.pandas_udf("long")
    def fingerprints(values: pd.Series) -> pd.Series:
        return values.map(lambda value: fingerprint(value, words, seed)).astype("int64")

    return fingerprints(F.coalesce(text, F.lit("")))


def near_duplicates(docs: DataFrame, *, words: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each document.

    Documents link if the fingerprints of their ``words``-word shingles differ in ``distance`` bits or
    fewer (up to 4). ``component_id`` is the smallest ``doc_id`` that a document reaches over links.
    """
    schema = StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())])
    prints = stored(
        id_and_text(docs).mapInArrow(partial(add_fingerprints, words=words, seed=seed), schema), "fingerprints"
    )
    components = components_of(prints, distance).hint("merge")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def components_of(prints: DataFrame, distance: int) -> DataFrame:
    """``fingerprint, component_id`` for each distinct fingerprint of ``prints`` (``doc_id, fingerprint``)."""
    leads = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lead")), "distinct_fingerprints")
    links = links_between(leads.select("fingerprint"), distance)
    roots = connected_components(links)
    groups = leads.join(roots.hint("merge"), leads["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "lead", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = groups.groupBy("root").agg(F.min("lead").alias("component_id"))
    return groups.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, *, words: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """The rows of ``docs``, with all columns, whose id is the smallest of their group.

    Rows that share that id all stay, and so does a row without an id if no other in its group has one.
    """
    # Ids may repeat or be missing, so a row is known by its id and its fingerprint together.
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    marked = stored(docs.select(row, _fingerprint_of(docs["text"], words, seed).alias("fingerprint")), "marked_documents")
    prints = marked.select("row.doc_id", "fingerprint")
    components = components_of(prints, distance).hint("merge")
    others = prints.join(components, "fingerprint").where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    dropped = others.select(F.col("doc_id").alias("dropped"), F.col("fingerprint").alias("dropped_print")).distinct()
    same = F.col("row.doc_id").eqNullSafe(F.col("dropped")) & (F.col("fingerprint") == F.col("dropped_print"))
    return marked.join(dropped, same, "left_anti").select("row.*")
