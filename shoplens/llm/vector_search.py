"""Exact top-k search by inner product over integer vectors, skipping whole blocks.

Vectors are put in an order in which similar ones follow one another, and cut
into shards of many blocks. Each component is a term: a block's largest and
smallest value of every term bound the score that any of its vectors can reach.
A query takes a shard's blocks in the order of these bounds and stops at the
first that cannot reach its k-th best score. It meets its own shard first, where
its neighbours are, and carries that k-th score to all other shards.

Equal scores go to the smaller id. Vectors that are null, hold a null or a
non-finite component, or differ in size from most take no part, nor do rows
without an id. Repeated rows are candidates each, but one query; rows that share
an id and differ in their vectors are a query each, with ranks of its own. A query
with fewer candidates gets them all; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

SHARD, BLOCK, PIVOTS = 8192, 128, 64
FOUND = "query: long, query_id: long, vec_id: long, score: long"
FOUND_ARROW = pa.struct([(name, pa.int64()) for name in ("query", "query_id", "vec_id", "score")])


def quantised(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id, vector``: each component times ``scale``, rounded down; faulty and empty vectors are left out.

    Vectors shorter than the longest one are filled up with zeros, which leave every inner product as it is.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size(vector) > 0) & sound).select(
        "vec_id", F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector")
    )
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector"))
    return rows.select("vec_id", F.concat("vector", missing).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.int64)
    return rows.reshape(len(rows), -1) if len(rows) else rows.reshape(0, 0)


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -scores))[:k]
    return scores[best], ids[best]


class Shard:
    """A range of vectors with the bounds of its blocks. Sums stay exact up to 2^53."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(float)
        starts = np.arange(0, len(ids), BLOCK)
        self.highest = np.maximum.reduceat(self.vectors, starts)
        self.lowest = np.minimum.reduceat(self.vectors, starts)

    def search(self, query: np.ndarray, own: int, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` scores and ids, but for the row of id ``own``; scores under ``floor`` may be missing."""
        bounds = self.highest @ np.maximum(query, 0) + self.lowest @ np.minimum(query, 0)
        scores, ids = np.zeros(0), self.ids[:0]
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] < floor:
                break
            rows = slice(block * BLOCK, (block + 1) * BLOCK)
            found, others = self.vectors[rows] @ query, self.ids[rows] != own
            scores, ids = _top(np.append(scores, found[others]), np.append(ids, self.ids[rows][others]), k)
            if len(scores) == k:
                floor = max(floor, scores[-1])
        return scores, ids


def _rows(home: int, query_ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """What the queries of shard ``home`` found; ``query`` numbers them over all shards."""
    counts = [len(ids) for _, ids in found]
    scores, ids = ([np.zeros(0), *column] for column in zip(*found)) if found else ([np.zeros(0)],) * 2
    queries = home * SHARD + np.arange(len(query_ids))
    columns = [np.repeat(queries, counts), np.repeat(query_ids, counts), np.concatenate(ids), np.concatenate(scores)]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], FOUND_ARROW.names)


def nearest_vectors(vectors: DataFrame, is_query: Callable[[Column], Column], k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of all other rows for each row that ``is_query`` picks.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers (see :func:`quantised`).
    """
    pivots = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toArrow().column("vector")
    directions = _matrix(pivots).astype(float)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-9)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column("vector"))
                near = np.argmax(matrix @ directions.T, axis=1)
                raw = [row.tobytes() for row in matrix]
                columns = [batch.column("vec_id"), batch.column("asks"), pa.array(near), pa.array(raw, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "asks", "near", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shards of rows in order, each with its queries."""
        part, held, number, last = TaskContext.get().partitionId(), [], 0, None

        def shard(rows: pa.Table) -> pa.RecordBatch:
            nonlocal last
            ids, raw = rows.column("vec_id").to_numpy(), rows.column("vector").to_pylist()
            keys = [last, *zip(ids.tolist(), raw)]
            last = keys[-1]
            # Repeated rows follow one another; the first asks for all.
            asks = np.asarray(rows.column("asks"), bool) & np.array([a != b for a, b in zip(keys, keys[1:])], bool)
            queries = b"".join(v for v, a in zip(raw, asks) if a)
            row = [[part << 32 | number], [ids.tobytes()], [b"".join(raw)], [ids[asks].tobytes()], [queries]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["shard", "ids", "vectors", "query_ids", "queries"])

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= SHARD:
                table = pa.Table.from_batches(held)
                yield shard(table.slice(0, SHARD))
                number, held = number + 1, table.slice(SHARD).to_batches()
        if sum(b.num_rows for b in held):
            yield shard(pa.Table.from_batches(held))

    rows = vectors.select("vec_id", F.coalesce(is_query(F.col("vec_id")), F.lit(False)).alias("asks"), "vector")
    placed = rows.mapInArrow(place, "vec_id long, asks boolean, near long, vector binary")
    shards = stored(
        placed.repartitionByRange("near", "vec_id")
        .sortWithinPartitions("near", "vec_id", "vector")
        .mapInArrow(cut, "shard long, ids binary, vectors binary, query_ids binary, queries binary"),
        "vector_shards",
    )

    def unpack(row: dict) -> tuple[Shard, np.ndarray, np.ndarray]:
        ids, query_ids = (np.frombuffer(row[name], np.int64) for name in ("ids", "query_ids"))
        matrix, queries = (np.frombuffer(row[name], np.int64) for name in ("vectors", "queries"))
        return Shard(ids, matrix.reshape(len(ids), -1)), query_ids, queries.reshape(len(query_ids), -1)

    def search_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's queries, what they find there, and their k-th best score as a floor for other shards."""
        for batch in batches:
            for row in batch.to_pylist():
                if row["query_ids"]:
                    shard, query_ids, queries = unpack(row)
                    found = [shard.search(q, i, k, -np.inf) for i, q in zip(query_ids.tolist(), queries.astype(float))]
                    floors = np.array([scores[-1] if len(scores) == k else -np.inf for scores, _ in found])
                    columns = [pa.array([row[name]]) for name in ("shard", "query_ids", "queries")]
                    columns.append(pa.array([floors.tobytes()]))
                    columns.append(pa.array([_rows(row["shard"], query_ids, found).to_pylist()], pa.list_(FOUND_ARROW)))
                    yield pa.RecordBatch.from_arrays(columns, ["home", "asking", "queries", "floors", "found"])

    asked = stored(
        shards.mapInArrow(
            search_own, f"home long, asking binary, queries binary, floors binary, found array<struct<{FOUND}>>"
        ),
        "vector_queries",
    )

    def search_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asking, floors = (np.frombuffer(row[n], t) for n, t in (("ids", "i8"), ("asking", "i8"), ("floors", "f8")))
                shard = Shard(ids, np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1))
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(asking), -1).astype(float)
                found = [shard.search(q, i, k, floor) for q, i, floor in zip(queries, asking.tolist(), floors.tolist())]
                yield _rows(row["home"], asking, found)

    # Every block of queries meets every shard: as many rows as pairs of shards, not of vectors.
    pairs = asked.drop("found").crossJoin(shards.select("shard", "ids", "vectors")).where("home != shard")
    found = asked.selectExpr("inline(found)").unionAll(pairs.mapInArrow(search_others, FOUND))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
