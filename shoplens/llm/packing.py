"""Pack tokenised documents into training windows of a fixed length with next to no padding.

Each document is its token ids and an end id. What fills whole windows does; the
tail that is left over shares a window with other tails, by a plan solved from
the histogram of tail lengths (:mod:`shoplens.llm.window_plan`). Tails that the
plan leaves over follow one another, and a window takes the next one as far as
it fits: only those are cut. The whole corpus has one padded window at most.

Documents get their places by counting: a row's rank among the tails of its
length is a count within its own part of the table plus the counts of earlier
parts. No task sees more than its own rows, and only the histogram (as many
numbers as a window has tokens) reaches the driver.

Rows with equal ids are packed one by one, an empty or null text is its end id
alone, and an empty table gives no pieces. Columns beside ``doc_id`` and
``text`` are not read.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shoplens.llm.batches import id_and_text, slices, texts
from shoplens.llm.byte_bpe import byte_bpe
from shoplens.llm.storage import stored
from shoplens.llm.window_plan import WindowPlan, plan_windows


def tokenised(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Each document's ids with its place among the rows of the same part.

    ``full`` windows and a ``tail`` of fewer ids; ``full_rank`` counts the full windows and
    ``tail_rank`` the equally long tails before it in its part.
    """
    counts = ("part", "full", "tail", "full_rank", "tail_rank")
    schema = StructType(
        [docs.schema["doc_id"], StructField("ids", BinaryType()), *(StructField(c, LongType()) for c in counts)]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        bpe, fulls, tails = byte_bpe(tokenizer), 0, [0] * length
        for batch in slices(batches):
            ids = [ids + end for ids in bpe.encode(texts(batch))]
            places = []
            for raw in ids:
                full, tail = divmod(len(raw) // 4, length)
                places.append((part, full, tail, fulls, tails[tail]))
                fulls += full
                tails[tail] += 1
            columns = [pa.array(column, pa.int64()) for column in zip(*places)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), *columns], schema=to_arrow_schema(schema))

    return id_and_text(docs).mapInArrow(encode, schema)


def _counts_before(tokens: DataFrame) -> DataFrame:
    """For each part and tail length: the tails of that length, and the full windows, in earlier parts."""
    tails = tokens.groupBy("part", "tail").agg(F.count("*").alias("tails"), F.sum("full").alias("fulls"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    fulls = (
        tails.groupBy("part")
        .agg(F.sum("fulls").alias("fulls"))
        .select("part", F.coalesce(F.sum("fulls").over(earlier), F.lit(0)).alias("fulls_before"))
    )
    same_tail = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return tails.select(
        "part", "tail", F.coalesce(F.sum("tails").over(same_tail), F.lit(0)).alias("tails_before")
    ).join(fulls, "part")


def _pieces(ids: bytes, full: int, full_rank: int, tail_rank: int, plan: WindowPlan, all_fulls: int) -> Iterator[tuple]:
    """``start, length, sequence_id, offset`` of one document's pieces."""
    length, tail = plan.length, len(ids) // 4 % plan.length
    for i in range(full):
        yield i * length, length, plan.windows_planned + full_rank + i, 0
    if not tail:
        return
    start, ends = full * length, plan.ends.get(tail, [0])
    if tail_rank < ends[-1]:
        j = bisect_right(ends, tail_rank)
        rank = tail_rank - (ends[j - 1] if j else 0)
        yield start, tail, plan.windows[tail][j] + rank, plan.offsets[tail][j]
        return
    window, offset = divmod(plan.row_start[tail] + (tail_rank - ends[-1]) * tail, length)
    window += plan.windows_planned + all_fulls
    first = min(tail, length - offset)
    yield start, first, window, offset
    if first < tail:
        yield start + first, tail - first, window + 1, 0


def pack(docs: DataFrame, tokenizer: str, *, length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: where it starts there, its ids, and its sequence and offset.

    Columns: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids`` (little-endian unsigned
    32-bit integers). Each id lies in exactly one piece, and a sequence's pieces leave no gap.
    """
    tokens = stored(tokenised(docs, tokenizer, length, end_id), "packing_tokens")
    by_tail = tokens.groupBy("tail").agg(F.count("*").alias("n"), F.sum("full").alias("fulls")).collect()
    histogram = np.zeros(length, np.int64)
    for row in by_tail:
        histogram[row["tail"]] = row["n"]
    histogram[0] = 0
    plan, all_fulls = plan_windows(histogram, length), sum(row["fulls"] for row in by_tail)

    schema = StructType(
        [docs.schema["doc_id"]]
        + [StructField(c, LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [StructField("ids", BinaryType())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            rows, chosen = [], []
            columns = (batch.column(c).to_pylist() for c in ("ids", "full", "full_rank", "tail_rank"))
            for i, (ids, full, full_rank, tail_rank) in enumerate(zip(*columns)):
                for start, size, sequence, offset in _pieces(ids, full, full_rank, tail_rank, plan, all_fulls):
                    chosen.append(i)
                    rows.append((start, size, len(ids) // 4, sequence, offset, ids[4 * start : 4 * (start + size)]))
            arrays = [pa.array(column) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(chosen)), *arrays], schema=to_arrow_schema(schema))

    return (
        tokens.join(_counts_before(tokens), ["part", "tail"])
        .select(
            "doc_id",
            "ids",
            "full",
            (F.col("full_rank") + F.col("fulls_before")).alias("full_rank"),
            (F.col("tail_rank") + F.col("tails_before")).alias("tail_rank"),
        )
        .mapInArrow(cut, schema)
    )
