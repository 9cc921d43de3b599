"""Small helpers for Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, a null text made empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of ``column`` (at least one row each).

    Python objects made from a slice then stay small however long the texts are.
    """
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_integer(values.type):
            sizes = np.full(len(values), 8)
        else:
            sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]
