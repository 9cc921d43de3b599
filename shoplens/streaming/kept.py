"""Tables that a stream keeps current: changed rows per batch, gathered into snapshots from time to time.

``foreachBatch`` may run a batch again after a failure, and readers come at
any time. So nothing is changed in place. Every batch writes its changed rows
to a folder of its own, and every ``COMPACT_AFTER`` batches the whole table is
written as a snapshot. A folder counts once Spark has marked it as complete:
readers take the newest complete snapshot and the complete batches after it,
and thus see whole batches only. A read costs the table and at most a few
batches, however many have been written before. A batch written twice counts
once; a snapshot cut off by a failure is passed over and written anew after
the next batch. Folders that are no longer read are left for the storage's
retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "_batch"
COMPACT_AFTER = 16
BROADCAST_ROWS = 200_000  # of keys to look up
CHANGES, SNAPSHOT = "changes", "snapshot"


class KeptTable:
    """One row per ``keys`` under ``folder``; later batches replace the rows of earlier ones.

    If every column is a key, the table is a set of rows, and a batch may repeat them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = tuple(keys)

    def _complete(self, kind: str) -> dict[int, str]:
        """Batch number and folder of everything of this kind that was written to its end."""
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{kind}-*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks)
        folders = [mark.getPath().getParent() for mark in found or []]
        return {int(folder.getName().split("-")[1]): folder.toString() for folder in folders}

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> DataFrame:
        folder = f"{self.folder}/{kind}-{batch_id}-{uuid.uuid4().hex[:8]}"
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema.fields]
        writer = rows.select(*columns, F.lit(batch_id).cast("bigint").alias(BATCH)).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the changed rows of a batch, at most one per key but in a set, and return them as written."""
        return self._write(rows, CHANGES, batch_id)

    def compact(self, batch_id: int) -> None:
        """Write a snapshot if ``COMPACT_AFTER`` batches or more have come since the last one."""
        last = max(self._complete(SNAPSHOT), default=-1)
        if sum(batch > last for batch in self._complete(CHANGES)) >= COMPACT_AFTER:
            self._write(self.read(batch_id), SNAPSHOT, batch_id)

    def read(self, upto: int | None = None, *, matching: DataFrame | None = None) -> DataFrame:
        """The table after batch ``upto`` (default: the newest), or its rows that share the values of ``matching``."""
        snapshots, changes = (
            {batch: path for batch, path in self._complete(kind).items() if upto is None or batch <= upto}
            for kind in (SNAPSHOT, CHANGES)
        )
        base = max(snapshots, default=-1)
        folders = [path for batch, path in changes.items() if batch > base]
        if snapshots:
            folders.append(snapshots[base])
        tagged = StructType([*self.schema.fields, StructField(BATCH, LongType())])
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(tagged).parquet(*folders)
        if matching is not None:
            # Keys take far more memory than their files, by which Spark would choose to broadcast them.
            keys = matching if matching.count() <= BROADCAST_ROWS else matching.hint("merge")
            rows = rows.join(keys, matching.columns, "left_semi")
        values = [field.name for field in self.schema.fields if field.name not in self.keys]
        if not values:
            return rows.select(*self.schema.names).distinct()
        if len(folders) == 1:  # which has each key once
            return rows.select(*self.schema.names)
        # Grouped by a struct, rows that met in the join above are spread again, should one value have very many.
        latest = rows.groupBy(F.struct(*self.keys).alias("_key")).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
        return latest.select("_key.*", "_row.*").select(*self.schema.names)
