"""Writing result tables.

Each write goes to a new folder ``<root>/<name>/run=<run id>`` and the
catalog view ``<database>.<name>`` is then replaced by one over it. A rerun therefore
replaces what the table shows without appending to it, and without deleting
or overwriting files in place: a reader of the previous version is never cut
off mid-read, and a failed run leaves the previous table intact. Old run
folders are left for the storage's retention policy.

The default root is the folder the cluster names in ``spark.checkpoint.dir``,
the shared storage every executor can reach.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder shared by the cluster")
    return folder.rstrip("/")


def new_run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


class ResultStore:
    """Writes named results of one run and registers them as catalog tables."""

    def __init__(self, spark: SparkSession, root: str, *, database: str = "shoplens", run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.run_id = run_id or new_run_id()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}/run={self.run_id}"

    def write(self, df: DataFrame, name: str, *, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as result ``name`` of this run and point the view ``<database>.<name>`` at it.

        The view is replaced in one statement: readers see the previous result or the new one.
        """
        location = self.location(name)
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(location)
        view = f"{self.database}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{location}`")
        return self.spark.table(view)

    def write_all(self, results: Mapping[str, DataFrame], *, parallel_jobs: int = 4) -> dict[str, DataFrame]:
        """Write several independent results, submitting up to ``parallel_jobs`` Spark jobs at once.

        Small results would otherwise leave most of the cluster idle while
        they run one after another.
        """
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            futures = {name: pool.submit(self.write, df, name) for name, df in results.items()}
            return {name: future.result() for name, future in futures.items()}

    def manifest(self, names: Sequence[str]) -> DataFrame:
        """``result_name, rows`` for results written in this run, counted from the written tables."""
        parts = [
            self.spark.table(f"{self.database}.{name}")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("result_name"), "rows")
            for name in names
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
