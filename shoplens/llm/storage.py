"""Intermediate tables in the folder that all executors share.

A stage that is read more than once, or whose row order must not change
afterwards, is written there and read again: the result survives lost
executors, and nothing before it runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.sinks import new_run_id, shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for ``name`` under the cluster's shared folder that no other run uses."""
    return f"{shared_root(spark)}/{name}/run={new_run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a new shared folder and read from there."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
