"""Streaming jobs: process every file available under ``root`` and return the kept table.

Each job keeps its checkpoint and tables under the cluster's shared folder
(``spark.checkpoint.dir``), in a folder named after the job, the input root
and the layout of the stream's rows. Running a job again on the same root
resumes from its checkpoint: new files are processed, already processed ones
are not counted again. A version of the job whose rows have another layout
starts its own checkpoint instead of resuming one it cannot read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.sinks import shared_root
from shoplens.streaming import pipelines

Builder = Callable[..., pipelines.Pipeline]


def state_folder(spark: SparkSession, name: str, root: str, pipeline: pipelines.Pipeline) -> str:
    layout = f"{root.rstrip('/')}|{pipeline.stream.schema.json()}|{','.join(pipeline.keys)}|{pipeline.result}"
    digest = hashlib.sha1(layout.encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/shoplens/streams/{name}/{digest}"


def run_until_caught_up(
    spark: SparkSession, name: str, build: Builder, root: str, *, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the pipeline over all available input, then return its current table."""
    pipeline = build(spark, root, max_files_per_trigger=max_files_per_trigger)
    folder = folder or state_folder(spark, name, root, pipeline)
    sink = f"{folder}/tables"
    query = pipelines.start(pipeline, sink=sink, checkpoint=f"{folder}/checkpoint")
    query.awaitTermination()
    return pipelines.current_table(spark, pipeline, sink)


def streaming_session_facts(spark: SparkSession, root: str) -> DataFrame:
    return run_until_caught_up(spark, "streaming_session_facts", pipelines.session_facts, root)


def streaming_top_pages(spark: SparkSession, root: str) -> DataFrame:
    return run_until_caught_up(spark, "streaming_top_pages", pipelines.top_pages, root)


def streaming_monthly_conversion(spark: SparkSession, root: str) -> DataFrame:
    return run_until_caught_up(spark, "streaming_monthly_conversion", pipelines.monthly_conversion, root)


def streaming_landing_bounce(spark: SparkSession, root: str) -> DataFrame:
    return run_until_caught_up(spark, "streaming_landing_bounce", pipelines.landing_bounce, root)


def streaming_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return run_until_caught_up(spark, "streaming_product_revenue", pipelines.product_revenue, root)
