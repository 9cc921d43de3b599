"""Streaming versions of the shop reports, kept current as table files arrive.

Each pipeline reads one or more shop tables as file streams (oldest files
first), de-duplicates repeated rows by their key with Spark's streaming
``dropDuplicates`` and keeps its aggregate in the checkpointed state store.
No watermark is used: a row counts however late it arrives, so the
de-duplication state keeps every key seen (use the RocksDB state store
provider for large state). The session facts need every row of a session and
keep them in a table instead of the state store. Results go to kept tables (see
``kept``); a restart resumes from the checkpoint without losing or
double-counting rows.

Every aggregate runs in *update* mode: each batch writes only the keys it
changed, so a batch costs what arrived in it, not the size of the state.
Reports with a second level are brought up to date in the same batch, because
a late row can move a session from one landing page or month to another:
``revise_totals`` takes back what the changed sessions counted before and adds
what they count now.

Every streaming aggregation is planned with partial aggregation before its
shuffle, so a hot session is reduced map-side in each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplens.functions import calendar_month, calendar_year, safe_ratio
from shoplens.plans import facts
from shoplens.sources.tables import ITEMS, ORDERS, PAGEVIEWS, SCHEMAS, SESSIONS, table_path
from shoplens.streaming.kept import KeptTable

SID = "website_session_id"
VID = "website_pageview_id"
URL = "pageview_url"


def read_stream(spark: SparkSession, root: str, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """A shop table as a file stream with its declared schema; ``<name>.parquet`` may be a file or a folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, name) + "*")


# Rows for the result table: from the changed rows, the table they were written to, the result so far and the batch.
Derive = Callable[[DataFrame, KeptTable, KeptTable, int], DataFrame]


@dataclass(frozen=True)
class Pipeline:
    """A stream of changed rows per ``keys`` and, with ``derive``, the result table made from them.

    ``result`` is the layout of that table (as DDL) and ``result_keys`` its
    key; ``finish`` is applied whenever the result is read.
    """

    stream: DataFrame
    keys: tuple[str, ...]
    derive: Derive | None = None
    result: str = ""
    result_keys: tuple[str, ...] = ()
    finish: Callable[[DataFrame], DataFrame] = lambda table: table


def revise_totals(summarise: Callable[[DataFrame], DataFrame]) -> Derive:
    """Keep sums per result key: ``summarise`` turns rows into keys and sums, which are added or taken back."""

    def derive(changed: DataFrame, kept: KeptTable, result: KeptTable, batch_id: int) -> DataFrame:
        before = kept.read(batch_id - 1, matching=changed.select(*kept.keys))
        sums = [name for name in result.schema.names if name not in result.keys]
        taken_back = summarise(before).select(*result.keys, *[(-F.col(name)).alias(name) for name in sums])
        moved = summarise(changed).unionByName(taken_back).withColumn("_moved", F.lit(True))
        rows = moved.unionByName(result.read(batch_id - 1).withColumn("_moved", F.lit(False)))
        totals = rows.groupBy(*result.keys).agg(*[F.sum(name).alias(name) for name in sums], F.bool_or("_moved").alias("_moved"))
        return totals.where("_moved")

    return derive


def top_pages(spark: SparkSession, root: str, **read) -> Pipeline:
    """Distinct views per exact URL over the whole pageview stream."""
    views = read_stream(spark, root, PAGEVIEWS, **read).dropDuplicates([VID])
    counts = views.groupBy(URL).agg(F.count(F.lit(1)).alias("pageviews"))
    return Pipeline(counts, (URL,))


def product_revenue(spark: SparkSession, root: str, **read) -> Pipeline:
    """Monthly items, revenue and margin per product over the order item stream."""
    items = read_stream(spark, root, ITEMS, **read).dropDuplicates(["order_item_id"])
    sums = items.groupBy(calendar_year().alias("yr"), calendar_month().alias("mo"), "product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price_usd").cast("decimal(22,2)").alias("revenue"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).cast("decimal(22,2)").alias("margin"),
    )
    return Pipeline(sums, ("yr", "mo", "product_id"))


def landing_bounce(spark: SparkSession, root: str, **read) -> Pipeline:
    """Landings per landing URL and the one-view bounce rate, revised as late views arrive.

    A session has one view if its lowest and highest view id are the same,
    which repeated rows cannot change: no view ids need to be remembered.
    """
    per_session = read_stream(spark, root, PAGEVIEWS, **read).groupBy(SID).agg(
        F.min_by(URL, VID).alias("landing_page"),
        (F.min(VID) == F.max(VID)).alias("one_view"),
    )

    def per_page(sessions: DataFrame) -> DataFrame:
        return sessions.groupBy("landing_page").agg(
            F.count(F.lit(1)).alias("sessions"), F.count_if("one_view").alias("bounced_sessions")
        )

    return Pipeline(
        per_session,
        (SID,),
        revise_totals(per_page),
        "landing_page string, sessions bigint, bounced_sessions bigint",
        ("landing_page",),
        lambda table: table.where("sessions > 0").withColumn("bounce_rate", safe_ratio("bounced_sessions", "sessions")),
    )


def _tagged(df: DataFrame, kind: str, key: str) -> DataFrame:
    return df.withColumn("kind", F.lit(kind)).withColumn("rec_key", F.col(key).cast("bigint"))


def monthly_conversion(spark: SparkSession, root: str, **read) -> Pipeline:
    """Monthly sessions, orders and conversion; an order may arrive before its session.

    The stream keeps each session's start time and order count. A session
    counts in its month once its own row has arrived.
    """
    sessions = _tagged(read_stream(spark, root, SESSIONS, **read), "s", SID).select(
        SID, "kind", "rec_key", F.col("created_at").alias("session_at")
    )
    orders = _tagged(read_stream(spark, root, ORDERS, **read), "o", "order_id").select(
        SID, "kind", "rec_key", F.lit(None).cast("timestamp_ntz").alias("session_at")
    )
    # A repeated session row cannot change a maximum, so only orders need de-duplication state.
    rows = sessions.unionByName(orders.dropDuplicates(["kind", "rec_key"]))
    per_session = rows.groupBy(SID).agg(
        F.max("session_at").alias("session_at"),
        F.count_if(F.col("kind") == "o").alias("n_orders"),
    )

    def per_month(state: DataFrame) -> DataFrame:
        known = state.where(F.col("session_at").isNotNull())
        return known.groupBy(calendar_year("session_at").alias("yr"), calendar_month("session_at").alias("mo")).agg(
            F.count(F.lit(1)).alias("sessions"), F.sum("n_orders").alias("orders")
        )

    return Pipeline(
        per_session,
        (SID,),
        revise_totals(per_month),
        "yr int, mo int, sessions bigint, orders bigint",
        ("yr", "mo"),
        lambda table: table.where("sessions > 0").withColumn("conversion_rate", safe_ratio("orders", "sessions")),
    )


# Columns of the common row shape of the session facts stream, with their types.
_FACT_INPUTS = {
    URL: "string",
    "price_usd": "decimal(12,2)",
    "created_at": "timestamp_ntz",
    "device_type": "string",
    "utm_source": "string",
    "utm_campaign": "string",
    "http_referer": "string",
}


def session_facts(spark: SparkSession, root: str, **read) -> Pipeline:
    """The session facts table, upserted per changed session from the three streams.

    Sessions, views and orders are tagged, unioned and kept as they come. The
    facts of the sessions that a batch touches are computed from all their
    kept rows, as the batch job computes them, so nothing has to stay in the
    state store, whose memory would grow with every view ever seen. Kept rows
    are a set: a repeated row changes nothing.
    """

    def tagged_rows(name: str, kind: str, key: str, *columns: str) -> DataFrame:
        """One common row shape for all three streams; columns a stream lacks are typed NULLs."""
        cols = [
            (F.col(column) if column in columns else F.lit(None)).cast(dtype).alias(column)
            for column, dtype in _FACT_INPUTS.items()
        ]
        return _tagged(read_stream(spark, root, name, **read), kind, key).select(SID, "kind", "rec_key", *cols)

    sessions = tagged_rows(SESSIONS, "s", SID, *facts.SESSION_COLUMNS)
    rows = sessions.unionByName(tagged_rows(PAGEVIEWS, "v", VID, URL)).unionByName(tagged_rows(ORDERS, "o", "order_id", "price_usd"))

    def of_changed(changed: DataFrame, kept: KeptTable, result: KeptTable, batch_id: int) -> DataFrame:
        known = changed.unionByName(kept.read(batch_id - 1, matching=changed.select(SID)))
        return facts.session_facts(
            known.where("kind = 's'").select(*facts.SESSION_COLUMNS).distinct(),
            known.where("kind = 'v'").select(SID, F.col("rec_key").alias(VID), URL),
            known.where("kind = 'o'").select(SID, "rec_key", "price_usd").distinct(),
        )

    return Pipeline(
        rows,
        tuple(rows.columns),
        of_changed,
        "website_session_id bigint, created_at timestamp_ntz, device_type string, utm_source string, utm_campaign string, "
        "http_referer string, first_pageview_id bigint, landing_page string, last_pageview_id bigint, pageviews bigint, "
        "distinct_urls bigint, n_orders bigint, revenue decimal(22,2)",
        (SID,),
    )


def kept_tables(spark: SparkSession, pipeline: Pipeline, sink: str) -> tuple[KeptTable, KeptTable]:
    """The table of the stream's own rows and the result table, which are the same without a second level."""
    rows = KeptTable(spark, f"{sink}/rows", pipeline.stream.schema, pipeline.keys)
    if pipeline.derive is None:
        return rows, rows
    return rows, KeptTable(spark, f"{sink}/result", StructType.fromDDL(pipeline.result), pipeline.result_keys)


def write_batch(pipeline: Pipeline, sink: str, batch: DataFrame, batch_id: int) -> None:
    """Bring the kept tables up to date with a batch; running it again changes nothing."""
    rows, result = kept_tables(batch.sparkSession, pipeline, sink)
    changed = rows.upsert(batch, batch_id)
    rows.compact(batch_id)
    if pipeline.derive is not None:
        result.upsert(pipeline.derive(changed, rows, result, batch_id), batch_id)
        result.compact(batch_id)


def start(pipeline: Pipeline, *, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``pipeline``, keeping its tables under ``sink``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    processes everything available and stops.
    """
    return (
        pipeline.stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(partial(write_batch, pipeline, sink))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_table(spark: SparkSession, pipeline: Pipeline, sink: str) -> DataFrame:
    """The result table under ``sink`` after the newest whole batch."""
    return pipeline.finish(kept_tables(spark, pipeline, sink)[1].read())
