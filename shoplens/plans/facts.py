"""The session facts table: one row per session with its traffic tags, journey and orders.

It is the shared base of the traffic and conversion reports. Pageviews and
orders are each rolled up to one row per session first (skew-safe partial
aggregation), then both are left-joined to the sessions, so the joins move
one narrow row per session. Views and orders of sessions missing from the
sessions table are not represented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import orders_per_session, session_rollup

SID = "website_session_id"
SESSION_COLUMNS = ("website_session_id", "created_at", "device_type", "utm_source", "utm_campaign", "http_referer")
FACT_COLUMNS = (
    *SESSION_COLUMNS,
    "first_pageview_id",
    "landing_page",
    "last_pageview_id",
    "pageviews",
    "distinct_urls",
    "n_orders",
    "revenue",
)


def session_facts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session: tags, first/last view, landing page, depth, order count and revenue."""
    journey = session_rollup(pageviews, last_id=True, view_count=True, url_count=True)
    joined = (
        sessions.select(*SESSION_COLUMNS)
        .join(journey, SID, "left")
        .join(orders_per_session(orders), SID, "left")
    )
    return joined.select(
        *SESSION_COLUMNS,
        "first_pageview_id",
        "landing_page",
        "last_pageview_id",
        F.coalesce("pageviews", F.lit(0).cast("bigint")).alias("pageviews"),
        F.coalesce("distinct_urls", F.lit(0).cast("bigint")).alias("distinct_urls"),
        F.coalesce("n_orders", F.lit(0).cast("bigint")).alias("n_orders"),
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
    )
