"""Results stay exact when one session, order or visitor holds a third of its table's rows.

The test builds its own tables from the smallest scale: every third view is
moved to one session (with some of its rows repeated), every third item to
one order, and every third session to one visitor. Broadcasts are switched off and the skew thresholds lowered, so
the shuffle joins and adaptive skew splitting are the paths that run.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from shoplens.plans import pages, reference_sql, traffic
from shoplens.sources import AD_SPEND, ITEMS, ORDERS, PAGEVIEWS, PRODUCTS, REFUNDS, SESSIONS, read_table, table_path
from shoplens.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


@pytest.fixture(scope="module")
def hot_root(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    root = os.path.join(scratch, "hot")
    sessions = read_table(spark, source, SESSIONS)
    hot_session = sessions.agg(F.min("website_session_id")).first()[0]
    hot_user = sessions.agg(F.min("user_id")).first()[0]
    sessions = sessions.withColumn(
        "user_id", F.when(F.col("website_session_id") % 3 == 0, F.lit(hot_user)).otherwise(F.col("user_id"))
    )
    views = read_table(spark, source, PAGEVIEWS)
    moved = views.withColumn(
        "website_session_id",
        F.when(F.col("website_pageview_id") % 3 == 0, F.lit(hot_session)).otherwise(F.col("website_session_id")),
    )
    repeats = moved.where(F.col("website_session_id") == hot_session).limit(50)
    items = read_table(spark, source, ITEMS)
    orders = read_table(spark, source, ORDERS)
    hot_order = orders.where(F.col("created_at") > F.lit("2014-12-05").cast("timestamp_ntz")).agg(F.min("order_id")).first()[0]
    hot_items = items.withColumn(
        "order_id", F.when(F.col("order_item_id") % 3 == 0, F.lit(hot_order)).otherwise(F.col("order_id"))
    ).withColumn("is_primary_item", F.when(F.col("order_item_id") % 3 == 0, F.lit(0)).otherwise(F.col("is_primary_item")))
    refunds = read_table(spark, source, REFUNDS)
    hot_item = refunds.agg(F.min("order_item_id")).first()[0]
    hot_refunds = refunds.withColumn(
        "order_item_id", F.when(F.col("order_item_refund_id") % 3 == 0, F.lit(hot_item)).otherwise(F.col("order_item_id"))
    )
    # Orders follow their visitor, so that the hot one has many orders too.
    orders = orders.withColumn(
        "user_id", F.when(F.col("website_session_id") % 3 == 0, F.lit(hot_user)).otherwise(F.col("user_id"))
    )
    tables = {
        REFUNDS: hot_refunds,
        AD_SPEND: read_table(spark, source, AD_SPEND),
        SESSIONS: sessions,
        PAGEVIEWS: moved.unionByName(repeats),
        ORDERS: orders,
        ITEMS: hot_items,
        PRODUCTS: read_table(spark, source, PRODUCTS),
    }
    for name, df in tables.items():
        df.repartition(8).write.parquet(table_path(root, name))
    return root


@pytest.fixture()
def skew_paths(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


HOT_QUERIES = [
    "session_journey",
    "build_session_facts",
    "monthly_landing_bounce",
    "funnel_by_landing_page",
    "top_entry_pages",
    "session_depth",
    "pageview_step_flags",
    "billing_pageview_pairs",
    "product_page_clickthrough",
    "cross_sell_pairs",
    "cross_sell_matrix",
    "cross_sell_trend",
    "monthly_product_revenue",
    "repeat_visit_gap",
    "first_order_lag",
    "landing_bounce_by_device",
    "landing_bounce_by_channel",
    "cross_sell_margin",
    "page_flow",
    "ordered_funnel",
    "order_attribution",
    "visitor_cohort_value",
    "channel_return_on_spend",
    "product_refund_report",
    "billing_cohort_test",
    "landing_bounce_test",
    "page_audiences",
    "inactivity_visits",
    "order_reconciliation",
    "build_visitor_facts",
]


def test_joins_of_a_hot_key_are_split(spark, hot_root, skew_paths):
    """A cohort's hot session and a hot visitor are joined in several tasks, then grouped after an exchange."""
    sessions, views = (read_table(spark, hot_root, name) for name in (SESSIONS, PAGEVIEWS))
    everyone = pages.landing_bounce_test(sessions, views, before="2015-12-31", cohort=F.lit(True))
    for report in (everyone, traffic.repeat_visit_gap(sessions)):
        report.collect()
        assert "skew=true" in report._jdf.queryExecution().executedPlan().toString()


def test_hot_session_stream(spark, hot_root, skew_paths):
    result = stream_jobs.streaming_landing_bounce(spark, hot_root)
    assert_same_rows(result, reference_sql("streaming_landing_bounce"), hot_root)
