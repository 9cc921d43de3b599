"""Hand-worked rows for visitor paths, attribution, cohorts, page tests, refunds and the checks of orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import slice_of
from shoplens.plans import ads, audiences, experiments, flows, products, reconciliation, visitors
from shoplens.sources import AD_SPEND, ITEMS, ORDERS, PAGEVIEWS, REFUNDS, SCHEMAS, SESSIONS

JAN, FEB, APR = (dt.datetime(2013, month, 5) for month in (1, 2, 4))
DETAIL, THANKS = "/the-sweetheart-fox", "/thank-you-for-your-order"


def views(spark, *paths, start=JAN):
    """Sessions 1, 2, ... with their views in turn, so that ids of different sessions mix."""
    rows = [(10 * place + sid, start, sid, url) for sid, urls in enumerate(paths, 1) for place, url in enumerate(urls)]
    return spark.createDataFrame(rows, SCHEMAS[PAGEVIEWS])


def session(sid, user, at=JAN, source=None, referer=None, campaign=None, device="mobile"):
    return (sid, at, user, 0, source, campaign, None, device, referer)


def order(oid, sid, user, price, at=JAN):
    return (oid, at, sid, user, 1, 1, Decimal(price), Decimal("1.00"))


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_page_flow_counts_each_view_once(spark):
    pageviews = views(spark, ["/home?a=1", "/home", "/cart"], ["/home"])
    found = rows(flows.page_flow(pageviews.unionByName(pageviews)))
    assert found == [("/cart", None, 1, 1.0), ("/home", None, 1, 1 / 3), ("/home", "/cart", 1, 1 / 3), ("/home", "/home", 1, 1 / 3)]


def test_page_flow_of_one_long_session_adds_up(spark):
    """A session over all slices: every view but the last is followed by the next one."""
    ids = spark.range(1, 5001).select(
        F.col("id").alias("website_pageview_id"),
        F.lit(JAN).cast("timestamp_ntz").alias("created_at"),
        F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id")).cast("bigint").alias("website_session_id"),
        F.concat(F.lit("/p"), F.col("id") % 10).alias("pageview_url"),
    )
    found = {(page, after): count for page, after, count, _ in rows(flows.page_flow(ids))}
    assert sum(found.values()) == 5000
    assert sum(count for (_, after), count in found.items() if after is None) == 1001
    assert found["/p7", "/p0"] == 500 and found["/p3", "/p4"] == 500
    sliced = ids.where("website_session_id = 1").groupBy(slice_of(ids, "website_pageview_id")).count()
    assert sliced.count() > 60 and sliced.agg(F.max("count")).first()[0] < 100


def test_ordered_funnel_needs_all_earlier_steps_in_order(spark):
    pageviews = views(
        spark,
        ["/products", DETAIL, "/cart", "/shipping", "/billing", THANKS],  # straight through
        ["/home", DETAIL, "/products", "/cart", DETAIL, "/products", "/cart"],  # back and forth: reaches the cart
        ["/cart", DETAIL, "/products"],  # backwards: only products
        ["/products", "/cart", "/shipping"],  # skips the detail page
        ["/home"],
    )
    found = rows(flows.ordered_funnel(pageviews))
    assert [row[4] for row in found] == [5, 4, 2, 2, 1, 1, 1]
    assert [row[3] for row in found] == ["landing", "products", "detail", "cart", "shipping", "billing", "thankyou"]
    assert found[0] == (2013, 1, 0, "landing", 5, None) and found[2][5] == 0.5


def test_order_attribution(spark):
    sessions = spark.createDataFrame(
        [
            session(1, 7, source=" GSearch"),
            session(2, 7, referer="r"),
            session(3, 7, source="gsearch"),
            session(4, 7),
            session(9, 8, source="social"),
        ],
        SCHEMAS[SESSIONS],
    )
    orders = spark.createDataFrame(
        [order(1, 3, 7, "30.00"), order(2, 4, 7, "8.00"), order(3, 5, 8, "5.00"), order(4, 6, 99, "2.00")], SCHEMAS[ORDERS]
    )
    found = {row[0]: row[1:] for row in rows(visitors.order_attribution(sessions, orders))}
    assert found == {
        None: (2, 2, 2.0, Decimal("7.00"), Decimal("7.00"), 7.0),  # a later session, and no session at all
        "gsearch": (2, 1, 2 / 3 + 0.5, Decimal("38.00"), Decimal("30.00"), 24.0),
        "organic_search": (0, 0, 1 / 3 + 0.25, Decimal("0.00"), Decimal("0.00"), 12.0),
        "direct_type_in": (0, 1, 0.25, Decimal("0.00"), Decimal("8.00"), 2.0),
    }


def test_cohort_with_a_month_without_visits(spark):
    sessions = spark.createDataFrame([session(1, 7), session(2, 8), session(3, 7, APR), session(4, 9, FEB)], SCHEMAS[SESSIONS])
    orders = spark.createDataFrame([order(1, 1, 7, "10.00"), order(2, 3, 7, "5.00"), order(3, 77, 7, "9.00")], SCHEMAS[ORDERS])
    assert rows(visitors.visitor_cohort_value(sessions, orders)) == [
        (2013, 1, 0, 2, 2, 1.0, 1, Decimal("10.00"), 5.0),
        (2013, 1, 3, 2, 1, 0.5, 1, Decimal("5.00"), 7.5),
        (2013, 2, 0, 1, 1, 1.0, 0, Decimal("0.00"), 0.0),
    ]


def test_return_on_spend_with_credits_and_missing_sides(spark):
    spend = [
        (1, JAN, "gsearch ", "Brand", "mobile", Decimal("10.00")),
        (2, JAN, "gsearch", "brand", "mobile", Decimal("-10.00")),
        (3, FEB, "gsearch", "remarketing", "mobile", Decimal("4.00")),
    ]
    sessions = [session(1, 7, source="gsearch", campaign="brand"), session(2, 7, source="gsearch"), session(3, 7)]
    found = rows(
        ads.channel_return_on_spend(
            spark.createDataFrame(spend, SCHEMAS[AD_SPEND]),
            spark.createDataFrame(sessions, SCHEMAS[SESSIONS]),
            spark.createDataFrame([order(1, 1, 7, "20.00", FEB)], SCHEMAS[ORDERS]),
        )
    )
    zero = Decimal("0.00")
    assert found == [
        (2013, 1, "gsearch", None, "mobile", zero, 1, 0, zero, None, None),
        (2013, 1, "gsearch", "brand", "mobile", zero, 1, 1, Decimal("20.00"), 0.0, None),
        (2013, 2, "gsearch", "remarketing", "mobile", Decimal("4.00"), 0, 0, zero, None, 0.0),
    ]


def test_several_refunds_of_an_item_and_repeated_rows(spark):
    items = [(i, JAN, 1, 2, 1, Decimal("50.00"), Decimal("20.00")) for i in (1, 2, 2)]
    refunds = [(1, FEB, 1, Decimal("10.00")), (2, APR, 1, Decimal("40.00")), (2, APR, 1, Decimal("40.00")), (3, FEB, 99, Decimal("7.00"))]
    report = products.product_refund_report(
        spark.createDataFrame(items, SCHEMAS[ITEMS]), spark.createDataFrame(refunds, SCHEMAS[REFUNDS])
    )
    money = [Decimal(amount) for amount in ("100.00", "50.00", "50.00", "10.00")]
    assert rows(report) == [(2013, 1, 2, 2, 1, 0.5, *money)]


def test_billing_revenue_is_null_without_any_order(spark):
    pageviews = views(spark, ["/billing"], ["/billing-2"], start=dt.datetime(2012, 10, 1))
    orders = spark.createDataFrame([order(1, 2, 7, "20.00")], SCHEMAS[ORDERS])
    assert rows(experiments.billing_revenue_test(pageviews, orders)) == [("/billing", 1, None), ("/billing-2", 1, 20.0)]
    assert rows(experiments.billing_test_value(pageviews, orders)) == [(None, 20.0, None, 0, None)]


def test_visits_end_after_half_an_hour(spark):
    late = dt.datetime(2013, 1, 5, 23, 50)
    minutes = [(1, 0), (2, 30), (3, 61), (9, 62), (4, 62), (5, 93)]  # the visit from minute 61 on crosses no border of a slice
    pageviews = spark.createDataFrame(
        [(vid, late + dt.timedelta(minutes=m), 1, f"/{vid}") for vid, m in minutes] + [(6, APR, 2, "/6")], SCHEMAS[PAGEVIEWS]
    )
    found = flows.inactivity_visits(pageviews.unionByName(pageviews)).orderBy("website_session_id", "visit_no")
    assert [(row[0], row[1], *row[4:]) for row in rows(found)] == [
        (1, 1, "/1", "/2", 2),  # exactly 30 minutes, over midnight
        (1, 2, "/3", "/9", 3),
        (1, 3, "/5", "/5", 1),
        (2, 1, "/6", "/6", 1),
    ]


def test_views_are_sorted_once_to_find_visits(spark):
    """Each further order of all views would take the memory of one more copy of them."""
    plan = flows.inactivity_visits(spark.createDataFrame([], SCHEMAS[PAGEVIEWS]).repartition(2))._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if " Sort [" in line]
    assert len(sorts) == 3  # the views, the rows they are reduced to, and the visits


def test_confidence_of_page_tests(spark):
    pageviews = views(spark, *[["/billing"]] * 4, *[["/billing-2"]] * 4, start=dt.datetime(2012, 10, 1))
    sessions = spark.createDataFrame([], SCHEMAS[SESSIONS])
    orders = spark.createDataFrame([order(i, i, 7, "8.00") for i in (1, 5, 6)], SCHEMAS[ORDERS])
    landing, billing = rows(experiments.page_test_confidence(sessions, pageviews, orders))
    assert landing == ("landing", 0, 0, None, None, None, None, None)
    error = 1.96 * (12 / 4 + 16 / 4) ** 0.5
    assert billing[:6] == ("billing", 4, 4, 2.0, 4.0, 2.0)
    assert abs(billing[6] - (2 - error)) < 1e-9 and abs(billing[7] - (2 + error)) < 1e-9


def test_audiences_of_some_days(spark):
    sessions = spark.createDataFrame([session(1, 7), session(2, 7), session(3, 8)], SCHEMAS[SESSIONS])
    seen = [(1, JAN, 1, "/a?x=1"), (2, FEB, 2, "/b"), (3, JAN, 3, "/a"), (4, JAN, 3, "/b"), (5, JAN, 99, "/c")]
    summaries = audiences.daily_page_visitors(sessions, spark.createDataFrame(seen, SCHEMAS[PAGEVIEWS]))
    assert sorted(rows(audiences.page_audiences(summaries))) == [("/a", "/b", 2.0, 0.0), ("/b", "/a", 2.0, 0.0)]
    january = audiences.page_audiences(summaries, first="2013-01-05", last="2013-01-31")
    assert sorted(rows(january)) == [("/a", "/b", 2.0, 1.0), ("/b", "/a", 1.0, 0.0)]


def test_records_that_disagree(spark):
    items = [(i, JAN, oid, 2, 1, Decimal(price), Decimal("1.00")) for i, oid, price in ((1, 1, "9.00"), (1, 1, "9.00"), (2, 2, "5.00"), (3, 77, "1.00"))]
    pageviews = views(spark, ["/home", THANKS], [THANKS], ["/home"], [THANKS])
    found = reconciliation.order_reconciliation(
        spark.createDataFrame([order(1, 1, 7, "9.00"), order(2, 2, 7, "7.00"), order(3, 3, 7, "4.00")], SCHEMAS[ORDERS]),
        spark.createDataFrame(items, SCHEMAS[ITEMS]),
        spark.createDataFrame([session(1, 7), session(2, 7)], SCHEMAS[SESSIONS]),
        pageviews,
    )
    assert sorted(rows(found), key=lambda row: row[:2]) == [
        ("cost_differs", 3, Decimal("1.00")),
        ("item_count_differs", 3, Decimal("1.00")),
        ("items_without_order", 77, None),
        ("order_without_session", 3, None),
        ("order_without_thank_you", 3, None),
        ("revenue_differs", 2, Decimal("2.00")),
        ("revenue_differs", 3, Decimal("4.00")),
        ("thank_you_without_order", 4, None),
    ]


def test_visitors_known_from_one_table_only(spark):
    sessions = spark.createDataFrame([session(1, 7, referer="r"), session(2, 7, FEB, source="GSearch")], SCHEMAS[SESSIONS])
    orders = spark.createDataFrame([order(1, 9, 8, "9.00"), order(2, 9, 8, "5.00", FEB)], SCHEMAS[ORDERS])
    items = spark.createDataFrame([(i, JAN, 1, 2, 1, Decimal("9.00"), Decimal("1.00")) for i in (1, 1)], SCHEMAS[ITEMS])
    refunds = spark.createDataFrame([(i, FEB, 1, Decimal("2.00")) for i in (1, 1, 2)], SCHEMAS[REFUNDS])
    zero = Decimal("0.00")
    assert sorted(rows(visitors.visitor_facts(sessions, orders, items, refunds))) == [
        (7, 2, JAN, FEB, "organic_search", 0, None, None, zero, zero, zero),
        (8, 0, None, None, None, 2, JAN, FEB, Decimal("14.00"), Decimal("4.00"), Decimal("10.00")),
    ]
