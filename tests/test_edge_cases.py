"""Analyses on a hand-built seven-session shop, checked against answers derived by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.plans import experiments, funnels, pages, products, traffic
from tests import edge_fixture

FAR = "2100-01-01"
LONG_AGO = "2000-01-01"


def everyone():
    """A cohort predicate that keeps every session."""
    return F.lit(True)


@pytest.fixture(scope="module")
def shop(spark):
    return edge_fixture.build(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx(values):
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in row) for row in values]


def test_sunday_weeks_split_the_new_year(shop):
    got = rows(traffic.weekly_sessions(shop.sessions, before=FAR, cohort=everyone()))
    assert got == [
        (2012, 52, dt.date(2012, 12, 29), 1),
        (2012, 53, dt.date(2012, 12, 30), 2),
        (2013, 0, dt.date(2013, 1, 1), 2),
        (2013, 1, dt.date(2013, 1, 6), 2),
    ]


@pytest.mark.parametrize(
    "as_written, expected",
    [
        (False, [(dt.date(2012, 12, 29), 1, 0), (dt.date(2012, 12, 30), 2, 0), (dt.date(2013, 1, 1), 0, 2), (dt.date(2013, 1, 6), 1, 1)]),
        (True, [(dt.date(2012, 12, 29), 1, 0), (dt.date(2012, 12, 30), 1, 0), (dt.date(2013, 1, 1), 0, 1), (dt.date(2013, 1, 6), 1, 1)]),
    ],
)
def test_weekly_device_columns(shop, as_written, expected):
    got = traffic.weekly_sessions_by_device(
        shop.sessions, start=LONG_AGO, end=FAR, cohort=everyone(), as_written=as_written
    )
    assert rows(got) == expected


def test_quarterly_efficiency(shop):
    got = rows(traffic.quarterly_efficiency(shop.sessions, shop.orders))
    assert got == approx([(2012, 4, 1 / 3, 110.0, 110 / 3), (2013, 1, 0.25, 60.0, 15.0)])


def test_channel_conversion_is_null_without_sessions(shop):
    got = rows(traffic.quarterly_channel_conversion(shop.sessions, shop.orders))
    assert got == approx([(2012, 4, 1 / 3, None, None, None, None), (2013, 1, None, None, 1.0, 0.0, 0.0)])


def test_four_channel_sessions(shop):
    got = rows(traffic.monthly_channel_sessions(shop.sessions, before=FAR))
    assert got == [(2012, 12, 3, 0, 0, 0), (2013, 1, 0, 1, 1, 1)]


def test_bounce_counts_distinct_urls_so_a_reload_still_bounces(shop):
    assert rows(pages.bounce_rate(shop.pageviews, page="/home", before=FAR)) == approx([(3, 2, 2 / 3)])


def test_one_pageview_bounce_treats_a_reload_as_no_bounce(shop):
    got = rows(pages.session_depth(shop.pageviews, before=FAR, measure="pageviews").orderBy("website_session_id"))
    assert got == [(1, "/home", 1), (2, "/home", 2), (3, "/lander-1", 7), (4, "/lander-1", 5), (5, "/home", 2), (7, "/cart", 1)]


def test_funnel_rates_can_exceed_one(shop):
    got = rows(funnels.funnel_clickthrough(shop.sessions, shop.pageviews, after=LONG_AGO, before=FAR, cohort=everyone()))
    assert got == approx([(2 / 6, 0.5, 2.0, 0.5, 1.0, 2.0)])


def test_segments_prefer_the_home_page(shop):
    got = rows(funnels.funnel_counts_by_segment(shop.sessions, shop.pageviews, after=LONG_AGO, before=FAR, cohort=everyone()))
    assert sorted(got) == sorted(
        [
            ("saw_homepage", 4, 1, 0, 0, 0, 0, 1),
            ("saw_custom_lander", 1, 1, 1, 1, 1, 1, 1),
            ("uh oh... check logic", 2, 0, 0, 1, 0, 0, 0),
        ]
    )


def test_session_without_views_keeps_one_flag_row(shop):
    flags = funnels.pageview_step_flags(shop.sessions, shop.pageviews, after=LONG_AGO, before=FAR, cohort=everyone())
    assert flags.count() == 18 + 1  # 18 distinct views and the empty session's row
    assert rows(flags.where("website_session_id = 6")) == [(6, None, None, 0, 0, 0, 0, 0, 0, 0, 0)]


def test_product_page_clickthrough(shop):
    got = rows(funnels.product_page_clickthrough(shop.pageviews, shop.orders))
    assert got == approx([(2013, 1, 2, 1, 0.5, 1, 0.5)])


def test_billing_pairs_count_a_repeated_billing_view_twice(shop):
    got = rows(experiments.billing_conversion_test(shop.pageviews, before=FAR, test_page="/billing"))
    assert got == approx([("/billing", 1, 1, 1.0), ("/billing-2", 1, 2, 2.0)])
    pairs = experiments.billing_pageview_pairs(shop.pageviews, before=FAR, test_page="/billing")
    assert pairs.count() == 7 + 5 + 5
    assert pairs.agg(F.sum("thankyou")).first()[0] == 3


def test_billing_revenue_counts_revenue_per_view(shop):
    got = rows(experiments.billing_revenue_test(shop.pageviews, shop.orders, after=LONG_AGO, before=FAR))
    assert got == approx([("/billing", 1, 110.0), ("/billing-2", 1, 120.0)])


def test_monthly_product_revenue_keeps_unsold_products_null(shop):
    got = rows(products.monthly_product_revenue(shop.items))
    d = Decimal
    assert got == [(2013, 1, d("50.00"), d("30.00"), d("60.00"), d("35.00"), None, None, d("60.00"), d("40.00"), d("170.00"), d("105.00"))]


def test_cross_sell_matrix(shop):
    got = rows(products.cross_sell_matrix(shop.orders, shop.items, after=LONG_AGO))
    assert got == approx([(1, 1, 0, 0, 0, 1, 0.0, 0.0, 0.0, 1.0), (2, 1, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)])


def test_cross_sell_pairs_keep_orders_without_cross_sells(shop):
    got = rows(products.cross_sell_pairs(shop.orders, shop.items, after=LONG_AGO).orderBy("order_id", "cross_sell_item_id"))
    assert [(r[0], r[3], r[4]) for r in got] == [(1, 2, 4), (1, 3, 4), (2, None, None)]


def test_landing_test_value_uses_cut_offs_computed_in_the_plan(shop):
    s, p, o = shop.sessions, shop.pageviews, shop.orders
    last = rows(experiments.last_session_on_page(s, p, page="/home", before=FAR, cohort=everyone()))
    assert last == [(5,)]
    since = rows(experiments.sessions_since(s, p, page="/home", before=FAR, cohort=everyone()))
    assert since == [(2,)]


def test_empty_inputs_still_give_one_row(spark):
    shop = edge_fixture.empty(spark)
    assert rows(traffic.session_conversion(shop.sessions, shop.orders)) == [(0, 0, None)]
    assert rows(pages.bounce_rate(shop.pageviews)) == [(0, 0, None)]
    assert rows(experiments.page_first_seen(shop.pageviews)) == [(None, None, None)]
    assert rows(experiments.incremental_orders(shop.sessions, shop.pageviews, shop.orders)) == [(None, None, None, 0, None)]
    assert rows(experiments.billing_test_value(shop.pageviews, shop.orders)) == [(None, None, None, 0, None)]


def test_search_portfolio_share_is_null_without_first_engine_sessions(spark):
    schema = "website_session_id long, created_at timestamp_ntz, utm_source string, utm_campaign string, device_type string"
    rows = [
        # Week of Sunday 2013-01-06: gsearch and bsearch on desktop, tags padded and in mixed case.
        (1, dt.datetime(2013, 1, 7, 9), "gsearch", "nonbrand", "desktop"),
        (2, dt.datetime(2013, 1, 8, 9), " GSearch", "NonBrand ", "desktop"),
        (3, dt.datetime(2013, 1, 9, 9), "bsearch", "nonbrand", "desktop"),
        (4, dt.datetime(2013, 1, 9, 10), "bsearch", "brand", "desktop"),
        (5, dt.datetime(2013, 1, 10, 9), "socialbook", "nonbrand", "mobile"),
        # Week of Sunday 2013-01-13: only bsearch on mobile.
        (6, dt.datetime(2013, 1, 14, 9), "bsearch", "nonbrand", "mobile"),
        # New Year splits the week of Sunday 2012-12-30 in two.
        (7, dt.datetime(2012, 12, 31, 9), "gsearch", "nonbrand", "mobile"),
        (8, dt.datetime(2013, 1, 1, 9), "gsearch", "nonbrand", "mobile"),
    ]
    sessions = spark.createDataFrame(rows, schema)
    got = [tuple(r) for r in traffic.weekly_search_portfolio(sessions).collect()]
    assert got == [
        (dt.date(2012, 12, 31), 0, 0, 1, 0, None, 0.0),
        (dt.date(2013, 1, 1), 0, 0, 1, 0, None, 0.0),
        (dt.date(2013, 1, 7), 2, 1, 0, 0, 0.5, None),
        (dt.date(2013, 1, 14), 0, 0, 0, 1, None, None),
    ]


def test_visitor_reports_follow_lowest_ids(spark):
    schema = (
        "website_session_id long, created_at timestamp_ntz, user_id long, "
        "utm_source string, utm_campaign string, http_referer string"
    )
    sessions = spark.createDataFrame(
        [
            # Visitor 1: nonbrand, then organic late on the next calendar day (1 day).
            (10, dt.datetime(2013, 3, 1, 23, 50), 1, "gsearch", "nonbrand", "https://www.gsearch.com"),
            (11, dt.datetime(2013, 3, 2, 0, 10), 1, None, None, "https://www.gsearch.com"),
            (12, dt.datetime(2013, 3, 20), 1, None, None, None),
            # Visitor 2: one direct session, never back.
            (20, dt.datetime(2013, 3, 5), 2, None, None, None),
            # Visitor 3: nonbrand, back 9 days later by direct type-in.
            (30, dt.datetime(2013, 3, 1), 3, "bsearch", "NONBRAND", None),
            (31, dt.datetime(2013, 3, 10), 3, None, None, None),
        ],
        schema,
    )
    gaps = [tuple(r) for r in traffic.repeat_visit_gap(sessions).collect()]
    assert gaps == [
        ("direct_type_in", None, 1, None, None, None),
        ("paid_nonbrand", "direct_type_in", 1, 9.0, 9, 9),
        ("paid_nonbrand", "organic_search", 1, 1.0, 1, 1),
    ]
    orders = spark.createDataFrame(
        [(100, dt.datetime(2013, 3, 4), 1), (101, dt.datetime(2013, 3, 3), 1), (300, dt.datetime(2013, 3, 1, 8), 3)],
        "order_id long, created_at timestamp_ntz, user_id long",
    )
    lags = [tuple(r) for r in traffic.first_order_lag(sessions, orders).collect()]
    # Visitor 1's first order is the lowest id (100, 3 days after the first session), not the earliest time.
    assert lags == [
        ("direct_type_in", 1, 0, 0.0, None, None, None),
        ("paid_nonbrand", 2, 2, 1.0, 1.5, 0, 3),
    ]
