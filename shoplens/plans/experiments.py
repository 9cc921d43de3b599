"""Page tests: the /home versus /lander-1 landing test and the /billing versus /billing-2 test.

Each test's cut-offs (the first view id of the new page, the last session id
that still saw the old one) are computed in the same plan as scalar
subqueries, never typed in. The reports compare raw rates and turn the
difference into a value (extra orders, extra revenue) by multiplying with a
volume. ``page_test_confidence`` tells whether a difference is more than chance.

Billing reports count per billing view: a session viewing a billing
page twice counts its thank-you view (or its revenue) twice, and a session
that saw both versions counts under both. They do that by multiplying
per-session counts, so the pairs themselves are only built by
``billing_pageview_pairs``, which returns them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import LANDING_TEST_PAGES, at, gsearch_nonbrand, safe_ratio, tag_is, url_in
from shoplens.operators import (
    first_view_id,
    landings,
    left_join_skew_safe,
    lift_report,
    lift_with_interval,
    of_sessions,
    orders_per_session,
    roll_up_cohort,
    with_orders,
)

SID = "website_session_id"
VID = "website_pageview_id"
URL = "pageview_url"

BILLING_PAGES = ("/billing", "/billing-2")
THANK_YOU = "/thank-you-for-your-order"


def _gn_before(sessions: DataFrame, before: str, cohort: Column | None) -> DataFrame:
    predicate = (F.col("created_at") < at(before)) & (gsearch_nonbrand() if cohort is None else cohort)
    return sessions.where(predicate)


def page_first_seen(pageviews: DataFrame, *, page: str = "/lander-1") -> DataFrame:
    """One row: earliest time, earliest date and lowest view id of ``page``, each taken independently."""
    return pageviews.where(F.col(URL) == page).agg(
        F.min("created_at").alias("first_created_at"),
        F.min(F.to_date("created_at")).alias("first_date"),
        F.min(VID).alias("first_pageview_id"),
    )


def landing_test_sessions(
    sessions: DataFrame,
    pageviews: DataFrame,
    *,
    before: str = "2012-07-28",
    pages: Sequence[str] = LANDING_TEST_PAGES,
    test_page: str = "/lander-1",
    cohort: Column | None = None,
) -> DataFrame:
    """``website_session_id, landing_page`` of the landing test's sessions.

    Sessions land on their lowest view with id at least the first view of
    ``test_page``; only landings on one of ``pages`` are kept.
    """
    cutoff = first_view_id(pageviews, test_page)
    members = _gn_before(sessions, before, cohort).select(SID)
    landed = roll_up_cohort(pageviews, members, partial(landings, where=F.col(VID) >= cutoff))
    return landed.where(url_in("landing_page", pages)).select(SID, "landing_page")


def landing_session_orders(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, **test) -> DataFrame:
    """Each test session with its landing page and each of its orders (NULL ``order_id`` without one)."""
    tested = landing_test_sessions(sessions, pageviews, **test)
    return left_join_skew_safe(tested, orders.select(SID, "order_id"), SID).select(SID, "landing_page", "order_id")


def landing_conversion_test(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, **test) -> DataFrame:
    """Sessions, orders and conversion per tested landing page."""
    tested = landing_test_sessions(sessions, pageviews, **test)
    facts = tested.join(orders_per_session(orders), SID, "left")
    return (
        facts.groupBy("landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
        )
        .withColumn("conv_rate", safe_ratio("orders", "sessions"))
        .orderBy("landing_page")
    )


def conversion_by_landing_page(session_orders: DataFrame) -> DataFrame:
    """``landing_conversion_test``'s rows from ``landing_session_orders`` rows (a DataFrame or a written table).

    Each session has one landing page and one row per order (or one row with
    a NULL ``order_id``), so orders are counted per session first and the
    sessions then per page; both levels aggregate map-side.
    """
    per_session = session_orders.groupBy(SID, "landing_page").agg(F.count("order_id").alias("n_orders"))
    return (
        per_session.groupBy("landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
        )
        .withColumn("conv_rate", safe_ratio("orders", "sessions"))
        .orderBy("landing_page")
    )


def last_session_on_page(
    sessions: DataFrame,
    pageviews: DataFrame,
    *,
    page: str = "/home",
    before: str = "2012-11-27",
    cohort: Column | None = None,
) -> DataFrame:
    """One row: the highest cohort session id with any view of ``page`` (NULL if none).

    The page's views are reduced to distinct session ids (aggregated map-side)
    before they meet the cohort, so a session with many views of the page
    does not skew the join.
    """
    viewers = pageviews.where(F.col(URL) == page).select(SID).distinct()
    members = _gn_before(sessions, before, cohort).select(SID)
    return members.join(viewers, SID, "left_semi").agg(F.max(SID).alias("last_session_id"))


def sessions_since(
    sessions: DataFrame,
    pageviews: DataFrame,
    *,
    page: str = "/home",
    before: str = "2012-11-27",
    cohort: Column | None = None,
) -> DataFrame:
    """One row: cohort sessions with an id above the last cohort session that viewed ``page``."""
    last = last_session_on_page(sessions, pageviews, page=page, before=before, cohort=cohort).scalar()
    members = _gn_before(sessions, before, cohort)
    return members.where(F.col(SID) > last).agg(F.count(F.lit(1)).alias("sessions_since_test"))


def incremental_orders(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    *,
    pages: Sequence[str] = LANDING_TEST_PAGES,
    test_before: str = "2012-07-28",
    since_before: str = "2012-11-27",
    rates: DataFrame | None = None,
) -> DataFrame:
    """One row: control and variant conversion, the lift, sessions since the test and the extra orders.

    ``rates`` may be ``landing_conversion_test``'s result computed (or
    written) already; otherwise it is computed here.
    """
    control, variant = pages
    if rates is None:
        rates = landing_conversion_test(sessions, pageviews, orders, before=test_before, pages=pages, test_page=variant)
    volume = sessions_since(sessions, pageviews, page=control, before=since_before).scalar()
    return lift_report(
        rates,
        key="landing_page",
        value="conv_rate",
        control=control,
        variant=variant,
        volume=volume,
        names=("control_rate", "variant_rate", "lift", "sessions_since_test", "incremental_orders"),
    )


def incremental_revenue(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    *,
    pages: Sequence[str] = LANDING_TEST_PAGES,
    test_before: str = "2012-07-28",
    since_before: str = "2012-11-27",
) -> DataFrame:
    """One row: the landing test's lift, the sessions since, what an order of theirs brings in, and the product."""
    value = incremental_orders(sessions, pageviews, orders, pages=pages, test_before=test_before, since_before=since_before)
    last = last_session_on_page(sessions, pageviews, page=pages[0], before=since_before).scalar()
    later = _gn_before(sessions, since_before, None).where(F.col(SID) > last)
    per_order = with_orders(later, orders, (SID,)).agg(safe_ratio(F.sum("revenue"), F.sum("n_orders"))).scalar()
    with_revenue = value.withColumn("revenue_per_order", per_order)
    return with_revenue.withColumn("incremental_revenue", F.col("incremental_orders") * F.col("revenue_per_order")).drop(
        "incremental_orders"
    )


def _billing_anchors(
    pageviews: DataFrame, before: str, pages: Sequence[str], test_page: str
) -> DataFrame:
    cutoff = first_view_id(pageviews, test_page)
    return pageviews.where(
        (F.col("created_at") < at(before)) & url_in(URL, pages) & (F.col(VID) >= cutoff)
    ).dropDuplicates([VID])


def billing_pageview_pairs(
    pageviews: DataFrame,
    *,
    before: str = "2012-11-10",
    pages: Sequence[str] = BILLING_PAGES,
    test_page: str = "/billing-2",
    goal: str = THANK_YOU,
) -> DataFrame:
    """Each billing-test view paired with every distinct view of its session, flagging the goal page.

    The session's views are cut down to sessions with an anchor before the
    pairing join, so only test sessions are paired.
    """
    anchors = _billing_anchors(pageviews, before, pages, test_page).select(SID, VID, "created_at", URL)
    anchor_sessions = anchors.select(SID).distinct()
    others = (
        pageviews.join(anchor_sessions, SID, "left_semi")
        .dropDuplicates([VID])
        .select(SID, F.col(VID).alias("other_pageview_id"), F.col(URL).alias("other_url"))
    )
    return anchors.join(others, SID).select(
        SID,
        VID,
        "created_at",
        URL,
        "other_pageview_id",
        "other_url",
        F.when(F.col("other_url") == goal, F.lit(1)).otherwise(F.lit(0)).alias("thankyou"),
    )


def billing_conversion_test(
    pageviews: DataFrame,
    *,
    before: str = "2012-11-10",
    pages: Sequence[str] = BILLING_PAGES,
    test_page: str = "/billing-2",
    goal: str = THANK_YOU,
    members: DataFrame | None = None,
) -> DataFrame:
    """Per billing page: sessions, (anchor, thank-you view) pairs counted as orders, and their ratio.

    Pairs are counted as anchors-per-session times goal-views-per-session,
    never materialised. With ``members`` only their sessions count.
    """
    anchors = (
        _billing_anchors(pageviews, before, pages, test_page)
        .groupBy(SID, URL)
        .agg(F.count(F.lit(1)).alias("n_anchors"))
    )
    if members is not None:
        anchors = of_sessions(anchors, members)
    goals = pageviews.where(F.col(URL) == goal).groupBy(SID).agg(F.count_distinct(VID).alias("n_goals"))
    joined = anchors.join(goals, SID, "left")
    return (
        joined.groupBy(URL)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum(F.col("n_anchors") * F.coalesce(F.col("n_goals"), F.lit(0))), F.lit(0))
            .cast("bigint")
            .alias("orders"),
        )
        .withColumn("billing_ratio", safe_ratio("orders", "sessions"))
        .orderBy(URL)
    )


def billing_cohort_test(
    sessions: DataFrame, pageviews: DataFrame, *, utm_source: str = "gsearch", utm_campaign: str = "nonbrand", **test
) -> DataFrame:
    """``billing_conversion_test`` for the sessions of one source and campaign; the test starts for all at once."""
    members = sessions.where(tag_is("utm_source", utm_source) & tag_is("utm_campaign", utm_campaign))
    return billing_conversion_test(pageviews, members=members, **test)


def _billing_worth(pageviews: DataFrame, orders: DataFrame, after: str, before: str, pages: Sequence[str]) -> DataFrame:
    """Per session and billing page seen in the window: its views times the session's revenue, NULL without orders."""
    window = (F.col("created_at") > at(after)) & (F.col("created_at") < at(before)) & url_in(URL, pages)
    seen = pageviews.where(window).groupBy(SID, URL).agg(F.count_distinct(VID).alias("n_views"))
    return seen.join(orders_per_session(orders), SID, "left").select(SID, URL, (F.col("n_views") * F.col("revenue")).alias("worth"))


def billing_revenue_test(
    pageviews: DataFrame,
    orders: DataFrame,
    *,
    after: str = "2012-09-10",
    before: str = "2012-11-10",
    pages: Sequence[str] = BILLING_PAGES,
) -> DataFrame:
    """Revenue per session that saw each billing page version in the window; no traffic filter.

    It is NULL for a version whose sessions have no order at all.
    """
    return (
        _billing_worth(pageviews, orders, after, before, pages)
        .groupBy(F.col(URL).alias("billing_version_seen"))
        .agg(
            safe_ratio(F.sum("worth"), F.count(F.lit(1))).alias("revenue_per_billing_page_seen"),
            F.count(F.lit(1)).alias("sessions"),
        )
        .select("billing_version_seen", "sessions", "revenue_per_billing_page_seen")
        .orderBy("billing_version_seen")
    )


def billing_views_in_window(
    pageviews: DataFrame,
    *,
    start: str = "2012-10-27",
    end: str = "2012-11-27",
    pages: Sequence[str] = BILLING_PAGES,
) -> DataFrame:
    """One row: distinct billing views from ``start`` to ``end`` inclusive (views, despite the name)."""
    window = F.col("created_at").between(at(start), at(end)) & url_in(URL, pages)
    return pageviews.where(window).agg(F.count_distinct(VID).alias("billing_sessions_past_month"))


def billing_test_value(
    pageviews: DataFrame,
    orders: DataFrame,
    *,
    pages: Sequence[str] = BILLING_PAGES,
    after: str = "2012-09-10",
    before: str = "2012-11-10",
    volume_start: str = "2012-10-27",
    volume_end: str = "2012-11-27",
    revenue: DataFrame | None = None,
) -> DataFrame:
    """One row: revenue per billing session of each version, the lift, next month's billing views and the value.

    ``revenue`` may be ``billing_revenue_test``'s result computed (or written)
    already; otherwise it is computed here.
    """
    control, variant = pages
    if revenue is None:
        revenue = billing_revenue_test(pageviews, orders, after=after, before=before, pages=pages)
    volume = billing_views_in_window(pageviews, start=volume_start, end=volume_end, pages=pages).scalar()
    return lift_report(
        revenue,
        key="billing_version_seen",
        value="revenue_per_billing_page_seen",
        control=control,
        variant=variant,
        volume=volume,
        names=("control_revenue", "variant_revenue", "lift", "billing_sessions_past_month", "test_value"),
    )


def page_test_confidence(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    *,
    landing_pages: Sequence[str] = LANDING_TEST_PAGES,
    landing_before: str = "2012-07-28",
    billing_pages: Sequence[str] = BILLING_PAGES,
    billing_after: str = "2012-09-10",
    billing_before: str = "2012-11-10",
) -> DataFrame:
    """The lift of the landing and of the billing test, each with its 95% confidence interval.

    An interval that holds 0 means that the pages may well be equally good.
    The landing test counts orders per session, the billing test revenue per
    session that saw the page. Both tests always have a row; their values are
    NULL where a page has no sessions (or, for billing, no orders).
    """
    tested = landing_test_sessions(sessions, pageviews, before=landing_before, pages=landing_pages, test_page=landing_pages[1])
    landed = tested.join(orders_per_session(orders), SID, "left").select(
        "landing_page", F.coalesce("n_orders", F.lit(0)).alias("worth")
    )
    billed = _billing_worth(pageviews, orders, billing_after, billing_before, billing_pages)
    landing = lift_with_interval(landed, key="landing_page", pages=landing_pages)
    billing = lift_with_interval(billed, key=URL, pages=billing_pages)
    return landing.select(F.lit("landing").alias("test"), "*").unionByName(billing.select(F.lit("billing").alias("test"), "*"))
