"""Conversion funnels: which steps of the checkout path each session reached.

Steps are independent "ever saw" flags: the order of views does not matter
and a later step may be seen without an earlier one, so counts need not
shrink along the funnel and a rate may exceed 1. Flags are taken per session
with a ``max`` aggregate over the views of the cohort's sessions only (the
pageviews are first cut down to the cohort with a semi-join), then joined
back to the cohort so sessions without views keep all-zero flags.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    CHECKOUT_STEPS,
    PRODUCT_PAGES,
    at,
    calendar_month,
    calendar_year,
    gsearch_nonbrand,
    safe_ratio,
)
from shoplens.operators import (
    distinct_views,
    orders_per_session,
    roll_up_cohort,
    session_rollup,
    step_flag,
)
from shoplens.operators import session_step_flags as per_session_flags

SID = "website_session_id"
VID = "website_pageview_id"
URL = "pageview_url"

# Flags on each view of the landing-test cohort: the two landing pages, then the checkout steps.
VIEW_FLAGS = {
    "homepage": "/home",
    "custom_lander": "/lander-1",
    "products_page": CHECKOUT_STEPS[0],
    "detail_page": CHECKOUT_STEPS[1],
    "cart_page": CHECKOUT_STEPS[2],
    "shipping_page": CHECKOUT_STEPS[3],
    "billing_page": CHECKOUT_STEPS[4],
    "thankyou_page": CHECKOUT_STEPS[5],
}

# The same pages as "ever saw" flags per session.
SESSION_FLAGS = {
    "saw_homepage": "/home",
    "saw_custom_lander": "/lander-1",
    "product_made_it": CHECKOUT_STEPS[0],
    "detail_made_it": CHECKOUT_STEPS[1],
    "cart_made_it": CHECKOUT_STEPS[2],
    "shipping_made_it": CHECKOUT_STEPS[3],
    "billing_made_it": CHECKOUT_STEPS[4],
    "thankyou_made_it": CHECKOUT_STEPS[5],
}

# Step counts reported per segment, in funnel order.
STEP_COUNTS = ("to_products", "to_detail", "to_cart", "to_shipping", "to_billing", "to_thankyou")

# Clickthrough rates: each step over the one before it, the first over all sessions.
RATE_NAMES = (
    "lander_click_rt",
    "products_click_rt",
    "detail_click_rt",
    "cart_click_rt",
    "shipping_click_rt",
    "billing_click_rt",
)

FALLBACK_SEGMENT = "uh oh... check logic"


def _window_cohort(sessions: DataFrame, after: str, before: str, cohort: Column | None) -> DataFrame:
    window = (F.col("created_at") > at(after)) & (F.col("created_at") < at(before))
    return sessions.where(window & (gsearch_nonbrand() if cohort is None else cohort)).select(SID)


def pageview_step_flags(
    sessions: DataFrame,
    pageviews: DataFrame,
    *,
    after: str = "2012-06-19",
    before: str = "2012-07-28",
    flags: Mapping[str, str] = VIEW_FLAGS,
    cohort: Column | None = None,
) -> DataFrame:
    """Every distinct view of the cohort's sessions with a 0/1 column per page.

    A cohort session without views keeps one all-zero row with NULL view
    columns. No step needs all views of a session together.
    """
    members = _window_cohort(sessions, after, before, cohort)
    views = roll_up_cohort(pageviews, members, distinct_views).select(SID, VID, URL)
    seen = roll_up_cohort(pageviews, members, lambda cohort_views: cohort_views.select(SID).distinct())
    silent = members.join(seen, SID, "left_anti")
    missing = [F.lit(None).cast(views.schema[name].dataType).alias(name) for name in (VID, URL)]
    return views.unionByName(silent.select(SID, *missing)).select(
        SID, VID, URL, *[step_flag(urls).alias(name) for name, urls in flags.items()]
    )


def session_step_flags(
    sessions: DataFrame,
    pageviews: DataFrame,
    *,
    after: str = "2012-06-19",
    before: str = "2012-07-28",
    flags: Mapping[str, str] = SESSION_FLAGS,
    cohort: Column | None = None,
) -> DataFrame:
    """One row per cohort session (with or without views): whether it ever saw each page."""
    members = _window_cohort(sessions, after, before, cohort)
    return _flags_for(members, pageviews, flags)


def _flags_for(members: DataFrame, pageviews: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Cohort sessions with their flags; sessions without views get all zeros."""
    seen = roll_up_cohort(pageviews, members, partial(per_session_flags, flags=flags))
    joined = members.join(seen, SID, "left")
    return joined.select(SID, *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in flags])


def _rates(counts: Mapping[str, Column | str], total: Column | str) -> list[Column]:
    chain = [total, *counts.values()]
    return [safe_ratio(chain[i + 1], chain[i]).alias(RATE_NAMES[i]) for i in range(len(RATE_NAMES))]


_STEP_FLAGS = dict(zip(STEP_COUNTS, CHECKOUT_STEPS))


def funnel_clickthrough(
    sessions: DataFrame,
    pageviews: DataFrame,
    *,
    after: str = "2012-08-05",
    before: str = "2012-09-05",
    cohort: Column | None = None,
) -> DataFrame:
    """One row of step-to-step clickthrough rates for cohort sessions that have views."""
    members = _window_cohort(sessions, after, before, cohort)
    seen = roll_up_cohort(pageviews, members, partial(per_session_flags, flags=_STEP_FLAGS))
    counts = seen.agg(F.count(F.lit(1)).alias("n0"), *[F.sum(n).alias(n) for n in STEP_COUNTS])
    return counts.select(*_rates({n: n for n in STEP_COUNTS}, "n0"))


def funnel_counts_by_segment(
    sessions: DataFrame,
    pageviews: DataFrame,
    *,
    after: str = "2012-06-19",
    before: str = "2012-07-28",
    cohort: Column | None = None,
) -> DataFrame:
    """Sessions per segment and how many of them reached each step.

    The segment is the first match of: saw the home page, saw the custom
    lander, else a fallback label that exposes unclassified sessions.
    """
    members = _window_cohort(sessions, after, before, cohort)
    flags = {"saw_homepage": "/home", "saw_custom_lander": "/lander-1", **_STEP_FLAGS}
    seen = _flags_for(members, pageviews, flags)
    segment = (
        F.when(F.col("saw_homepage") == 1, F.lit("saw_homepage"))
        .when(F.col("saw_custom_lander") == 1, F.lit("saw_custom_lander"))
        .otherwise(F.lit(FALLBACK_SEGMENT))
    )
    return (
        seen.groupBy(segment.alias("segment"))
        .agg(F.count(F.lit(1)).alias("sessions"), *[F.sum(n).cast("bigint").alias(n) for n in STEP_COUNTS])
        .orderBy("segment")
    )


def funnel_rates_by_segment(
    sessions: DataFrame,
    pageviews: DataFrame,
    *,
    after: str = "2012-06-19",
    before: str = "2012-07-28",
    cohort: Column | None = None,
) -> DataFrame:
    """The clickthrough rates of each segment, derived from its step counts."""
    return segment_rates(funnel_counts_by_segment(sessions, pageviews, after=after, before=before, cohort=cohort))


def segment_rates(counts: DataFrame) -> DataFrame:
    """Step-to-step clickthrough rates from ``funnel_counts_by_segment`` rows (a DataFrame or a written table)."""
    return counts.select("segment", *_rates({n: n for n in STEP_COUNTS}, "sessions")).orderBy("segment")


def product_page_clickthrough(pageviews: DataFrame, orders: DataFrame, *, page: str = "/products") -> DataFrame:
    """Per month of a ``page`` view: sessions seeing it, those viewing anything after it, and their orders.

    A session belongs to every month in which it viewed the page. "After"
    means a higher view id than its first view of the page that month, so it
    suffices to compare with the session's highest view id instead of
    pairing views.
    """
    months = (
        pageviews.where(F.col(URL) == page)
        .groupBy(SID, calendar_year().alias("yr"), calendar_month().alias("mo"))
        .agg(F.min(VID).alias("page_view_id"))
    )
    last_view = pageviews.groupBy(SID).agg(F.max(VID).alias("last_view_id"))
    members = months.join(last_view, SID).join(orders_per_session(orders), SID, "left")
    totals = members.groupBy("yr", "mo").agg(
        F.count(F.lit(1)).alias("sessions_to_product_page"),
        F.count_if(F.col("last_view_id") > F.col("page_view_id")).alias("clicked_to_next_page"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
    )
    return totals.select(
        "yr",
        "mo",
        "sessions_to_product_page",
        "clicked_to_next_page",
        safe_ratio("clicked_to_next_page", "sessions_to_product_page").alias("clickthrough_rt"),
        "orders",
        safe_ratio("orders", "sessions_to_product_page").alias("products_to_order_rt"),
    ).orderBy("yr", "mo")


# Steps of the whole-history funnel; detail and billing accept every variant page.
LANDING_FUNNEL_STEPS = {
    "to_products": "/products",
    "to_detail": PRODUCT_PAGES,
    "to_cart": "/cart",
    "to_shipping": "/shipping",
    "to_billing": ("/billing", "/billing-2"),
    "to_thankyou": "/thank-you-for-your-order",
}


def funnel_by_landing_page(pageviews: DataFrame) -> DataFrame:
    """Sessions per landing URL and how many of them reached each checkout step, over all views."""
    rolled = session_rollup(pageviews, flags=LANDING_FUNNEL_STEPS)
    return (
        rolled.groupBy("landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            *[F.sum(n).cast("bigint").alias(n) for n in LANDING_FUNNEL_STEPS],
        )
        .orderBy(F.desc("sessions"), "landing_page")
    )
