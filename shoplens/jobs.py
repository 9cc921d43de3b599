"""Ready-to-run jobs: each reads the shop tables under ``root`` and runs one analysis.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
``website_sessions.parquet``, ``website_pageviews.parquet``,
``shop_orders.parquet``, ``order_items.parquet`` and ``products.parquet``,
and returns a lazy DataFrame with the analysis' default parameters (the
dates and pages of the shop's 2012-2015 tests and reviews). Jobs that write tables (the clean loader, the session
facts and the end-to-end studies) write them under the cluster's shared
folder and return the written table, the load report or the study's manifest.
The streaming jobs are in ``shoplens.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (
    ads,
    audiences,
    experiments,
    facts,
    flows,
    funnels,
    pages,
    products,
    reconciliation,
    studies,
    traffic,
    visitors,
)
from shoplens.sources import AD_SPEND, REFUNDS, ShopTables, read_table
from shoplens.sources.clean import load_clickstream_tables as load_tables
from shoplens.sources.sinks import ResultStore, shared_root


def _tables(spark: SparkSession, root: str) -> ShopTables:
    return ShopTables.read(spark, root)


def _store(spark: SparkSession, area: str) -> ResultStore:
    """Result tables of one run, under the cluster's shared folder."""
    return ResultStore(spark, f"{shared_root(spark)}/shoplens/{area}")


# Traffic sources and channels.


def top_traffic_sources(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_traffic_sources(_tables(spark, root).sessions)


def traffic_source_catalog(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_source_catalog(_tables(spark, root).sessions)


def session_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.session_conversion(t.sessions, t.orders)


def weekly_sessions(spark: SparkSession, root: str) -> DataFrame:
    return traffic.weekly_sessions(_tables(spark, root).sessions)


def conversion_by_device(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.conversion_by_device(t.sessions, t.orders)


def weekly_sessions_by_device(spark: SparkSession, root: str) -> DataFrame:
    return traffic.weekly_sessions_by_device(_tables(spark, root).sessions)


def monthly_source_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.monthly_source_conversion(t.sessions, t.orders)


def monthly_campaign_split(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.monthly_campaign_split(t.sessions, t.orders)


def monthly_device_split(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.monthly_device_split(t.sessions, t.orders)


def monthly_channel_sessions(spark: SparkSession, root: str) -> DataFrame:
    return traffic.monthly_channel_sessions(_tables(spark, root).sessions)


def monthly_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.monthly_conversion(t.sessions, t.orders)


def quarterly_volume(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.quarterly_volume(t.sessions, t.orders)


def quarterly_efficiency(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.quarterly_efficiency(t.sessions, t.orders)


def quarterly_channel_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.quarterly_channel_orders(t.sessions, t.orders)


def quarterly_channel_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.quarterly_channel_conversion(t.sessions, t.orders)


def monthly_channel_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.monthly_channel_conversion(t.sessions, t.orders)


def channel_device_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.channel_device_conversion(t.sessions, t.orders)


def period_session_report(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.period_session_report(t.sessions, t.orders)


def repeat_visitor_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.repeat_visitor_conversion(t.sessions, t.orders)


def weekly_search_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return traffic.weekly_search_portfolio(_tables(spark, root).sessions)


def first_order_lag(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return traffic.first_order_lag(t.sessions, t.orders)


def repeat_visit_gap(spark: SparkSession, root: str) -> DataFrame:
    return traffic.repeat_visit_gap(_tables(spark, root).sessions)


def approx_monthly_visitors(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_monthly_visitors(_tables(spark, root).sessions)


def channel_return_on_spend(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ads.channel_return_on_spend(read_table(spark, root, AD_SPEND), t.sessions, t.orders)


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return visitors.order_attribution(t.sessions, t.orders)


def visitor_cohort_value(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return visitors.visitor_cohort_value(t.sessions, t.orders)


# Pages, landings and bounces.


def top_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.top_pages(_tables(spark, root).pageviews)


def session_first_pageview(spark: SparkSession, root: str) -> DataFrame:
    return pages.session_first_pageview(_tables(spark, root).pageviews)


def session_landing_page(spark: SparkSession, root: str) -> DataFrame:
    return pages.session_landing_page(_tables(spark, root).pageviews)


def top_entry_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.top_entry_pages(_tables(spark, root).pageviews)


def session_depth(spark: SparkSession, root: str) -> DataFrame:
    return pages.session_depth(_tables(spark, root).pageviews)


def bounce_rate(spark: SparkSession, root: str) -> DataFrame:
    return pages.bounce_rate(_tables(spark, root).pageviews)


def landing_bounce_test(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return pages.landing_bounce_test(t.sessions, t.pageviews)


def weekly_landing_trend(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return pages.weekly_landing_trend(t.sessions, t.pageviews)


def monthly_landing_bounce(spark: SparkSession, root: str) -> DataFrame:
    return pages.monthly_landing_bounce(_tables(spark, root).pageviews)


def landing_bounce_by_device(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return pages.landing_bounce_by_device(t.sessions, t.pageviews)


def landing_bounce_by_channel(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return pages.landing_bounce_by_channel(t.sessions, t.pageviews)


def approx_page_sessions_monthly(spark: SparkSession, root: str) -> DataFrame:
    return pages.approx_page_sessions_monthly(_tables(spark, root).pageviews)


def session_journey(spark: SparkSession, root: str) -> DataFrame:
    return pages.session_journey(_tables(spark, root).pageviews)


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    return flows.page_flow(_tables(spark, root).pageviews)


def inactivity_visits(spark: SparkSession, root: str) -> DataFrame:
    return flows.inactivity_visits(_tables(spark, root).pageviews)


def page_audiences(spark: SparkSession, root: str, *, first: str | None = None, last: str | None = None) -> DataFrame:
    """Write the summary of visitors per day and page, and answer from it."""
    t = _tables(spark, root)
    summaries = _store(spark, "facts").write(audiences.daily_page_visitors(t.sessions, t.pageviews), "daily_page_visitors")
    return audiences.page_audiences(summaries, first=first, last=last)


# Funnels.


def ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    return flows.ordered_funnel(_tables(spark, root).pageviews)


def pageview_step_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return funnels.pageview_step_flags(t.sessions, t.pageviews)


def session_step_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return funnels.session_step_flags(t.sessions, t.pageviews)


def funnel_clickthrough(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return funnels.funnel_clickthrough(t.sessions, t.pageviews)


def funnel_counts_by_segment(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return funnels.funnel_counts_by_segment(t.sessions, t.pageviews)


def funnel_rates_by_segment(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return funnels.funnel_rates_by_segment(t.sessions, t.pageviews)


def product_page_clickthrough(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return funnels.product_page_clickthrough(t.pageviews, t.orders)


def funnel_by_landing_page(spark: SparkSession, root: str) -> DataFrame:
    return funnels.funnel_by_landing_page(_tables(spark, root).pageviews)


# Page tests.


def page_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return experiments.page_first_seen(_tables(spark, root).pageviews)


def landing_session_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return experiments.landing_session_orders(t.sessions, t.pageviews, t.orders)


def landing_conversion_test(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return experiments.landing_conversion_test(t.sessions, t.pageviews, t.orders)


def last_session_on_page(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return experiments.last_session_on_page(t.sessions, t.pageviews)


def sessions_since(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return experiments.sessions_since(t.sessions, t.pageviews)


def incremental_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return experiments.incremental_orders(t.sessions, t.pageviews, t.orders)


def incremental_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return experiments.incremental_revenue(t.sessions, t.pageviews, t.orders)


def billing_cohort_test(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return experiments.billing_cohort_test(t.sessions, t.pageviews)


def billing_pageview_pairs(spark: SparkSession, root: str) -> DataFrame:
    return experiments.billing_pageview_pairs(_tables(spark, root).pageviews)


def billing_conversion_test(spark: SparkSession, root: str) -> DataFrame:
    return experiments.billing_conversion_test(_tables(spark, root).pageviews)


def billing_revenue_test(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return experiments.billing_revenue_test(t.pageviews, t.orders)


def billing_views_in_window(spark: SparkSession, root: str) -> DataFrame:
    return experiments.billing_views_in_window(_tables(spark, root).pageviews)


def billing_test_value(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return experiments.billing_test_value(t.pageviews, t.orders)


def page_test_confidence(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return experiments.page_test_confidence(t.sessions, t.pageviews, t.orders)


# Products and cross-selling.


def monthly_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return products.monthly_product_revenue(_tables(spark, root).items)


def product_refund_report(spark: SparkSession, root: str) -> DataFrame:
    return products.product_refund_report(_tables(spark, root).items, read_table(spark, root, REFUNDS))


def cross_sell_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return products.cross_sell_pairs(t.orders, t.items)


def cross_sell_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return products.cross_sell_matrix(t.orders, t.items)


def product_launch_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return products.product_launch_sales(t.items, t.products)


def cross_sell_margin(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return products.cross_sell_margin(t.orders, t.items)


def cross_sell_trend(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return products.cross_sell_trend(t.orders, t.items)


# Jobs that write tables.


def load_clickstream_tables(spark: SparkSession, root: str) -> DataFrame:
    """Validate and de-duplicate the raw tables into clean tables; returns the load report."""
    return load_tables(spark, root, _store(spark, "clean"))


def build_session_facts(spark: SparkSession, root: str) -> DataFrame:
    """Write the session facts table; returns the written table."""
    t = _tables(spark, root)
    return _store(spark, "facts").write(facts.session_facts(t.sessions, t.pageviews, t.orders), "session_facts")


def build_visitor_facts(spark: SparkSession, root: str) -> DataFrame:
    """Write the visitor facts table; returns the written table."""
    t = _tables(spark, root)
    table = visitors.visitor_facts(t.sessions, t.orders, t.items, read_table(spark, root, REFUNDS))
    return _store(spark, "facts").write(table, "visitor_facts")


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reconciliation.order_reconciliation(t.orders, t.items, t.sessions, t.pageviews)


def traffic_source_study(spark: SparkSession, root: str) -> DataFrame:
    return studies.run_study(studies.traffic_source_results, _tables(spark, root), _store(spark, "results"))


def page_funnel_study(spark: SparkSession, root: str) -> DataFrame:
    return studies.run_study(studies.page_funnel_results, _tables(spark, root), _store(spark, "results"))


def monthly_growth_review(spark: SparkSession, root: str) -> DataFrame:
    return studies.run_study(studies.monthly_growth_results, _tables(spark, root), _store(spark, "results"))


def quarterly_growth_review(spark: SparkSession, root: str) -> DataFrame:
    return studies.run_study(studies.quarterly_growth_results, _tables(spark, root), _store(spark, "results"))
