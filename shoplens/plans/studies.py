"""End-to-end studies: run a set of analyses with their default parameters and write each result.

Each study is one entry point. Results are written under their analysis
names through a :class:`~shoplens.sources.sinks.ResultStore`; a rerun points
the tables at the new run's output, so results are replaced, not appended.
Cut-offs that one step feeds to the next (first test view, last control
session) are computed inside each plan, never typed in. Session-grain
reports share one written ``session_orders`` table, and results that only
summarise another result (conversion per landing page, funnel rates, the
value of a test) are computed from that result's written table rather than
from the pageviews again. The returned manifest
has one row per written result with its row count, read back from the
written tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoplens.operators import session_orders
from shoplens.plans import experiments, funnels, pages, products, traffic
from shoplens.sources import ShopTables
from shoplens.sources.sinks import ResultStore



@dataclass(frozen=True)
class Derived:
    """A result computed from other results of the same study, once their tables are written."""

    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


Result = DataFrame | Derived
Study = Callable[[ShopTables, Callable[[], DataFrame]], Mapping[str, Result]]


def traffic_source_results(t: ShopTables, base: Callable[[], DataFrame]) -> dict[str, DataFrame]:
    facts = base()
    return {
        "top_traffic_sources": traffic.top_traffic_sources(facts),
        "session_conversion": traffic.session_conversion(facts, None),
        "weekly_sessions": traffic.weekly_sessions(facts),
        "conversion_by_device": traffic.conversion_by_device(facts, None),
        "weekly_sessions_by_device": traffic.weekly_sessions_by_device(facts),
    }


def page_funnel_results(t: ShopTables, base: Callable[[], DataFrame]) -> dict[str, DataFrame]:
    return {
        "top_pages": pages.top_pages(t.pageviews),
        "top_entry_pages": pages.top_entry_pages(t.pageviews),
        "bounce_rate": pages.bounce_rate(t.pageviews),
        "page_first_seen_lander": experiments.page_first_seen(t.pageviews, page="/lander-1"),
        "page_first_seen_billing": experiments.page_first_seen(t.pageviews, page="/billing-2"),
        "landing_bounce_test": pages.landing_bounce_test(t.sessions, t.pageviews),
        "weekly_landing_trend": pages.weekly_landing_trend(t.sessions, t.pageviews),
        "funnel_clickthrough": funnels.funnel_clickthrough(t.sessions, t.pageviews),
        "billing_conversion_test": experiments.billing_conversion_test(t.pageviews),
        "billing_pageview_pairs": experiments.billing_pageview_pairs(t.pageviews),
    }


def monthly_growth_results(t: ShopTables, base: Callable[[], DataFrame]) -> dict[str, Result]:
    s, p, o = t.sessions, t.pageviews, t.orders
    facts = base()
    return {
        "monthly_source_conversion": traffic.monthly_source_conversion(facts, None),
        "monthly_campaign_split": traffic.monthly_campaign_split(facts, None),
        "monthly_device_split": traffic.monthly_device_split(facts, None),
        "traffic_source_catalog": traffic.traffic_source_catalog(facts),
        "monthly_channel_sessions": traffic.monthly_channel_sessions(facts),
        "monthly_conversion": traffic.monthly_conversion(facts, None),
        "landing_session_orders": experiments.landing_session_orders(s, p, o),
        "landing_conversion_test": Derived(("landing_session_orders",), experiments.conversion_by_landing_page),
        "incremental_orders": Derived(
            ("landing_session_orders",),
            lambda tested: experiments.incremental_orders(
                s, p, o, rates=experiments.conversion_by_landing_page(tested)
            ),
        ),
        "pageview_step_flags": funnels.pageview_step_flags(s, p),
        "funnel_counts_by_segment": funnels.funnel_counts_by_segment(s, p),
        "funnel_rates_by_segment": Derived(("funnel_counts_by_segment",), funnels.segment_rates),
        "billing_revenue_test": experiments.billing_revenue_test(p, o),
        "billing_test_value": Derived(
            ("billing_revenue_test",), lambda revenue: experiments.billing_test_value(p, o, revenue=revenue)
        ),
    }


def quarterly_growth_results(t: ShopTables, base: Callable[[], DataFrame]) -> dict[str, DataFrame]:
    p, o, i = t.pageviews, t.orders, t.items
    facts = base()
    return {
        "quarterly_volume": traffic.quarterly_volume(facts, None),
        "quarterly_efficiency": traffic.quarterly_efficiency(facts, None),
        "quarterly_channel_orders": traffic.quarterly_channel_orders(facts, None),
        "quarterly_channel_conversion": traffic.quarterly_channel_conversion(facts, None),
        "monthly_product_revenue": products.monthly_product_revenue(i),
        "product_page_clickthrough": funnels.product_page_clickthrough(p, o),
        "cross_sell_pairs": products.cross_sell_pairs(o, i),
        "cross_sell_matrix": products.cross_sell_matrix(o, i),
    }


STUDIES: dict[str, Study] = {
    "traffic_source_study": traffic_source_results,
    "page_funnel_study": page_funnel_results,
    "monthly_growth_review": monthly_growth_results,
    "quarterly_growth_review": quarterly_growth_results,
}

BASE_TABLE = "session_orders"


def run_study(study: Study, tables: ShopTables, store: ResultStore) -> DataFrame:
    """Write every result of ``study`` and return the manifest ``result_name, rows``.

    Session-grain reports read a ``session_orders`` table (sessions with
    their order count and revenue) that the run writes once, on first use:
    the session/order join runs once instead of once per report, and the
    written table cuts the lineage, so a lost executor never recomputes it.
    """
    base_table: list[DataFrame] = []

    def base() -> DataFrame:
        if not base_table:
            base_table.append(store.write(session_orders(tables.sessions, tables.orders), BASE_TABLE))
        return base_table[0]

    results = study(tables, base)
    written = store.write_all({n: r for n, r in results.items() if isinstance(r, DataFrame)})
    pending = {n: r for n, r in results.items() if isinstance(r, Derived)}
    while pending:
        # Each wave writes the derived results whose inputs are all written.
        ready = {n: r for n, r in pending.items() if all(i in written for i in r.inputs)}
        if not ready:
            raise ValueError(f"results {sorted(pending)} depend on results that are never written")
        written.update(store.write_all({n: r.build(*[written[i] for i in r.inputs]) for n, r in ready.items()}))
        pending = {n: r for n, r in pending.items() if n not in ready}
    return store.manifest(list(results))


# Result names of each study, in the order they are written.
RESULT_NAMES: dict[str, tuple[str, ...]] = {
    "traffic_source_study": (
        "top_traffic_sources",
        "session_conversion",
        "weekly_sessions",
        "conversion_by_device",
        "weekly_sessions_by_device",
    ),
    "page_funnel_study": (
        "top_pages",
        "top_entry_pages",
        "bounce_rate",
        "page_first_seen_lander",
        "page_first_seen_billing",
        "landing_bounce_test",
        "weekly_landing_trend",
        "funnel_clickthrough",
        "billing_conversion_test",
        "billing_pageview_pairs",
    ),
    "monthly_growth_review": (
        "monthly_source_conversion",
        "monthly_campaign_split",
        "monthly_device_split",
        "traffic_source_catalog",
        "monthly_channel_sessions",
        "monthly_conversion",
        "landing_session_orders",
        "landing_conversion_test",
        "incremental_orders",
        "pageview_step_flags",
        "funnel_counts_by_segment",
        "funnel_rates_by_segment",
        "billing_revenue_test",
        "billing_test_value",
    ),
    "quarterly_growth_review": (
        "quarterly_volume",
        "quarterly_efficiency",
        "quarterly_channel_orders",
        "quarterly_channel_conversion",
        "monthly_product_revenue",
        "product_page_clickthrough",
        "cross_sell_pairs",
        "cross_sell_matrix",
    ),
}
