"""Column expressions shared by the analyses.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and lets Catalyst
fold constants and push simple comparisons down to the Parquet scan.
"""

from shoplens.functions.columns import (
    CHECKOUT_STEPS,
    FIVE_CHANNELS,
    FOUR_CHANNELS,
    LANDING_TEST_PAGES,
    PRODUCT_PAGES,
    at,
    calendar_month,
    calendar_quarter,
    calendar_year,
    channel_label,
    channel_tests,
    clean_tag,
    gsearch_nonbrand,
    safe_ratio,
    sunday_week,
    tag_is,
    touch_channel,
    url_in,
)

__all__ = [
    "CHECKOUT_STEPS",
    "FIVE_CHANNELS",
    "FOUR_CHANNELS",
    "LANDING_TEST_PAGES",
    "PRODUCT_PAGES",
    "at",
    "calendar_month",
    "calendar_quarter",
    "calendar_year",
    "channel_label",
    "channel_tests",
    "clean_tag",
    "gsearch_nonbrand",
    "safe_ratio",
    "sunday_week",
    "tag_is",
    "touch_channel",
    "url_in",
]
