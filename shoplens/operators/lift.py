"""Page-test helpers: computed cut-offs and the value of a test.

A test's cut-offs (the first view of the new page, the last session on the
old one) are global minima or maxima. They are planned as scalar subqueries
(``DataFrame.scalar()``): Spark runs the one-row aggregate first and folds
its value into the main plan, so nothing is typed in by hand, nothing passes
through the Python driver, and no join is needed to attach the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import safe_ratio

VID = "website_pageview_id"


def first_view_id(pageviews: DataFrame, page: str) -> Column:
    """Lowest view id of ``page`` (exact URL), as a scalar column; NULL if never viewed."""
    return pageviews.where(F.col("pageview_url") == page).agg(F.min(VID)).scalar()


def lift_report(
    by_variant: DataFrame,
    *,
    key: str,
    value: str,
    control: str,
    variant: str,
    volume: Column,
    names: tuple[str, str, str, str, str],
) -> DataFrame:
    """One row: control value, variant value, their difference, a volume and difference times volume.

    ``by_variant`` has one row per tested page (``key``) with its rate or
    revenue in ``value``. A page without a row yields NULL, which propagates.
    ``names`` labels the five output columns.
    """
    control_name, variant_name, lift_name, volume_name, product_name = names
    wide = by_variant.agg(
        F.max(F.when(F.col(key) == control, F.col(value))).alias(control_name),
        F.max(F.when(F.col(key) == variant, F.col(value))).alias(variant_name),
    )
    return wide.select(
        control_name,
        variant_name,
        (F.col(variant_name) - F.col(control_name)).alias(lift_name),
        volume.alias(volume_name),
    ).withColumn(product_name, F.col(lift_name) * F.col(volume_name))


def lift_with_interval(sessions: DataFrame, *, key: str, pages: Sequence[str], z: float = 1.96) -> DataFrame:
    """One row: sessions and mean worth of the control and the variant page, their lift and its confidence interval.

    ``sessions`` has one row per session and page (``key``) with the session's
    ``worth``; NULL counts as 0, but a page with nothing else has no value.
    The interval is that of a difference of two means, ``z`` standard errors
    to each side, which needs some tens of sessions with orders per page.
    """
    figures = []
    for role, page in zip(("control", "variant"), pages):
        here = F.col(key) == page
        worth = F.when(here, F.col("worth"))
        figures += [
            F.count_if(here).alias(f"{role}_sessions"),
            safe_ratio(F.sum(worth), F.count_if(here)).alias(f"{role}_value"),
            F.var_pop(F.when(here, F.coalesce(F.col("worth"), F.lit(0)))).alias(f"{role}_variance"),
        ]
    error = F.sqrt(sum(safe_ratio(f"{role}_variance", f"{role}_sessions") for role in ("control", "variant")))
    lift = F.col("variant_value") - F.col("control_value")
    return sessions.agg(*figures).select(
        "control_sessions",
        "variant_sessions",
        "control_value",
        "variant_value",
        lift.alias("lift"),
        (lift - z * error).alias("lift_low"),
        (lift + z * error).alias("lift_high"),
    )
