"""Session-grain building blocks shared by the traffic and conversion reports.

Orders are reduced to one row per session *before* they meet the sessions
table: the aggregate runs map-side first (partial aggregation), so the join
shuffles one narrow row per converting session instead of every order, and a
session with many orders cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SID = "website_session_id"


def orders_per_session(orders: DataFrame) -> DataFrame:
    """``website_session_id, n_orders, revenue``: order count and summed ``price_usd``."""
    return orders.groupBy(SID).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("price_usd").alias("revenue"),
    )


def with_orders(sessions: DataFrame, orders: DataFrame | None, columns: Sequence[str] | None = None) -> DataFrame:
    """Sessions (``columns`` of them) with their order count (0 if none) and revenue (NULL if none).

    Orders of sessions missing from ``sessions`` drop out; a session with two
    orders counts two. With ``orders=None`` the sessions already carry
    ``n_orders`` and ``revenue`` (a table written by :func:`session_orders`),
    so no join is planned at all.
    """
    if orders is None:
        return sessions if columns is None else sessions.select(*columns, "n_orders", "revenue")
    base = sessions if columns is None else sessions.select(*columns)
    joined = base.join(orders_per_session(orders), SID, "left")
    return joined.withColumn("n_orders", F.coalesce(F.col("n_orders"), F.lit(0).cast("bigint")))


SESSION_TAGS = ("website_session_id", "created_at", "utm_source", "utm_campaign", "http_referer", "device_type")


def session_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Every session's tags with its order count and revenue: the base of all session-grain reports.

    Written once and read by many reports (``with_orders(table, None)``),
    it turns each report into one scan and one aggregation.
    """
    return with_orders(sessions, orders, SESSION_TAGS)


def count_orders(predicate: Column, name: str) -> Column:
    """Orders of the sessions meeting ``predicate``: a conditional sum, 0 when empty."""
    return F.sum(F.when(predicate, F.col("n_orders")).otherwise(F.lit(0))).cast("bigint").alias(name)


def count_sessions(predicate: Column, name: str) -> Column:
    return F.count_if(F.coalesce(predicate, F.lit(False))).alias(name)


def left_join_skew_safe(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` planned so that no single key can overload one task.

    Adaptive execution splits a skewed key only on the preserved side of an
    outer join, so a left join cannot split a hot key on its right side. Here
    the matches come from an inner join (skewed partitions of either side can
    be split) and the unmatched left rows from an anti join against the
    right side's distinct keys (reduced map-side first). The rows are the
    same as the left join's.
    """
    matched = left.join(right, key, "inner")
    unmatched = left.join(right.select(key).distinct(), key, "left_anti")
    fill = [F.lit(None).cast(field.dataType).alias(field.name) for field in right.schema.fields if field.name != key]
    return matched.unionByName(unmatched.select(*left.columns, *fill))
