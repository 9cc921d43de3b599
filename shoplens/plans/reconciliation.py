"""Checks that orders, their items, sessions and thank-you pages tell the same story."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SID = "website_session_id"
THANK_YOU = "/thank-you-for-your-order"
DIFFERENCE = "decimal(22,2)"


def _against_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose price, cost or number of items is not that of their items, and items of unknown orders."""
    each = items.select("order_item_id", "order_id", "price_usd", "cogs_usd").distinct()
    totals = each.groupBy("order_id").agg(
        F.sum("price_usd").alias("revenue"), F.sum("cogs_usd").alias("cost"), F.count(F.lit(1)).alias("item_count")
    )
    known = orders.select("order_id", "price_usd", "cogs_usd", "items_purchased", F.lit(True).alias("is_order"))
    both = known.join(totals, "order_id", "full")
    pairs = {"revenue": "price_usd", "cost": "cogs_usd", "item_count": "items_purchased"}
    found = []
    for total, stated in pairs.items():
        difference = (F.col(stated) - F.coalesce(F.col(total), F.lit(0))).cast(DIFFERENCE)
        found.append(F.when(difference != 0, F.struct(F.lit(f"{total}_differs").alias("problem"), difference.alias("difference"))))
    nothing = F.lit(None).cast(DIFFERENCE)
    found.append(
        F.when(F.col("is_order").isNull(), F.struct(F.lit("items_without_order").alias("problem"), nothing.alias("difference")))
    )
    problems = both.select(F.col("order_id").alias("record_id"), F.explode(F.array_compact(F.array(*found))).alias("found"))
    return problems.select("found.problem", "record_id", "found.difference")


def order_reconciliation(orders: DataFrame, items: DataFrame, sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """``problem, record_id, difference``: one row for each problem of each order, or of a session without an order.

    Sound records have no row, so an empty result means that revenue reports
    can be trusted. ``difference`` is the order's value minus that of its
    items, NULL where a record is missing.
    """
    thanked = pageviews.where(F.col("pageview_url") == THANK_YOU).select(SID).distinct()
    missing = {
        "order_without_session": orders.join(sessions.select(SID), SID, "left_anti").select("order_id"),
        "order_without_thank_you": orders.join(thanked, SID, "left_anti").select("order_id"),
        "thank_you_without_order": thanked.join(orders.select(SID).distinct(), SID, "left_anti"),
    }
    found = _against_items(orders, items)
    for problem, records in missing.items():
        rows = records.toDF("record_id").select(F.lit(problem).alias("problem"), "record_id")
        found = found.unionByName(rows, allowMissingColumns=True)
    return found
