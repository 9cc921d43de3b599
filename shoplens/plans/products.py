"""Product revenue, margins and cross-selling.

Order items can repeat (copies sharing an ``order_item_id``), so sums over
items de-duplicate by item id first; "has a cross-sell" flags are maxima and
need no de-duplication. Money stays an exact decimal until a ratio is taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import at, calendar_month, calendar_year, safe_ratio
from shoplens.operators import left_join_skew_safe

MONEY_SUM = "decimal(22,2)"


def monthly_product_revenue(items: DataFrame, *, products: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Monthly revenue and margin per listed product (NULL when unsold) and over all items."""
    unique = items.dropDuplicates(["order_item_id"])
    margin = F.col("price_usd") - F.col("cogs_usd")
    cells = []
    for k in products:
        sold = F.col("product_id") == k
        cells += [
            F.sum(F.when(sold, F.col("price_usd"))).cast(MONEY_SUM).alias(f"p{k}_rev"),
            F.sum(F.when(sold, margin)).cast(MONEY_SUM).alias(f"p{k}_marg"),
        ]
    return (
        unique.groupBy(calendar_year().alias("yr"), calendar_month().alias("mo"))
        .agg(
            *cells,
            F.sum("price_usd").cast(MONEY_SUM).alias("total_revenue"),
            F.sum(margin).cast(MONEY_SUM).alias("total_margin"),
        )
        .orderBy("yr", "mo")
    )


def _recent(orders: DataFrame, after: str) -> DataFrame:
    return orders.where(F.col("created_at") > at(after))


def cross_sell_pairs(orders: DataFrame, items: DataFrame, *, after: str = "2014-12-05") -> DataFrame:
    """Each recent order with each of its cross-sold items; an order without any keeps one NULL row."""
    cross = (
        items.where(F.col("is_primary_item") == 0)
        .dropDuplicates(["order_item_id"])
        .select(
            "order_id",
            F.col("order_item_id").alias("cross_sell_item_id"),
            F.col("product_id").alias("cross_sell_product_id"),
        )
    )
    recent = _recent(orders, after).select("order_id", "primary_product_id", F.col("created_at").alias("ordered_at"))
    return left_join_skew_safe(recent, cross, "order_id")


def cross_sell_matrix(
    orders: DataFrame, items: DataFrame, *, after: str = "2014-12-05", products: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """Per primary product: recent orders, how many add each product as a cross-sell, and attach rates.

    Items are first reduced to one row of 0/1 flags per order, so repeated
    items count once and the join with orders moves one row per order.
    """
    flags = (
        items.where(F.col("is_primary_item") == 0)
        .groupBy("order_id")
        .agg(*[F.max(F.when(F.col("product_id") == k, 1).otherwise(0)).alias(f"x{k}") for k in products])
    )
    joined = _recent(orders, after).select("order_id", "primary_product_id").join(flags, "order_id", "left")
    counts = joined.groupBy("primary_product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[F.coalesce(F.sum(f"x{k}"), F.lit(0)).cast("bigint").alias(f"xsold_p{k}") for k in products],
    )
    return counts.select(
        "primary_product_id",
        "total_orders",
        *[f"xsold_p{k}" for k in products],
        *[safe_ratio(f"xsold_p{k}", "total_orders").alias(f"p{k}_xsell_rt") for k in products],
    ).orderBy("primary_product_id")


def cross_sell_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly orders per primary product, the share adding a cross-sold item, items and revenue."""
    per_order = items.groupBy("order_id").agg(
        F.count_distinct("order_item_id").alias("n_items"),
        F.max(F.when(F.col("is_primary_item") == 0, 1).otherwise(0)).alias("has_cross_sell"),
    )
    joined = orders.select("order_id", "created_at", "primary_product_id", "price_usd").join(
        per_order, "order_id", "left"
    )
    counts = joined.groupBy(
        calendar_year().alias("yr"), calendar_month().alias("mo"), "primary_product_id"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("has_cross_sell") == 1).alias("cross_sold_orders"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items"),
        F.sum("price_usd").cast(MONEY_SUM).alias("revenue"),
    )
    return counts.select(
        "yr",
        "mo",
        "primary_product_id",
        "orders",
        "cross_sold_orders",
        safe_ratio("cross_sold_orders", "orders").alias("cross_sell_rate"),
        "items",
        "revenue",
    ).orderBy("yr", "mo", "primary_product_id")


def cross_sell_margin(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly orders per primary product with the items, revenue and margin their cross-sells add.

    Margin is price minus cost of the non-primary items; repeated item rows
    count once. Orders fall in the month of the order. Items are reduced to
    one row per order before they meet the orders, so an order with very
    many items is summed map-side and moves as one row.
    """
    unique = (
        items.where(F.col("is_primary_item") == 0)
        .select("order_item_id", "order_id", "price_usd", "cogs_usd")
        .distinct()
    )
    per_order = unique.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price_usd").alias("item_revenue"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("item_margin"),
    )
    joined = orders.select("order_id", "created_at", "primary_product_id").join(per_order, "order_id", "left")
    sums = joined.groupBy(calendar_year().alias("yr"), calendar_month().alias("mo"), "primary_product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("cross_sold_items"),
        F.coalesce(F.sum("item_revenue"), F.lit(0)).cast(MONEY_SUM).alias("cross_sell_revenue"),
        F.coalesce(F.sum("item_margin"), F.lit(0)).cast(MONEY_SUM).alias("cross_sell_margin"),
    )
    return sums.withColumn(
        "cross_sell_margin_per_order", safe_ratio("cross_sell_margin", "orders")
    ).orderBy("yr", "mo", "primary_product_id")


def product_launch_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items, revenue and margin of each listed product by whole months since its launch.

    Month 0 is the calendar month of the product's ``created_at``. Repeated
    item rows count once; items of products missing from ``products`` are
    left out. The product list is tiny, so Spark broadcasts it by its measured
    size; the items are aggregated per (product, month) first.
    """
    unique = items.dropDuplicates(["order_item_id"])
    monthly = unique.groupBy(
        "product_id", (F.year("created_at") * 12 + F.month("created_at")).alias("month_no")
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price_usd").cast(MONEY_SUM).alias("revenue"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).cast(MONEY_SUM).alias("margin"),
    )
    launches = products.select(
        "product_id",
        "product_name",
        (F.year("created_at") * 12 + F.month("created_at")).alias("launch_month_no"),
    )
    return (
        monthly.join(launches, "product_id")
        .select(
            "product_id",
            "product_name",
            (F.col("month_no") - F.col("launch_month_no")).cast("int").alias("months_since_launch"),
            "items",
            "revenue",
            "margin",
        )
        .orderBy("product_id", "months_since_launch")
    )


def refunds_per_item(refunds: DataFrame) -> DataFrame:
    """``order_item_id, refund``: what was paid back for each item; repeated rows of a refund count once."""
    each = refunds.select("order_item_refund_id", "order_item_id", "refund_amount_usd").distinct()
    return each.groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("refund"))


def product_refund_report(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Monthly items per product with their refund rate, and revenue and margin net of refunds.

    A refund counts in the month its item was sold. An item may have several refunds, which are summed to
    one row per item before the join; repeated rows of items and refunds count once.
    """
    sold = items.select("order_item_id", "created_at", "product_id", "price_usd", "cogs_usd").distinct()
    sums = (
        sold.join(refunds_per_item(refunds), "order_item_id", "left")
        .groupBy(calendar_year().alias("yr"), calendar_month().alias("mo"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count("refund").alias("refunded_items"),
            F.sum("price_usd").cast(MONEY_SUM).alias("revenue"),
            F.coalesce(F.sum("refund"), F.lit(0)).cast(MONEY_SUM).alias("refunded"),
            F.sum(F.col("price_usd") - F.col("cogs_usd")).cast(MONEY_SUM).alias("margin"),
        )
    )
    return sums.select(
        "yr",
        "mo",
        "product_id",
        "items",
        "refunded_items",
        safe_ratio("refunded_items", "items").alias("refund_rate"),
        "revenue",
        "refunded",
        (F.col("revenue") - F.col("refunded")).cast(MONEY_SUM).alias("net_revenue"),
        (F.col("margin") - F.col("refunded")).cast(MONEY_SUM).alias("net_margin"),
    ).orderBy("yr", "mo", "product_id")
