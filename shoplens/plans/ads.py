"""What advertising costs and what it brings in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import calendar_month, calendar_year, clean_tag, safe_ratio
from shoplens.operators import with_orders

MONEY_SUM = "decimal(22,2)"
TAGS = ("created_at", "utm_source", "utm_campaign", "device_type")


def channel_return_on_spend(ad_spend: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly ad cost, sessions, orders and revenue per paid source, campaign and device.

    Cost without sessions and sessions without cost both keep their row. Each side is summed per key and
    the sums are stacked and added up, which joins NULL campaigns too. Credits make the cost smaller.
    """
    keys = [
        calendar_year().alias("yr"),
        calendar_month().alias("mo"),
        clean_tag("utm_source").alias("utm_source"),
        clean_tag("utm_campaign").alias("utm_campaign"),
        "device_type",
    ]
    paid = sessions.where(F.col("utm_source").isNotNull())
    visits = with_orders(paid, orders, ("website_session_id", *TAGS)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n_orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    costs = ad_spend.groupBy(*keys).agg(F.sum("cost_usd").alias("spend"))
    names = ("yr", "mo", "utm_source", "utm_campaign", "device_type")
    both = visits.unionByName(costs, allowMissingColumns=True).groupBy(*names)

    def total(column: str, kind: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    sums = both.agg(total("spend", MONEY_SUM), total("sessions", "bigint"), total("orders", "bigint"), total("revenue", MONEY_SUM))
    return (
        sums.withColumn("cost_per_order", safe_ratio("spend", "orders"))
        .withColumn("return_on_spend", safe_ratio("revenue", "spend"))
        .orderBy(*names)
    )
