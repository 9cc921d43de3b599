"""Declared schemas of the shop tables and how to read them.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files). Reading with the declared schema skips footer-based inference on
large folders and lets Catalyst prune columns and push filters to the scan.
Extra columns in the files are tolerated; they are simply not read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SESSIONS = "website_sessions"
PAGEVIEWS = "website_pageviews"
ORDERS = "shop_orders"
ITEMS = "order_items"
PRODUCTS = "products"
REFUNDS = "order_item_refunds"
AD_SPEND = "ad_spend"

MONEY = DecimalType(12, 2)

SCHEMAS: dict[str, StructType] = {
    SESSIONS: StructType(
        [
            StructField("website_session_id", LongType()),
            StructField("created_at", TimestampNTZType()),
            StructField("user_id", LongType()),
            StructField("is_repeat_session", IntegerType()),
            StructField("utm_source", StringType()),
            StructField("utm_campaign", StringType()),
            StructField("utm_content", StringType()),
            StructField("device_type", StringType()),
            StructField("http_referer", StringType()),
        ]
    ),
    PAGEVIEWS: StructType(
        [
            StructField("website_pageview_id", LongType()),
            StructField("created_at", TimestampNTZType()),
            StructField("website_session_id", LongType()),
            StructField("pageview_url", StringType()),
        ]
    ),
    ORDERS: StructType(
        [
            StructField("order_id", LongType()),
            StructField("created_at", TimestampNTZType()),
            StructField("website_session_id", LongType()),
            StructField("user_id", LongType()),
            StructField("primary_product_id", IntegerType()),
            StructField("items_purchased", IntegerType()),
            StructField("price_usd", MONEY),
            StructField("cogs_usd", MONEY),
        ]
    ),
    ITEMS: StructType(
        [
            StructField("order_item_id", LongType()),
            StructField("created_at", TimestampNTZType()),
            StructField("order_id", LongType()),
            StructField("product_id", IntegerType()),
            StructField("is_primary_item", IntegerType()),
            StructField("price_usd", MONEY),
            StructField("cogs_usd", MONEY),
        ]
    ),
    PRODUCTS: StructType(
        [
            StructField("product_id", IntegerType()),
            StructField("created_at", TimestampNTZType()),
            StructField("product_name", StringType()),
        ]
    ),
    REFUNDS: StructType(
        [
            StructField("order_item_refund_id", LongType()),
            StructField("created_at", TimestampNTZType()),
            StructField("order_item_id", LongType()),
            StructField("refund_amount_usd", MONEY),
        ]
    ),
    AD_SPEND: StructType(
        [
            StructField("ad_spend_id", LongType()),
            StructField("created_at", TimestampNTZType()),
            StructField("utm_source", StringType()),
            StructField("utm_campaign", StringType()),
            StructField("device_type", StringType()),
            StructField("cost_usd", MONEY),
        ]
    ),
}

# Columns that may legitimately be NULL; every other declared column is required.
NULLABLE = {
    SESSIONS: ("utm_source", "utm_campaign", "utm_content", "http_referer"),
    PAGEVIEWS: (),
    ORDERS: (),
    ITEMS: (),
    PRODUCTS: (),
    REFUNDS: (),
    AD_SPEND: (),
}

# Each table's key is its first column; parents that child rows refer to.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}
PARENTS = {
    PAGEVIEWS: ("website_session_id", SESSIONS),
    ORDERS: ("website_session_id", SESSIONS),
    ITEMS: ("order_id", ORDERS),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class ShopTables:
    """The shop's raw tables as lazy DataFrames."""

    sessions: DataFrame
    pageviews: DataFrame
    orders: DataFrame
    items: DataFrame
    products: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> ShopTables:
        return cls(
            sessions=read_table(spark, root, SESSIONS),
            pageviews=read_table(spark, root, PAGEVIEWS),
            orders=read_table(spark, root, ORDERS),
            items=read_table(spark, root, ITEMS),
            products=read_table(spark, root, PRODUCTS),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> ShopTables:
        """The clean tables written by :func:`shoplens.sources.clean.load_clickstream_tables`."""
        return cls(
            sessions=spark.table(f"{database}.{SESSIONS}"),
            pageviews=spark.table(f"{database}.{PAGEVIEWS}"),
            orders=spark.table(f"{database}.{ORDERS}"),
            items=spark.table(f"{database}.{ITEMS}"),
            products=spark.table(f"{database}.{PRODUCTS}"),
        )
