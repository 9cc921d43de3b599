"""Reading the shop tables, validating them and writing result tables."""

from shoplens.sources.tables import (
    AD_SPEND,
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    PRODUCTS,
    REFUNDS,
    SCHEMAS,
    SESSIONS,
    ShopTables,
    read_table,
    table_path,
)

__all__ = [
    "AD_SPEND",
    "ITEMS",
    "ORDERS",
    "PAGEVIEWS",
    "PRODUCTS",
    "REFUNDS",
    "SCHEMAS",
    "SESSIONS",
    "ShopTables",
    "read_table",
    "table_path",
]
