"""A seven-session shop, made up for the tests, whose answers are worked out by hand.

Pageview ids run 1 to 18 in the order listed; a session's first view is at
its start time and the rest follow a minute apart. Two rows are exact
copies of earlier rows (a repeated pageview and a repeated order item), so
every analysis must count them once.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from shoplens.sources import ITEMS, ORDERS, PAGEVIEWS, PRODUCTS, SCHEMAS, SESSIONS, ShopTables

THANKS = "/thank-you-for-your-order"
DETAIL = "/the-original-plush-otter"

# (session id, start, source, campaign, referer, device, views)
SESSION_ROWS = [
    (1, dt.datetime(2012, 12, 29, 10, 0), "gsearch", "nonbrand", "g.example", "desktop", ["/home"]),
    (2, dt.datetime(2012, 12, 30, 0, 0), "gsearch", "nonbrand", "g.example", "desktop", ["/home", "/home"]),
    (
        3,
        dt.datetime(2012, 12, 31, 23, 59),
        "gsearch",
        "nonbrand",
        "g.example",
        "desktop",
        ["/lander-1", "/products", DETAIL, "/cart", "/shipping", "/billing", THANKS],
    ),
    (
        4,
        dt.datetime(2013, 1, 1, 9, 0),
        "bsearch",
        "brand",
        "b.example",
        "mobile",
        ["/lander-1", "/home", "/billing-2", "/billing-2", THANKS],
    ),
    (5, dt.datetime(2013, 1, 2, 9, 0), None, None, "g.example", "mobile", ["/home", "/products"]),
    (6, dt.datetime(2013, 1, 6, 9, 0), None, None, None, "desktop", []),
    (7, dt.datetime(2013, 1, 6, 10, 0), "social", "pilot", "s.example", "mobile", ["/cart"]),
]


def build(spark: SparkSession) -> ShopTables:
    sessions, views = [], []
    next_id = 1
    for sid, start, source, campaign, referer, device, urls in SESSION_ROWS:
        sessions.append((sid, start, 100 + sid, 0, source, campaign, None, device, referer))
        for i, url in enumerate(urls):
            views.append((next_id, start + dt.timedelta(minutes=i), sid, url))
            next_id += 1
    views.append(views[2])  # a repeated row of view 3
    orders = [
        (1, dt.datetime(2013, 1, 1, 0, 5), 3, 103, 1, 3, Decimal("110.00"), Decimal("40.00")),
        (2, dt.datetime(2013, 1, 1, 9, 4), 4, 104, 2, 1, Decimal("60.00"), Decimal("25.00")),
    ]
    items = [
        (1, dt.datetime(2013, 1, 1, 0, 5), 1, 1, 1, Decimal("50.00"), Decimal("20.00")),
        (2, dt.datetime(2013, 1, 1, 0, 5), 1, 4, 0, Decimal("30.00"), Decimal("10.00")),
        (3, dt.datetime(2013, 1, 1, 0, 5), 1, 4, 0, Decimal("30.00"), Decimal("10.00")),
        (4, dt.datetime(2013, 1, 1, 9, 4), 2, 2, 1, Decimal("60.00"), Decimal("25.00")),
    ]
    items.append(items[3])  # a repeated row of item 4
    products = [
        (1, dt.datetime(2012, 3, 19), "The Original Plush Otter"),
        (2, dt.datetime(2013, 1, 6), "The Sweetheart Fox"),
        (3, dt.datetime(2013, 12, 12), "The Birthday Panda"),
        (4, dt.datetime(2014, 2, 5), "The Pocket Koala"),
    ]
    return ShopTables(
        sessions=spark.createDataFrame(sessions, SCHEMAS[SESSIONS]),
        pageviews=spark.createDataFrame(views, SCHEMAS[PAGEVIEWS]),
        orders=spark.createDataFrame(orders, SCHEMAS[ORDERS]),
        items=spark.createDataFrame(items, SCHEMAS[ITEMS]),
        products=spark.createDataFrame(products, SCHEMAS[PRODUCTS]),
    )


def empty(spark: SparkSession) -> ShopTables:
    return ShopTables(**{k: spark.createDataFrame([], SCHEMAS[n]) for k, n in _FIELDS.items()})


_FIELDS = {"sessions": SESSIONS, "pageviews": PAGEVIEWS, "orders": ORDERS, "items": ITEMS, "products": PRODUCTS}
