"""Validate the five raw shop tables and write clean copies.

For each table: every declared column is cast to its declared type with
``try_cast``; a row is *rejected* (written to a quarantine table) when a
required column is NULL or a value does not fit its type, be it that the cast
would round it or cut off decimals. Remaining rows are
de-duplicated on the table's key (its first column; copies are identical, so
which one is kept does not matter). *Orphans* (a pageview or order whose
session is unknown, an item whose order is unknown) are counted but kept.

The report's counts are scalar subqueries over the raw input and the written
tables, so they are computed by Spark from what was actually written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType, StringType

from shoplens.sources.sinks import ResultStore
from shoplens.sources.tables import (
    ITEMS,
    KEYS,
    NULLABLE,
    ORDERS,
    PAGEVIEWS,
    PARENTS,
    PRODUCTS,
    SCHEMAS,
    SESSIONS,
    table_path,
)

LOAD_ORDER = (SESSIONS, PAGEVIEWS, ORDERS, ITEMS, PRODUCTS)
REJECTED = "_rejected"


def _altered(source: Column, found: DataType, value: Column, declared: DataType) -> Column:
    """Whether the cast changed the value, as from 1.7 to 1."""
    if not isinstance(found, StringType):
        return value.cast(found) != source
    if not isinstance(declared, NumericType):
        return F.lit(False)
    exact = DecimalType(38, 10)
    return value.cast(exact) != source.try_cast(exact)


def check_rows(raw: DataFrame, name: str) -> DataFrame:
    """``raw`` with every declared column cast to its type and a ``_rejected`` flag."""
    typed: list[Column] = []
    problems: list[Column] = []
    for field in SCHEMAS[name].fields:
        if field.name in raw.columns:
            source, found = F.col(field.name), raw.schema[field.name].dataType
            value = source if found == field.dataType else source.try_cast(field.dataType)
            problems.append(source.isNotNull() & value.isNull())
            if found != field.dataType:
                problems.append(F.coalesce(_altered(source, found, value, field.dataType), F.lit(False)))
        else:
            value = F.lit(None).cast(field.dataType)
        if field.name not in NULLABLE[name]:
            problems.append(value.isNull())
        typed.append(value.alias(field.name))
    rejected = F.lit(False)
    for problem in problems:
        rejected = rejected | problem
    return raw.select(*typed, rejected.alias(REJECTED))


def _count(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1))).scalar()


def load_clickstream_tables(spark: SparkSession, root: str, store: ResultStore) -> DataFrame:
    """Write clean and quarantine tables for the five shop tables under ``root``; return the load report.

    Report columns: ``table_name, rows_read, rejected_rows, duplicate_rows,
    orphan_rows, rows_written``.
    """
    raw_inputs: dict[str, DataFrame] = {}
    outputs: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        raw = spark.read.parquet(table_path(root, name))
        checked = check_rows(raw, name)
        raw_inputs[name] = raw
        outputs[f"{name}_rejected"] = checked.where(F.col(REJECTED)).drop(REJECTED)
        outputs[name] = checked.where(~F.col(REJECTED)).drop(REJECTED).dropDuplicates([KEYS[name]])
    written = store.write_all(outputs)
    clean = {name: written[name] for name in LOAD_ORDER}
    quarantined = {name: written[f"{name}_rejected"] for name in LOAD_ORDER}

    rows = []
    for name in LOAD_ORDER:
        read, rejected, kept = _count(raw_inputs[name]), _count(quarantined[name]), _count(clean[name])
        if name in PARENTS:
            column, parent = PARENTS[name]
            parent_keys = clean[parent].select(F.col(KEYS[parent]).alias(column))
            orphans = _count(clean[name].join(parent_keys, column, "left_anti"))
        else:
            orphans = F.lit(0).cast("bigint")
        rows.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                read.alias("rows_read"),
                rejected.alias("rejected_rows"),
                (read - rejected - kept).alias("duplicate_rows"),
                orphans.alias("orphan_rows"),
                kept.alias("rows_written"),
            )
        )
    report = rows[0]
    for row in rows[1:]:
        report = report.unionByName(row)
    return report
