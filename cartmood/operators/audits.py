"""Data quality checks for the inputs, and an audit of rows dropped from the base table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
    zeroifnull,
)

from cartmood.operators.frames import union_by_name
from cartmood.operators.orders import REQUIRED_COLUMNS, with_parsed_timestamps
from cartmood.operators.skew import skew_aware_join
from cartmood.sources.tables import Shop

# The expected primary key of each table.
EXPECTED_KEYS = {
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
}

# Flags for the related rows that an order requires, mapped to the drop reason if they are missing.
_REQUIRED_ROWS = {
    "has_items": "no_items",
    "has_known_product": "no_known_product",
    "has_payments": "no_payments",
    "has_reviews": "no_reviews",
}
DROP_REASONS = (*REQUIRED_COLUMNS.values(), *_REQUIRED_ROWS.values())
KEPT = "kept"


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count and null share of every column, scanning each table once."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        nulls = [
            count_if(col(column).isNull()).alias(column) for column in table.columns
        ]
        totals = table.agg(
            lit(name).alias("table_name"), count("*").alias("row_count"), *nulls
        )
        return totals.unpivot(
            ["table_name", "row_count"], None, "column_name", "null_count"
        )

    null_share = col("null_count") / greatest("row_count", lit(1))
    return union_by_name(profile_table(*pair) for pair in tables.items()).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        null_share.alias("null_share"),
    )


def observe_whole_numbers(table: DataFrame, totals: Observation) -> DataFrame:
    """Observe the row count and each int column's count and sum, leaving the rows unchanged."""
    int_columns = [name for name, dtype in table.dtypes if dtype == "int"]
    metrics = (
        array(count(name), zeroifnull(F.sum(name))).alias(name) for name in int_columns
    )
    return table.observe(totals, count("*").alias("_rows"), *metrics)


def profile_integer_columns(
    totals: Observation, malformed: Mapping[str, int]
) -> list[tuple]:
    """Return each int column's name, row count, parsed, empty and malformed counts, and sum.

    ``totals`` comes from :func:`observe_whole_numbers`, after the observed rows have been written.
    """
    metrics = dict(totals.get)
    row_count = metrics.pop("_rows")
    return [
        (
            name,
            row_count,
            parsed,
            row_count - parsed - malformed[name],
            malformed[name],
            total,
        )
        for name, (parsed, total) in metrics.items()
    ]


def audit_key_uniqueness(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary that counts exact duplicates and conflicting keys separately."""
    has_key = ~array_contains(array(*(col(column).isNull() for column in key)), True)
    row_count = col("rows")
    version_count = col("versions")
    return (
        table.groupBy(*table.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*key)
        .agg(F.sum("copies").alias("rows"), count("*").alias("versions"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(~has_key, row_count)).alias("null_key_rows"),
            count_if(has_key).alias("distinct_keys"),
            F.sum(when(has_key, row_count - version_count)).alias("copied_rows"),
            count_if(has_key & (version_count > 1)).alias("conflicting_keys"),
        )
        .fillna(0)
    )


def find_conflicting_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Find product ids with conflicting rows and count the extra item rows from join fan-out."""
    conflicts = (
        products.filter(col("product_id").isNotNull())
        .distinct()
        .groupBy("product_id")
        .agg(count("*").alias("versions"))
        .filter(col("versions") > 1)
    )
    item_counts = items.groupBy("product_id").agg(count("*").alias("item_rows"))
    return (
        conflicts.join(item_counts, "product_id", "left")
        .fillna({"item_rows": 0})
        .withColumn("surplus_rows", col("item_rows") * (col("versions") - 1))
    )


def find_orphan_keys(shop: Shop) -> DataFrame:
    """Find foreign keys in items, payments and reviews with no matching order or product."""

    def find_orphans(
        name: str, table: DataFrame, column: str, parent: DataFrame
    ) -> DataFrame:
        return (
            table.groupBy(column)
            .agg(count("*").alias("row_count"))
            .join(parent.select(column).distinct(), column, "left_anti")
            .select(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                col(column).alias("missing_id"),
                "row_count",
            )
        )

    return union_by_name(
        [
            find_orphans("order_items", shop.items, "order_id", shop.orders),
            find_orphans("order_payments", shop.payments, "order_id", shop.orders),
            find_orphans("order_reviews", shop.reviews, "order_id", shop.orders),
            find_orphans("order_items", shop.items, "product_id", shop.products),
        ]
    )


def lost_orders(shop: Shop) -> DataFrame:
    """Return the order rows dropped from the training base table, with the first ``reason``."""
    present = lit(True)
    presence_flags = union_by_name(
        [
            _items_with_known_flag(shop).withColumn("has_items", present),
            shop.payments.select("order_id", present.alias("has_payments")),
            shop.reviews.select("order_id", present.alias("has_reviews")),
        ]
    )
    order_flags = presence_flags.groupBy("order_id").agg(
        *(F.max(flag).alias(flag) for flag in _REQUIRED_ROWS)
    )
    checks = {**REQUIRED_COLUMNS, **_REQUIRED_ROWS}
    reason = coalesce(
        *(when(col(column).isNull(), code) for column, code in checks.items())
    )
    return (
        skew_aware_join(
            with_parsed_timestamps(shop.orders), order_flags, "order_id", "left"
        )
        .select(*shop.orders.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def _items_with_known_flag(shop: Shop) -> DataFrame:
    products = shop.products.select(
        "product_id", lit(True).alias("has_known_product")
    ).distinct()
    items = shop.items.select("order_id", "product_id")
    return skew_aware_join(items, products, "product_id", "left").drop("product_id")
