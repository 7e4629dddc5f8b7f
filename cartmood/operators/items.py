"""Join order items to the product catalogue and aggregate them per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2, size, try_divide, when

from cartmood.functions.amounts import amount_ratio, sum_amounts
from cartmood.functions.names import join_sorted_names
from cartmood.operators.name_sets import choose_set_encoding
from cartmood.operators.products import (
    clean_products,
    get_product_categories,
    aggregate_product_totals,
)
from cartmood.operators.skew import skew_aware_join
from cartmood.sources.workspace import materialize


def join_items_with_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Join each item to the category and weights of every version of its product."""
    return skew_aware_join(items, clean_products(products), "product_id").select(
        *items.columns, "product_category_name", "product_weight_g", "volumetric_weight"
    )


def build_item_features(
    items: DataFrame, products: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Aggregate items with a known product into one feature row per order.

    If ``items`` is a stream, it is joined to a snapshot of the current catalogue, and ``census``
    is a table of historical items used to detect hot ``product_id`` keys.
    """
    set_encoding = choose_set_encoding(products, "product_category_name", grouped=items)
    product_totals = aggregate_product_totals(products, set_encoding)
    if items.isStreaming:
        product_totals = materialize(product_totals)

    versions = col("versions")
    shipping = col("total_shipping_cost")
    aggregates = {
        "item_count": F.sum(nvl2("order_item_id", versions, lit(0))),
        "total_price": sum_amounts(col("price"), versions),
        "total_shipping_cost": sum_amounts(col("shipping_cost"), versions),
        "avg_name_length": _mean("name_length", "names"),
        "avg_description_length": _mean("description_length", "descriptions"),
        "total_photos": F.sum("photos"),
        "total_weight_g": F.sum("weight_g"),
        "total_volumetric_weight": F.sum("volumetric_hundredths") / 100,
    }
    ratio = when(shipping != 0, amount_ratio(col("total_price"), shipping)).otherwise(
        0.0
    )
    return (
        skew_aware_join(items, product_totals, "product_id", census=census)
        .groupBy("order_id")
        .agg(
            *(expr.alias(name) for name, expr in aggregates.items()),
            set_encoding.merge(col("category_set")).alias("category_set"),
        )
        .withColumn("category_names", set_encoding.members(col("category_set")))
        .select(
            "order_id",
            *aggregates,
            join_sorted_names(col("category_names")).alias("categories"),
            size("category_names").cast("bigint").alias("unique_category_count"),
            ratio.alias("price_shipping_ratio"),
        )
    )


def get_order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct (order, product category) pairs. The category may be null."""
    order_products = items.select("order_id", "product_id")
    return (
        skew_aware_join(order_products, get_product_categories(products), "product_id")
        .select("order_id", "product_category_name")
        .distinct()
    )


def _mean(total_column: str, count_column: str) -> Column:
    return try_divide(F.sum(total_column), F.sum(count_column))
