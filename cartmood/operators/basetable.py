"""Build the base table: each order's features and, if reviews are available, its sentiment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartmood.concurrency import map_concurrently, run_concurrently
from cartmood.operators.items import build_item_features
from cartmood.operators.orders import build_order_features
from cartmood.operators.payments import build_payment_features
from cartmood.operators.products import clean_products
from cartmood.operators.reviews import get_order_sentiment
from cartmood.operators.skew import hot_keys, salted_join
from cartmood.sources.tables import Shop
from cartmood.sources.workspace import materialize


def build_basetable(shop: Shop, history: DataFrame | None = None) -> DataFrame:
    """Build one row per complete order row that has a known product and a payment.

    A review is also required if ``shop.reviews`` is set. Items, payments and reviews are first
    aggregated to one row per order. This co-partitions them, so they join without another shuffle.
    ``history`` holds the customers' full order history when ``shop`` has only a subset.
    """
    return _join_stages(*_prepare_stages(shop, history))


def build_basetable_with_stage_counts(
    shop: Shop,
) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Return the base table and the input and output row counts of each preparation stage.

    Each stage is computed once and counted while it is materialized.
    """
    spark = shop.orders.sparkSession
    stages, hot_orders = _prepare_stages(shop)

    def materialize_stage(stage: str) -> int:
        observation = Observation()
        stages[stage] = materialize(
            stages[stage].observe(observation, F.count("*").alias("rows"))
        )
        return observation.get["rows"]

    inputs = {name: df for name, df in vars(shop).items() if df is not None}
    rows_out, product_count, rows_in = run_concurrently(
        spark,
        lambda: dict(
            zip(stages, map_concurrently(spark, materialize_stage, list(stages)))
        ),
        clean_products(shop.products).count,
        lambda: map_concurrently(spark, lambda df: df.count(), inputs.values()),
    )
    rows_out["products"] = product_count
    stage_counts = {
        name: (count, rows_out[name]) for name, count in zip(inputs, rows_in)
    }
    return _join_stages(stages, hot_orders), stage_counts


def _prepare_stages(
    shop: Shop, history: DataFrame | None = None
) -> tuple[dict[str, DataFrame], dict[object, int]]:
    """Return the DataFrames to join, keyed by input name, and the hot ``order_id`` keys."""
    # Each call may eagerly scan its input for hot keys or distinct names, so run them concurrently.
    orders, items, payments, hot_orders = run_concurrently(
        shop.orders.sparkSession,
        lambda: build_order_features(shop.orders, history),
        lambda: build_item_features(shop.items, shop.products),
        lambda: build_payment_features(shop.payments),
        lambda: hot_keys(shop.orders, "order_id"),
    )
    stages = {"orders": orders, "items": items, "payments": payments}
    if shop.reviews is not None:
        stages["reviews"] = get_order_sentiment(shop.reviews)
    return stages, hot_orders


def _join_stages(
    stages: dict[str, DataFrame], hot_orders: dict[object, int]
) -> DataFrame:
    orders, *aggregates = stages.values()
    per_order = reduce(lambda left, right: left.join(right, "order_id"), aggregates)
    return salted_join(orders, per_order, "order_id", "inner", hot_orders)
