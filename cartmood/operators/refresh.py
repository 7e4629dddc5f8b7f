"""Incremental refresh of a saved training base table from a delivery of orders and reviews."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from cartmood.concurrency import run_concurrently
from cartmood.operators.basetable import build_basetable
from cartmood.operators.frames import union_by_name
from cartmood.operators.orders import aggregate_customer_history, purchase_time
from cartmood.operators.reviews import LABEL_COLUMNS
from cartmood.operators.sizes import is_broadcastable
from cartmood.operators.skew import skew_aware_join, hot_keys, salted_join
from cartmood.sources.deliveries import Delivery
from cartmood.sources.tables import Shop
from cartmood.sources.workspace import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

_HISTORY_COLUMNS = ("order_id", "customer_id", "order_purchase_timestamp")

HotKeyLookup = Callable[[str], dict[object, int]]


def append_delivery(shop: Shop, delivery: Delivery) -> Shop:
    """Return the shop tables with the delivery's orders and reviews appended."""
    orders = shop.orders.unionByName(delivery.orders)
    return replace(
        shop, orders=orders, reviews=shop.reviews.unionByName(delivery.reviews)
    )


def split_at_cutoff(shop: Shop, cutoff: str) -> tuple[Shop, Delivery]:
    """Split into a pre-cutoff snapshot and a delivery of later or undated orders and reviews."""
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    purchased_before = (purchase_time() < cutoff_ts).eqNullSafe(True)
    answered_before = (col("review_answer_timestamp") < cutoff_ts).eqNullSafe(True)
    before = replace(
        shop,
        orders=shop.orders.filter(purchased_before),
        reviews=shop.reviews.filter(answered_before),
    )
    return before, Delivery(
        shop.orders.filter(~purchased_before), shop.reviews.filter(~answered_before)
    )


def make_hot_key_lookup(before: Shop, delivery: Delivery) -> HotKeyLookup:
    """Return a lazy, cached lookup of the hot keys in a given column of all orders.

    The result also applies to order subsets and the base table, where no key has more rows.
    """
    return cache(partial(hot_keys, append_delivery(before, delivery).orders))


def rebuild_affected_orders(
    before: Shop, delivery: Delivery, get_hot_keys: HotKeyLookup | None = None
) -> DataFrame:
    """The base table rows, after the delivery, of just the orders that it can affect.

    ``before`` holds the inputs without the delivery. The rows are built from the inputs and not
    from the saved rows, so a delivery that is applied twice finds nothing left to change.
    """
    spark = before.orders.sparkSession
    # Materialize each step so Spark knows its size and can avoid shuffling the large tables.
    affected_ids = materialize(
        _find_affected_orders(before.orders, delivery, get_hot_keys)
    )
    after = append_delivery(before, delivery)
    orders, items, payments, reviews = run_concurrently(
        spark,
        lambda: materialize(_filter_by_keys(after.orders, affected_ids, get_hot_keys)),
        lambda: materialize(_filter_by_keys(after.items, affected_ids)),
        lambda: materialize(_filter_by_keys(after.payments, affected_ids)),
        lambda: materialize(
            _filter_by_keys(after.reviews.select(*LABEL_COLUMNS), affected_ids)
        ),
    )
    shop_subset = Shop(before.products, orders, items, payments, reviews)
    return materialize(
        build_basetable(
            shop_subset,
            history=_get_customer_orders(orders, after.orders, get_hot_keys),
        )
    )


def get_changed_rows(
    saved_df: DataFrame, rebuilt_df: DataFrame, get_hot_keys: HotKeyLookup | None = None
) -> DataFrame:
    """Return the rebuilt rows of inserted or updated orders, with their ``change_kind``.

    Deliveries are append-only, so saved orders are never deleted.
    """
    old_df = _filter_by_keys(
        saved_df.select(rebuilt_df.columns),
        rebuilt_df.select("order_id").distinct(),
        get_hot_keys,
    )
    return skew_aware_join(rebuilt_df, _diff_orders(old_df, rebuilt_df), "order_id")


def _find_affected_orders(
    prior_orders: DataFrame, delivery: Delivery, get_hot_keys: HotKeyLookup | None
) -> DataFrame:
    """Return the IDs of orders in the delivery and of prior orders whose customer features change.

    The guest account appears in every delivery, but its features never change, so its prior
    orders are excluded.
    """
    customer_orders = materialize(
        _get_customer_orders(delivery.orders, prior_orders, get_hot_keys)
    )
    stale_orders = _filter_by_keys(
        customer_orders, _find_changed_customers(customer_orders, delivery.orders)
    )
    affected_dfs = (stale_orders, delivery.orders, delivery.reviews)
    return union_by_name(df.select("order_id") for df in affected_dfs).distinct()


def _find_changed_customers(
    prior_orders: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Return existing customers whose repeat flag or first purchase changes with the new orders."""
    is_earlier = col("is_earlier")
    all_orders = prior_orders.withColumn("is_earlier", lit(True)).unionByName(
        new_orders.select(*_HISTORY_COLUMNS).withColumn("is_earlier", lit(False))
    )
    history = aggregate_customer_history(
        all_orders,
        bool_or(is_earlier).alias("known_before"),
        count(when(is_earlier, col("order_id"))).alias("count_before"),
        F.min(when(is_earlier, purchase_time())).alias("first_before"),
    )
    became_repeat = (col("is_repeat_customer") == 1) & (col("count_before") <= 1)
    first_order_changed = ~col("first_order_date").eqNullSafe(col("first_before"))
    has_changed = col("known_before") & (became_repeat | first_order_changed)
    return history.filter(has_changed).select("customer_id")


def _get_customer_orders(
    orders: DataFrame, all_orders: DataFrame, get_hot_keys: HotKeyLookup | None
) -> DataFrame:
    """Return the full order history of the customers in ``orders``."""
    customer_ids = orders.select("customer_id").distinct()
    return _filter_by_keys(
        all_orders.select(*_HISTORY_COLUMNS), customer_ids, get_hot_keys
    )


def _diff_orders(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the orders whose row values or row counts differ."""
    was_saved = col("was_saved")
    return (
        old_df.withColumn("was_saved", lit(True))
        .unionByName(new_df.withColumn("was_saved", lit(False)))
        .groupBy(*new_df.columns)
        .agg(
            count_if(was_saved).alias("old_copies"),
            count_if(~was_saved).alias("new_copies"),
        )
        .groupBy("order_id")
        .agg(
            bool_or(col("old_copies") != col("new_copies")).alias("differs"),
            when(F.sum("old_copies") > 0, UPDATED)
            .otherwise(INSERTED)
            .alias("change_kind"),
        )
        .filter("differs")
        .drop("differs")
    )


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, get_hot_keys: HotKeyLookup | None = None
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``. Pass ``get_hot_keys`` to avoid sampling ``df`` for skew."""
    [join_key] = keys_df.columns
    if get_hot_keys is None or is_broadcastable(keys_df) or is_broadcastable(df):
        return skew_aware_join(df, keys_df, join_key, "left_semi")
    return salted_join(df, keys_df, join_key, "left_semi", get_hot_keys(join_key))
