"""Order timestamp parsing, customer history and derived order features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, datediff, lit
from pyspark.sql.types import NumericType, StructField

from cartmood.functions.names import column, quoted
from cartmood.functions.times import month_start, parse_timestamp
from cartmood.operators.frames import with_costly_column
from cartmood.operators.skew import skew_aware_join
from cartmood.sources.schemas import ORDERS

# Maps each parsed timestamp column to its source string column.
TIME_COLUMNS = {
    "purchased_at": "order_purchase_timestamp",
    "delivered_at": "order_delivered_customer_date",
    "estimated_at": "order_estimated_delivery_date",
}

# Sentinel deviation, in days, for orders with no actual or estimated delivery date.
UNKNOWN_DEVIATION = -9999

# Maps each column required to build features to the reason reported when it is null.
REQUIRED_COLUMNS = {
    "order_id": "null_order_id",
    "customer_id": "null_customer",
    "order_status": "null_status",
    "purchased_at": "no_purchase_time",
}


def purchase_time() -> Column:
    """Return the purchase timestamp, or null if it cannot be parsed."""
    return parse_timestamp(col(TIME_COLUMNS["purchased_at"]))


def with_parsed_timestamps(orders: DataFrame) -> DataFrame:
    """Add the three parsed timestamp columns. Unparseable values become null."""
    return orders.withColumns(
        {
            name: parse_timestamp(col(source_col))
            for name, source_col in TIME_COLUMNS.items()
        }
    )


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Return each row's parsed timestamps and its count of non-null values that failed to parse."""
    parse_failures = (
        (col(source_col).isNotNull() & col(name).isNull()).cast("int")
        for name, source_col in TIME_COLUMNS.items()
    )
    return with_parsed_timestamps(orders).select(
        "order_id", *TIME_COLUMNS, sum(parse_failures).alias("bad_values")
    )


def filter_complete_orders(orders: DataFrame) -> DataFrame:
    """Parse the timestamps and drop rows with a null in any of :data:`REQUIRED_COLUMNS`."""
    parsed_df = with_costly_column(
        with_parsed_timestamps(orders), "purchased_at", purchase_time()
    )
    return parsed_df.dropna(subset=list(REQUIRED_COLUMNS))


def get_order_months(orders: DataFrame) -> DataFrame:
    """Return one row per order with the month of its earliest valid purchase timestamp."""
    return (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(month_start(F.min(purchase_time())).alias("month_start"))
        .filter(col("month_start").isNotNull())
    )


def aggregate_customer_history(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate all order rows by customer, including any ``extra_aggs``."""
    order_count = count("order_id")
    return (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            order_count.alias("order_count"),
            F.min(purchase_time()).alias("first_order_date"),
            (order_count > 1).cast("int").alias("is_repeat_customer"),
            *extra_aggs,
        )
    )


def delivery_features() -> list[Column]:
    """Return the number of days the delivery was early and a missing-value indicator."""
    days_early = datediff("estimated_at", "delivered_at")
    return [
        coalesce(days_early, lit(UNKNOWN_DEVIATION)).alias("delivery_date_deviation"),
        days_early.isNull().cast("int").alias("delivery_date_deviation_missing"),
    ]


def build_order_features(
    orders: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build customer and delivery features for every complete order row.

    If ``orders`` is a subset, pass all order rows for its customers as ``history``.
    Columns outside the declared schema become extra features after the status column: numeric
    columns keep their type and all others are cast to string. Rows with a null in an extra
    column are dropped as incomplete, but still count towards customer history.
    """
    extra_fields = [field for field in orders.schema if field.name not in ORDERS.names]
    extra_cols = [quoted(field.name) for field in extra_fields]
    features = _join_customer_history(
        orders, orders if history is None else history, carried=extra_cols
    )
    return (features.dropna(subset=extra_cols) if extra_cols else features).select(
        "order_id",
        "order_status",
        *map(_cast_feature, extra_fields),
        "is_repeat_customer",
        "days_since_first_order",
        "delivery_date_deviation",
        "delivery_date_deviation_missing",
    )


def build_customer_features_with_history(
    orders: DataFrame, prior_orders: DataFrame
) -> DataFrame:
    """Build customer features for new orders, including ``prior_orders`` in the history."""
    all_orders = prior_orders.withColumn("is_earlier", lit(True)).unionByName(
        orders.withColumn("is_earlier", lit(False))
    )
    features = _join_customer_history(
        orders, all_orders, bool_or("is_earlier").alias("known_before")
    )
    return features.fillna({"known_before": False}).select(
        "order_id",
        "customer_id",
        "is_repeat_customer",
        "days_since_first_order",
        "known_before",
    )


def _cast_feature(field: StructField) -> Column:
    value = column(field.name)
    return value if isinstance(field.dataType, NumericType) else value.cast("string")


def _join_customer_history(
    orders: DataFrame,
    history: DataFrame,
    *extra_aggs: Column,
    carried: Sequence[str] = (),
) -> DataFrame:
    # Most customers have only one row, their first order, so they can be left out of the lookup.
    repeat_customers = aggregate_customer_history(
        history, count("*").alias("rows"), *extra_aggs
    ).filter("rows > 1")
    repeat_customers = repeat_customers.drop("rows", "order_count")
    complete_orders = filter_complete_orders(orders).select(
        *REQUIRED_COLUMNS, *carried, *delivery_features()
    )
    return (
        skew_aware_join(
            complete_orders, repeat_customers, "customer_id", "left", census=orders
        )
        .withColumn(
            "days_since_first_order", datediff("purchased_at", "first_order_date")
        )
        .fillna(0, ["is_repeat_customer", "days_since_first_order"])
    )
