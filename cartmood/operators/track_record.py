"""Point-in-time review history of each order's products, as of the purchase time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    lag,
    lit,
    max_by,
    min_by,
    try_divide,
    zeroifnull,
)

from cartmood.concurrency import map_concurrently
from cartmood.functions.sentiment import NEGATIVE, binary_sentiment
from cartmood.operators.frames import union_by_name
from cartmood.operators.ordering import with_running_totals
from cartmood.operators.orders import purchase_time
from cartmood.operators.reviews import recency_sort_key
from cartmood.operators.skew import skew_aware_join
from cartmood.sources.workspace import materialize

_COUNT_COLUMNS = ("reviewed_count", "negative_count")


def build_product_review_history(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count other reviewed and negatively reviewed orders of each order's products at purchase.

    To avoid a self-join on orders, each review is treated as a delta to its products' counts.
    Each purchase looks up the running total of earlier deltas and subtracts its own order's.
    """
    purchase_times = orders.groupBy("order_id").agg(
        F.min(purchase_time()).alias("time")
    )
    order_products = items.select("order_id", "product_id").distinct()
    purchases, sales, deltas = map_concurrently(
        orders.sparkSession,
        materialize,
        [
            purchase_times.dropna(),
            order_products.dropna(),
            _compute_review_deltas(reviews),
        ],
    )
    purchase_events = materialize(skew_aware_join(sales, purchases, "order_id"))
    timeline = (
        union_by_name([skew_aware_join(sales, deltas, "order_id"), purchase_events])
        .groupBy("product_id", "time")
        .agg(*_sum_columns(*_COUNT_COLUMNS))
    )
    running_totals = with_running_totals(
        timeline, ["product_id"], [asc("time")], _COUNT_COLUMNS
    ).select(
        "product_id",
        "time",
        *(col(f"{name}_before").alias(name) for name in _COUNT_COLUMNS),
    )
    totals_at_purchase = purchase_events.join(
        running_totals, ["product_id", "time"]
    ).withColumn("product_count", lit(1))

    purchases = purchases.withColumnRenamed("time", "purchased_at")
    own_deltas = (
        skew_aware_join(deltas, purchases, "order_id")
        .filter(col("time") < col("purchased_at"))
        .select(
            "order_id", *(col(name).alias(f"own_{name}") for name in _COUNT_COLUMNS)
        )
    )
    sum_exprs = _sum_columns("product_count", *_COUNT_COLUMNS, *own_deltas.columns[1:])
    other_order_counts = (
        (col(n) - col("product_count") * col(f"own_{n}")).alias(n)
        for n in _COUNT_COLUMNS
    )
    return (
        union_by_name([purchases, totals_at_purchase, own_deltas])
        .groupBy("order_id")
        .agg(F.max("purchased_at").alias("purchased_at"), *sum_exprs)
        .select("order_id", "purchased_at", "product_count", *other_order_counts)
        .withColumn("negative_share", try_divide("negative_count", "reviewed_count"))
    )


def _compute_review_deltas(reviews: DataFrame) -> DataFrame:
    """Return timestamped count deltas for each order's first review and later sentiment changes.

    Each review is compared with the previous one, first within each day and then across days,
    so that no single task has to sort all reviews of a heavily reviewed order.
    """
    is_negative = (
        binary_sentiment(F.max(recency_sort_key())["review_score"]) == NEGATIVE
    )
    sentiments = (
        reviews.dropna(subset=["order_id", "review_answer_timestamp"])
        .groupBy("order_id", col("review_answer_timestamp").alias("time"))
        .agg(is_negative.cast("int").alias("negative"))
        .withColumn("day", col("time").cast("date"))
    )
    prev_in_day = lag("negative").over(
        Window.partitionBy("order_id", "day").orderBy("time")
    )
    daily_df = sentiments.groupBy("order_id", "day").agg(
        F.min("time").alias("time"),
        min_by("negative", "time").alias("negative"),
        max_by("negative", "time").alias("closing"),
    )
    prev_day_closing = lag("closing").over(
        Window.partitionBy("order_id").orderBy("day")
    )
    intraday_df = sentiments.withColumn("before", prev_in_day).dropna()
    negative = col("negative")
    prev_negative = col("before")
    return (
        union_by_name([intraday_df, daily_df.withColumn("before", prev_day_closing)])
        .filter(~negative.eqNullSafe(prev_negative))
        .select(
            "order_id",
            "time",
            prev_negative.isNull().cast("int").alias("reviewed_count"),
            (negative - zeroifnull(prev_negative)).alias("negative_count"),
        )
    )


def _sum_columns(*col_names: str) -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in col_names]
