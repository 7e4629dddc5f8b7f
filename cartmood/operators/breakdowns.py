"""Sentiment broken down by time, category, product, delivery and customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    lit,
    row_number,
    struct,
    when,
)

from cartmood.functions.sentiment import (
    NEGATIVE,
    POSITIVE,
    binary_sentiment,
    sentiment_counts,
)
from cartmood.operators.items import get_order_categories
from cartmood.operators.orders import (
    filter_complete_orders,
    delivery_features,
    get_order_months,
    with_parsed_timestamps,
)
from cartmood.operators.products import get_product_categories
from cartmood.operators.reviews import (
    get_latest_reviews,
    get_order_sentiment,
    recency_sort_key,
)
from cartmood.operators.skew import skew_aware_join

DIMENSIONS = ("order_status", "payment_type", "is_repeat_customer")
OVERALL = "all"
NOT_REVIEWED = "none"


def sentiment_by_dimension(
    basetable: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count positive and negative rows overall and for each level of each dimension."""
    levels = [col(name).cast("string") for name in dimensions]
    return (
        basetable.select("review", *levels, lit(OVERALL).alias(OVERALL))
        .unpivot("review", None, "dimension", "level")
        .groupBy("dimension", "level")
        .agg(
            count_if(col("review") == POSITIVE).alias("positive_count"),
            *_negative_aggregates(),
        )
    )


def by_category(items: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate order sentiment by category. An order counts once in each of its categories."""
    return (
        get_order_categories(items, products)
        .join(get_order_sentiment(reviews), "order_id")
        .groupBy("product_category_name")
        .agg(count("*").alias("order_count"), *_negative_aggregates())
    )


def by_month(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count orders per purchase month by the three-class sentiment of their latest review."""
    return (
        get_order_months(orders)
        .join(get_latest_reviews(reviews), "order_id", "left")
        .groupBy("month_start")
        .agg(
            count("*").alias("order_count"),
            *sentiment_counts(col("review_score")),
            (count("review_score") / count("*")).alias("scored_share"),
        )
    )


def sentiment_by_weeks_early(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate reviewed order rows by whole weeks delivered early (null if unknown)."""
    deliveries = filter_complete_orders(orders).select("order_id", *delivery_features())
    weeks_early = when(
        col("delivery_date_deviation_missing") == 0,
        floor(col("delivery_date_deviation") / 7),
    )
    return (
        skew_aware_join(
            deliveries, get_order_sentiment(reviews), "order_id", census=orders
        )
        .groupBy(weeks_early.cast("int").alias("weeks_early"))
        .agg(count("*").alias("row_count"), *_negative_aggregates())
    )


def top_negative_products(
    items: DataFrame, products: DataFrame, reviews: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products per category by number of negatively reviewed orders."""
    order_products = items.select("order_id", "product_id").distinct()
    per_product = (
        skew_aware_join(
            order_products, get_order_sentiment(reviews), "order_id", census=items
        )
        .groupBy("product_id")
        .agg(count("*").alias("order_count"), *_negative_aggregates())
        .filter(col("negative_count") > 0)
    )
    # Spark applies the rank limit before the shuffle too, so a large category stays cheap.
    rank_window = Window.partitionBy("product_category_name").orderBy(
        desc("negative_count"), "order_count", "product_id"
    )
    return (
        per_product.join(get_product_categories(products).dropna(), "product_id")
        .select(
            "product_category_name",
            row_number().over(rank_window).alias("product_rank"),
            "product_id",
            "order_count",
            "negative_count",
        )
        .filter(col("product_rank") <= top_n)
    )


def repurchase(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the repurchase rate and mean days to repurchase by first-order sentiment."""
    purchases = (
        with_parsed_timestamps(orders)
        .select("customer_id", "order_id", "purchased_at")
        .dropna()
    )
    first_orders = purchases.groupBy("customer_id").agg(
        F.min(struct("purchased_at", "order_id")).alias("first")
    )
    days_since_first_order = when(
        col("order_id") != col("first.order_id"),
        datediff("purchased_at", "first.purchased_at"),
    )
    customers = (
        skew_aware_join(purchases, first_orders, "customer_id", census=orders)
        .groupBy("customer_id", col("first.order_id").alias("first_order_id"))
        .agg(F.min(days_since_first_order).alias("days_to_return"))
        .select(col("first_order_id").alias("order_id"), "days_to_return")
    )
    return (
        skew_aware_join(
            customers, get_order_sentiment(reviews), "order_id", "left", census=orders
        )
        .groupBy(coalesce("review", lit(NOT_REVIEWED)).alias("first_review"))
        .agg(
            count("*").alias("customer_count"),
            count("days_to_return").alias("returned_count"),
            (count("days_to_return") / count("*")).alias("returned_share"),
            avg("days_to_return").alias("mean_days_to_return"),
        )
    )


def sentiment_transitions(reviews: DataFrame) -> DataFrame:
    """Count orders with multiple distinct reviews by their first and latest sentiment."""
    first, latest = col("first"), col("latest")
    days_between = datediff(
        latest["review_answer_timestamp"], first["review_answer_timestamp"]
    )
    return (
        reviews.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.min(recency_sort_key()).alias("first"),
            F.max(recency_sort_key()).alias("latest"),
        )
        .filter(first != latest)
        .groupBy(
            binary_sentiment(first["review_score"]).alias("first_review"),
            binary_sentiment(latest["review_score"]).alias("latest_review"),
        )
        .agg(
            count("*").alias("order_count"),
            avg(days_between).alias("mean_days_between"),
        )
    )


def _negative_aggregates() -> list[Column]:
    negative_count = count_if(col("review") == NEGATIVE)
    return [
        negative_count.alias("negative_count"),
        (negative_count / count("*")).alias("negative_share"),
    ]
