"""Jobs that aggregate data for the sentiment charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmood.learning.text import top_negative_words
from cartmood.operators import breakdowns
from cartmood.plans.basetables import load_training_basetable
from cartmood.sources.tables import read_table, read_tables

_ORDERS_AND_REVIEWS = ("shop_orders", "order_reviews")
_SALES_AND_REVIEWS = ("order_items", "products", "order_reviews")


def sentiment_distribution(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Count positive and negative orders overall and by status, payment type and repeat flag."""
    return breakdowns.sentiment_by_dimension(
        load_training_basetable(spark, data_dir, basetable_dir)
    )


def sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of negatively reviewed orders in each product category."""
    return breakdowns.by_category(*read_tables(spark, data_dir, *_SALES_AND_REVIEWS))


def sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral, negative and unscored orders by month of purchase."""
    return breakdowns.by_month(*read_tables(spark, data_dir, *_ORDERS_AND_REVIEWS))


def sentiment_by_delivery_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of negative reviews by how many weeks early or late the delivery was."""
    return breakdowns.sentiment_by_weeks_early(
        *read_tables(spark, data_dir, *_ORDERS_AND_REVIEWS)
    )


def worst_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by number of negatively reviewed orders."""
    return breakdowns.top_negative_products(
        *read_tables(spark, data_dir, *_SALES_AND_REVIEWS)
    )


def repurchase_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repurchase rate by the sentiment of each customer's first order."""
    return breakdowns.repurchase(*read_tables(spark, data_dir, *_ORDERS_AND_REVIEWS))


def review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment transitions from first to latest review, with the mean days between them.

    Only the latest review determines the label, so this shows how long labels take to stabilize.
    """
    return breakdowns.sentiment_transitions(
        read_table(spark, data_dir, "order_reviews")
    )


def complaint_words(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the words most associated with negative reviews, to identify common complaints."""
    return top_negative_words(read_table(spark, data_dir, "order_reviews"), count)
