"""Review deduplication and order sentiment labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cartmood.functions.sentiment import binary_sentiment, three_way_sentiment

# Columns needed to label an order. Excludes the review text, by far the largest column.
LABEL_COLUMNS = ("order_id", "review_id", "review_score", "review_answer_timestamp")


def recency_sort_key() -> Column:
    """Return a sort key that is greatest for the latest review.

    Timestamp ties are broken by the higher review ID, then the higher score. Nulls sort lowest.
    """
    return struct("review_answer_timestamp", "review_id", "review_score")


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review and its sentiment for each order. Supports streaming.

    Using ``max`` allows partial aggregation before the shuffle, however many reviews an order has.
    """
    return (
        reviews.groupBy("order_id")
        .agg(F.max(recency_sort_key()).alias("latest"))
        .select(
            "order_id",
            "latest.review_id",
            "latest.review_score",
            "latest.review_answer_timestamp",
            binary_sentiment(col("latest.review_score")).alias("review"),
        )
    )


def get_order_sentiment(reviews: DataFrame) -> DataFrame:
    """Label each order as positive or negative based on its latest review."""
    return get_latest_reviews(reviews).select("order_id", "review")


def classify_reviews(reviews: DataFrame) -> DataFrame:
    """Add a sentiment to each review: positive, neutral, negative, or null if it has no score."""
    return reviews.withColumn("sentiment", three_way_sentiment(col("review_score")))
