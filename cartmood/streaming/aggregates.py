"""Tables maintained by streaming aggregations that reuse the batch operators.

Each micro-batch is partially aggregated before the shuffle, merged into the state for its keys,
and upserted for those keys only, so its cost does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartmood.functions.sentiment import sentiment_counts
from cartmood.operators.items import build_item_features
from cartmood.operators.payments import build_payment_features
from cartmood.operators.reviews import get_latest_reviews
from cartmood.sources import storage
from cartmood.sources.keyed_table import KeyedTable
from cartmood.streaming.feed import Feed


def latest_review_feed(reviews: DataFrame, folder: str) -> Feed:
    """Build a feed of the latest review per order. Late-arriving older reviews have no effect."""
    return _make_upsert_feed(
        get_latest_reviews(reviews.dropna(subset="order_id")), "order_id", folder
    )


def payments_feed(payments: DataFrame, folder: str) -> Feed:
    """Build a feed of payment features per order."""
    return _make_upsert_feed(
        build_payment_features(payments.dropna(subset="order_id")), "order_id", folder
    )


def items_feed(
    items: DataFrame, products: DataFrame, historical_items: DataFrame, folder: str
) -> Feed:
    """Build a feed of item features per order, using the product catalogue as of feed creation.

    ``historical_items`` is a static table used to detect hot product keys.
    """
    features = build_item_features(
        items.dropna(subset="order_id"), products, census=historical_items
    )
    return _make_upsert_feed(features, "order_id", folder)


def daily_sentiment_feed(reviews: DataFrame, folder: str) -> Feed:
    """Build a feed of review counts by sentiment and answer date."""
    day = col("review_answer_timestamp").cast("date").alias("answer_day")
    counts = (
        reviews.dropna(subset="review_answer_timestamp")
        .groupBy(day)
        .agg(*sentiment_counts(col("review_score")))
    )
    return _make_upsert_feed(counts, "answer_day", folder)


def _make_upsert_feed(agg_df: DataFrame, key: str, folder: str) -> Feed:
    table = KeyedTable(
        agg_df.sparkSession, storage.join(folder, "table"), key, agg_df.schema
    )

    def save_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # The batch is already written, but Spark only commits state once its rows are consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        table.upsert(batch_df, batch_id)

    return Feed(agg_df, save_batch, table.read, folder)
