"""Baseline model: predict positive sentiment if the delivery was not late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cartmood.functions.sentiment import sentiment_to_label
from cartmood.functions.times import SECONDS_PER_DAY, seconds_between
from cartmood.operators.orders import UNKNOWN_DEVIATION, with_parsed_timestamps
from cartmood.operators.reviews import get_order_sentiment
from cartmood.operators.skew import skew_aware_join

UNKNOWN_SCORE = UNKNOWN_DEVIATION * SECONDS_PER_DAY


def predict_from_delivery(orders: DataFrame) -> DataFrame:
    """Add ``score`` (how many seconds early the delivery was) and ``prediction``."""
    seconds_early = seconds_between(col("delivered_at"), col("estimated_at"))
    return (
        with_parsed_timestamps(orders)
        .withColumn("score", coalesce(seconds_early, lit(UNKNOWN_SCORE)))
        .withColumn("prediction", (col("score") >= 0).cast("double"))
    )


def build_labelled_baseline(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the baseline prediction and ``label`` for each reviewed order row."""
    predictions = predict_from_delivery(orders).select(
        "order_id", "score", "prediction"
    )
    return skew_aware_join(
        predictions, get_order_sentiment(reviews), "order_id"
    ).select(
        "order_id",
        sentiment_to_label(col("review")).alias("label"),
        "score",
        "prediction",
    )
