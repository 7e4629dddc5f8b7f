"""Scoring coverage: unscorable orders, their exclusion reasons, and fallback predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, when

from cartmood.learning.encoding import Encoding
from cartmood.operators.baseline import predict_from_delivery
from cartmood.operators.frames import union_by_name
from cartmood.operators.items import build_item_features
from cartmood.operators.orders import build_order_features
from cartmood.operators.payments import build_payment_features
from cartmood.operators.skew import skew_aware_join
from cartmood.sources.tables import Shop

# Reasons an order can be excluded from scoring, listed in pipeline order.
UNSCORED_REASONS = (
    "incomplete_order",
    "no_items",
    "no_payments",
    "lacking_feature",
    "unseen_level",
)


def build_scoring_candidates(shop: Shop) -> DataFrame:
    """Build the shop's base table, retaining complete order rows that lack items or payments."""
    item_payment_df = build_item_features(shop.items, shop.products).join(
        build_payment_features(shop.payments), "order_id", "left"
    )
    orders_df = build_order_features(shop.orders)
    return skew_aware_join(
        orders_df, item_payment_df, "order_id", "left", census=shop.orders
    )


def find_unscored_orders(
    orders_df: DataFrame, candidates_df: DataFrame, encoding: Encoding
) -> DataFrame:
    """Return one row per unscored order with the reason it was excluded.

    If an order has multiple candidate rows, the one that fails latest determines the reason.
    """
    reason_index = (
        when(col("item_count").isNull(), UNSCORED_REASONS.index("no_items"))
        .when(
            col("unique_payment_type").isNull(), UNSCORED_REASONS.index("no_payments")
        )
        .when(~encoding.features.all_given(), UNSCORED_REASONS.index("lacking_feature"))
        .when(~col("scorable"), UNSCORED_REASONS.index("unseen_level"))
        .otherwise(len(UNSCORED_REASONS))
    )
    all_orders_df = orders_df.select("order_id", lit(0).alias("hurdle")).dropna()
    return (
        encoding.mark_scorable(candidates_df)
        .select("order_id", reason_index.alias("hurdle"))
        .unionByName(all_orders_df)
        .groupBy("order_id")
        .agg(get(lit(list(UNSCORED_REASONS)), F.max("hurdle")).alias("reason"))
        .filter(col("reason").isNotNull())
    )


def predict_with_fallback(orders_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return one ``prediction`` per order from the forest, falling back to the delivery rule.

    ``scored_df`` is the output of ``SentimentModel.score``. An order with multiple rows gets its
    minimum (most negative) prediction.
    """
    prediction_dfs = [
        scored_df.select("order_id", col("prediction").alias("forest")),
        predict_from_delivery(orders_df).select(
            "order_id", col("prediction").alias("rule")
        ),
    ]
    return (
        union_by_name(prediction_dfs)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            coalesce(F.min("forest"), F.min("rule")).alias("prediction"),
            when(count("forest") > 0, "forest")
            .otherwise("delivery_rule")
            .alias("model"),
        )
    )
