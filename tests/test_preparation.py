"""Test the base table transformations on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime

from cartmood.operators.frames import create_small_df
from cartmood.operators.items import build_item_features
from cartmood.operators.orders import (
    build_customer_features_with_history,
    build_order_features,
)
from cartmood.operators.payments import build_payment_features
from cartmood.operators.products import DIMENSION_COLUMNS, clean_products
from cartmood.operators.reviews import get_order_sentiment
from cartmood.sources.schemas import ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS
from tests.support import collect_sorted_rows, table


def make_product(product_id, *dimensions, **fields) -> dict:
    return {
        "product_id": product_id,
        **dict(zip(DIMENSION_COLUMNS, dimensions)),
        **fields,
    }


def make_order(order_id, customer_id, purchased_at, **fields) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": "delivered",
        "order_purchase_timestamp": purchased_at,
        **fields,
    }


def test_clean_products_drops_only_exact_duplicates_and_empty_rows(spark):
    products = table(
        spark,
        PRODUCTS,
        make_product("copied", 5, 5, 57),
        make_product("copied", 5, 5, 57),
        make_product("turned", 10, 20, 30),
        make_product("turned", 30, 20, 10),
        make_product("huge", 2000, 2000, 2000),
        make_product("flat", 10, None, 10),
        make_product(None, 10, None, 10),
        {},
    )

    assert collect_sorted_rows(
        clean_products(products).select("product_id", "volumetric_weight")
    ) == [
        ("copied", 0.29),
        ("flat", None),
        ("huge", 1_600_000.0),
        ("turned", 1.2),
        ("turned", 1.2),
    ]


def test_customer_history_includes_orders_excluded_from_features(spark):
    orders = table(
        spark,
        ORDERS,
        make_order(None, "ann", "2024-01-01 23:59:59"),
        make_order("a", "ann", "2024-01-02 00:00:01"),
        make_order("b", "bo", "2024-01-05 10:00:00"),
        make_order("c", "bo", "never"),
        make_order("d", "cy", "2024-01-07 10:00:00"),
        make_order("e", None, "2024-01-07 10:00:00"),
    )

    features = build_order_features(orders)

    assert collect_sorted_rows(
        features.select("order_id", "is_repeat_customer", "days_since_first_order")
    ) == [
        ("a", 0, 1),
        ("b", 1, 0),
        ("d", 0, 0),
    ]


def test_missing_delivery_date_is_flagged_not_dropped(spark):
    def make_delivered_order(order_id: str, delivered_at: str | None) -> dict:
        return make_order(
            order_id,
            order_id,
            "2024-01-01 10:00:00",
            order_delivered_customer_date=delivered_at,
            order_estimated_delivery_date="2024-01-10 00:00:00",
        )

    orders = table(
        spark,
        ORDERS,
        make_delivered_order("early", "2024-01-07 23:00:00"),
        make_delivered_order("late", "2024-01-11 01:00:00"),
        make_delivered_order("lost", None),
    )

    features = build_order_features(orders).select(
        "order_id", "delivery_date_deviation", "delivery_date_deviation_missing"
    )
    assert collect_sorted_rows(features) == [
        ("early", 3, 0),
        ("late", -1, 0),
        ("lost", -9999, 1),
    ]


def test_order_history_identifies_repeat_customers(spark):
    historical_orders = table(
        spark, ORDERS, make_order("old", "ann", "2024-06-01 12:00:00")
    )
    new_orders = table(
        spark,
        ORDERS,
        make_order("a", "ann", "2024-07-01 08:00:00"),
        make_order("b", "bo", "2024-07-01 08:00:00"),
    )

    assert collect_sorted_rows(
        build_customer_features_with_history(new_orders, historical_orders)
    ) == [
        ("a", "ann", 1, 30, True),
        ("b", "bo", 0, 0, False),
    ]


def test_item_is_counted_once_per_matching_product_row(spark):
    products = table(
        spark,
        PRODUCTS,
        make_product("twice", product_category_name="rugs", product_name_lenght=10),
        make_product("twice", product_category_name="Lamps", product_name_lenght=20),
        make_product("bare"),
    )
    items = [
        ("a", 1, "twice", 5.0, 2.0),
        ("a", 2, "gone", 9.0, 1.0),
        ("b", None, "bare", 7.0, 0.0),
    ]

    features = build_item_features(create_small_df(spark, items, ITEMS), products)

    columns = [
        "item_count",
        "total_price",
        "avg_name_length",
        "categories",
        "price_shipping_ratio",
    ]
    assert collect_sorted_rows(features.select("order_id", *columns)) == [
        ("a", 2, 10.0, 15.0, "Lamps, rugs", 2.5),
        ("b", 0, 7.0, None, "", 0.0),
    ]


def test_payment_types_are_sorted_regardless_of_input_order(spark):
    def make_payment(order_id: str, payment_type: str | None, value: float) -> dict:
        return {
            "order_id": order_id,
            "payment_type": payment_type,
            "payment_value": value,
        }

    payments = table(
        spark,
        PAYMENTS,
        *(
            make_payment("a", payment_type, 0.1)
            for payment_type in ("wallet", "card", "wallet")
        ),
        *(
            make_payment("b", payment_type, -1.0)
            for payment_type in ("card", None, "wallet")
        ),
    )

    assert collect_sorted_rows(build_payment_features(payments)) == [
        ("a", "card, wallet", None, 2, 0.3),
        ("b", "card, wallet", None, 2, -3.0),
    ]


def test_order_sentiment_uses_latest_review_with_deterministic_tiebreak(spark):
    def make_review(
        order_id: str, review_id: str, score: int | None, day: int | None
    ) -> dict:
        return {
            "order_id": order_id,
            "review_id": review_id,
            "review_score": score,
            "review_answer_timestamp": day and datetime(2024, 1, day),
        }

    reviews = table(
        spark,
        REVIEWS,
        *(make_review("edited", "r", 5, 1), make_review("edited", "q", 3, 2)),
        *(make_review("tied", "r1", 1, 1), make_review("tied", "r2", 4, 1)),
        *(make_review("undated", "r", 5, 1), make_review("undated", "s", 1, None)),
        make_review("unscored", "r", None, 1),
    )

    assert dict(collect_sorted_rows(get_order_sentiment(reviews))) == {
        "edited": "negative",
        "tied": "positive",
        "undated": "positive",
        "unscored": "negative",
    }
