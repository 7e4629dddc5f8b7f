"""Schemas for the input tables and the base table. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The "lenght" misspelling matches the shop's export.
PRODUCTS = _table(
    product_id=_STRING,
    product_category_name=_STRING,
    product_name_lenght=_INT,
    product_description_lenght=_INT,
    product_photos_qty=_INT,
    product_weight_g=_INT,
    product_length_cm=_INT,
    product_height_cm=_INT,
    product_width_cm=_INT,
)

# Three timestamp columns arrive as free-form strings and are parsed downstream.
ORDERS = _table(
    order_id=_STRING,
    customer_id=_STRING,
    order_status=_STRING,
    order_purchase_timestamp=_STRING,
    order_approved_at=_TIMESTAMP,
    order_delivered_carrier_date=_TIMESTAMP,
    order_delivered_customer_date=_STRING,
    order_estimated_delivery_date=_STRING,
)

ITEMS = _table(
    order_id=_STRING,
    order_item_id=_INT,
    product_id=_STRING,
    price=_DOUBLE,
    shipping_cost=_DOUBLE,
)

PAYMENTS = _table(
    order_id=_STRING,
    payment_sequential=_INT,
    payment_type=_STRING,
    payment_installments=_INT,
    payment_value=_DOUBLE,
)

REVIEWS = _table(
    review_id=_STRING,
    order_id=_STRING,
    review_score=_INT,
    review_text=_STRING,
    review_creation_date=_TIMESTAMP,
    review_answer_timestamp=_TIMESTAMP,
)

UPLOADS = _table(
    upload_id=_LONG, target_table=_STRING, received_at=_TIMESTAMP, csv_text=_STRING
)

SCORING_BASETABLE = _table(
    order_id=_STRING,
    order_status=_STRING,
    is_repeat_customer=_INT,
    days_since_first_order=_INT,
    delivery_date_deviation=_INT,
    delivery_date_deviation_missing=_INT,
    item_count=_LONG,
    total_price=_DOUBLE,
    total_shipping_cost=_DOUBLE,
    avg_name_length=_DOUBLE,
    avg_description_length=_DOUBLE,
    total_photos=_LONG,
    total_weight_g=_LONG,
    total_volumetric_weight=_DOUBLE,
    categories=_STRING,
    unique_category_count=_LONG,
    price_shipping_ratio=_DOUBLE,
    payment_type=_STRING,
    max_installments=_INT,
    unique_payment_type=_LONG,
    order_payment=_DOUBLE,
)

TRAINING_BASETABLE = StructType([*SCORING_BASETABLE, StructField("review", _STRING)])

LABELLED_PREDICTIONS = _table(
    order_id=_STRING,
    label=_DOUBLE,
    split=_STRING,
    probability=_DOUBLE,
    prediction=_DOUBLE,
)

SHOP_TABLES = {
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
}

HOLDOUT_TABLES = {
    "holdout_products": PRODUCTS,
    "holdout_orders": ORDERS,
    "holdout_order_items": ITEMS,
    "holdout_order_payments": PAYMENTS,
}

INPUT_TABLES = {**SHOP_TABLES, **HOLDOUT_TABLES, "csv_uploads": UPLOADS}
