"""DuckDB SQL for the preparation jobs, run against views named after the input tables."""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a timestamp, yielding null unless the format matches exactly."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    is_valid = (
        f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0"
    )
    return f"(CASE WHEN {is_valid} THEN {parsed} END)"


def _to_cents_sql(amount: str) -> str:
    return f"(CASE WHEN isfinite({amount}) THEN CAST(round({amount} * 100) AS HUGEINT) END)"


def _rounded_quotient_sql(numerator: str, denominator: str) -> str:
    magnitude = (
        f"(2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return f"(sign({numerator}) * sign({denominator}) * ({magnitude}))"


def _concat_distinct_sql(column: str) -> str:
    return f"coalesce(string_agg(DISTINCT {column}, ', ' ORDER BY {column}), '')"


THREE_WAY_SENTIMENT = """
CASE WHEN review_score >= 4 THEN 'positive'
     WHEN review_score = 3 THEN 'neutral'
     WHEN review_score <= 2 THEN 'negative' END
"""

PRODUCTS_CLEAN = f"""
WITH measured AS (
    SELECT * EXCLUDE (product_length_cm, product_height_cm, product_width_cm),
           product_length_cm::HUGEINT * product_height_cm * product_width_cm AS volume
    FROM (SELECT DISTINCT * FROM products)
)
SELECT * EXCLUDE (volume), {_rounded_quotient_sql("volume", "50")} / 100 AS volumetric_weight
FROM measured
WHERE coalesce(product_id, product_category_name) IS NOT NULL
   OR coalesce(product_name_lenght, product_description_lenght, product_photos_qty,
               product_weight_g, volume) IS NOT NULL
"""

ORDERS_WITH_TIMESTAMPS = f"""
SELECT *,
       {parse_timestamp_sql("order_purchase_timestamp")} AS purchased_at,
       {parse_timestamp_sql("order_delivered_customer_date")} AS delivered_at,
       {parse_timestamp_sql("order_estimated_delivery_date")} AS estimated_at
FROM shop_orders
"""

PARSE_TIMESTAMPS = f"""
SELECT order_id, purchased_at, delivered_at, estimated_at,
       (order_purchase_timestamp IS NOT NULL AND purchased_at IS NULL)::INT
       + (order_delivered_customer_date IS NOT NULL AND delivered_at IS NULL)::INT
       + (order_estimated_delivery_date IS NOT NULL AND estimated_at IS NULL)::INT AS bad_values
FROM ({ORDERS_WITH_TIMESTAMPS})
"""

CUSTOMER_BEHAVIOR = f"""
SELECT customer_id, count(order_id) AS order_count, min(purchased_at) AS first_order_date,
       (count(order_id) > 1)::INT AS is_repeat_customer
FROM ({ORDERS_WITH_TIMESTAMPS})
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

ORDERS_FEATURES = f"""
SELECT order_id, order_status, is_repeat_customer,
       (purchased_at::DATE - first_order_date::DATE)::INT AS days_since_first_order,
       coalesce(estimated_at::DATE - delivered_at::DATE, -9999)::INT AS delivery_date_deviation,
       (estimated_at IS NULL OR delivered_at IS NULL)::INT AS delivery_date_deviation_missing
FROM ({ORDERS_WITH_TIMESTAMPS}) JOIN ({CUSTOMER_BEHAVIOR}) USING (customer_id)
WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND purchased_at IS NOT NULL
"""

HOLDOUT_CUSTOMER_HISTORY = f"""
WITH everything AS (
    SELECT *, {parse_timestamp_sql("order_purchase_timestamp")} AS purchased_at
    FROM (SELECT *, true AS earlier FROM shop_orders
          UNION ALL SELECT *, false FROM holdout_orders)
)
SELECT order_id, customer_id,
       (count(order_id) OVER customer > 1)::INT AS is_repeat_customer,
       (purchased_at::DATE - (min(purchased_at) OVER customer)::DATE)::INT
           AS days_since_first_order,
       bool_or(earlier) OVER customer AS known_before
FROM everything
WHERE customer_id IS NOT NULL
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY NOT earlier AND order_id IS NOT NULL AND order_status IS NOT NULL
    AND purchased_at IS NOT NULL
"""

ITEMS_PRODUCTS_JOIN = f"""
SELECT order_id, order_item_id, product_id, price, shipping_cost,
       product_category_name, product_weight_g, volumetric_weight
FROM order_items JOIN ({PRODUCTS_CLEAN}) USING (product_id)
"""

ORDER_ITEMS_AGG = f"""
WITH pairs AS (
    SELECT * REPLACE ({_to_cents_sql("price")} AS price,
                      {_to_cents_sql("shipping_cost")} AS shipping_cost,
                      {_to_cents_sql("volumetric_weight")} AS volumetric_weight)
    FROM order_items JOIN ({PRODUCTS_CLEAN}) USING (product_id)
)
SELECT order_id,
       count(order_item_id) AS item_count,
       sum(price) / 100 AS total_price,
       sum(shipping_cost) / 100 AS total_shipping_cost,
       sum(product_name_lenght) / count(product_name_lenght) AS avg_name_length,
       sum(product_description_lenght) / count(product_description_lenght)
           AS avg_description_length,
       sum(product_photos_qty)::BIGINT AS total_photos,
       sum(product_weight_g)::BIGINT AS total_weight_g,
       sum(volumetric_weight) / 100 AS total_volumetric_weight,
       {_concat_distinct_sql("product_category_name")} AS categories,
       count(DISTINCT product_category_name) AS unique_category_count,
       CASE WHEN sum(shipping_cost) <> 0
            THEN {_rounded_quotient_sql("100 * sum(price)", "sum(shipping_cost)")} / 100
            ELSE 0 END AS price_shipping_ratio
FROM pairs
GROUP BY order_id
"""

PAYMENTS_AGG = f"""
SELECT order_id,
       {_concat_distinct_sql("payment_type")} AS payment_type,
       max(payment_installments) AS max_installments,
       count(DISTINCT payment_type) AS unique_payment_type,
       sum({_to_cents_sql("payment_value")}) / 100 AS order_payment
FROM order_payments
GROUP BY order_id
"""

LATEST_REVIEW = """
SELECT order_id, review_id, review_score, review_answer_timestamp,
       CASE WHEN review_score >= 4 THEN 'positive' ELSE 'negative' END AS review
FROM order_reviews
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC NULLS LAST,
             review_score DESC NULLS LAST
) = 1
"""

REVIEW_SENTIMENT = f"SELECT order_id, review FROM ({LATEST_REVIEW})"

REVIEW_SENTIMENT_3WAY = f"""
SELECT review_id, order_id, review_score, {THREE_WAY_SENTIMENT} AS sentiment FROM order_reviews
"""

PRODUCT_TRACK_RECORD = f"""
WITH purchases AS (
    SELECT order_id, min({parse_timestamp_sql("order_purchase_timestamp")}) AS purchased_at
    FROM (FROM shop_orders UNION ALL FROM holdout_orders)
    WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING purchased_at IS NOT NULL
), sales AS (
    SELECT DISTINCT order_id, product_id FROM (FROM order_items UNION ALL FROM holdout_order_items)
), pairs AS (
    SELECT own.order_id, coalesce(review_score < 4, true) AS is_negative
    FROM purchases JOIN sales AS own USING (order_id)
    JOIN sales AS other ON other.product_id = own.product_id AND other.order_id <> own.order_id
    JOIN order_reviews AS review
        ON review.order_id = other.order_id AND review_answer_timestamp < purchased_at
    QUALIFY row_number() OVER (
        PARTITION BY own.order_id, own.product_id, other.order_id
        ORDER BY review_answer_timestamp DESC, review_id DESC NULLS LAST,
                 review_score DESC NULLS LAST
    ) = 1
)
SELECT order_id, purchased_at,
       (SELECT count(product_id) FROM sales WHERE order_id = purchases.order_id) AS product_count,
       count(is_negative) AS reviewed_count, count(*) FILTER (is_negative) AS negative_count,
       avg(is_negative::INT) AS negative_share
FROM purchases LEFT JOIN pairs USING (order_id)
GROUP BY order_id, purchased_at
"""
