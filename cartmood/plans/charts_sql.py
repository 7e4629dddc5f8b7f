"""DuckDB SQL equivalents of the chart jobs."""

from cartmood.plans.basetables_sql import BASETABLE_TRAINING
from cartmood.plans.preparation_sql import (
    ITEMS_PRODUCTS_JOIN,
    LATEST_REVIEW,
    ORDERS_FEATURES,
    REVIEW_SENTIMENT,
    ORDERS_WITH_TIMESTAMPS,
)

_NEGATIVE_AGGREGATES = """
count(*) FILTER (review = 'negative') AS negative_count,
avg((review = 'negative')::INT) AS negative_share
"""

SENTIMENT_COUNTS = """
count(*) FILTER (review_score >= 4) AS positive_count,
count(*) FILTER (review_score = 3) AS neutral_count,
count(*) FILTER (review_score <= 2) AS negative_count,
count(*) FILTER (review_score IS NULL) AS unscored_count
"""

SENTIMENT_DISTRIBUTION = f"""
SELECT dimension, level, count(*) FILTER (review = 'positive') AS positive_count, {_NEGATIVE_AGGREGATES}
FROM (SELECT review,
             unnest(['order_status', 'payment_type', 'is_repeat_customer', 'all']) AS dimension,
             unnest([order_status, payment_type, is_repeat_customer::VARCHAR, 'all']) AS level
      FROM ({BASETABLE_TRAINING}))
GROUP BY ALL
"""

SENTIMENT_BY_CATEGORY = f"""
SELECT product_category_name, count(*) AS order_count, {_NEGATIVE_AGGREGATES}
FROM (SELECT DISTINCT order_id, product_category_name FROM ({ITEMS_PRODUCTS_JOIN}))
JOIN ({REVIEW_SENTIMENT}) USING (order_id)
GROUP BY ALL
"""

SENTIMENT_BY_MONTH = f"""
SELECT month_start, count(*) AS order_count, {SENTIMENT_COUNTS},
       avg((review_score IS NOT NULL)::INT) AS scored_share
FROM (SELECT order_id, date_trunc('month', min(purchased_at))::DATE AS month_start
      FROM ({ORDERS_WITH_TIMESTAMPS})
      WHERE order_id IS NOT NULL AND purchased_at IS NOT NULL
      GROUP BY order_id)
LEFT JOIN ({LATEST_REVIEW}) USING (order_id)
GROUP BY ALL
"""

SENTIMENT_BY_DELIVERY_DEVIATION = f"""
SELECT if(delivery_date_deviation_missing = 1, NULL, floor(delivery_date_deviation / 7))::INT
           AS weeks_early,
       count(*) AS row_count, {_NEGATIVE_AGGREGATES}
FROM ({ORDERS_FEATURES}) JOIN ({REVIEW_SENTIMENT}) USING (order_id)
GROUP BY ALL
"""

WORST_PRODUCTS_BY_CATEGORY = f"""
SELECT product_category_name,
       row_number() OVER (PARTITION BY product_category_name
                          ORDER BY negative_count DESC, order_count, product_id)::INT
           AS product_rank,
       product_id, order_count, negative_count
FROM (SELECT product_category_name, product_id, count(DISTINCT order_id) AS order_count,
             count(DISTINCT order_id) FILTER (review = 'negative') AS negative_count
      FROM ({ITEMS_PRODUCTS_JOIN}) JOIN ({REVIEW_SENTIMENT}) USING (order_id)
      GROUP BY ALL)
WHERE product_category_name IS NOT NULL AND negative_count > 0
QUALIFY product_rank <= 10
"""

REPURCHASE_BY_SENTIMENT = f"""
WITH purchases AS (
    SELECT customer_id, order_id, min(purchased_at) AS purchased_at
    FROM ({ORDERS_WITH_TIMESTAMPS})
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND purchased_at IS NOT NULL
    GROUP BY ALL
), firsts AS (
    SELECT order_id, (lead(purchased_at) OVER history)::DATE - purchased_at::DATE AS days
    FROM purchases
    WINDOW history AS (PARTITION BY customer_id ORDER BY purchased_at, order_id)
    QUALIFY row_number() OVER history = 1
)
SELECT coalesce(review, 'none') AS first_review, count(*) AS customer_count,
       count(days) AS returned_count, count(days) / count(*) AS returned_share,
       avg(days) AS mean_days_to_return
FROM firsts LEFT JOIN ({REVIEW_SENTIMENT}) USING (order_id)
GROUP BY first_review
"""

REVIEW_CHANGES = f"""
WITH ranked AS (
    SELECT *, if(review_score >= 4, 'positive', 'negative') AS review,
           row_number() OVER (
               PARTITION BY order_id
               ORDER BY review_answer_timestamp NULLS FIRST, review_id NULLS FIRST,
                        review_score NULLS FIRST
           ) AS place,
           count(*) OVER (PARTITION BY order_id) AS reviews
    FROM (SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp
          FROM order_reviews)
)
SELECT earliest.review AS first_review, latest.review AS latest_review, count(*) AS order_count,
       avg(latest.review_answer_timestamp::DATE - earliest.review_answer_timestamp::DATE)
           AS mean_days_between
FROM ranked earliest JOIN ({LATEST_REVIEW}) latest USING (order_id)
WHERE place = 1 AND reviews > 1
GROUP BY ALL
"""

COMPLAINT_WORDS = r"""
WITH comments AS (
    SELECT review_score <= 2 AS complains,
           list_distinct(regexp_extract_all(lower(review_text), '[\pL\pM\pN'']+|\p{So}')) AS words
    FROM order_reviews
    WHERE replace(review_text, ' ', '') <> '' AND review_score <> 3
), cells AS (
    SELECT word, count(*) FILTER (complains) AS a, count(*) FILTER (NOT complains) AS b,
           (SELECT count(*) FROM comments WHERE complains)::DOUBLE - a AS c,
           (SELECT count(*) FROM comments WHERE NOT complains)::DOUBLE - b AS d
    FROM (SELECT complains, unnest(words) AS word FROM comments)
    GROUP BY word
)
SELECT word, a AS negative_count, b AS positive_count,
       round((a + b + c + d) * (a * d - b * c) ^ 2 / ((a + b) * (c + d) * (a + c) * (b + d)), 6)
           AS statistic
FROM cells
WHERE a * d > b * c
ORDER BY statistic DESC, word
LIMIT 50
"""
