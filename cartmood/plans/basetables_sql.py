"""DuckDB SQL equivalents of the base table jobs."""

from cartmood.plans.preparation_sql import (
    ORDER_ITEMS_AGG,
    ORDERS_FEATURES,
    PAYMENTS_AGG,
    PRODUCTS_CLEAN,
    REVIEW_SENTIMENT,
    parse_timestamp_sql,
)


def use_holdout_tables(query: str) -> str:
    """Wrap the query so it reads the holdout tables instead of the training tables."""
    return f"""
    WITH products AS (FROM holdout_products),
         shop_orders AS (FROM holdout_orders),
         order_items AS (FROM holdout_order_items),
         order_payments AS (FROM holdout_order_payments)
    SELECT * FROM ({query})
    """


def _stage_counts_sql(stage: str, input_query: str, output_query: str) -> str:
    return f"""
    SELECT '{stage}' AS stage,
           (SELECT count(*) FROM ({input_query})) AS rows_in,
           (SELECT count(*) FROM ({output_query})) AS rows_out
    """


_UNLABELLED = f"""
SELECT *
FROM ({ORDERS_FEATURES})
JOIN ({ORDER_ITEMS_AGG}) USING (order_id)
JOIN ({PAYMENTS_AGG}) USING (order_id)
"""

BASETABLE_TRAINING = f"{_UNLABELLED} JOIN ({REVIEW_SENTIMENT}) USING (order_id)"

BASETABLE_SCORING = use_holdout_tables(_UNLABELLED)

# Null out the status so earlier orders count as customer history but are excluded from the output.
BASETABLE_SCORING_WITH_HISTORY = f"""
WITH earlier AS (SELECT * REPLACE (NULL::VARCHAR AS order_status) FROM shop_orders),
     holdout_orders AS (FROM holdout_orders UNION ALL FROM earlier)
SELECT * FROM ({BASETABLE_SCORING})
"""

_SHARED_STAGES = f"""
{_stage_counts_sql("products", "FROM products", PRODUCTS_CLEAN)}
UNION ALL {_stage_counts_sql("orders", "FROM shop_orders", ORDERS_FEATURES)}
UNION ALL {_stage_counts_sql("items", "FROM order_items", ORDER_ITEMS_AGG)}
UNION ALL {_stage_counts_sql("payments", "FROM order_payments", PAYMENTS_AGG)}
"""

_HOLDOUT_STAGES = f"{_SHARED_STAGES} UNION ALL {_stage_counts_sql('basetable', ORDERS_FEATURES, _UNLABELLED)}"

BUILD_BASETABLES = f"""
SELECT 'training' AS dataset, *
FROM ({_SHARED_STAGES}
      UNION ALL {_stage_counts_sql("reviews", "FROM order_reviews", REVIEW_SENTIMENT)}
      UNION ALL {_stage_counts_sql("basetable", ORDERS_FEATURES, BASETABLE_TRAINING)})
UNION ALL
SELECT 'holdout', *
FROM ({use_holdout_tables(_HOLDOUT_STAGES)})
"""

SCAN_BASETABLE_STAGE = f"""
SELECT * REPLACE (nullif(order_id, '') AS order_id, nullif(order_status, '') AS order_status,
                  nullif(categories, '') AS categories, nullif(payment_type, '') AS payment_type)
FROM ({BASETABLE_TRAINING})
"""

BASETABLE_INCREMENTAL_REFRESH = f"""
WITH early_orders AS (
    FROM shop_orders WHERE {parse_timestamp_sql("order_purchase_timestamp")} < TIMESTAMP '2024-06-01'
), early_reviews AS (
    FROM order_reviews WHERE review_answer_timestamp < TIMESTAMP '2024-06-01'
), earlier AS (
    WITH shop_orders AS (FROM early_orders), order_reviews AS (FROM early_reviews)
    SELECT * FROM ({BASETABLE_TRAINING})
), later AS (
    {BASETABLE_TRAINING}
), differing AS (
    (FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier)
)
SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM earlier) THEN 'inserted'
               WHEN order_id IN (SELECT order_id FROM differing) THEN 'updated'
               ELSE 'unchanged' END AS change_kind
FROM later
"""
