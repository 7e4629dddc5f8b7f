"""DuckDB SQL that identifies holdout orders that cannot be scored."""

from cartmood.plans.basetables_sql import BASETABLE_SCORING, use_holdout_tables
from cartmood.plans.features_sql import HAS_ALL_FEATURES, MODEL_ROWS
from cartmood.plans.preparation_sql import ITEMS_PRODUCTS_JOIN, ORDERS_FEATURES


def _order_not_in_sql(subquery: str) -> str:
    return f"(order_id IN (SELECT order_id FROM ({subquery}))) IS NOT TRUE"


_COMPLETE_ROWS = f"FROM ({BASETABLE_SCORING}) WHERE {HAS_ALL_FEATURES}"

SCORABLE_ROWS = f"""
WITH seen AS ({MODEL_ROWS})
SELECT *
FROM ({_COMPLETE_ROWS})
WHERE order_status IN (SELECT order_status FROM seen)
  AND categories IN (SELECT categories FROM seen)
  AND payment_type IN (SELECT payment_type FROM seen)
"""

HOLDOUT_UNSCORED_ORDERS = f"""
SELECT order_id,
       CASE WHEN {_order_not_in_sql(use_holdout_tables(ORDERS_FEATURES))} THEN 'incomplete_order'
            WHEN {_order_not_in_sql(use_holdout_tables(ITEMS_PRODUCTS_JOIN))} THEN 'no_items'
            WHEN {_order_not_in_sql("FROM holdout_order_payments")} THEN 'no_payments'
            WHEN {_order_not_in_sql(_COMPLETE_ROWS)} THEN 'lacking_feature'
            ELSE 'unseen_level' END AS reason
FROM (SELECT DISTINCT order_id FROM holdout_orders WHERE order_id IS NOT NULL)
WHERE {_order_not_in_sql(SCORABLE_ROWS)}
"""
