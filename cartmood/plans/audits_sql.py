"""DuckDB SQL equivalents of the data quality audit jobs."""

from cartmood.learning.rows import FEATURES
from cartmood.plans.basetables_sql import BASETABLE_TRAINING
from cartmood.plans.preparation_sql import ORDER_ITEMS_AGG, ORDERS_WITH_TIMESTAMPS
from cartmood.sources.schemas import HOLDOUT_TABLES, SHOP_TABLES


def _key_audit_sql(table: str, *key_columns: str) -> str:
    from_clause = f"FROM {table} WHERE {' AND '.join(f'{column} IS NOT NULL' for column in key_columns)}"
    return f"""
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table}) - (SELECT count(*) {from_clause}) AS null_key_rows,
           count(*) AS distinct_keys,
           (SELECT count(*) {from_clause}) - coalesce(sum(versions), 0)::BIGINT AS copied_rows,
           count(*) FILTER (versions > 1) AS conflicting_keys
    FROM (SELECT count(*) AS versions FROM (SELECT DISTINCT * {from_clause}) GROUP BY {", ".join(key_columns)})
    """


def _orphan_references_sql(table: str, column: str, parent_table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
           count(*) AS row_count
    FROM {table} ANTI JOIN {parent_table} USING ({column})
    GROUP BY {column}
    """


INPUT_NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count,
           coalesce(avg(({column} IS NULL)::INT), 0) AS null_share
    FROM {table}
    """
    for table, schema in {**SHOP_TABLES, **HOLDOUT_TABLES}.items()
    for column in schema.names
)

DUPLICATE_KEY_AUDIT = f"""
{_key_audit_sql("products", "product_id")}
UNION ALL {_key_audit_sql("shop_orders", "order_id")}
UNION ALL {_key_audit_sql("order_items", "order_id", "order_item_id")}
UNION ALL {_key_audit_sql("order_payments", "order_id", "payment_sequential")}
UNION ALL {_key_audit_sql("order_reviews", "review_id")}
"""

DUPLICATE_PRODUCT_KEYS = """
SELECT product_id, versions, count(item.product_id) AS item_rows,
       count(item.product_id) * (versions - 1) AS surplus_rows
FROM (SELECT product_id, count(*) AS versions FROM (SELECT DISTINCT * FROM products) GROUP BY ALL)
LEFT JOIN order_items item USING (product_id)
WHERE product_id IS NOT NULL AND versions > 1
GROUP BY product_id, versions
"""

ORPHAN_REFERENCES = f"""
{_orphan_references_sql("order_items", "order_id", "shop_orders")}
UNION ALL {_orphan_references_sql("order_payments", "order_id", "shop_orders")}
UNION ALL {_orphan_references_sql("order_reviews", "order_id", "shop_orders")}
UNION ALL {_orphan_references_sql("order_items", "product_id", "products")}
"""

BASETABLE_ROW_LOSS = f"""
WITH fates AS (
    SELECT CASE
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN customer_id IS NULL THEN 'null_customer'
        WHEN order_status IS NULL THEN 'null_status'
        WHEN purchased_at IS NULL THEN 'no_purchase_time'
        WHEN (order_id IN (SELECT order_id FROM order_items)) IS NOT TRUE THEN 'no_items'
        WHEN (order_id IN (SELECT order_id FROM ({ORDER_ITEMS_AGG}))) IS NOT TRUE
            THEN 'no_known_product'
        WHEN (order_id IN (SELECT order_id FROM order_payments)) IS NOT TRUE THEN 'no_payments'
        WHEN (order_id IN (SELECT order_id FROM order_reviews)) IS NOT TRUE THEN 'no_reviews'
        ELSE 'kept' END AS fate
    FROM ({ORDERS_WITH_TIMESTAMPS})
)
SELECT reason, count(fate) AS row_count
FROM unnest(['null_order_id', 'null_customer', 'null_status', 'no_purchase_time', 'no_items',
             'no_known_product', 'no_payments', 'no_reviews', 'kept']) AS reasons(reason)
LEFT JOIN fates ON fate = reason
GROUP BY reason
"""

_MISSING_FEATURE_EXPRS = ", ".join(
    f"if({name}::VARCHAR <> '', NULL, '{name}')" for name in sorted(FEATURES)
)

FEATURE_SKIP_LOSS = f"""
SELECT order_id, review, concat_ws(', ', {_MISSING_FEATURE_EXPRS}) AS lacking_features,
       list_count([{_MISSING_FEATURE_EXPRS}])::INT AS lacking_count
FROM ({BASETABLE_TRAINING})
WHERE lacking_count > 0
"""
