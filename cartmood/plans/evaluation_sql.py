"""DuckDB SQL equivalents of the evaluation jobs."""

from cartmood.plans.preparation_sql import (
    ITEMS_PRODUCTS_JOIN,
    REVIEW_SENTIMENT,
    ORDERS_WITH_TIMESTAMPS,
)


def share(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that defaults to 0 when undefined."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def roc_auc_sql(query: str, group_by: str, score_column: str) -> str:
    """Return SQL for ROC AUC per group, computed from the rank sum of the positive rows."""
    return f"""
    SELECT {group_by},
           (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
               / nullif(sum(label) * sum(1 - label), 0) AS auc_roc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score_column})
                    + (count(*) OVER (PARTITION BY {group_by}, {score_column}) - 1) / 2 AS mean_rank
          FROM ({query}))
    GROUP BY {group_by}
    """


CELL_COUNTS = """
count(*) FILTER (label = 1 AND prediction = 1) AS tp,
count(*) FILTER (label = 0 AND prediction = 1) AS fp,
count(*) FILTER (label = 0 AND prediction = 0) AS tn,
count(*) FILTER (label = 1 AND prediction = 0) AS fn
"""

DATED_PREDICTIONS = f"""
SELECT order_id, (review = 'positive')::DOUBLE AS label,
       coalesce(date_diff('second', delivered_at, estimated_at), -9999 * 86400) AS score,
       (score >= 0)::DOUBLE AS prediction,
       purchased_at
FROM ({ORDERS_WITH_TIMESTAMPS}) JOIN ({REVIEW_SENTIMENT}) USING (order_id)
"""

BASELINE_PREDICTIONS = f"SELECT * EXCLUDE (purchased_at) FROM ({DATED_PREDICTIONS})"

BINARY_METRICS = f"""
SELECT *,
       {share("tp + tn", "tp + fp + tn + fn")} AS accuracy,
       {share("tp", "tp + fp")} AS "precision",
       {share("tp", "tp + fn")} AS recall,
       {share("2 * tp", "2 * tp + fp + fn")} AS f1,
       {share("tn", "tn + fp")} AS specificity,
       {share("fp", "tn + fp")} AS fpr,
       {share("fn", "tp + fn")} AS fnr
FROM (SELECT {CELL_COUNTS} FROM ({BASELINE_PREDICTIONS}))
"""

CONFUSION_RATES = f"""
WITH cells AS (
    SELECT if(label = 1, 'positive', 'negative') AS actual,
           if(prediction = 1, 'positive', 'negative') AS predicted, 1 AS n
    FROM ({BASELINE_PREDICTIONS})
    UNION ALL VALUES ('positive', 'positive', 0), ('positive', 'negative', 0),
                     ('negative', 'positive', 0), ('negative', 'negative', 0)
)
SELECT coalesce(actual, 'total') AS actual, coalesce(predicted, 'total') AS predicted, row_count,
       {share("row_count", "max(row_count) OVER (PARTITION BY actual)")} AS rate
FROM (SELECT actual, predicted, sum(n)::BIGINT AS row_count
      FROM cells GROUP BY CUBE (actual, predicted))
"""

_CURVE = f"""
SELECT score,
       sum(sum(label)) OVER (ORDER BY score DESC) AS tp,
       sum(sum(1 - label)) OVER (ORDER BY score DESC) AS fp,
       sum(sum(label)) OVER () AS positives,
       sum(sum(1 - label)) OVER () AS negatives
FROM ({BASELINE_PREDICTIONS})
GROUP BY score
"""

AUC_ROC_PR = f"""
WITH strips AS (
    SELECT positives, negatives,
           (tp - lag(tp, 1, 0) OVER falling) / nullif(positives, 0) AS width,
           (tp / (tp + fp) + lag(tp / (tp + fp), 1, tp / (tp + fp)) OVER falling) / 2 AS height
    FROM ({_CURVE})
    WINDOW falling AS (ORDER BY score DESC)
), roc AS (
    {roc_auc_sql(f"SELECT *, 0 AS everything FROM ({BASELINE_PREDICTIONS})", "everything", "score")}
)
SELECT coalesce(max(positives), 0)::BIGINT AS positives,
       coalesce(max(negatives), 0)::BIGINT AS negatives,
       (SELECT auc_roc FROM roc) AS auc_roc,
       sum(width * height) AS auc_pr
FROM strips
"""

THRESHOLD_CURVE = f"""
SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       {share("tp", "positives")} AS tpr,
       {share("fp", "negatives")} AS fpr,
       tp / (tp + fp) AS "precision",
       2.5 * fp + positives - tp AS weighted_errors,
       row_number() OVER (ORDER BY weighted_errors, score DESC) = 1 AS is_best
FROM ({_CURVE})
"""

METRICS_BY_CATEGORY = f"""
WITH predictions AS (
    FROM ({BASELINE_PREDICTIONS})
    JOIN (SELECT DISTINCT order_id, product_category_name FROM ({ITEMS_PRODUCTS_JOIN}))
        USING (order_id)
)
SELECT product_category_name, tp, fp, tn, fn,
       {share("2 * tp", "2 * tp + fp + fn")} AS f1,
       {share("tn", "tn + fp")} AS specificity,
       auc_roc
FROM (SELECT product_category_name, {CELL_COUNTS} FROM predictions GROUP BY ALL)
JOIN ({roc_auc_sql("FROM predictions", "product_category_name", "score")})
    USING (product_category_name)
"""
