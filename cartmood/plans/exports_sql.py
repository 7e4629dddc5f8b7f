"""DuckDB SQL for the expected round-trip results of the export jobs."""

from cartmood.plans.evaluation_sql import BASELINE_PREDICTIONS
from cartmood.plans.preparation_sql import THREE_WAY_SENTIMENT

EXPORT_PREDICTIONS = f"""
SELECT nullif(order_id, '') AS order_id, if(prediction = 1, '1.0', '0.0') AS pred_review_score
FROM ({BASELINE_PREDICTIONS})
"""

EXPORT_FORMATS = f"""
SELECT unnest(['csv', 'json', 'parquet', 'orc']) AS format, *
FROM (
    SELECT coalesce({THREE_WAY_SENTIMENT}, 'unscored') AS sentiment,
           count(*) AS row_count,
           count(DISTINCT nullif(order_id, '')) AS order_count,
           count(nullif(review_text, '')) AS text_count,
           coalesce(sum(length(review_text)), 0)::BIGINT AS text_chars
    FROM order_reviews
    GROUP BY ALL
)
"""
