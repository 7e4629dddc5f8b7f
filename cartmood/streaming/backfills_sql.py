"""DuckDB SQL for the expected output of each feed after a full backfill."""

from cartmood.plans.charts_sql import SENTIMENT_COUNTS
from cartmood.plans.evaluation_sql import CELL_COUNTS, DATED_PREDICTIONS
from cartmood.plans.preparation_sql import LATEST_REVIEW, ORDER_ITEMS_AGG, PAYMENTS_AGG
from cartmood.plans.uploads_sql import IMPORT_UPLOADS

STREAM_IMPORT_UPLOADS = f"""
SELECT received_at::DATE AS received_day, target_table, count(*) AS file_count,
       count(*) FILTER (NOT accepted) AS refused_files,
       sum(good_rows)::BIGINT AS good_rows, sum(bad_rows)::BIGINT AS bad_rows
FROM ({IMPORT_UPLOADS}) JOIN csv_uploads USING (upload_id, target_table)
GROUP BY ALL
"""

STREAM_LATEST_REVIEW = f"SELECT * FROM ({LATEST_REVIEW}) WHERE order_id IS NOT NULL"

STREAM_PAYMENTS_AGG = f"SELECT * FROM ({PAYMENTS_AGG}) WHERE order_id IS NOT NULL"

STREAM_ORDER_ITEMS_AGG = f"SELECT * FROM ({ORDER_ITEMS_AGG}) WHERE order_id IS NOT NULL"

STREAM_DAILY_SENTIMENT = f"""
SELECT review_answer_timestamp::DATE AS answer_day, {SENTIMENT_COUNTS}
FROM order_reviews
WHERE review_answer_timestamp IS NOT NULL
GROUP BY ALL
"""

STREAM_PREDICTION_FEEDBACK = f"""
SELECT date_trunc('month', purchased_at)::DATE AS month_start, {CELL_COUNTS}
FROM ({DATED_PREDICTIONS})
WHERE purchased_at IS NOT NULL
GROUP BY ALL
"""
