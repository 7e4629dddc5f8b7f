"""Backfill jobs that run each feed over all available data in a data folder.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes any files
added to its input folders since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmood.concurrency import run_concurrently
from cartmood.learning.forest import SentimentModel
from cartmood.operators.baseline import predict_from_delivery
from cartmood.operators.basetable import build_basetable
from cartmood.operators.reviews import LABEL_COLUMNS
from cartmood.plans.scoring import prepare_scoring
from cartmood.sources import storage
from cartmood.sources.exports import CSV_ROWS_PER_FILE, export, stream_export
from cartmood.sources.schemas import SCORING_BASETABLE
from cartmood.sources.tables import Shop, read_tables
from cartmood.sources.workspace import resolve_output_folder
from cartmood.streaming import aggregates, appends
from cartmood.streaming.feedback import feedback_feed
from cartmood.streaming.replay import (
    create_file_stream_reader,
    replay_table,
    rows_per_file,
)


def stream_import_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive and return daily counts of accepted and rejected data."""
    folder = resolve_output_folder(spark, output_dir, "live_import")
    files = replay_table(spark, data_dir, "csv_uploads", folder)
    return appends.import_feed(files, folder).catch_up()


def stream_latest_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each order's latest review and sentiment as reviews arrive."""
    folder = resolve_output_folder(spark, output_dir, "live_reviews")
    reviews = replay_table(spark, data_dir, "order_reviews", folder, LABEL_COLUMNS)
    return aggregates.latest_review_feed(reviews, folder).catch_up()


def stream_payments_agg(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each order's payment features as payments arrive."""
    folder = resolve_output_folder(spark, output_dir, "live_payments")
    payments = replay_table(spark, data_dir, "order_payments", folder)
    return aggregates.payments_feed(payments, folder).catch_up()


def stream_order_items_agg(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join incoming items to the product catalogue and upsert each order's item features."""
    folder = resolve_output_folder(spark, output_dir, "live_items")
    items = replay_table(spark, data_dir, "order_items", folder)
    products, historical_items = read_tables(spark, data_dir, "products", "order_items")
    return aggregates.items_feed(items, products, historical_items, folder).catch_up()


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of positive, neutral and negative reviews for a live chart."""
    folder = resolve_output_folder(spark, output_dir, "live_daily_sentiment")
    reviews = replay_table(spark, data_dir, "order_reviews", folder, LABEL_COLUMNS)
    return aggregates.daily_sentiment_feed(reviews, folder).catch_up()


def stream_prediction_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match baseline predictions to reviews and maintain monthly confusion matrix counts."""
    folder = resolve_output_folder(spark, output_dir, "live_feedback")
    orders, reviews = run_concurrently(
        spark,
        lambda: replay_table(spark, data_dir, "shop_orders", folder),
        lambda: replay_table(spark, data_dir, "order_reviews", folder, LABEL_COLUMNS),
    )
    return feedback_feed(predict_from_delivery(orders), reviews, folder).catch_up()


def stream_score_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    holdout_dir: str | None = None,
) -> DataFrame:
    """Score holdout base table rows as they arrive, using the same saved model across restarts.

    The table's folder is streamed in place, so files added to it are scored on the next run.
    """
    folder = resolve_output_folder(spark, output_dir, "live_scoring")
    manifest_path = storage.join(folder, "inputs.json")
    if not storage.exists(spark, manifest_path):
        inputs = prepare_scoring(
            spark, data_dir, folder, model_dir, holdout_dir, _save_in_batches
        )
        storage.write_json_atomic(spark, manifest_path, inputs)
    model_dir, holdout_dir = storage.read_json(spark, manifest_path)
    basetable = stream_export(
        create_file_stream_reader(spark, holdout_dir), holdout_dir, SCORING_BASETABLE
    )
    return appends.scoring_feed(
        basetable, SentimentModel.load(spark, model_dir), folder
    ).catch_up()


def _save_in_batches(shop: Shop, folder: str) -> None:
    max_records = min(
        rows_per_file(shop.orders.sparkSession, shop.orders.count()), CSV_ROWS_PER_FILE
    )
    export(build_basetable(shop), folder, maxRecordsPerFile=max_records)
