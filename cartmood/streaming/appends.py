"""Stateless feeds that process each row independently and append the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartmood.learning.forest import SentimentModel
from cartmood.operators import uploads
from cartmood.operators.frames import create_small_df
from cartmood.plans.uploads import build_import_tables, save_tables, table_path
from cartmood.sources import storage
from cartmood.streaming.feed import Feed, batch_partition, cached

_FILE_REPORT = "file_report"
_SCORED_ORDERS = "scored_orders"

# Each micro-batch is coalesced to about this many lines per task to avoid many small files.
_LINES_PER_FILE = 500_000


def import_feed(files: DataFrame, folder: str) -> Feed:
    """Build a feed that loads uploads into typed and quarantine tables and reports daily counts."""

    def save_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(uploads.validate_lines(batch_df)) as lines:
            validated_df = lines.coalesce(lines.count() // _LINES_PER_FILE + 1)
            tables = {
                **build_import_tables(validated_df),
                _FILE_REPORT: uploads.file_report(validated_df),
            }
            save_tables(
                batch_df.sparkSession, tables, folder, batch_partition(batch_id)
            )

    def read() -> DataFrame:
        schema = (
            "target_table string, received_at timestamp_ntz, accepted boolean,"
            " good_rows bigint, bad_rows bigint"
        )
        return uploads.aggregate_daily_report(
            _read_appended_table(files.sparkSession, folder, _FILE_REPORT, schema)
        )

    return Feed(files, save_batch, read, folder)


def scoring_feed(basetable: DataFrame, model: SentimentModel, folder: str) -> Feed:
    """Score base table rows. A row that the model cannot score is kept, with a null prediction."""

    def save_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.score(batch_df).select(
            "order_id",
            col("scorable").alias("scored"),
            col("prediction").alias("pred_review_score"),
        )
        save_tables(
            batch_df.sparkSession,
            {_SCORED_ORDERS: scored_df},
            folder,
            batch_partition(batch_id),
        )

    def read() -> DataFrame:
        schema = "order_id string, scored boolean, pred_review_score double"
        return _read_appended_table(
            basetable.sparkSession, folder, _SCORED_ORDERS, schema
        )

    return Feed(basetable, save_batch, read, folder)


def _read_appended_table(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    path = table_path(folder, name)
    if not storage.exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
