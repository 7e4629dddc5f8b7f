"""Monthly confusion matrix counts from predictions and reviews that may arrive in either order.

A stream-stream join would keep every row in state indefinitely and could not retract a count when
a newer review changes a label. Instead, this feed collects each order's events in a streaming
aggregation and applies deltas to the monthly counts for the orders updated in each micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    current_timestamp,
    date_from_unix_date,
    inline,
    lit,
    lpad,
    right,
    struct,
    timestamp_diff,
    unix_date,
)
from pyspark.sql.types import StructType

from cartmood.functions.sentiment import binary_sentiment, sentiment_to_label
from cartmood.functions.times import month_start
from cartmood.operators.frames import union_by_name, with_costly_column
from cartmood.operators.metrics import CELLS, cell_counts
from cartmood.sources import storage
from cartmood.sources.keyed_table import KeyedTable
from cartmood.sources.workspace import distribute_library
from cartmood.streaming.feed import Feed

# An event is either a prediction with its count (copies) or a review; unused fields are 0 or "".
# A month is encoded as its first day, in days since the Unix epoch.
_EVENT_SCHEMA = (
    "order_id string, month int, prediction int, copies bigint, review string"
)
_MONTHLY_COUNTS_SCHEMA = "month_start date, tp bigint, fp bigint, tn bigint, fn bigint"


def feedback_feed(predictions: DataFrame, reviews: DataFrame, folder: str) -> Feed:
    """Build a feed that evaluates (``order_id``, ``purchased_at``, ``prediction``) rows against reviews."""
    spark = predictions.sparkSession
    distribute_library(spark)
    counts_table = KeyedTable(
        spark,
        storage.join(folder, "table"),
        "month_start",
        StructType.fromDDL(_MONTHLY_COUNTS_SCHEMA),
    )
    deltas = _compute_count_deltas(
        _union_events(predictions, reviews).mapInArrow(
            _preaggregate_events, _EVENT_SCHEMA
        )
    )

    def save_batch(batch_df: DataFrame, batch_id: int) -> None:
        if counts_table.has_version(batch_id):
            # The batch is already written, but Spark only commits state once its rows are consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        month = date_from_unix_date(col("month").cast("int")).alias("month_start")
        monthly_deltas = batch_df.groupBy(month).agg(*cell_counts(col("copies")))
        counts = union_by_name(
            [counts_table.read(before=batch_id), monthly_deltas]
        ).groupBy("month_start")
        counts_table.upsert(
            counts.agg(*(F.sum(cell).alias(cell) for cell in CELLS)), batch_id
        )

    return Feed(deltas, save_batch, counts_table.read, folder)


def _union_events(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    month = unix_date(month_start(col("purchased_at")))
    dated_predictions = with_costly_column(predictions, "month", month).dropna(
        subset="month"
    )
    initial_count = lit(1).cast("bigint").alias("copies")
    prediction_events = dated_predictions.select(
        "order_id", "month", col("prediction").cast("int"), initial_count
    )
    review_events = reviews.select("order_id", _review_sort_key().alias("review"))
    return (
        union_by_name([prediction_events.dropna(), review_events.dropna()])
        .fillna(0)
        .fillna("")
    )


def _review_sort_key() -> Column:
    """Encode a review as a string that sorts by recency, with its label as the last character."""

    def to_sortable_hex(number: Column) -> Column:
        return lpad(F.hex(number.cast("bigint").bitwiseXOR(-(2**63))), 16, "0")

    epoch = lit("1970-01-01").cast("timestamp_ntz")
    parts = (
        to_sortable_hex(
            timestamp_diff("MICROSECOND", epoch, "review_answer_timestamp")
        ),
        concat(lit("x"), F.hex("review_id")),
        to_sortable_hex(col("review_score")),
        sentiment_to_label(binary_sentiment(col("review_score")))
        .cast("int")
        .cast("string"),
    )
    return concat_ws(" ", *(coalesce(part, lit("")) for part in parts))


def _preaggregate_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each order's events map-side, so that even a hot key shuffles few rows."""
    for batch in batches:
        *keys, _, _ = batch.schema.names
        groups = pa.table(batch).group_by(keys, use_threads=False)
        aggregated = groups.aggregate([("copies", "sum"), ("review", "max")])
        yield from aggregated.rename_columns(batch.schema.names).to_batches()


def _compute_count_deltas(events: DataFrame) -> DataFrame:
    """Emit deltas that add each updated order's new contribution and retract its previous one.

    In a streaming query, ``current_timestamp()`` is the micro-batch timestamp, even when the batch
    is replayed after a restart, so it distinguishes the current batch's events from earlier ones.
    """
    event = struct("batch_time", "month", "prediction", "copies", "review")
    orders = (
        events.withColumn("batch_time", current_timestamp())
        .groupBy("order_id")
        .agg(collect_list(event).alias("events"))
        .withColumn("batch_time", current_timestamp())
    )

    def build_delta(order_events: Column, sign: int) -> Column:
        label = right(array_max(order_events["review"]), lit(1)).try_cast("int")
        return struct(
            lit(sign).alias("sign"), label.alias("label"), order_events.alias("events")
        )

    prior_events = F.filter("events", lambda e: e["batch_time"] != col("batch_time"))
    return (
        orders.select(
            inline(array(build_delta(col("events"), 1), build_delta(prior_events, -1)))
        )
        .dropna(subset="label")
        .select("sign", "label", inline("events"))
        .filter(col("copies") > 0)
        .select(
            "month",
            "prediction",
            "label",
            (col("sign") * col("copies")).alias("copies"),
        )
    )
