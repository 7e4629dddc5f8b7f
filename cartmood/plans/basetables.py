"""Jobs that build, save and incrementally refresh the base tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartmood.concurrency import map_concurrently, run_concurrently
from cartmood.learning.rows import get_labelled_rows
from cartmood.operators.basetable import (
    build_basetable,
    build_basetable_with_stage_counts,
)
from cartmood.operators.frames import create_small_df
from cartmood.operators.refresh import (
    UNCHANGED,
    get_changed_rows,
    make_hot_key_lookup,
    rebuild_affected_orders,
    split_at_cutoff,
    append_delivery,
)
from cartmood.sources import storage, tables
from cartmood.sources.deliveries import MERGED, SAVED, Delivery, DeliveryLog
from cartmood.sources.exports import export, read_export
from cartmood.sources.keyed_table import KeyedTable
from cartmood.sources.schemas import SCORING_BASETABLE, TRAINING_BASETABLE
from cartmood.sources.tables import Shop, ShopPaths
from cartmood.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

TRAINING_FOLDER = "training_basetable"
HOLDOUT_FOLDER = "holdout_basetable"


def load_training_basetable(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Read the saved training base table if given, or build it lazily from ``data_dir``."""
    if basetable_dir:
        return read_export(spark, basetable_dir, TRAINING_BASETABLE)
    return build_basetable(tables.read_training(spark, data_dir))


def load_holdout_basetable(
    spark: SparkSession, data_dir: str, holdout_dir: str | None = None
) -> DataFrame:
    """Read the saved holdout base table if given, or build it lazily from ``data_dir``."""
    if holdout_dir:
        return read_export(spark, holdout_dir, SCORING_BASETABLE)
    return build_basetable(tables.read_holdout(spark, data_dir))


def load_labelled_rows(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Load the base table rows that are usable for training, with their labels."""
    return get_labelled_rows(load_training_basetable(spark, data_dir, basetable_dir))


def save_basetable(shop: Shop, folder: str, history_df: DataFrame | None = None) -> int:
    """Overwrite ``folder`` with the shop's base table as CSV and return the row count."""
    row_count = export(build_basetable(shop, history_df), folder)
    log.info("saved %d base table rows to %s", row_count, folder)
    return row_count


def save_basetable_with_stage_counts(
    shop: Shop, folder: str
) -> dict[str, tuple[int, int]]:
    """Like :func:`save_basetable`, but return the input and output row counts per stage."""
    basetable_df, stage_counts = build_basetable_with_stage_counts(shop)
    stage_counts["basetable"] = (
        stage_counts["orders"][1],
        export(basetable_df, folder),
    )
    log.info("rows in and out of each stage: %s", stage_counts)
    return stage_counts


def save_both_basetables(
    spark: SparkSession,
    training_paths: ShopPaths,
    holdout_paths: ShopPaths,
    output_dir: str,
) -> DataFrame:
    """Validate all nine inputs, save both base tables and return their row counts per stage."""
    datasets = {
        "training": (
            tables.read_shop(spark, training_paths),
            storage.join(output_dir, TRAINING_FOLDER),
        ),
        "holdout": (
            tables.read_shop(spark, holdout_paths),
            storage.join(output_dir, HOLDOUT_FOLDER),
        ),
    }
    dataset_counts = map_concurrently(
        spark, lambda args: save_basetable_with_stage_counts(*args), datasets.values()
    )
    return create_small_df(
        spark,
        [
            (dataset, stage, *counts)
            for dataset, stage_counts in zip(datasets, dataset_counts)
            for stage, counts in stage_counts.items()
        ],
        "dataset string, stage string, rows_in bigint, rows_out bigint",
    )


def open_refreshed_basetable(spark: SparkSession, folder: str) -> KeyedTable:
    """Open a training base table that supports incremental upserts.

    The ``change_kind`` column records the most recent change a batch made to each order.
    """
    schema = StructType(list(TRAINING_BASETABLE)).add("change_kind", "string")
    return KeyedTable(spark, folder, "order_id", schema)


def apply_delivery(table: KeyedTable, initial_snapshot: Shop, batch: Delivery) -> int:
    """Upsert an incremental batch into the table and return the number of rows upserted.

    A new table is first built from ``initial_snapshot``. Batches are stored alongside the table
    and serve as history for later ones, so the snapshot's orders and reviews must not change.
    Replaying a batch is idempotent, and a batch left unmerged by an interrupted run is merged
    together with the next one.
    """
    batch_log = DeliveryLog(table.spark, storage.join(table.folder, "_deliveries"))
    batch_log.check_start(initial_snapshot.orders, initial_snapshot.reviews)

    def save_first_version() -> None:
        if table.next_version() == 0:
            table.upsert(
                build_basetable(initial_snapshot).withColumn(
                    "change_kind", lit(UNCHANGED)
                ),
                0,
            )

    run_concurrently(table.spark, save_first_version, lambda: batch_log.add(batch))
    merged_names = batch_log.names(MERGED)
    pending_names = batch_log.names(SAVED) - merged_names
    if not pending_names:
        return 0
    previous_snapshot = (
        append_delivery(initial_snapshot, batch_log.read(merged_names))
        if merged_names
        else initial_snapshot
    )
    pending_batch = batch_log.read(pending_names)
    hot_key_lookup = make_hot_key_lookup(previous_snapshot, pending_batch)
    rebuilt = rebuild_affected_orders(previous_snapshot, pending_batch, hot_key_lookup)
    changes_df = materialize(get_changed_rows(table.read(), rebuilt, hot_key_lookup))
    row_count = changes_df.count()
    if row_count:
        table.upsert(changes_df, table.next_version())
    for name in pending_names:
        batch_log.mark(MERGED, name)
    log.info("the delivery inserted or replaced %d rows in %s", row_count, table.folder)
    return row_count


def basetable_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the training base table: each order's features and its sentiment.

    An order is dropped if it is incomplete or has no known item, no payment or no review;
    ``basetable_row_loss`` reports those counts. The table is written as CSV and read back.
    """
    folder = resolve_output_folder(spark, output_dir, TRAINING_FOLDER)
    save_basetable(tables.read_training(spark, data_dir), folder)
    return read_export(spark, folder, TRAINING_BASETABLE)


def basetable_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the base table of the holdout orders, which have no reviews.

    Customer history and product attributes come from the holdout tables only. Row counts are
    logged for every stage, since a sudden drop is the first sign of a broken export.
    """
    folder = resolve_output_folder(spark, output_dir, HOLDOUT_FOLDER)
    save_basetable_with_stage_counts(tables.read_holdout(spark, data_dir), folder)
    return read_export(spark, folder, SCORING_BASETABLE)


def basetable_scoring_with_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the holdout base table with the earlier orders as customer history.

    This avoids the training-serving skew in ``basetable_scoring``, where a returning customer
    looks new. Pass the output to the scoring jobs as ``holdout_dir``.
    """
    folder = resolve_output_folder(spark, output_dir, HOLDOUT_FOLDER)
    holdout = tables.read_holdout(spark, data_dir)
    history_df = tables.read_table(spark, data_dir, "shop_orders").unionByName(
        holdout.orders
    )
    save_basetable(holdout, folder, history_df)
    return read_export(spark, folder, SCORING_BASETABLE)


def build_basetables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save both base tables, and report input and output row counts per stage.

    The columns of all nine inputs are validated before anything is written.
    """
    return save_both_basetables(
        spark,
        tables.training_paths(spark, data_dir),
        tables.holdout_paths(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )


def scan_basetable_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the training base table as CSV and read it back as a downstream job would.

    The round trip preserves rows, types and text, except that a default CSV reader parses empty
    strings as null.
    """
    folder = resolve_output_folder(spark, output_dir, TRAINING_FOLDER)
    save_basetable(tables.read_training(spark, data_dir), folder)
    return read_export(spark, folder, TRAINING_BASETABLE, keep_empty_text=False)


def basetable_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
    cutoff: str = "2024-06-01 00:00:00",
) -> DataFrame:
    """Upsert an incremental batch of orders and reviews into the saved training base table.

    The batch is read from ``delivery_dir`` if given. Otherwise it consists of the rows in
    ``data_dir`` dated at or after ``cutoff``, plus those with no timestamp. If the table does not
    exist yet, it is first built from the remaining rows. Earlier batches are persisted, so
    ``data_dir`` only has to contain all items and payments.

    Only the orders that the batch can affect are rebuilt, including older ones: a later review
    can flip a label, and a new order marks its customer's earlier orders as repeat orders. The
    result equals a full rebuild, with a ``change_kind`` of inserted, updated or unchanged.
    """
    shop = tables.read_training(spark, data_dir)
    if delivery_dir:
        batch_dfs = tables.read_tables(
            spark, delivery_dir, "shop_orders", "order_reviews"
        )
        initial_snapshot = shop
        batch = Delivery(*batch_dfs)
    else:
        initial_snapshot, batch = split_at_cutoff(shop, cutoff)

    table = open_refreshed_basetable(
        spark, resolve_output_folder(spark, output_dir, "refreshed_basetable")
    )
    apply_delivery(table, initial_snapshot, batch)
    return table.read()
