"""Tests for using extra order columns, outside the built-in schema, as features."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, crc32, lit, when

from cartmood.learning.forest import SentimentModel
from cartmood.learning.rows import get_labelled_rows
from cartmood.operators.basetable import build_basetable
from cartmood.operators.orders import build_order_features
from cartmood.plans.training import train_on_shop
from cartmood.sources.schemas import ORDERS
from cartmood.sources.tables import read_training
from tests.brute_force import chi_square
from tests.support import collect_sorted_rows, table

CHANNEL_COLUMN = "shop's `sales`.channel"


def test_row_with_null_extra_column_is_dropped_but_counts_in_order_history(spark):
    base_row = {"customer_id": "ann", "order_status": "placed"}
    timestamps = {"first": "2024-01-01 10:00:00", "second": "2024-01-04 10:00:00"}
    rows = [
        {**base_row, "order_id": key, "order_purchase_timestamp": ts}
        for key, ts in timestamps.items()
    ]
    is_gift = when(col("order_id") == "second", True)

    features_df = build_order_features(
        table(spark, ORDERS, *rows).withColumn("is_gift", is_gift)
    )

    assert collect_sorted_rows(features_df) == [
        ("second", "placed", "true", 1, 3, -9999, 1)
    ]


def test_extra_columns_are_scored_selected_and_saved_like_builtin_features(
    spark, small_shop, tmp_path
):
    shop = read_training(spark, small_shop)
    order_hash = crc32("order_id")
    extra_cols = {
        CHANNEL_COLUMN: when(order_hash % 3 == 0, "app").otherwise("web"),
        "parcels": order_hash % 5,
    }
    shop = replace(shop, orders=shop.orders.withColumns(extra_cols))

    slots_pdf = (
        train_on_shop(shop, str(tmp_path)).sort("slot").toPandas().set_index("name")
    )

    labelled_df = get_labelled_rows(build_basetable(shop))
    training_pdf = labelled_df.toPandas()
    non_status_slots = slots_pdf.index[~slots_pdf.index.str.startswith("order_status")]
    assert list(non_status_slots[:3]) == [
        f"{CHANNEL_COLUMN}_web",
        "parcels",
        "is_repeat_customer",
    ]
    expected, *_ = chi_square(training_pdf.parcels, training_pdf.label)
    assert slots_pdf.statistic["parcels"] == pytest.approx(expected)
    assert (
        set(slots_pdf.row_count) == {len(training_pdf)}
        and slots_pdf.selected.sum() == 40
    )
    assert slots_pdf.importance[slots_pdf.selected].sum() == pytest.approx(1)

    model = SentimentModel.load(spark, str(tmp_path / "model"))
    with_unseen_channel_df = labelled_df.union(
        labelled_df.withColumn(CHANNEL_COLUMN, lit("phone"))
    )
    assert model.score(with_unseen_channel_df).where("scorable").count() == len(
        training_pdf
    )
