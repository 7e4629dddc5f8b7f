"""Test that incremental refresh ingests a delivery without redundant scans."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from cartmood.operators import refresh, skew
from cartmood.operators.basetable import build_basetable
from cartmood.operators.frames import create_small_df
from cartmood.operators.skew import hot_keys
from cartmood.plans.basetables import apply_delivery, open_refreshed_basetable
from cartmood.plans.basetables_sql import BASETABLE_INCREMENTAL_REFRESH
from cartmood.sources.deliveries import SAVED, Delivery, DeliveryLog
from cartmood.sources.schemas import ORDERS, REVIEWS
from cartmood.sources.tables import read_training
from tests.support import (
    assert_same_rows,
    count_spark_jobs,
    fail_each_task_once,
    collect_sorted_rows,
    run_sql,
    table,
)

EDGE_CASE_ORDERS = [
    {"order_id": "a", "order_approved_at": datetime(2024, 3, 10, 2, 30)}
] * 2 + [{}]

# Persisted logs identify a delivery by this digest, so it must never change.
EDGE_CASE_DIGEST = "eda98a45f030fb849eb0c0bea4c284da"


def make_edge_case_delivery(spark) -> Delivery:
    """Build a delivery with a duplicate order, an all-null order and no reviews."""
    return Delivery(table(spark, ORDERS, *EDGE_CASE_ORDERS), table(spark, REVIEWS))


def test_delivery_is_hashed_and_saved_in_one_scan_per_table(spark, tmp_path):
    log = DeliveryLog(spark, str(tmp_path))
    delivery = make_edge_case_delivery(spark)

    job_count = count_spark_jobs(spark, lambda: log.add(delivery))

    assert log.names(SAVED) == {EDGE_CASE_DIGEST}
    saved = log.read({EDGE_CASE_DIGEST})
    assert (collect_sorted_rows(saved.orders), collect_sorted_rows(saved.reviews)) == (
        collect_sorted_rows(delivery.orders),
        [],
    )
    assert job_count == 2


def test_duplicate_delivery_is_detected_despite_task_retries(spark, tmp_path):
    log = DeliveryLog(spark, str(tmp_path))
    delivery = make_edge_case_delivery(spark)
    log.add(delivery)
    original_files = sorted(log.read({EDGE_CASE_DIGEST}).orders.inputFiles())

    log.add(
        Delivery(fail_each_task_once(delivery.orders.repartition(2)), delivery.reviews)
    )

    assert log.names(SAVED) == {EDGE_CASE_DIGEST}
    assert sorted(log.read({EDGE_CASE_DIGEST}).orders.inputFiles()) == original_files


def test_uncommitted_partial_delivery_is_rewritten(spark, tmp_path):
    log = DeliveryLog(spark, str(tmp_path))
    delivery = make_edge_case_delivery(spark)
    delivery.orders.limit(1).write.parquet(f"{tmp_path}/rows/{EDGE_CASE_DIGEST}/orders")

    log.add(delivery)

    assert collect_sorted_rows(
        log.read(log.names(SAVED)).orders
    ) == collect_sorted_rows(delivery.orders)


@pytest.mark.parametrize(
    "session, expected",
    [("large_scale", {"customer_id": 1, "order_id": 1}), ("spark", {})],
)
def test_merge_samples_orders_once_per_join_key_unless_delivery_is_small(
    request, crowded_shop, tmp_path, monkeypatch, session, expected
):
    session = request.getfixturevalue(session)
    history, delivery = refresh.split_at_cutoff(
        read_training(session, crowded_shop), "2024-06-01"
    )
    target = open_refreshed_basetable(session, str(tmp_path))
    target.upsert(
        build_basetable(history).withColumn("change_kind", lit("unchanged")), 0
    )
    full_table_files = {*history.orders.inputFiles(), *target.read().inputFiles()}
    sampled_keys = []

    def hot_keys_spy(df, key):
        if full_table_files.intersection(df.inputFiles()):
            sampled_keys.append(key)
        return hot_keys(df, key)

    with monkeypatch.context() as patch:
        for module in (skew, refresh):
            patch.setattr(module, "hot_keys", hot_keys_spy, raising=False)
        apply_delivery(target, history, delivery)

    assert_same_rows(
        target.read(), run_sql(crowded_shop, BASETABLE_INCREMENTAL_REFRESH)
    )
    assert Counter(sampled_keys) == expected


def test_changed_rows_join_is_salted_with_order_hot_keys(
    large_scale, crowded_shop, capsys
):
    shop = read_training(large_scale, crowded_shop)
    get_hot_keys = refresh.make_hot_key_lookup(
        *refresh.split_at_cutoff(shop, "2024-06-01")
    )

    refresh.get_changed_rows(
        shop.orders, table(large_scale, ORDERS, *EDGE_CASE_ORDERS), get_hot_keys
    ).explain()

    assert list(get_hot_keys("order_id")) == ["to0"] and list(
        get_hot_keys("customer_id")
    ) == ["c0"]
    assert "_salt" in capsys.readouterr().out


def test_affected_orders_are_found_with_single_aggregation(spark, capsys):
    january = "2024-01-01 00:00:00"
    june = "2024-06-01 00:00:00"
    # Existing and incoming orders per customer, as (order ID, purchase timestamp) pairs.
    customers = {
        "returns": ([("a", january)], [("new", june)]),
        "is listed twice": ([("b", january)] * 2, [("new", june)]),
        "is backdated": ([("c", june), ("d", june)], [("new", january)]),
        "gets a date": ([("e", None)] * 2, [(None, june)]),
        "gets no id": ([("f", january)], [(None, june)]),
        "had no id": ([("g", january), (None, january)], [("new", None)]),
        None: ([("h", june)], [("new", january)]),
    }

    def create_orders_df(batch_index: int):
        rows = [
            (order_id, name, ts)
            for name, batches in customers.items()
            for order_id, ts in batches[batch_index]
        ]
        schema = "order_id string, customer_id string, order_purchase_timestamp string"
        return create_small_df(spark, rows, schema)

    affected = refresh._find_affected_orders(
        create_orders_df(0), Delivery(create_orders_df(1), table(spark, REVIEWS)), None
    )

    affected.explain()
    assert collect_sorted_rows(affected) == collect_sorted_rows(
        zip([None, "new", *"acdeg"])
    )
    assert capsys.readouterr().out.count("partial_count(order_id") == 1
