"""Test scalability: skew-aware joins, distributed running totals and efficient query plans."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from cartmood.operators.basetable import (
    build_basetable,
    build_basetable_with_stage_counts,
)
from cartmood.operators.frames import create_small_df
from cartmood.operators.ordering import with_running_totals
from cartmood.operators.orders import filter_complete_orders, with_parsed_timestamps
from cartmood.operators.skew import skew_aware_join, hot_keys
from cartmood.operators.uploads import get_invalid_lines, validate_lines
from cartmood.plans.basetables import load_training_basetable
from cartmood.sources.schemas import REVIEWS
from cartmood.sources.tables import read_tables, read_training
from cartmood.streaming.feedback import feedback_feed
from tests.support import collect_sorted_rows, create_session, table

ROWS = 60_000


def make_skewed_df(session, hot_key):
    """Build a DataFrame in which a third of the rows are exact duplicates with the hot key."""
    row_id = col("id")
    is_hot = row_id % 3 == 0
    return session.range(0, ROWS, 1, 16).select(
        when(is_hot, lit(hot_key)).otherwise(row_id % 5000).cast("bigint").alias("key"),
        when(is_hot, 0).otherwise(row_id).alias("value"),
    )


def make_lookup_df(session):
    """Build an aggregated lookup, as the jobs do, with some keys missing and others duplicated."""
    keys = session.range(6000).select((col("id") % 4000).alias("key"), "id")
    return keys.groupBy("key", "id").count()


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_aware_join_matches_regular_join(large_scale, how, hot_key):
    df = make_skewed_df(large_scale, hot_key)
    lookup_df = make_lookup_df(large_scale)

    assert list(hot_keys(df, "key")) == [hot_key]
    assert collect_sorted_rows(
        skew_aware_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [4500, None])
def test_hot_key_is_spread_across_partitions(large_scale, hot_key):
    joined = skew_aware_join(
        make_skewed_df(large_scale, hot_key), make_lookup_df(large_scale), "key", "left"
    )

    partition_counts = (
        joined.where("value = 0").groupBy(spark_partition_id()).count().collect()
    )

    assert max(row["count"] for row in partition_counts) <= ROWS / 3 / 2


def test_hot_key_from_single_input_partition_is_spread_across_partitions(large_scale):
    df = large_scale.range(0, ROWS, 1, 1).select(
        lit(7).cast("bigint").alias("key"), "id"
    )

    joined = skew_aware_join(
        df, make_lookup_df(large_scale).drop("id"), "key", "left_semi"
    )

    partition_counts = joined.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) <= ROWS / 3


def test_skew_aware_join_rejects_full_join_to_avoid_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(make_skewed_df(spark, 1), make_lookup_df(spark), "key", "full")


def test_small_table_is_not_sampled_for_hot_keys(spark):
    assert hot_keys(make_skewed_df(spark, 7), "key") == {}


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_running_totals_match_for_single_and_multiple_range_partitions(
    request, session
):
    session = request.getfixturevalue(session)
    group = when(col("id") % 10 > 1, "large").when(col("id") % 10 == 1, "small")
    df = session.range(3000).select(
        group.alias("group"), "id", (col("id") % 7).alias("n")
    )

    totals = with_running_totals(df, ["group"], [desc("id")], ["n"])

    expected, group_sums = [], {}
    for group_name, row_id, amount in sorted(df.collect(), key=lambda row: -row.id):
        expected.append((group_name, row_id, amount, group_sums.get(group_name, 0)))
        group_sums[group_name] = group_sums.get(group_name, 0) + amount
    assert collect_sorted_rows(totals) == collect_sorted_rows(
        (*row, group_sums[row[0]]) for row in expected
    )


def test_basetable_shuffles_each_aggregate_once_and_prunes_review_text(
    large_scale, small_shop, capsys
):
    plan = get_query_plan(load_training_basetable(large_scale, small_shop), capsys)

    # One shuffle each for items, payments, reviews and orders.
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 4
    assert "review_text" not in plan
    assert "ObjectHashAggregate" not in plan


def test_null_order_ids_add_no_shuffle_on_large_cluster(spark, small_shop, capsys):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2000",
    }
    shop = read_training(create_session(spark, spark_conf), small_shop)
    replicated = shop.orders.withColumn("copy", explode(sequence(lit(1), lit(30))))
    order_id = when(col("copy") > 10, concat_ws("-", "order_id", "copy"))
    orders = replicated.withColumn("order_id", order_id).drop("copy")

    plan = get_query_plan(build_basetable(replace(shop, orders=orders)), capsys)

    assert list(hot_keys(orders, "order_id")) == [None]
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 4


def test_stage_counts_do_not_recompute_item_join(spark, small_shop):
    basetable, stage_counts = build_basetable_with_stage_counts(
        read_training(spark, small_shop)
    )

    assert list(stage_counts) == ["products", "orders", "items", "payments", "reviews"]
    assert all("scratch-" in file for file in basetable.inputFiles())


def test_filters_do_not_duplicate_parsing_expressions(spark, small_shop, capsys):
    orders, files = read_tables(spark, small_shop, "shop_orders", "csv_uploads")

    def count_rlike(df) -> int:
        return get_query_plan(df, capsys).count("RLIKE")

    assert (
        count_rlike(filter_complete_orders(orders))
        == count_rlike(with_parsed_timestamps(orders))
        == 3
    )
    assert count_rlike(get_invalid_lines(validate_lines(files))) == count_rlike(
        validate_lines(files)
    )


def test_feedback_counts_hot_order_without_python_udfs(spark, tmp_path, capsys):
    def create_stream(name: str, df):
        replicated = df.crossJoin(spark.range(0, ROWS, 1, 2)).drop("id").repartition(2)
        replicated.write.parquet(source_dir := str(tmp_path / name))
        return spark.readStream.load(
            source_dir, "parquet", df.schema, maxFilesPerTrigger=1
        )

    prediction_schema = "order_id string, purchased_at timestamp_ntz, prediction double"
    orders = create_small_df(
        spark, [("a", datetime(2024, 1, 5), 1.0)], prediction_schema
    )
    reviews = table(spark, REVIEWS, {"order_id": "a", "review_score": 5})

    feed = feedback_feed(
        create_stream("orders", orders),
        create_stream("reviews", reviews),
        f"{tmp_path}/out",
    )

    assert not re.search(
        r"InPandas|InPySpark|EvalPython", get_query_plan(feed.stream, capsys)
    )
    assert collect_sorted_rows(feed.catch_up()) == [(date(2024, 1, 1), ROWS, 0, 0, 0)]
