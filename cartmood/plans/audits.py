"""Data quality reports on the inputs, and reconciliation of rows dropped by the pipeline."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from cartmood.concurrency import map_concurrently
from cartmood.learning.rows import get_skipped_rows
from cartmood.operators import audits
from cartmood.operators.frames import create_small_df, union_by_name
from cartmood.plans.basetables import load_training_basetable
from cartmood.sources import storage
from cartmood.sources.exports import overwrite
from cartmood.sources.schemas import HOLDOUT_TABLES, INPUT_TABLES, SHOP_TABLES
from cartmood.sources.tables import load_csv, read_tables, read_training
from cartmood.sources.workspace import resolve_output_folder


def input_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the training and holdout inputs."""
    table_names = [*SHOP_TABLES, *HOLDOUT_TABLES]
    return audits.profile_nulls(
        dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    )


def csv_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed, empty and unparseable values in each integer column of the CSV inputs.

    Many tools export 5 as 5.0, so that format is accepted. Fractional and non-numeric values
    become null and are reported here.
    """
    file_names = set(storage.list_names(spark, data_dir))

    def audit_table(name: str) -> list[tuple]:
        path = storage.join(data_dir, f"{name}.csv")
        observation = Observation()
        observe_totals = partial(audits.observe_whole_numbers, totals=observation)
        _, parse_errors = load_csv(spark, path, INPUT_TABLES[name], observe_totals)
        return [
            (name, *stats)
            for stats in audits.profile_integer_columns(observation, parse_errors)
        ]

    results = map_concurrently(
        spark, audit_table, [n for n in INPUT_TABLES if f"{n}.csv" in file_names]
    )
    return create_small_df(
        spark,
        chain.from_iterable(results),
        "table_name string, column_name string, row_count bigint, value_count bigint,"
        " empty_count bigint, unreadable_count bigint, value_sum bigint",
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each input's expected key for nulls, exact duplicates and conflicting rows."""
    input_dfs = read_tables(spark, data_dir, *audits.EXPECTED_KEYS)
    return union_by_name(
        audits.audit_key_uniqueness(df, key).select(lit(name).alias("table_name"), "*")
        for df, (name, key) in zip(input_dfs, audits.EXPECTED_KEYS.items())
    )


def duplicate_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products with conflicting catalogue rows and how much they inflate order totals."""
    return audits.find_conflicting_products(
        *read_tables(spark, data_dir, "products", "order_items")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items, payments and reviews that reference an unknown order or product."""
    return audits.find_orphan_keys(read_training(spark, data_dir))


def basetable_row_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the order rows dropped from the training base table and count all rows by outcome.

    The base table's joins drop rows silently. Each row is assigned its first matching drop reason
    or counted as kept, so the counts reconcile with the orders table.
    """
    output_path = resolve_output_folder(spark, output_dir, "lost_orders")
    shop = read_training(spark, data_dir)
    overwrite(audits.lost_orders(shop), output_path)
    reasons_df = spark.read.schema("reason string").parquet(output_path)
    drop_counts = dict(reasons_df.groupBy("reason").count().collect())
    outcome_counts = [
        (reason, drop_counts.get(reason, 0)) for reason in audits.DROP_REASONS
    ]
    outcome_counts.append(
        (audits.KEPT, shop.orders.count() - sum(drop_counts.values()))
    )
    return create_small_df(spark, outcome_counts, "reason string, row_count bigint")


def feature_skip_loss(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """The base table rows that training skips, with the null or empty features of each."""
    return get_skipped_rows(load_training_basetable(spark, data_dir, basetable_dir))
