"""Scalable running totals for arbitrarily large groups.

A window function sorts each group in a single task. Ranks, curves and quantile bins can have
groups as large as the table, so totals are computed per range partition and then offset by the
totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from cartmood.operators.sizes import fits_single_task
from cartmood.sources.workspace import materialize


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], amounts: Sequence[str]
) -> DataFrame:
    """Add ``<amount>_before`` (sum of preceding rows) and ``<amount>_total`` for each group.

    ``order`` must be unique within a group, so aggregate ties first. This also keeps the range
    partitions balanced. The cross-partition step only processes one row per group and partition.
    The input is materialized first, and a plain window is used only if it fits in a single task.
    """
    df = materialize(df)
    if fits_single_task(df):
        return _running_totals_single_range(df, by, order, amounts)
    return _running_totals_across_ranges(df, by, order, amounts)


def _running_totals_single_range(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], amounts: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*by)
    return df.select(
        *df.columns,
        *(
            _sum_preceding(name, group_window.orderBy(*order)).alias(f"{name}_before")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )


def _running_totals_across_ranges(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], amounts: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both uses the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    partition_key = struct(*by, "_range").alias("_part")

    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned_df.groupBy(*by, "_range")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            partition_key,
            *(
                _sum_preceding(name, group_window.orderBy("_range")).alias(f"_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )

    partition_window = Window.partitionBy("_part").orderBy(*order)
    return (
        partitioned_df.select(*df.columns, partition_key)
        .join(offsets, "_part")
        .select(
            *df.columns,
            *(
                (col(f"_{name}") + _sum_preceding(name, partition_window)).alias(
                    f"{name}_before"
                )
                for name in amounts
            ),
            *(f"{name}_total" for name in amounts),
        )
    )


def _sum_preceding(col_name: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(col_name).over(preceding_window), lit(0))
