"""Joins that handle data skew by salting hot keys.

Hot keys are common in shop data: the guest account, a best seller, the "delivered" status.
AQE only splits a skewed join when both sides come directly from a shuffle, but these joins have
an aggregate on one side, so hot keys are detected and salted explicitly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import IntegerType, StructType

from cartmood.functions.names import quoted
from cartmood.operators.frames import create_small_df
from cartmood.operators.sizes import get_broadcast_threshold, is_broadcastable

SAMPLE_FRACTION = 0.01

# Keys with fewer sampled rows than this are too small to slow down a task.
MIN_SAMPLED_ROWS = 20

# Maximum salt bucket size, as a fraction of the average rows per task.
PIECE_SIZE = 0.25


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    census: DataFrame | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Return the equivalent of ``rows.join(lookup_df, key, how)``, salting hot keys in ``rows``.

    Only lookup rows for hot keys are replicated. Falls back to a regular join if there are no
    hot keys or the lookup is within the session's broadcast threshold.

    ``how`` must be inner, left, left_semi or left_anti. ``census`` is a DataFrame with the same
    key distribution as ``rows`` that is cheaper to sample, such as its upstream input.
    ``lookup_bytes`` is the measured size of the lookup; if omitted, Spark's estimate is used.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the replicated lookup rows")
    if lookup_bytes is not None and lookup_bytes <= get_broadcast_threshold(
        rows.sparkSession
    ):
        return rows.join(broadcast(lookup_df), key, how)
    if is_broadcastable(lookup_df):
        return rows.join(lookup_df, key, how)
    return salted_join(
        rows, lookup_df, key, how, hot_keys(rows if census is None else census, key)
    )


def hot_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """Detect hot keys and return the number of salt buckets for each.

    Counts are estimated from a sample, which only affects a join's balance, never its result.
    Small tables are not sampled, since they cannot overload a task regardless of skew.
    """
    if is_broadcastable(rows):
        return {}
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_buckets = int(num_partitions / PIECE_SIZE)
    counts = (
        rows.select(key)
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("sampled"), grouping(key).alias("is_total"))
        .filter(col("sampled") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("is_total"), desc("sampled"))
        # Fewer than total_buckets keys can exceed the bucket size, so none are missed.
        .take(total_buckets)
    )
    if not counts:
        return {}
    total, *top_keys = counts
    buckets_by_key = {
        row[key]: math.ceil(row.sampled / total.sampled * total_buckets)
        for row in top_keys
    }
    return {value: count for value, count in buckets_by_key.items() if count > 1}


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    buckets_by_key: dict[object, int],
) -> DataFrame:
    """Join on ``key``, salting each key in ``buckets_by_key`` into the given number of buckets."""
    if how in ("inner", "left_semi"):
        # Null keys never match, and Spark filters them out before the shuffle.
        buckets_by_key = {
            value: count for value, count in buckets_by_key.items() if value is not None
        }
    if not buckets_by_key:
        return rows.join(lookup_df, key, how)
    schema = (
        StructType()
        .add("_hot_key", rows.schema[key].dataType)
        .add("_pieces", IntegerType())
    )

    def with_bucket_counts(df: DataFrame) -> DataFrame:
        hot_keys_df = broadcast(
            create_small_df(rows.sparkSession, buckets_by_key.items(), schema)
        )
        return df.join(hot_keys_df, col(key).eqNullSafe(col("_hot_key")), "left")

    bucket_count = coalesce("_pieces", lit(1))
    # The row hash spreads distinct rows and the source partition ID spreads exact duplicates.
    # Unlike a random salt, both are deterministic across task retries.
    raw_salt = F.hash(*map(quoted, rows.columns)).cast("bigint") + spark_partition_id()
    salted_df = with_bucket_counts(rows).select(
        *map(quoted, rows.columns),
        pmod(raw_salt, bucket_count).cast("int").alias("_salt"),
    )
    replicated_df = with_bucket_counts(lookup_df).select(
        *map(quoted, lookup_df.columns),
        explode(sequence(lit(0), bucket_count - 1)).alias("_salt"),
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
