"""Deterministic sampling by key and seed, independent of partitioning and row order."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, conv, lit, md5, substring, when

SEED = 42


def draw(key: Column, num_buckets: int, seed: int | str = SEED) -> Column:
    """Hash the key into ``[0, num_buckets)``, using MD5 so any SQL engine can reproduce it."""
    digest = md5(concat(lit(f"{seed}:"), key))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )


def weighted_choice(
    key: Column, weights: Mapping[str, int], seed: int | str = SEED
) -> Column:
    """Choose a name from ``weights`` with probability proportional to its weight."""
    bucket = draw(key, sum(weights.values()), seed)
    upper_bounds = zip(weights, accumulate(weights.values()))
    return coalesce(*(when(bucket < bound, name) for name, bound in upper_bounds))
