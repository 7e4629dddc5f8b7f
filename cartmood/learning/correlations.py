"""Pairwise correlations between numeric features."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, asc, col

from cartmood.concurrency import run_concurrently
from cartmood.functions.names import column
from cartmood.learning.rows import Features, value_counts
from cartmood.learning.selection import compute_feature_statistics
from cartmood.operators.frames import create_small_df
from cartmood.operators.ordering import with_running_totals
from cartmood.operators.skew import skew_aware_join
from cartmood.sources.workspace import materialize

# Estimated size of a (value, rank) entry in a join's hash table.
_ENTRY_BYTES = 64


def correlate_features(df: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for every pair of numeric features.

    Pairs with a constant feature get null. Ranks are exact, with ties assigned their mean rank.
    They come from running totals over each feature's distinct values, which avoids sorting the
    input rows.
    """
    names = Features.of(df).numbers
    df = materialize(
        df.select("label", *(column(n).cast("double").alias(n) for n in names))
    )
    counts_df = materialize(value_counts(df, names))
    feature_stats, ranks_df = run_concurrently(
        df.sparkSession,
        compute_feature_statistics(counts_df).collect,
        lambda: _mean_ranks(counts_df),
    )
    non_constant_stats = [row for row in feature_stats if row.distinct_values > 1]
    offsets = {row.feature: 2 * index for index, row in enumerate(non_constant_stats)}
    matrix = (
        _correlation_matrix(df, ranks_df, non_constant_stats)
        if non_constant_stats
        else None
    )

    def get_corr(feature_a: str, feature_b: str, use_ranks: bool) -> float | None:
        if feature_a not in offsets or feature_b not in offsets:
            return None
        value = matrix[offsets[feature_a] + use_ranks, offsets[feature_b] + use_ranks]
        return None if math.isnan(value) else float(np.clip(value, -1, 1))

    return create_small_df(
        df.sparkSession,
        [
            (*pair, get_corr(*pair, False), get_corr(*pair, True))
            for pair in combinations(names, 2)
        ],
        "feature_a string, feature_b string, pearson double, spearman double",
    )


def _mean_ranks(counts_df: DataFrame) -> DataFrame:
    ranked_df = with_running_totals(
        counts_df, ["feature"], [asc("value")], ["row_count"]
    )
    rank = col("row_count_before") + (col("row_count") + 1) / 2
    return materialize(ranked_df.select("feature", "value", rank.alias("rank")))


def _correlation_matrix(
    df: DataFrame, ranks_df: DataFrame, stats: list[Row]
) -> np.ndarray:
    """Compute the correlation matrix over interleaved columns: value0, rank0, value1, rank1, etc."""
    values_df = df.select(
        *(column(x.feature).alias(f"value{n}") for n, x in enumerate(stats))
    )
    ranked_df, vector_cols = values_df, []
    for index, row in enumerate(stats):
        value_col = f"value{index}"
        rank_col = f"rank{index}"
        lookup_df = (
            ranks_df.filter(col("feature") == row.feature)
            .drop("feature")
            .toDF(value_col, rank_col)
        )
        size = row.distinct_values * _ENTRY_BYTES
        ranked_df = skew_aware_join(
            ranked_df, lookup_df, value_col, census=values_df, lookup_bytes=size
        )
        # MLlib treats very small variances as zero, so scale by the standard deviation first.
        vector_cols += [col(value_col) / (row.deviation or 1.0), col(rank_col)]
    vectors_df = ranked_df.select(array_to_vector(array(*vector_cols)).alias("vector"))
    return Correlation.corr(vectors_df, "vector").first()[0].toArray()
