"""Feature profiling: distributions, cardinality, drift and class separation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

from cartmood.functions.names import column
from cartmood.functions.statistics import deterministic_sum
from cartmood.learning.rows import (
    FEATURES,
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    Features,
    unpivot_features,
    value_counts,
)
from cartmood.learning.selection import compute_feature_statistics
from cartmood.operators.curves import curve_areas
from cartmood.operators.frames import create_small_df, union_by_name
from cartmood.sources.workspace import materialize

PERCENTS = (1, 25, 50, 75, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# A sketch keeps 2**14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_SIZE_LOG2 = 14


def describe_features(df: DataFrame) -> DataFrame:
    """Compute each feature's exact distinct count, range, mean and sample standard deviation."""
    stats_df = compute_feature_statistics(materialize(value_counts(df)))
    distinct_values = coalesce("distinct_values", lit(0))
    return _add_missing_features(FEATURES, stats_df).select(
        "feature",
        distinct_values.alias("distinct_values"),
        (distinct_values <= 1).alias("is_constant"),
        "min_value",
        "max_value",
        col("mean").alias("mean_value"),
        col("deviation").alias("std_value"),
    )


def compute_class_separation(df: DataFrame) -> DataFrame:
    """Compute each numeric feature's mean per label and its exact single-feature ROC AUC."""

    def weighted_mean(weight: str) -> Column:
        return try_divide(deterministic_sum(col("score") * col(weight)), F.sum(weight))

    counts_df = value_counts(df, NUMERIC_FEATURES).select(
        "feature", col("value").alias("score"), "positives", "negatives"
    )
    means = [
        weighted_mean("positives").alias("positive_mean"),
        weighted_mean("negatives").alias("negative_mean"),
    ]
    return _add_missing_features(
        NUMERIC_FEATURES, curve_areas(counts_df, ["feature"], means)
    ).select("feature", "positive_mean", "negative_mean", "auc_roc")


def estimate_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate the quantiles of each numeric feature per label, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantile_aggs = (
        percentile_approx(col(name).cast("double"), fractions, QUANTILE_ACCURACY).alias(
            name
        )
        for name in NUMERIC_FEATURES
    )
    return (
        df.groupBy("label")
        .agg(count("*").alias("row_count"), *quantile_aggs)
        .unpivot(["label", "row_count"], None, "feature", "estimate")
        .withColumn("percent", lit(list(percentiles)))
        .select(
            "feature", "label", "row_count", inline(arrays_zip("percent", "estimate"))
        )
        .select("feature", "label", "percent", "row_count", "estimate")
    )


def estimate_cardinality(basetable: DataFrame) -> DataFrame:
    """Count each feature's non-missing values and estimate cardinality without shuffling them."""
    features = Features.of(basetable)

    def summarise(name: str) -> Column:
        value_hash = when(~features.lacks(name), xxhash64(column(name)))
        distinct_count = theta_sketch_estimate(
            theta_sketch_agg(value_hash, SKETCH_SIZE_LOG2)
        )
        return struct(
            lit(name).alias("feature"),
            count_if(~features.lacks(name)).alias("value_count"),
            distinct_count.alias("distinct_estimate"),
        )

    summaries_df = basetable.agg(
        array(*map(summarise, features.names)).alias("summaries")
    )
    return summaries_df.select(inline("summaries"))


def drift(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Measure the drift of each feature between the training and holdout base tables.

    Numeric features use the mean shift, in training standard deviations. Categorical features use
    the total variation distance between the two distributions of levels.
    """
    combined_df = union_by_name(
        df.select(*FEATURES, lit(is_train).alias("is_training"))
        for df, is_train in ((train_df, True), (holdout_df, False))
    )
    is_train = col("is_training")
    train_value = when(is_train, col("value"))
    holdout_value = when(~is_train, col("value"))
    stddev = when(F.min(train_value) < F.max(train_value), stddev_samp(train_value))
    # Numeric features always have a null level, so one aggregation handles both feature types.
    level_stats_df = materialize(
        unpivot_features(combined_df, ["is_training"])
        .filter(col("value").isNotNull() | (col("level") != ""))
        .groupBy("feature", "level")
        .agg(
            count_if(is_train).alias("training_rows"),
            count_if(~is_train).alias("holdout_rows"),
            try_divide(avg(holdout_value) - avg(train_value), stddev).alias("shift"),
        )
    )
    feature_totals_df = level_stats_df.groupBy("feature").agg(
        F.sum("training_rows").alias("training_count"),
        F.sum("holdout_rows").alias("holdout_count"),
    )
    share_diff = try_divide("training_rows", "training_count") - try_divide(
        "holdout_rows", "holdout_count"
    )
    distance = when(
        col("feature").isin(*CATEGORICAL_FEATURES), F.sum(F.abs(share_diff)) / 2
    )
    drift_df = (
        level_stats_df.join(broadcast(feature_totals_df), "feature")
        .groupBy("feature", "training_count", "holdout_count")
        .agg(distance.otherwise(F.max("shift")).alias("drift"))
    )
    return _add_missing_features(FEATURES, drift_df).fillna(
        0, ["training_count", "holdout_count"]
    )


def _add_missing_features(features: Sequence[str], df: DataFrame) -> DataFrame:
    """Add a row of nulls for each feature that is missing from ``df``."""
    names_df = create_small_df(
        df.sparkSession, [[name] for name in features], "feature string"
    )
    return names_df.join(broadcast(df), "feature", "left")
