"""Chi-square scores of the features against the label.

MLlib's test builds each feature's contingency table in a single task and fails above 10,000
distinct values, which any monetary column exceeds. This module keeps the table distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from cartmood.concurrency import run_concurrently
from cartmood.functions.statistics import (
    chi_square_p_value,
    chi_square_term,
    deterministic_sum,
)
from cartmood.learning.encoding import Encoding
from cartmood.learning.rows import Features, value_counts
from cartmood.operators.frames import materialize_small_df, union_by_name
from cartmood.operators.ordering import with_running_totals
from cartmood.sources.workspace import materialize

SELECTED_SLOTS = 40

# Round p-values to this precision so that floating-point noise does not affect the selection.
P_VALUE_DECIMALS = 12


def compute_feature_statistics(counts_df: DataFrame) -> DataFrame:
    """Compute each feature's counts, range, mean, sample standard deviation and chi-square.

    Takes the output of ``value_counts``. Uses two passes, because summing squares before the mean
    is known loses precision.
    """
    value = col("value")
    row_count = col("row_count")
    feature_totals_df = counts_df.groupBy("feature").agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
        (deterministic_sum(value * row_count) / F.sum(row_count)).alias("mean"),
    )
    sum_of_squares = deterministic_sum(row_count * (value - col("mean")) ** 2)
    is_constant = F.min(value) == F.max(value)
    return (
        counts_df.join(broadcast(feature_totals_df), "feature")
        .groupBy("feature", "all_positives", "all_negatives", "mean")
        .agg(
            count("*").alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            _sample_stddev(when(is_constant, 0.0).otherwise(sum_of_squares)).alias(
                "deviation"
            ),
            deterministic_sum(
                _chi_square_term(col("positives"), col("negatives"))
            ).alias("statistic"),
        )
    )


def score_slots(df: DataFrame) -> tuple[Encoding, DataFrame]:
    """Fit the encoding on labelled rows and score each of its slots, in a single pass.

    Each slot gets a mean, a standard deviation and a chi-square statistic that treats each
    distinct value as a category.
    """
    counts_df = materialize(value_counts(df))
    encoding, numeric_stats_df = run_concurrently(
        df.sparkSession,
        lambda: Encoding.fit(counts_df, Features.of(df)),
        lambda: materialize_small_df(
            compute_feature_statistics(counts_df.filter(col("level").isNull()))
        ),
    )
    dof = _degrees_of_freedom(col("distinct_values"))
    p_value = F.round(chi_square_p_value(col("statistic"), dof), P_VALUE_DECIMALS)
    stats_df = union_by_name(
        [numeric_stats_df, _indicator_statistics(encoding.indicators())]
    )
    return encoding, encoding.with_slots(stats_df).select(
        "slot",
        "name",
        "feature",
        "level",
        "mean",
        coalesce("deviation", lit(0.0)).alias("deviation"),
        "statistic",
        dof.alias("degrees_of_freedom"),
        p_value.alias("p_value"),
    )


def select_top_slots(
    scores_df: DataFrame, slot_count: int = SELECTED_SLOTS
) -> DataFrame:
    """Return the slots with the smallest p-values, breaking ties by lowest slot index."""
    return scores_df.orderBy("p_value", "slot").limit(slot_count)


def compute_binned_chi_square(counts_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute each numeric feature's chi-square over approximately equal-frequency bins.

    Equal values always share a bin. Without binning, nearly unique values yield one row per
    category, which makes the test uninformative.
    """
    ranked_df = with_running_totals(
        counts_df, ["feature"], [asc("value")], ["positives", "negatives"]
    )
    rank = "(positives_before + negatives_before)"
    return (
        ranked_df.withColumnsRenamed(
            {"positives_total": "all_positives", "negatives_total": "all_negatives"}
        )
        .withColumn(
            "bin", expr(f"{int(num_bins)} * {rank} DIV (all_positives + all_negatives)")
        )
        .groupBy("feature", "all_positives", "all_negatives", "bin")
        .agg(_chi_square_term(F.sum("positives"), F.sum("negatives")).alias("term"))
        .groupBy("feature", "all_positives", "all_negatives")
        .agg(
            count("*").alias("bins"), deterministic_sum(col("term")).alias("statistic")
        )
        .select(
            "feature",
            col("bins").cast("int").alias("bin_count"),
            "statistic",
            _degrees_of_freedom(col("bins")).alias("degrees_of_freedom"),
        )
    )


def _indicator_statistics(indicators_df: DataFrame) -> DataFrame:
    """Compute one-vs-rest statistics for each indicator: its level against all other levels."""
    positives = col("positives")
    negatives = col("negatives")
    row_count = col("row_count")
    rest = _chi_square_term(
        col("all_positives") - positives, col("all_negatives") - negatives
    )
    return indicators_df.withColumns(
        {
            "distinct_values": lit(2),
            "mean": row_count / _total_row_count(),
            "deviation": _sample_stddev(
                row_count * (1 - row_count / _total_row_count())
            ),
            "statistic": _chi_square_term(positives, negatives) + rest,
        }
    )


def _total_row_count() -> Column:
    return col("all_positives") + col("all_negatives")


def _sample_stddev(sum_of_squares: Column) -> Column:
    return sqrt(try_divide(sum_of_squares, _total_row_count() - 1))


def _chi_square_term(positives: Column, negatives: Column) -> Column:
    return chi_square_term(
        positives, negatives, col("all_positives"), col("all_negatives")
    )


def _degrees_of_freedom(category_count: Column) -> Column:
    has_both_labels = (col("all_positives") > 0) & (col("all_negatives") > 0)
    return when(has_both_labels, category_count - 1).otherwise(0).cast("bigint")
