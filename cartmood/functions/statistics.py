"""Statistical column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, java_method, lit, try_divide, try_sum, when

_FIXED_POINT = "decimal(38,14)"
_FIXED_POINT_LIMIT = 1e23


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 for a zero denominator or a null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def deterministic_sum(value: Column) -> Column:
    """Sum doubles with a bit-identical result regardless of partitioning.

    Uses fixed-point arithmetic with 14 decimal places, falling back to a plain sum of doubles
    if the total could overflow.
    """
    in_range = F.sum(F.abs(value)) < _FIXED_POINT_LIMIT
    fixed_point_sum = try_sum(value.try_cast(_FIXED_POINT)).cast("double")
    return when(in_range, fixed_point_sum).otherwise(F.sum(value))


def chi_square_term(
    positives: Column,
    negatives: Column,
    total_positives: Column,
    total_negatives: Column,
) -> Column:
    """Compute one category's contribution to Pearson's chi-square statistic for a binary label.

    This closed form covers both of the category's contingency table cells, so empty cells do not
    need their own rows.
    """
    total_positives = total_positives.cast("double")
    total_negatives = total_negatives.cast("double")
    imbalance = positives * total_negatives - negatives * total_positives
    return share(
        imbalance * imbalance,
        (positives + negatives) * total_positives * total_negatives,
    )


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute the upper-tail p-value using the Commons Math library bundled with Spark."""
    p_value = java_method(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        degrees_of_freedom / 2,
        statistic / 2,
    )
    return when(degrees_of_freedom > 0, p_value.cast("double")).otherwise(1.0)
