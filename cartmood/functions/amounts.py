"""Decimal arithmetic for monetary amounts, independent of summation order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

# A decimal sum has 38 digits of precision, so a trillion amounts of this type cannot overflow it.
_WHOLE_DIGITS = 24
_EXACT_DECIMAL_TYPE = f"decimal({_WHOLE_DIGITS + 2},2)"


def sum_amounts(amount: Column, quantity: Column | None = None) -> Column:
    """Sum finite amounts exactly, each rounded to cents and optionally multiplied by ``quantity``.

    Amounts with more than 24 integer digits would overflow the decimal type, so they are summed
    separately as doubles and then added to the exact total.
    """
    magnitude = F.abs(amount)
    limit = 10.0**_WHOLE_DIGITS
    exact = when(magnitude < limit, amount).cast(_EXACT_DECIMAL_TYPE)
    overflow = when((magnitude >= limit) & (magnitude < math.inf), amount)
    if quantity is not None:
        exact = exact * quantity.cast("int")
        overflow = overflow * quantity
    exact = F.sum(exact).cast("double")
    overflow = F.sum(overflow)
    return coalesce(exact + overflow, exact, overflow)


def amount_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide an amount by a non-zero amount, rounding half away from zero to two decimal places.

    Double division would round exact ties such as 2.01 / 2 incorrectly, so this uses decimals
    and falls back to doubles only if an amount overflows the decimal type.
    """
    exact = F.round(
        numerator.try_cast(_EXACT_DECIMAL_TYPE)
        / denominator.try_cast(_EXACT_DECIMAL_TYPE),
        2,
    )
    return coalesce(exact.cast("double"), F.round(numerator / denominator, 2))
