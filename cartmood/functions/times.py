"""Helpers for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trunc, when

SECONDS_PER_DAY = 86_400

# Match exactly yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because the calendar has no year 0.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, returning null for other formats and invalid dates."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in seconds, negative if ``end`` precedes ``start``."""
    return (end - start).cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")
