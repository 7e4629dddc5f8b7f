"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or duplicated.

    Unlike a generated row number, it is deterministic across scans and task retries.
    """
    # The cast makes the fields nullable like those of a saved key, so joins keep its partitioning.
    return struct("doc_id", xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``document`` key and the full, sanitised ``text`` of each row."""
    return docs_df.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select the ``document`` key and nest all columns in ``row`` to avoid name collisions."""
    return docs_df.select(document_key().alias("document"), struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body references it.

    Spark does not eliminate common subexpressions inside the lambdas of array functions.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def running_sums(array_col: Column) -> Column:
    """Compute the inclusive prefix sums of an array in a logarithmic number of passes."""

    def add_shifted(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        last_step = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), values, add_shifted)

    return let(array_col, scan)


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the ``(start, end)`` intervals of ``0..length`` that no span covers.

    The spans may overlap and need not be sorted. The first and last gaps are included even when
    empty, so exactly one covered interval lies between any two consecutive gaps.
    """
    ends = concat(array(lit(0)), sort_array(spans["end"]))
    starts = concat(sort_array(spans["start"]), array(length))
    gaps = zip_with(ends, starts, lambda a, b: struct(a.alias("start"), b.alias("end")))
    return F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans))
    )
