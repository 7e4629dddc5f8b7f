"""Set encodings for a group's distinct names, such as an order's categories or payment types.

``collect_set`` handles arbitrary names, but it makes Spark sort the rows on both sides of the
shuffle and run the whole aggregation without codegen. A shop has few categories and payment types,
so a set of them usually fits in a bitset of a few integers, which allows hash aggregation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_count,
    bit_or,
    call_function,
    collect_set,
    concat,
    count,
    desc,
    flatten,
    floor,
    getbit,
    lit,
    raise_error,
    when,
    zeroifnull,
)

from cartmood.functions.names import string_array_literal
from cartmood.operators.sizes import fits_single_task

# Bits in a bigint, excluding the sign bit.
WORD_BITS = 63
MAX_NAMES = 8 * WORD_BITS


@dataclass(frozen=True)
class ArraySets:
    """Sets encoded as arrays of names. The names need not be known in advance."""

    def gather(self, name: Column) -> Column:
        """Aggregate the group's non-null names into a set."""
        return collect_set(name)

    def merge(self, name_set: Column) -> Column:
        """Aggregate the group's sets into their union."""
        return array_distinct(flatten(collect_set(name_set)))

    def members(self, name_set: Column) -> Column:
        """Return the names in a set as an array."""
        return name_set


@dataclass(frozen=True)
class BitSets:
    """Sets encoded with one bit per name. ``names`` must list every name in the data."""

    names: tuple[str, ...]

    def gather(self, name: Column) -> Column:
        """Aggregate the group's non-null names into a set."""
        position = array_position(string_array_literal(self.names), name).cast("int")
        unknown_name_error = raise_error(
            "the input changed after its names were listed"
        )
        bit_index = when(position == 0, unknown_name_error).otherwise(position - 1)
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % WORD_BITS)
        word_masks = (
            when(floor(bit_index / WORD_BITS) == word, mask) for word in self._words()
        )
        return array(*(zeroifnull(bit_or(word_mask)) for word_mask in word_masks))

    def merge(self, name_set: Column) -> Column:
        """Aggregate the group's sets into their union."""
        return array(*(bit_or(name_set[word]) for word in self._words()))

    def members(self, name_set: Column) -> Column:
        """Return the names in a set as an array."""
        return concat(
            *(self._members_in(name_set[word], word) for word in self._words())
        )

    def _words(self) -> range:
        return range(math.ceil(len(self.names) / WORD_BITS))

    def _members_in(self, bits: Column, word: int) -> Column:
        names = string_array_literal(
            self.names[word * WORD_BITS : (word + 1) * WORD_BITS]
        )
        # Fast path: most words have at most one bit set, which is found without testing every name.
        size = bit_count(bits)
        return when(size <= 1, F.slice(names, bit_count(bits - 1) + 1, size)).otherwise(
            F.filter(names, lambda _, index: getbit(bits, index) == 1)
        )


NameSets = ArraySets | BitSets


def choose_set_encoding(table: DataFrame, column: str, grouped: DataFrame) -> NameSets:
    """Choose the cheaper set encoding for a column's names when aggregating ``grouped``.

    Small inputs use arrays because collecting the names is not worth the cost. Streams use arrays
    because their state must remain valid when the names change.
    """
    if grouped.isStreaming or fits_single_task(grouped):
        return ArraySets()
    # Put the most frequent names first, so the linear search for a row's name usually ends early.
    counts = table.select(column).dropna().groupBy(column).agg(count("*").alias("rows"))
    top_rows = counts.sort(desc("rows"), column).take(MAX_NAMES + 1)
    names = tuple(row[column] for row in top_rows)
    # Invalid UTF-8 bytes are collected as the replacement character and would not match any row.
    is_valid_utf8 = not any("\N{REPLACEMENT CHARACTER}" in name for name in names)
    return (
        BitSets(names) if is_valid_utf8 and 0 < len(names) <= MAX_NAMES else ArraySets()
    )
