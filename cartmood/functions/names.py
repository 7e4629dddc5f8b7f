"""Helpers for name arrays, quoted identifiers and SQL string literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, from_json, lit, sort_array

SEPARATOR = ", "


def join_sorted_names(names: Column) -> Column:
    """Join the non-null names in code point order, so equal sets produce the same string."""
    return array_join(sort_array(names), SEPARATOR)


def string_array_literal(names: Sequence[str]) -> Column:
    """Build an array literal via JSON. ``lit`` is slow: it sends elements to the JVM one by one."""
    return from_json(lit(json.dumps(list(names))), "array<string>")


def quoted(name: str) -> str:
    """Backtick-quote a column name so special characters are safe in SQL and ``select``."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, treating special characters literally."""
    return col(quoted(name))


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
