"""Strict reader for CSV files with a header, which flags or fails on any malformed input.

Multiline mode is configured per table and never inferred from the data. In single-line mode, each
line is a record: files are splittable across tasks, and a stray quote corrupts only its own line.
In multiline mode, a stray quote could merge subsequent lines into one record, so it fails the job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    from_csv,
    inline,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cartmood.functions.csv_text import (
    is_record_fragment,
    is_valid_record,
    split_fields,
)
from cartmood.sources import storage

IS_MALFORMED = "_is_malformed"

# Tables with any of these free-text columns default to multiline, unless their metadata overrides it.
FREE_TEXT_COLUMNS = {"review_text", "csv_text"}

# Disable enforceSchema so that a file with a mismatched header fails the job instead of
# being read by position.
_HEADER_OPTIONS = {"header": True, "enforceSchema": False}

# Use a Unicode noncharacter as the delimiter so that each line is read as a single value.
_RAW_LINE_OPTIONS = {**_HEADER_OPTIONS, "sep": "\ufdd0", "quote": ""}
_RECORD_OPTIONS = {
    **_HEADER_OPTIONS,
    "escape": '"',
    "multiLine": True,
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnNameOfCorruptRecord": IS_MALFORMED,
}


class MalformedCsvError(ValueError):
    """Raised when a header is unreadable or invalid quoting makes record boundaries ambiguous."""


@dataclass(frozen=True)
class CsvTable:
    """A CSV file, or a folder of CSV files that share the same header."""

    spark: SparkSession
    path: str
    multiline: bool

    @classmethod
    def at(cls, spark: SparkSession, path: str, schema: StructType) -> CsvTable:
        """Create a table with defaults from its schema, overridden by ``<path>.json`` if present."""
        options = {"multiline": not FREE_TEXT_COLUMNS.isdisjoint(schema.names)}
        if storage.exists(spark, _metadata_path(path)):
            options |= storage.read_json(spark, _metadata_path(path))
        return cls(spark, path, **options)

    def describe(self) -> None:
        """Write the table's multiline setting to its sidecar metadata file."""
        storage.write_json(
            self.spark, _metadata_path(self.path), {"multiline": self.multiline}
        )

    def texts(self, load: Callable[..., DataFrame]) -> DataFrame:
        """Read the header's columns as strings and add a flag for malformed rows.

        ``load`` is the ``load`` method of a batch or streaming reader. Malformed rows retain any
        values that could be parsed.
        """
        return self._records(load) if self.multiline else self._lines(load)

    def _lines(self, load: Callable[..., DataFrame]) -> DataFrame:
        line_schema = self.spark.read.csv(self.path, **_RAW_LINE_OPTIONS).schema
        [column_names] = (
            self.spark.range(1)
            .select(split_fields(lit("".join(line_schema.names))))
            .first()
        )
        if not line_schema.names or column_names is None:
            raise MalformedCsvError(f"{self.path} has no readable header")
        line = col("line")
        positional_schema = ", ".join(
            f"c{index} string" for index in range(len(column_names))
        )
        values = from_csv(line, positional_schema, {"escape": '"'})
        return (
            load(self.path, "csv", line_schema, **_RAW_LINE_OPTIONS)
            .toDF("line")
            .select(inline(array(values)), ~is_valid_record(line, len(column_names)))
            .toDF(*(name or "" for name in column_names), IS_MALFORMED)
        )

    def _records(self, load: Callable[..., DataFrame]) -> DataFrame:
        self._check_quotes()
        column_names = self.spark.read.csv(self.path, **_RECORD_OPTIONS).columns
        schema = StructType(
            [StructField(name, StringType()) for name in (*column_names, IS_MALFORMED)]
        )
        positional_cols = [f"c{index}" for index in range(len(column_names))]
        is_malformed = col(IS_MALFORMED).isNotNull()
        is_malformed_multiline = is_malformed & concat_ws(
            "", *positional_cols
        ).contains("\n")
        error_expr = raise_error(
            f"{self.path} has a row that spans lines and does not fit the header"
        )
        return (
            load(self.path, "csv", schema, **_RECORD_OPTIONS)
            .toDF(*positional_cols, IS_MALFORMED)
            .select(
                *positional_cols,
                when(is_malformed_multiline, error_expr).otherwise(is_malformed),
            )
            .toDF(*schema.names)
        )

    def _check_quotes(self) -> None:
        """Raise if a file has an unescaped quote inside a value or an odd number of quotes."""
        line = col("value")
        quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
        has_valid_quoting = (F.sum(quote_count) % 2 == 0) & bool_and(
            is_record_fragment(line)
        )
        invalid_file = (
            self.spark.read.text(self.path)
            .filter(line.contains('"'))
            .groupBy("_metadata.file_path")
            .agg(has_valid_quoting.alias("is_sound"))
            .filter(~col("is_sound"))
            .first()
        )
        if invalid_file:
            raise MalformedCsvError(
                f"{invalid_file.file_path} has a stray or unclosed quote"
            )


def _metadata_path(path: str) -> str:
    return f"{path.rstrip('/')}.json"
