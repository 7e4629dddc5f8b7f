"""Header validation, line validation and parsing for CSV uploads stored one file per row."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    forall,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    TimestampNTZType,
)

from cartmood.functions.csv_text import (
    header_line,
    matches_type_format,
    split_fields,
    split_lines,
)
from cartmood.operators.frames import with_costly_column
from cartmood.operators.sizes import is_broadcastable
from cartmood.sources.schemas import SHOP_TABLES

# Lines are distributed across tasks in blocks so that a large file is parsed in parallel.
LINES_PER_BLOCK = 500
_LARGE_FILE_BYTES = 2**16

# Candidate types for inference, narrowest first. Each numeric type widens the previous one.
INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "string")
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(INFERRED_TYPES))

_FILE_COLUMNS = ("upload_id", "target_table", "received_at", "accepted")


def find_header_errors(uploads: DataFrame) -> DataFrame:
    """Return one row per file and missing, duplicate or extra column name.

    A file with an unknown target table produces a single row with the column name ``*``.
    """
    files = uploads.withColumn("first_line", header_line(col("csv_text")))
    return _with_parsed_header(files).select("upload_id", inline("problems"))


def parse_raw_fields(uploads: DataFrame) -> DataFrame:
    """Return the raw string fields of every non-empty line after the header."""
    return (
        _lines(uploads)
        .filter(col("line_no") > 1)
        .select("upload_id", "line_no", "fields", "fits_header")
    )


def infer_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each named column in each file."""
    text = col("text")
    type_index = when(
        (col("line_no") > 1) & text.isNotNull(), _infer_narrowest_type(text)
    )
    narrowest, widest = F.min("kind"), F.max("kind")
    common_type = when((widest <= _DOUBLE) | (narrowest == widest), widest).otherwise(
        _STRING
    )
    return (
        _lines(uploads)
        .select(
            "upload_id",
            "line_no",
            "header",
            posexplode(when(col("fits_header"), col("fields"))).alias("index", "text"),
        )
        .select(
            "upload_id",
            (col("index") + 1).alias("position"),
            get("header", "index").alias("column_name"),
            type_index.alias("kind"),
        )
        .groupBy("upload_id", "position", "column_name")
        .agg(
            lit(list(INFERRED_TYPES))[common_type].alias("inferred_type"),
            count("kind").alias("value_count"),
            # A filter on column_name would be pushed down to the scan and split each file again.
            (count("column_name") > 0).alias("is_named"),
        )
        .filter("is_named")
        .drop("is_named")
    )


def validate_lines(uploads: DataFrame) -> DataFrame:
    """Parse and validate every line in a single pass.

    Each line of an accepted file has either a rejection ``reason`` or its values in the array
    column named after its target table. Line 1 holds the file-level result. Materialize the
    output before calling :func:`good_rows`, :func:`get_invalid_lines`, :func:`refused_files` and
    :func:`file_report`, so that each reads only the columns it needs.
    """
    should_validate = col("accepted") & (col("line_no") > 1)
    ordered_fields = transform("positions", lambda position: get("fields", position))
    # Use one loop for all tables. Per-column expressions generate code too large for the JIT.
    mismatched_cols = F.filter(
        "required",
        lambda _, index: _is_type_mismatch(get("texts", index), get("types", index)),
    )
    reason = (
        when(~should_validate, None)
        .when(col("fields").isNull(), "quoting")
        .when(~col("fits_header"), "field_count")
        .when(col("column_name").isNotNull(), "type")
    )
    is_invalid = col("reason").isNotNull()
    validated_df = (
        _lines(uploads)
        .withColumn("texts", when(should_validate & col("fits_header"), ordered_fields))
        .withColumn("column_name", get(mismatched_cols, 0))
        .transform(with_costly_column, "reason", reason)
    )
    return validated_df.select(
        *_FILE_COLUMNS,
        when(col("line_no") == 1, col("problems")).alias("problems"),
        "line_no",
        "reason",
        "column_name",
        when(is_invalid, col("line_text")).alias("line_text"),
        *(
            when(~is_invalid & (col("target_table") == table), col("texts")).alias(
                table
            )
            for table in SHOP_TABLES
        ),
    )


def good_rows(validated_df: DataFrame, table: str, *metadata_cols: str) -> DataFrame:
    """Return a table's valid, typed rows, preceded by ``metadata_cols`` such as ``upload_id``."""
    typed_cols = (
        get(table, index).cast(field.dataType).alias(field.name)
        for index, field in enumerate(SHOP_TABLES[table])
    )
    return validated_df.filter(col(table).isNotNull()).select(
        *metadata_cols, *typed_cols
    )


def get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines of accepted files, each with its first rejection reason."""
    return validated_df.filter(col("reason").isNotNull()).select(
        "upload_id", "line_no", "reason", "column_name", "line_text"
    )


def refused_files(validated_df: DataFrame) -> DataFrame:
    """Return the files rejected by header validation, with all their header errors."""
    return validated_df.filter((col("line_no") == 1) & ~col("accepted")).select(
        "upload_id", "target_table", "received_at", "problems"
    )


def file_report(validated_df: DataFrame) -> DataFrame:
    """Count the data lines, valid rows and invalid rows in each file."""
    is_data = col("line_no") > 1
    is_invalid = col("reason").isNotNull()
    return validated_df.groupBy(*_FILE_COLUMNS).agg(
        count_if(is_data).alias("data_lines"),
        count_if(is_data & col("accepted") & ~is_invalid).alias("good_rows"),
        count_if(is_invalid).alias("bad_rows"),
    )


def aggregate_daily_report(report: DataFrame) -> DataFrame:
    """Aggregate a :func:`file_report` by received date and target table."""
    day = col("received_at").cast("date").alias("received_day")
    return report.groupBy(day, "target_table").agg(
        count("*").alias("file_count"),
        count_if(~col("accepted")).alias("refused_files"),
        F.sum("good_rows").alias("good_rows"),
        F.sum("bad_rows").alias("bad_rows"),
    )


def _infer_narrowest_type(text: Column) -> Column:
    numeric_type = (
        when(matches_type_format(text, IntegerType()), _INT)
        .when(matches_type_format(text, LongType()), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        when(matches_type_format(text, DoubleType()), numeric_type)
        .when(matches_type_format(text, TimestampNTZType()), _TIMESTAMP)
        .otherwise(_STRING)
    )


def _is_type_mismatch(text: Column, type_name: Column) -> Column:
    declared_types = {
        field.dataType for schema in SHOP_TABLES.values() for field in schema
    }
    is_mismatch = when(text.isNull(), False)
    for data_type in sorted(declared_types, key=str):
        is_mismatch = is_mismatch.when(
            type_name == data_type.typeName(), ~matches_type_format(text, data_type)
        )
    return is_mismatch


def _map_target_columns(func: Callable[[StructField], str]) -> Column:
    """Map ``func`` over the target table's schema fields; null if the table is unknown."""
    return coalesce(
        *(
            when(col("target_table") == table, lit([func(field) for field in schema]))
            for table, schema in SHOP_TABLES.items()
        )
    )


def _with_parsed_header(files: DataFrame) -> DataFrame:
    """Parse ``first_line`` and add header fields, header errors and required column positions."""
    lowercase_names = split_fields(
        translate("first_line", ascii_uppercase, ascii_lowercase)
    )
    positions = transform("required", lambda name: array_position("names", name) - 1)
    return (
        files.withColumns(
            {
                "required": _map_target_columns(lambda field: field.name),
                "types": _map_target_columns(lambda field: field.dataType.typeName()),
                "header": split_fields(col("first_line")),
                "names": coalesce(lowercase_names, array()),
            }
        )
        .withColumns(
            {
                "width": array_size("names"),
                "positions": positions.cast("array<int>"),
                "problems": _validate_header(col("names"), col("required")),
            }
        )
        .withColumn(
            "accepted", forall("problems", lambda error: error["problem"] == "extra")
        )
    )


def _validate_header(names: Column, required: Column) -> Column:
    def build_errors(invalid_names: Column, error_type: str) -> Column:
        label = lit(error_type).alias("problem")
        return transform(
            invalid_names, lambda name: struct(name.alias("column_name"), label)
        )

    duplicates = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    return when(required.isNull(), build_errors(lit(["*"]), "unknown_table")).otherwise(
        concat(
            build_errors(array_except(required, names), "missing"),
            build_errors(array_intersect(required, duplicates), "doubled"),
            build_errors(array_except(array_compact(names), required), "extra"),
        )
    )


def _distribute_blocks(uploads: DataFrame) -> DataFrame:
    """Split files into blocks of lines and repartition them for parallel parsing.

    Small files are not shuffled unless the whole table is too small to be read in parallel.
    """
    if is_broadcastable(uploads):
        return _split_into_blocks(uploads).repartition("upload_id", "block")
    is_large = (octet_length("csv_text") > _LARGE_FILE_BYTES).eqNullSafe(True)
    large_file_blocks = _split_into_blocks(uploads.filter(is_large)).repartition(
        "upload_id", "block"
    )
    return _split_into_blocks(uploads.filter(~is_large)).union(large_file_blocks)


def _split_into_blocks(uploads: DataFrame) -> DataFrame:
    """Split each file into numbered blocks of ``lines``.

    Each block includes its file's header line, so it can be parsed without a join.
    """
    metadata_cols = [name for name in uploads.columns if name != "csv_text"]
    block_starts = sequence(lit(1), array_size("all_lines"), lit(LINES_PER_BLOCK))
    blocks = transform(
        block_starts, lambda start: F.slice("all_lines", start, LINES_PER_BLOCK)
    )
    return (
        uploads.select(*metadata_cols, split_lines(col("csv_text")).alias("all_lines"))
        .select(
            *metadata_cols,
            col("all_lines")[0].alias("first_line"),
            blocks.alias("blocks"),
        )
        .select(
            *metadata_cols,
            "first_line",
            posexplode_outer("blocks").alias("block", "lines"),
        )
    )


def _lines(uploads: DataFrame) -> DataFrame:
    """Return line 1 and all non-empty data lines, split into fields, with header metadata."""
    fits_header = coalesce(array_size("fields") == col("width"), lit(False))
    return (
        _with_parsed_header(_distribute_blocks(uploads))
        .select("*", posexplode("lines").alias("offset", "line_text"))
        .withColumn("line_no", col("block") * LINES_PER_BLOCK + col("offset") + 1)
        .filter((col("line_no") == 1) | (col("line_text") != ""))
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("fits_header", fits_header)
    )
