"""Readers for input tables in Parquet or CSV (with a header), with schema enforcement."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    element_at,
    make_valid_utf8,
    split,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from cartmood.concurrency import map_concurrently
from cartmood.functions.csv_text import parse_integer
from cartmood.sources import schemas, storage
from cartmood.sources.csv_files import IS_MALFORMED, CsvTable
from cartmood.sources.workspace import materialize

log = logging.getLogger(__name__)

INPUT_FORMATS = ("parquet", "csv")

MALFORMED_ROWS = "malformed_rows"


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its schema."""


class ChangedInputsError(ValueError):
    """Raised when a job cannot resume because its inputs have changed since it started."""


@dataclass(frozen=True)
class ShopPaths:
    """Paths to one set of shop tables. ``reviews`` is None for orders that are yet to be scored."""

    products: str
    orders: str
    items: str
    payments: str
    reviews: str | None = None


@dataclass(frozen=True)
class Shop:
    """DataFrames for one set of shop tables."""

    products: DataFrame
    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame | None = None


def infer_format(path: str) -> str:
    """Infer CSV from the file or folder extension, defaulting to Parquet otherwise."""
    return (
        "csv"
        if str(path).lower().rstrip("/").endswith((".csv", ".csv.gz"))
        else "parquet"
    )


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and cast the schema's columns, matching names case-insensitively and in any order.

    Extra columns are dropped, and values that cannot be cast become null. Integer columns accept
    whole numbers in decimal notation, but fractional values are never rounded.
    """
    if df.schema == schema:
        return df
    column_names = _resolve_column_names(df, schema, source)
    return df.select(
        [
            _try_cast_column(df, column_names[f.name], f.dataType).alias(f.name)
            for f in schema
        ]
    )


def parse_error_counts(
    raw_df: DataFrame, schema: StructType, source: str
) -> list[Column]:
    """Return aggregate expressions that count malformed CSV rows and cast failures per column."""
    column_names = _resolve_column_names(raw_df, schema, source)

    def count_cast_failures(name: str, data_type: DataType) -> Column:
        return count_if(
            raw_df[name].isNotNull()
            & _try_cast_column(raw_df, name, data_type).isNull()
        )

    failure_counts = (
        count_cast_failures(column_names[f.name], f.dataType).alias(f.name)
        for f in schema
    )
    return [count_if(IS_MALFORMED).alias(MALFORMED_ROWS), *failure_counts]


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, dict[str, int]]:
    """Return a CSV table cast to ``schema`` and its :func:`parse_error_counts`, logging any errors.

    The result is materialized, so the CSV is parsed once however often it is scanned. ``transform``
    runs on the typed rows before the write, letting callers observe them without an extra scan.
    """
    raw_df = CsvTable.at(spark, path, schema).texts(spark.read.load)
    observation = Observation()
    observed_df = raw_df.observe(observation, *parse_error_counts(raw_df, schema, path))
    df = materialize(transform(conform_to_schema(observed_df, schema, path)))
    if error_counts := {
        name: count for name, count in observation.get.items() if count
    }:
        log.warning(
            "%s has malformed rows, or values that were read as null: %s",
            path,
            error_counts,
        )
    return df, observation.get


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path`` and conform it to ``schema``."""
    path = str(path)
    if infer_format(path) == "csv":
        return load_csv(spark, path, schema)[0]
    return conform_to_schema(spark.read.parquet(path), schema, path)


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet`` or ``<name>.csv`` in ``data_dir``."""
    for file_format in INPUT_FORMATS:
        path = storage.join(data_dir, f"{name}.{file_format}")
        if storage.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known input table from ``data_dir`` by name."""
    return read_path(
        spark, find_table_path(spark, data_dir, name), schemas.INPUT_TABLES[name]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing files and validating schemas concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<target table>/*.csv`` into the ``csv_uploads`` schema, one row per file.

    ``upload_id`` is a hash of the file's path, and ``received_at`` is its modification time.
    """
    path = col("path")
    return spark.read.load(storage.join(folder, "*", "*.csv"), "binaryFile").select(
        xxhash64(path).alias("upload_id"),
        element_at(split(path, "/"), -2).alias("target_table"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
        path,
    )


def training_paths(spark: SparkSession, data_dir: str) -> ShopPaths:
    """Return the paths of the five training tables (reviewed orders)."""
    return ShopPaths(
        *(find_table_path(spark, data_dir, name) for name in schemas.SHOP_TABLES)
    )


def holdout_paths(spark: SparkSession, data_dir: str) -> ShopPaths:
    """Return the paths of the four holdout tables (orders to be scored)."""
    return ShopPaths(
        *(find_table_path(spark, data_dir, name) for name in schemas.HOLDOUT_TABLES)
    )


def read_shop(spark: SparkSession, paths: ShopPaths) -> Shop:
    """Read a set of shop tables, failing fast if any is missing a required column."""
    inputs = [
        pair for pair in zip(astuple(paths), schemas.SHOP_TABLES.values()) if pair[0]
    ]
    return Shop(*map_concurrently(spark, lambda pair: read_path(spark, *pair), inputs))


def read_training(spark: SparkSession, data_dir: str) -> Shop:
    """Read the training tables from ``data_dir``."""
    return read_shop(spark, training_paths(spark, data_dir))


def read_holdout(spark: SparkSession, data_dir: str) -> Shop:
    """Read the holdout tables from ``data_dir``."""
    return read_shop(spark, holdout_paths(spark, data_dir))


def _resolve_column_names(
    df: DataFrame, schema: StructType, source: str
) -> dict[str, str]:
    """Map lowercase column names to their names in ``df``, raising if a required one is missing."""
    column_names = {name.lower(): name for name in df.columns}
    missing = [name for name in schema.names if name not in column_names]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
    return column_names


def _try_cast_column(df: DataFrame, name: str, data_type: DataType) -> Column:
    source_type = df.schema[name].dataType
    if isinstance(data_type, IntegralType) and not isinstance(
        source_type, IntegralType
    ):
        return parse_integer(df[name].cast("string"), data_type)
    return df[name].try_cast(data_type)
