"""Lossless export and read-back of DataFrames as CSV, JSON, Parquet or ORC."""

from __future__ import annotations

from collections.abc import Callable
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cartmood.sources import storage

FORMATS = ("csv", "json", "parquet", "orc")

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FULL_PRECISION = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
CSV_ROWS_PER_FILE = 1_000_000
_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, **_FULL_PRECISION, "maxRecordsPerFile": CSV_ROWS_PER_FILE},
    "json": _FULL_PRECISION,
}
_READ_OPTIONS = {
    "csv": {**_CSV_DIALECT, **_FULL_PRECISION, "multiLine": True, "mode": "FAILFAST"},
    "json": {**_FULL_PRECISION, "mode": "FAILFAST"},
}

# Null is written as an empty field and the empty string as "". The reader only distinguishes them
# when nullValue is non-empty, so use a sentinel with Unicode noncharacters not found in real text.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\ufdd0null\ufdd0"}


class OccupiedPathError(FileExistsError):
    """Raised when an output path contains anything other than previous output."""


def check_safe_to_overwrite(spark: SparkSession, folder: str, *patterns: str) -> None:
    """Raise ``OccupiedPathError`` if an entry in the folder matches none of the patterns.

    Spark deletes a folder's contents on overwrite, so this guards against data loss from a
    mistyped output path.
    """
    for name in storage.list_names(spark, folder):
        if not any(fnmatchcase(name, pattern) for pattern in patterns):
            raise OccupiedPathError(f"will not replace {folder}, which holds {name}")


def overwrite(
    df: DataFrame, folder: str, file_format: str = "parquet", **options
) -> None:
    """Overwrite the folder with ``df`` after checking that it contains only Spark part files."""
    check_safe_to_overwrite(df.sparkSession, folder, "part-*")
    df.write.save(folder, file_format, "overwrite", **options)


def export(df: DataFrame, folder: str, file_format: str = "csv", **options) -> int:
    """Overwrite the folder with ``df`` and return the row count observed during the write."""
    if file_format not in FORMATS:
        raise ValueError(
            f"cannot export as {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("row_count"))
    overwrite(
        observed_df,
        folder,
        file_format,
        **_WRITE_OPTIONS.get(file_format, {}) | options,
    )
    return observation.get["row_count"]


def export_single_csv(
    df: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> str:
    """Overwrite the folder with a single CSV file and return the file's path.

    A single file requires a single write task. Repartitioning keeps upstream stages parallel, so
    only ``transform`` runs in that task.
    """
    overwrite(
        transform(df.repartition(1)), folder, "csv", maxRecordsPerFile=0, **_CSV_DIALECT
    )
    [name] = storage.list_names(df.sparkSession, folder)
    return storage.join(folder, name)


def read_export(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "csv",
    keep_empty_text: bool = True,
    **options,
) -> DataFrame:
    """Read an export. If ``keep_empty_text`` is false, all empty CSV values are read as null."""
    options = _READ_OPTIONS.get(file_format, {}) | options
    if file_format == "csv" and keep_empty_text:
        options |= _KEEP_EMPTY_STRING_OPTIONS
    return spark.read.load(folder, file_format, schema, **options)


def stream_export(
    reader: DataStreamReader, folder: str, schema: StructType
) -> DataFrame:
    """Read a CSV export as a stream, including files added later in the same dialect."""
    return reader.load(
        folder, "csv", schema, **_READ_OPTIONS["csv"], **_KEEP_EMPTY_STRING_OPTIONS
    )
