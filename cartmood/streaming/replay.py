"""Replay a stored table as a stream: existing rows first, then newly arriving rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cartmood.sources import schemas, storage, tables
from cartmood.sources.csv_files import CsvTable
from cartmood.sources.exports import overwrite

NUM_BATCHES = 3

# Larger tables use more micro-batches, so a restart reprocesses at most this many files.
MAX_FILES_PER_BATCH = 10_000

# When staging a table, write one file (one read task) for every this many rows in a micro-batch.
_ROWS_PER_TASK = 25_000

_COPIED_MARKER = "_COPIED"

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the selected columns of an input table as a streaming DataFrame.

    A directory of Parquet or CSV files is streamed in place, so files added later are picked up.
    A single-file table cannot grow that way. It is split into batches staged under ``work_dir``,
    and a restart raises ``ChangedInputsError`` if the source file has changed since.
    """
    path = tables.find_table_path(spark, data_dir, name)
    schema = schemas.INPUT_TABLES[name]
    staging_dir = storage.join(work_dir, "inbox", name)
    marker_path = storage.join(staging_dir, _COPIED_MARKER)
    signature = storage.get_file_signature(spark, path)
    if (
        storage.exists(spark, marker_path)
        and storage.read_json(spark, marker_path) != signature
    ):
        raise tables.ChangedInputsError(
            f"{path} has changed since its stream began; deliver new rows as files in a folder"
        )
    if signature:
        source_df = tables.read_path(spark, path, schema).select(*columns)
        if not storage.exists(spark, marker_path):
            overwrite(
                source_df,
                staging_dir,
                maxRecordsPerFile=rows_per_file(spark, source_df.count()),
            )
            storage.write_json_atomic(spark, marker_path, signature)
        return create_file_stream_reader(spark, staging_dir).load(
            staging_dir, "parquet", source_df.schema
        )

    reader = create_file_stream_reader(spark, path)
    if tables.infer_format(path) == "csv":
        raw_df = CsvTable.at(spark, path, schema).texts(reader.load)
        stream_df = raw_df.observe(
            f"faults in {name}", *tables.parse_error_counts(raw_df, schema, path)
        )
    else:
        file_schema = (
            spark.read.parquet(path).schema
            if storage.list_names(spark, path)
            else schema
        )
        stream_df = reader.load(path, "parquet", file_schema)
    return tables.conform_to_schema(stream_df, schema, path).select(*columns)


def create_file_stream_reader(spark: SparkSession, source_dir: str) -> DataStreamReader:
    """Create a reader that spreads existing files over micro-batches, then picks up new files."""
    max_files = files_per_batch(storage.count_files(spark, source_dir))
    return spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE
    )


def rows_per_file(spark: SparkSession, row_count: int) -> int:
    """Return the rows per file needed to spread a table across micro-batches and tasks."""
    rows_per_batch = row_count / NUM_BATCHES
    num_tasks = min(
        max(rows_per_batch // _ROWS_PER_TASK, 1), spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(rows_per_batch / num_tasks), 1)


def files_per_batch(file_count: int) -> int:
    """Return the files per micro-batch for an even split, capped so the last batch is not empty."""
    batch_size = min(
        math.ceil(file_count / NUM_BATCHES), (file_count - 1) // (NUM_BATCHES - 1)
    )
    return min(max(batch_size, 1), MAX_FILES_PER_BATCH)
