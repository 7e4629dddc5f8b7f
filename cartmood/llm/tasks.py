"""Helpers for running vectorised Python on blocks of text and checkpointing the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cartmood.llm.arrays import BLOCK_BYTES, block_slices
from cartmood.sources.workspace import materialize, distribute_library

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_to_scratch(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to a shared scratch table and clean up its upstream shuffle files.

    Otherwise every step's shuffle files would fill executor disks until the next garbage collection.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, compression)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to blocks of texts, returning one value per text."""
    distribute_library(spark)

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in block_slices(texts, block_bytes)]
        )

    return arrow_udf(apply_in_blocks, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute this library to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    sized_by: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over blocks of rows, split by the byte size of the ``sized_by`` column."""

    def apply_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch[sized_by], block_bytes):
                result = func(batch[block])
                if result.num_rows:
                    yield result

    return map_batches(df, apply_in_blocks, schema)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup, unless the user or a concurrent step has configured it."""
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
