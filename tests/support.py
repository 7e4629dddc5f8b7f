"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import importlib
import importlib.util
import math
import os
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartmood.catalog import JOBS
from cartmood.operators.frames import create_small_df
from cartmood.sources.schemas import INPUT_TABLES


def get_test_data_dir(scale: str) -> str:
    """Return the data directory for the given scale under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def table(spark: SparkSession, schema: StructType, *rows: Mapping) -> DataFrame:
    """Create a DataFrame from dictionaries, filling omitted columns with nulls."""
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, unknown_columns
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job's expected result, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def create_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf_overrides.items():
        session.conf.set(key, value)
    return session


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def fail_each_task_once(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it yields a batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made up for the test: the executor is gone")

    return df.mapInArrow(fail_first_attempt, df.schema)


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect the rows into a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _matches(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _matches(ours, theirs) -> bool:
    if isinstance(ours, (tuple, list)) and isinstance(theirs, (tuple, list)):
        return len(ours) == len(theirs) and all(map(_matches, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, (int, float)):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-10)
    return ours == theirs
