"""Tests for streaming jobs that receive new input between runs."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from cartmood.catalog import JOBS
from cartmood.concurrency import map_concurrently
from cartmood.sources.schemas import PAYMENTS
from cartmood.sources.tables import ChangedInputsError
from tests.awkward_shop import LARGE_AMOUNTS
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

# (job name, input table, file format, number of the three files present on the first run)
CASES = [
    ("stream_daily_sentiment", "order_reviews", "parquet", 0),
    ("stream_payments_agg", "order_payments", "parquet", 1),
    ("stream_latest_review", "order_reviews", "parquet", 2),
    ("stream_payments_agg", "order_payments", "csv", 1),
    ("stream_latest_review", "order_reviews", "csv", 2),
]


def write_input_file(arrow_table: pa.Table, path: Path) -> None:
    if path.suffix == ".parquet":
        pq.write_table(arrow_table, path)
        return
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [arrow_table.column_names, *collect_sorted_rows(arrow_table)]
        )


def payments(*rows: tuple[str, float]) -> pa.Table:
    records = [
        {"order_id": order_id, "payment_value": value} for order_id, value in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(PAYMENTS))


@pytest.fixture(scope="module")
def results(spark, small_shop, tmp_path_factory) -> dict:
    data_dirs = {case: tmp_path_factory.mktemp("arrivals") for case in CASES}

    def run_stream_twice(case: tuple):
        job_name, table_name, file_format, initial_file_count = case
        rows = run_sql(small_shop, f"FROM {table_name}")
        table_dir = data_dirs[case] / f"{table_name}.{file_format}"
        table_dir.mkdir()
        for parts in (range(initial_file_count), range(initial_file_count, 3)):
            for part in parts:
                write_input_file(rows[part::3], table_dir / f"{part}.{file_format}")
            result_df = JOBS[job_name](
                spark, str(data_dirs[case]), str(data_dirs[case] / "out")
            )
        return case, result_df.toArrow()

    return dict(map_concurrently(spark, run_stream_twice, CASES))


@pytest.mark.parametrize("case", CASES, ids=lambda case: "-".join(map(str, case)))
def test_stream_processes_new_files_after_restart(results, small_shop, case):
    assert_same_rows(results[case], run_sql(small_shop, get_reference_sql(case[0])))


def test_single_file_input_is_summed_exactly_and_rejected_if_modified(spark, tmp_path):
    orders = {
        f"{index}/{step}": (amounts[::step], total)
        for index, (amounts, total) in enumerate(LARGE_AMOUNTS)
        for step in (1, -1)
    }
    indexed_payments = [
        (i, order_id, x)
        for order_id, (xs, _) in orders.items()
        for i, x in enumerate(xs)
    ]
    path = tmp_path / "order_payments.parquet"
    write_input_file(payments(*(row[1:] for row in sorted(indexed_payments))), path)

    totals_df = JOBS["stream_payments_agg"](spark, str(tmp_path), f"{tmp_path}/out")

    expected = collect_sorted_rows(
        (order_id, total) for order_id, (_, total) in orders.items()
    )
    assert (
        collect_sorted_rows(totals_df.select("order_id", "order_payment")) == expected
    )
    write_input_file(payments(("new", 1.0)), path)
    with pytest.raises(ChangedInputsError, match="order_payments.parquet has changed"):
        JOBS["stream_payments_agg"](spark, str(tmp_path), f"{tmp_path}/out")
