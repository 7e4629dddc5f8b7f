"""Test reading inputs, writing outputs and storing intermediate results."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from cartmood.operators.frames import create_small_df
from cartmood.plans.basetables import basetable_training, build_basetables
from cartmood.plans.basetables_sql import BASETABLE_TRAINING
from cartmood.sources import storage
from cartmood.sources.exports import (
    FORMATS,
    OccupiedPathError,
    export,
    export_single_csv,
    read_export,
)
from cartmood.sources.keyed_table import KeyedTable
from cartmood.sources.schemas import PAYMENTS, SHOP_TABLES
from cartmood.sources.tables import MissingColumnsError, read_path, read_table
from cartmood.sources.workspace import materialize
from tests.awkward_shop import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_tables

KEY_VALUE_SCHEMA = StructType().add("key", "string").add("value", "integer")


def test_csv_columns_are_resolved_by_name_and_invalid_values_become_null(
    spark, tmp_path
):
    # Synthetic row with a non-numeric value in a numeric column.
    (tmp_path / "order_payments.csv").write_text(
        "note,PAYMENT_VALUE,order_id,payment_type,payment_sequential,payment_installments\n"
        'x,1.5,007,"say ""card"", please",1,many\n'
    )

    payments = read_table(spark, str(tmp_path), "order_payments")

    assert payments.dtypes == [
        (field.name, field.dataType.simpleString()) for field in PAYMENTS
    ]
    assert collect_sorted_rows(payments) == [
        ("007", 1, 'say "card", please', None, 1.5)
    ]


def test_csv_and_parquet_inputs_produce_same_basetable(spark, small_shop, tmp_path):
    for name in SHOP_TABLES:
        table = run_sql(small_shop, f"FROM {name}")
        with open(tmp_path / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [table.column_names, *collect_sorted_rows(table)]
            )

    basetable = basetable_training(spark, str(tmp_path))

    assert_same_rows(basetable, run_sql(small_shop, BASETABLE_TRAINING))


def test_missing_column_fails_job_before_writing_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", {})
    invalid_file = Path(data_dir, "holdout_order_payments.parquet")
    invalid_file.write_bytes(Path(data_dir, "holdout_order_items.parquet").read_bytes())

    with pytest.raises(
        MissingColumnsError, match="holdout_order_payments.*payment_value"
    ):
        build_basetables(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="products.csv"):
        read_table(spark, str(tmp_path), "products")


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    table_dir = tmp_path / "order_payments.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text(",".join(PAYMENTS.names) + "\na,1,card,2,3.0\n")
    (table_dir / "b.csv").write_text(
        ",".join(PAYMENTS.names[::-1]) + "\n3.0,2,card,1,b\n"
    )

    with pytest.raises(Exception, match="header does not conform"):
        read_path(spark, str(table_dir), PAYMENTS).collect()


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trips_and_overwrites_previous_export(
    spark, tmp_path, file_format
):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, i / 7, timestamp) for i, text in enumerate([*EDGE_CASE_STRINGS, None])
    ]
    df = create_small_df(spark, rows, "text string, amount double, time timestamp_ntz")
    export_dir = str(tmp_path / "export")

    export(df.union(df), export_dir, file_format)
    row_count = export(df.repartition(3), export_dir, file_format)

    assert row_count == len(rows)
    assert collect_sorted_rows(
        read_export(spark, export_dir, df.schema, file_format)
    ) == collect_sorted_rows(rows)


@pytest.mark.parametrize("size", [0, 1000])
def test_export_single_csv_writes_one_file_with_header(spark, tmp_path, size):
    for _ in range(2):
        path = export_single_csv(spark.range(0, size, 1, 4), str(tmp_path))

    assert [str(file) for file in tmp_path.glob("*.csv")] == [path]
    header, *lines = Path(path).read_text().splitlines()
    assert (header, sorted(map(int, lines))) == ("id", list(range(size)))


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")

    for path in (tmp_path, notes):
        with pytest.raises(OccupiedPathError, match="notes.txt"):
            export(spark.range(3), str(path))
    assert notes.read_text() == "keep me"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()

    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_upsert_replaces_all_rows_for_matching_keys_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", KEY_VALUE_SCHEMA, merge_factor=2)
    expected = {}

    for version in range(5):
        updates = {"often": [version] * 2, f"key{version % 3}": [version]}
        rows = [(key, value) for key, values in updates.items() for value in values]
        table.upsert(create_small_df(spark, rows, KEY_VALUE_SCHEMA), version)
        expected |= updates

    expected_rows = collect_sorted_rows(
        (key, value) for key, values in expected.items() for value in values
    )
    assert collect_sorted_rows(table.read()) == expected_rows
    assert collect_sorted_rows(table.read(before=1)) == [
        ("key0", 0),
        ("often", 0),
        ("often", 0),
    ]
    assert len(table.superseded_folders()) == 5


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", KEY_VALUE_SCHEMA)
    table.upsert(create_small_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)
    # Simulate a job that fails after writing but before committing.
    uncommitted_dir = storage.join(table.folder, "0000000001-0000000001")
    create_small_df(spark, [("a", -1)], KEY_VALUE_SCHEMA).write.parquet(uncommitted_dir)
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.upsert(create_small_df(spark, [("a", 2)], KEY_VALUE_SCHEMA), 1)
    table.upsert(create_small_df(spark, [("a", 3)], KEY_VALUE_SCHEMA), 1)

    assert collect_sorted_rows(table.read()) == [("a", 2)]
