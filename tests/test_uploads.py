"""Test CSV ingestion. All file contents are synthetic, and some are deliberately malformed."""

from __future__ import annotations

from datetime import datetime

import pytest

from cartmood.operators import uploads
from cartmood.operators.frames import create_small_df
from cartmood.plans import uploads as jobs
from cartmood.plans.basetables import load_training_basetable
from cartmood.plans.uploads_sql import BASETABLE_FROM_UPLOADS, CSV_BAD_RECORDS
from cartmood.sources.exports import read_export
from cartmood.sources.schemas import PAYMENTS, SHOP_TABLES, UPLOADS
from cartmood.sources.tables import read_table
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

HEADER = ",".join(PAYMENTS.names)


def create_payment_upload_df(spark, *lines: str):
    csv_text = "\r\n".join([HEADER, *lines])
    return create_small_df(
        spark, [(1, "order_payments", datetime(2025, 1, 6), csv_text)], UPLOADS
    )


def test_invalid_lines_are_quarantined_with_first_error(spark):
    lines = [
        'a,1,"card, new",2,3.5',
        "",
        'b,1,ca"rd,2,3',
        "c,1,card",
        "d,one,card,2,1;5",
        HEADER,
    ]

    validated = uploads.validate_lines(create_payment_upload_df(spark, *lines))

    assert collect_sorted_rows(uploads.good_rows(validated, "order_payments")) == [
        ("a", 1, "card, new", 2, 3.5)
    ]
    assert collect_sorted_rows(uploads.get_invalid_lines(validated)) == [
        (1, 4, "quoting", None, lines[2]),
        (1, 5, "field_count", None, lines[3]),
        (1, 6, "type", "payment_sequential", lines[4]),
        (1, 7, "type", "payment_sequential", HEADER),
    ]


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(large_scale):
    line_numbers = range(2, 20 * uploads.LINES_PER_BLOCK)
    upload_df = create_payment_upload_df(
        large_scale, *(f"o{line_no},1,card,1,1.0" for line_no in line_numbers)
    )

    lines = uploads.parse_raw_fields(upload_df).selectExpr(
        "line_no", "fields[0]", "spark_partition_id()"
    )

    rows = collect_sorted_rows(lines)
    assert [row[:2] for row in rows] == [
        (line_no, f"o{line_no}") for line_no in line_numbers
    ]
    assert len({partition_id for _, _, partition_id in rows}) > 4


def test_small_files_in_large_table_are_parsed_without_repartitioning(
    large_scale, awkward_shop
):
    files = read_table(large_scale, awkward_shop, "csv_uploads")

    small_file_lines = uploads.parse_raw_fields(files.where("length(csv_text) < 10000"))

    assert (
        len(
            set(
                collect_sorted_rows(small_file_lines.selectExpr("spark_partition_id()"))
            )
        )
        == 1
    )
    invalid_lines = uploads.get_invalid_lines(uploads.validate_lines(files))
    assert_same_rows(invalid_lines, run_sql(awkward_shop, CSV_BAD_RECORDS))


def test_import_is_idempotent_and_output_feeds_downstream_jobs(
    spark, awkward_shop, tmp_path
):
    for _ in range(2):
        report = jobs.import_uploads(spark, awkward_shop, str(tmp_path)).toPandas()

    def read_output(name: str):
        return spark.read.parquet(jobs.table_path(str(tmp_path), name))

    valid_counts = report.groupby("target_table").good_rows.sum()
    assert {name: read_output(name).count() for name in SHOP_TABLES} == dict(
        valid_counts[list(SHOP_TABLES)]
    )
    assert read_output("refused_files").count() == (~report.accepted).sum()
    assert_same_rows(read_output("quarantine"), run_sql(awkward_shop, CSV_BAD_RECORDS))
    assert_same_rows(
        load_training_basetable(spark, str(tmp_path)),
        run_sql(awkward_shop, BASETABLE_FROM_UPLOADS),
    )


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_review_export_matches_returned_rows(
    spark, awkward_shop, tmp_path, file_format
):
    classified = jobs.analyze_review_uploads(
        spark, awkward_shop, str(tmp_path), file_format
    )
    counts = classified.groupBy("sentiment").count().toDF("sentiment", "review_count")

    for name, df in {"classed_reviews": classified, "sentiment_counts": counts}.items():
        exported = read_export(spark, str(tmp_path / name), df.schema, file_format)
        assert collect_sorted_rows(exported) == collect_sorted_rows(df)


def test_collect_uploads_stages_inbox_files_for_import(spark, tmp_path):
    inbox = tmp_path / "inbox"
    data_dir = str(tmp_path / "data")
    contents = {
        "order_payments/monday.csv": f"﻿{HEADER}\na,1,card,2,3.5\nbroken\n".encode(),
        "order_payments/latin.csv": f"{HEADER}\nb,1,chèque,2,3.5\n".encode("latin-1"),
        "depots/monday.csv": b"depot\nnorth\n",
    }
    for name, content in contents.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(content)

    jobs.collect_uploads(spark, str(inbox), data_dir)

    assert collect_sorted_rows(
        jobs.import_uploads(spark, data_dir).drop("upload_id")
    ) == [
        ("depots", False, 1, 0, 0),
        ("order_payments", True, 1, 1, 0),
        ("order_payments", True, 2, 1, 1),
    ]
