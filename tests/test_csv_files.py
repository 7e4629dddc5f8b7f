"""Tests for malformed CSV input. All files are synthetic, and their errors are deliberate."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from cartmood.plans.audits import csv_number_audit
from cartmood.sources.csv_files import CsvTable, MalformedCsvError
from cartmood.sources.schemas import PAYMENTS, REVIEWS
from cartmood.sources.tables import load_csv, read_table
from tests.support import count_spark_jobs, collect_sorted_rows, create_session

VALID_ROWS = [(f"o{i}", 1, "card", 2, 3.5) for i in range(1000)]


@pytest.fixture(scope="module")
def small_tasks(spark):
    return create_session(spark, {"spark.sql.files.maxPartitionBytes": "4k"})


def write_lines(path: Path, schema, lines: list[str]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(schema.names), *lines, ""]))
    return str(path)


def test_malformed_lines_are_isolated_regardless_of_file_splits(
    spark, small_tasks, tmp_path
):
    lines = [",".join(map(str, row)) for row in VALID_ROWS]
    lines[10:10] = [
        'open,1,"card,2,1.0',
        'inch,1,5" card,2,1.0',
        "   ",
        "short,1",
        "word,x,a,2,1",
    ]
    single_file = write_lines(tmp_path / "whole.csv", PAYMENTS, lines)
    for part in range(3):
        write_lines(tmp_path / "parts.csv" / f"{part}.csv", PAYMENTS, lines[part::3])
    malformed_rows = [
        ("open", 1, "card,2,1.0", None, None),
        ("inch", 1, '5" card', 2, 1.0),
        ("short", 1, None, None, None),
        ("word", None, "a", 2, 1.0),
    ]

    for session, path in (
        (spark, single_file),
        (small_tasks, single_file),
        (spark, f"{tmp_path}/parts.csv"),
    ):
        df, error_counts = load_csv(session, path, PAYMENTS)

        assert collect_sorted_rows(df) == collect_sorted_rows(
            VALID_ROWS + malformed_rows
        )
        nonzero_counts = {name: count for name, count in error_counts.items() if count}
        assert nonzero_counts == {"malformed_rows": 3, "payment_sequential": 1}


def test_non_multiline_csv_is_read_in_multiple_partitions(small_tasks, tmp_path):
    rows = [*VALID_ROWS, ("last", 1, 'a "gift", \\used ', 2, 3.5)]
    path = tmp_path / "payments.csv"
    with open(path, "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_NONNUMERIC).writerows(
            [PAYMENTS.names, *rows]
        )

    raw_df = CsvTable.at(small_tasks, str(path), PAYMENTS).texts(small_tasks.read.load)

    assert raw_df.select(spark_partition_id()).distinct().count() > 1
    assert collect_sorted_rows(
        load_csv(small_tasks, str(path), PAYMENTS)[0]
    ) == collect_sorted_rows(rows)


def test_sidecar_config_enables_multiline_values(small_tasks, tmp_path):
    rows = [*VALID_ROWS, ("last", 1, 'two\n"lines"', 2, 3.5)]
    path = tmp_path / "order_payments.csv"
    with open(path, "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([PAYMENTS.names, *rows])

    (tmp_path / "order_payments.csv.json").write_text('{"multiline": true}')

    assert collect_sorted_rows(
        read_table(small_tasks, str(tmp_path), "order_payments")
    ) == collect_sorted_rows(rows)


@pytest.mark.parametrize(
    "first, later",
    [
        ('r,o,5,"never closed,,', "r,o,1,fine,,"),
        ('r,o,5,ok,,"in the last column', "r,o,1,fine,,"),
        ('r,o,5,a 5" nail,,', 'r,o,1,ok,,"makes the count even'),
    ],
)
def test_multiline_csv_rejects_unclosed_quote(spark, tmp_path, first, later):
    path = write_lines(
        tmp_path / "reviews.csv", REVIEWS, [first, later, "r,o,2,fine,,"]
    )

    with pytest.raises(
        MalformedCsvError, match="reviews.csv has a stray or unclosed quote"
    ):
        load_csv(spark, path, REVIEWS)


@pytest.mark.parametrize("later", ['r,o,1,"also open,,', 'r,o",1,closes it,,'])
def test_two_unescaped_quotes_raise_instead_of_merging_rows(spark, tmp_path, later):
    path = write_lines(
        tmp_path / "reviews.csv", REVIEWS, ['r,o,5,"open,,', "r,o,2,fine,,", later]
    )

    with pytest.raises(Exception, match="Unescaped quote|does not fit the header"):
        load_csv(spark, path, REVIEWS)


def test_integer_columns_accept_decimal_notation_without_rounding(spark, tmp_path):
    valid = {
        "5": 5,
        "5.0": 5,
        "-3.00": -3,
        "1e3": 1000,
        "2147483647.0": 2**31 - 1,
        "": None,
    }
    invalid = ["2.5", "-0.5", "NA", "2147483648.0", "5.0000000000000000000001", "1e-30"]
    expected_scores = valid | dict.fromkeys(invalid)
    write_lines(
        tmp_path / "order_reviews.csv",
        REVIEWS,
        [f"r{x},o,{x},,," for x in expected_scores],
    )

    df = read_table(spark, str(tmp_path), "order_reviews")

    assert {
        row.review_id[1:]: row.review_score for row in df.collect()
    } == expected_scores
    expected_audit = ("order_reviews", "review_score", 12, 5, 1, 6, 1007 + 2**31 - 1)
    assert collect_sorted_rows(csv_number_audit(spark, str(tmp_path))) == [
        expected_audit
    ]


@pytest.mark.parametrize(
    "lines, installments, sequential",
    [
        ([], (0, 0, 0, 0, 0), (0, 0, 0, 0, 0)),
        (
            ["o,2.0,a,NA,1"] * 2 + [",,,,", ",-1.5,a,,", "short,3"],
            (5, 0, 3, 2, 0),
            (5, 3, 1, 1, 7),
        ),
    ],
)
def test_number_audit_triggers_no_extra_spark_jobs(
    spark, tmp_path, lines, installments, sequential
):
    path = write_lines(tmp_path / "order_payments.csv", PAYMENTS, lines)

    load_job_count = count_spark_jobs(spark, lambda: load_csv(spark, path, PAYMENTS))
    audit_job_count = count_spark_jobs(
        spark, lambda: csv_number_audit(spark, str(tmp_path))
    )

    assert collect_sorted_rows(csv_number_audit(spark, str(tmp_path))) == [
        ("order_payments", "payment_installments", *installments),
        ("order_payments", "payment_sequential", *sequential),
    ]
    assert audit_job_count == load_job_count > 0
