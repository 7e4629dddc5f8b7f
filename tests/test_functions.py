"""Edge-case tests for the column expressions."""

from __future__ import annotations

import csv
import io
import math
from datetime import datetime
from itertools import permutations, product

import pytest
from pyspark.sql.functions import array_size, col, count_if, sin
from pyspark.sql.types import IntegerType

from cartmood.functions.amounts import amount_ratio, sum_amounts
from cartmood.functions.csv_text import split_fields, split_lines, parse_integer
from cartmood.functions.draws import weighted_choice
from cartmood.functions.statistics import chi_square_p_value, deterministic_sum
from cartmood.functions.times import parse_timestamp
from cartmood.operators.frames import create_small_df
from tests.awkward_shop import LARGE_AMOUNTS
from tests.brute_force import upper_tail


def evaluate_expression(spark, schema: str, rows, expression) -> list:
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


def test_sum_amounts_is_exact_and_ignores_non_finite_values(spark):
    groups = {
        "tenths": [0.1] * 10,
        "rounded": [0.004, 19.996, -0.006],
        "reversed": [1e18, 0.01, -1e18],
        "not finite": [math.nan, math.inf, -math.inf, 2.5],
        "nothing": [None, math.nan],
    }
    rows = [(name, amount) for name, amounts in groups.items() for amount in amounts]

    grouped = create_small_df(spark, rows, "name string, amount double").groupBy("name")

    assert dict(grouped.agg(sum_amounts(col("amount"))).collect()) == {
        "tenths": 1.0,
        "rounded": 19.99,
        "reversed": 0.01,
        "not finite": 2.5,
        "nothing": None,
    }


@pytest.mark.parametrize("amounts, total", LARGE_AMOUNTS)
def test_sum_of_large_amounts_is_independent_of_row_order(spark, amounts, total):
    rows = [
        (i, x)
        for i, permutation in enumerate(permutations(amounts))
        for x in permutation
    ]

    grouped = (
        create_small_df(spark, rows, "number int, amount double")
        .coalesce(1)
        .groupBy("number")
    )

    assert {row[1] for row in grouped.agg(sum_amounts(col("amount"))).collect()} == {
        total
    }


def test_amount_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (2.01, 2.0),
        (-2.01, 2.0),
        (2.01, -2.0),
        (0.57, 2.0),
        (1.0, 3.0),
        (None, 1.0),
    ]

    ratios = evaluate_expression(
        spark, "a double, b double", pairs, amount_ratio(col("a"), col("b"))
    )

    assert ratios == [1.01, -1.01, -1.01, 0.29, 0.33, None]


def test_amount_ratio_does_not_overflow_on_large_amounts(spark):
    pairs = [(1e308, 4.0), (1e308, -1e308), (1.0, 1e308), (None, 1e308)]

    ratios = evaluate_expression(
        spark, "a double, b double", pairs, amount_ratio(col("a"), col("b"))
    )

    assert ratios == [2.5e307, -1.0, 0.0, None]


def test_parse_timestamp_accepts_only_valid_values_in_exact_format(spark):
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-05",
        "2024-01-05 24:00:00",
        "soon",
        "",
        None,
    ]
    # The first value falls in the session time zone's DST gap, which must not affect a naive timestamp.
    texts = ["2024-03-10 02:30:00", " 2024-01-05 10:00:00", *invalid]

    timestamps = evaluate_expression(
        spark, "text string", [[text] for text in texts], parse_timestamp(col("text"))
    )

    assert timestamps == [datetime(2024, 3, 10, 2, 30)] + [None] * 7


def test_split_fields_round_trips_csv_writer_output(spark):
    records = list(product(["a", "", ",", '"', '","', ' b\\" ', "茶"], repeat=3))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = [[line] for line in buffer.getvalue().splitlines()]

    fields = evaluate_expression(spark, "line string", lines, split_fields(col("line")))

    assert fields == [[value or None for value in record] for record in records]


def test_split_fields_returns_null_for_malformed_quotes_at_any_line_length(spark):
    long_text = 'ab"" ' * 20_000
    lines = ['a"b,c', '"a"b,c', '"a,b', ' "a",b', f'"{long_text}', f'"{long_text}",c']

    field_count = array_size(split_fields(col("line")))

    assert evaluate_expression(
        spark, "line string", [[line] for line in lines], field_count
    ) == [None] * 5 + [2]


def test_split_lines_strips_line_endings_and_only_leading_bom(spark):
    texts = [["﻿a\r\n﻿b\rc\n\nd"], [""]]

    lines = evaluate_expression(spark, "text string", texts, split_lines(col("text")))

    assert lines == [["a", "﻿b\rc", "", "d"], [""]]


def test_parse_integer_strips_zero_fraction_before_casting(spark, capsys):
    valid = {"5": 5, "5.000": 5, "+007.0": 7, "-0.0": 0, "-2147483648.0": -(2**31)}
    edge_cases = {"5.": 5, ".0": 0, " 5.0 ": 5, "5.0\n": 5, "5.0e1": 50}
    invalid = [None, "", ".", "5.01", "5.0.0", "5 .0", "--5.0", "NA.0", "2147483648.0"]
    expected = valid | edge_cases | dict.fromkeys(invalid)
    raw_df = create_small_df(spark, zip(expected), "text string").repartition(2)

    parsed_df = raw_df.withColumn("number", parse_integer(col("text"), IntegerType()))

    parsed_df.explain()
    first_cast = capsys.readouterr().out.split("try_cast(")[1]
    assert "substring_index" in first_cast
    assert dict(parsed_df.collect()) == expected


def test_weighted_choice_follows_weights_and_varies_with_seed(spark):
    weights = {"often": 70, "seldom": 30}
    num_rows = 20_000
    key = col("id").cast("string")
    choice = weighted_choice(key, weights)
    reseeded_choice = weighted_choice(key, weights, seed=1)

    counts_df = spark.range(num_rows).agg(
        count_if(choice == "often"), count_if(choice == reseeded_choice)
    )

    often_count, match_count = counts_df.first()
    assert often_count / num_rows == pytest.approx(
        0.7, abs=4 * math.sqrt(0.7 * 0.3 / num_rows)
    )
    assert match_count / num_rows == pytest.approx(0.7**2 + 0.3**2, abs=0.02)


def test_deterministic_sum_is_independent_of_partitioning(spark):
    def compute_sum(num_partitions: int) -> float:
        df = spark.range(0, 5000, 1, num_partitions).select(
            (sin("id") * 1e6).alias("value")
        )
        return df.agg(deterministic_sum(col("value"))).first()[0]

    assert compute_sum(1) == compute_sum(7)


def test_chi_square_p_value_matches_reference_across_degrees_of_freedom(spark):
    cases = [(3.84, 1), (0.0, 3), (9.0, 4), (900.0, 2), (20_100.0, 20_001), (5.0, 0)]
    p_value_col = chi_square_p_value(col("statistic"), col("freedom"))

    p_values = evaluate_expression(
        spark, "statistic double, freedom bigint", cases, p_value_col
    )

    assert p_values == pytest.approx([upper_tail(*case) for case in cases], abs=1e-9)
