"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from cartmood.catalog import JOBS
from cartmood.cli import build_parser, main
from cartmood.learning.forest import ForestParams, SentimentModel
from tests.support import assert_same_rows, run_sql, get_reference_sql


def test_job_applies_options_and_saves_result(spark, small_shop, tmp_path):
    exit_code = main(
        ["complaint_words", small_shop, "--count", "3", "--save", str(tmp_path)]
    )

    assert exit_code == 0
    expected = run_sql(small_shop, get_reference_sql("complaint_words")).slice(0, 3)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_forest_is_trained_with_given_hyperparameters(spark, small_shop, tmp_path):
    forest_args = (
        "--num-trees 3 --max-depth 2 --min-node-rows 4 --negative-weight 1.5".split()
    )

    assert (
        main(
            ["rf_predictions", small_shop, "--output-dir", str(tmp_path), *forest_args]
        )
        == 0
    )

    model = SentimentModel.load(spark, str(tmp_path / "model"))
    assert (model.setting, model.negative_weight) == (ForestParams(3, 2, 4), 1.5)


def test_help_and_readme_list_every_job():
    help_text = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")

    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []
