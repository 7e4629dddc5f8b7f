"""Test feature selection, scaling and approximate profiling against plain Python references."""

from __future__ import annotations

import logging

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import array, col, lit, xxhash64

from cartmood.catalog import JOBS
from cartmood.concurrency import map_concurrently
from cartmood.learning import selection
from cartmood.learning.profiles import (
    PERCENTS,
    estimate_cardinality,
    estimate_quantiles,
)
from cartmood.learning.rows import (
    FEATURES,
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    value_counts,
)
from cartmood.plans.basetables_sql import BASETABLE_TRAINING
from cartmood.plans.features_sql import MODEL_ROWS, TRAIN_VAL_TEST_SPLIT
from cartmood.plans.scoring_sql import SCORABLE_ROWS
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

CHECKED_JOBS = (
    "chi2_scores",
    "standard_scale",
    "holdout_features",
    "approx_feature_quantiles",
    "approx_feature_cardinality",
)


def run_checked_jobs(spark, data_dir: str) -> dict:
    def run_job(job_name: str):
        return job_name, JOBS[job_name](spark, data_dir).toArrow()

    return dict(map_concurrently(spark, run_job, CHECKED_JOBS))


@pytest.fixture(scope="module", params=["small_shop", "awkward_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, shop) -> dict:
    return run_checked_jobs(spark, shop)


@pytest.fixture(scope="module")
def training(shop):
    return run_sql(shop, MODEL_ROWS).to_pandas()


def test_chi_square_scores_match_brute_force(results, training):
    expected = brute_force.score_features(training)

    assert len(expected) > selection.SELECTED_SLOTS
    assert_same_rows(results["chi2_scores"], expected.itertuples(index=False))


def test_vectors_contain_standardised_selected_features(results, training):
    vectors = brute_force.build_feature_vectors(training, training)

    assert_same_rows(
        results["standard_scale"], zip(training.order_id, training.label, vectors)
    )


def test_holdout_is_scaled_with_training_statistics(results, training, shop):
    holdout_pdf = run_sql(shop, SCORABLE_ROWS).to_pandas()

    vectors = brute_force.build_feature_vectors(holdout_pdf, training)

    assert vectors
    assert_same_rows(results["holdout_features"], zip(holdout_pdf.order_id, vectors))


def assert_ranks_are_close(quantiles, pdf) -> None:
    assert len(quantiles) == len(NUMERIC_FEATURES) * pdf.label.nunique() * len(PERCENTS)
    for feature, label, percent, row_count, estimate in quantiles:
        values = pdf[feature][pdf.label == label].to_numpy()
        assert row_count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percent / 100 + 0.001) * row_count + 1
        assert (values <= estimate).sum() >= (percent / 100 - 0.001) * row_count - 1


def assert_counts_are_close(estimates, basetable_pdf) -> None:
    assert {feature for feature, _, _ in estimates} == set(FEATURES)
    for feature, value_count, distinct_estimate in estimates:
        values = basetable_pdf[feature].dropna().loc[lambda values: values != ""]
        assert value_count == len(values)
        assert distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(results, training):
    assert_ranks_are_close(
        collect_sorted_rows(results["approx_feature_quantiles"]), training
    )


def test_approx_cardinalities_are_within_tolerance(results, shop):
    basetable_pdf = run_sql(shop, BASETABLE_TRAINING).to_pandas()

    assert_counts_are_close(
        collect_sorted_rows(results["approx_feature_cardinality"]), basetable_pdf
    )


def test_estimates_stay_accurate_when_input_exceeds_sketch_size(spark):
    feature_cols = {name: xxhash64("id", lit(name)) % 90_000 for name in FEATURES}
    categorical_cols = {name: col(name).cast("string") for name in CATEGORICAL_FEATURES}
    df = spark.range(0, 120_000, 1, 6).withColumns(
        {**feature_cols, "label": col("id") % 2}
    )
    df = df.withColumns(categorical_cols)
    pdf = df.toArrow().to_pandas()

    estimates = collect_sorted_rows(estimate_cardinality(df))
    estimates_with_duplicates = collect_sorted_rows(
        estimate_cardinality(df.union(df.repartition(2)))
    )

    assert_ranks_are_close(collect_sorted_rows(estimate_quantiles(df)), pdf)
    assert_counts_are_close(estimates, pdf)
    assert [row[2] for row in estimates_with_duplicates] == [
        row[2] for row in estimates
    ]


def test_chi_square_matches_mllib_and_works_beyond_its_cardinality_limit(spark):
    df = spark.range(30_000).select(
        (xxhash64("id") % 3 == 0).cast("double").alias("label"),
        (col("id") % 50).alias("item_count"),
        (col("id") % 15_000 / 100).alias("total_price"),
    )
    low_cardinality_df = df.withColumn("features", array_to_vector(array("item_count")))
    pdf = df.toArrow().to_pandas()

    counts_df = value_counts(df, ["item_count", "total_price"])
    statistics = dict(
        selection.compute_feature_statistics(counts_df)
        .select("feature", "statistic")
        .collect()
    )

    mllib_result = ChiSquareTest.test(
        low_cardinality_df, "features", "label", flatten=True
    ).first()
    reference_statistic, _, _ = brute_force.chi_square(pdf.total_price, pdf.label)
    assert statistics == pytest.approx(
        {"item_count": mllib_result.statistic, "total_price": reference_statistic}
    )


def test_logs_skipped_row_count_and_split_sizes(spark, awkward_shop, caplog):
    splits = run_sql(awkward_shop, TRAIN_VAL_TEST_SPLIT).to_pandas().split
    skipped_count = run_sql(awkward_shop, BASETABLE_TRAINING).num_rows - len(splits)

    with caplog.at_level(logging.INFO, "cartmood"):
        JOBS["train_val_test_split"](spark, awkward_shop)

    assert f"skipped {skipped_count} base table rows" in caplog.text
    assert all(
        f"{size} {name}" in caplog.text for name, size in splits.value_counts().items()
    )


def test_empty_input_produces_no_scores_or_vectors(spark, empty_shop):
    results = run_checked_jobs(spark, empty_shop)

    cardinalities = results.pop("approx_feature_cardinality")
    assert collect_sorted_rows(cardinalities) == collect_sorted_rows(
        (name, 0, 0) for name in FEATURES
    )
    assert [table.num_rows for table in results.values()] == [0] * len(results)
