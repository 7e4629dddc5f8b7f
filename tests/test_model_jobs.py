"""Test the training and scoring jobs with production settings, evaluated on held-out orders."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest

from cartmood.catalog import JOBS
from cartmood.concurrency import map_concurrently
from cartmood.learning.rows import CATEGORICAL_FEATURES
from cartmood.plans.features_sql import MODEL_ROWS, TRAIN_VAL_TEST_SPLIT
from cartmood.plans.preparation_sql import ORDERS_WITH_TIMESTAMPS
from tests.brute_force import roc_auc, score_features
from tests.support import run_sql


def run_jobs(spark, data_dir: str, **job_options: dict) -> dict[str, pd.DataFrame]:
    """Run the named jobs concurrently with their options and return the results by job name."""

    def run_job(name: str):
        return (
            name,
            JOBS[name](spark, data_dir, **job_options[name]).toArrow().to_pandas(),
        )

    return dict(map_concurrently(spark, run_job, job_options))


@pytest.fixture(scope="module")
def saved(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("saved")


@pytest.fixture(scope="module")
def results(spark, medium_shop, saved) -> dict[str, pd.DataFrame]:
    """Run the jobs as a pipeline in which each stage reads the saved upstream outputs."""
    output_options = {"output_dir": str(saved)}
    basetable_options = {"basetable_dir": str(saved / "training_basetable")}
    model_options = {"model_dir": str(saved / "model")}
    scoring_options = {**model_options, "holdout_dir": str(saved / "holdout_basetable")}
    run_jobs(spark, medium_shop, build_basetables=output_options)
    training_results = run_jobs(
        spark,
        medium_shop,
        rf_predictions={**output_options, **basetable_options},
        train_leak_free=basetable_options,
        class_weight_comparison=basetable_options,
        feature_elimination_rounds=basetable_options,
        time_split_backtest=basetable_options,
    )
    return training_results | run_jobs(
        spark,
        medium_shop,
        feature_importance_top=model_options,
        evaluation_report={**basetable_options, **model_options},
        risk_calibration={**basetable_options, **model_options},
        score_holdout={**output_options, **scoring_options},
        score_every_order=scoring_options,
        at_risk_orders=scoring_options,
        stream_score_holdout=scoring_options,
    )


@pytest.fixture(scope="module")
def labelled(medium_shop) -> pd.DataFrame:
    """Return the model input rows with their split and purchase month."""
    query = f"""
    SELECT * FROM ({MODEL_ROWS})
    JOIN (SELECT DISTINCT order_id, split FROM ({TRAIN_VAL_TEST_SPLIT})) USING (order_id)
    JOIN (SELECT order_id, date_trunc('month', min(purchased_at))::DATE AS month_start
          FROM ({ORDERS_WITH_TIMESTAMPS}) GROUP BY order_id) USING (order_id)
    """
    return run_sql(medium_shop, query).to_pandas()


@pytest.mark.parametrize("job", ["rf_predictions", "train_leak_free"])
@pytest.mark.parametrize("split", ["validation", "test"])
def test_random_forest_auc_matches_or_beats_delivery_deviation_baseline(
    results, labelled, job, split
):
    scored = results[job].query("split == @split").dropna()
    labelled_rows = labelled[labelled.order_id.isin(scored.order_id)]

    assert len(results[job]) == len(labelled)
    assert list(scored.prediction) == list((scored.probability > 0.5).astype(float))
    baseline_auc = roc_auc(labelled_rows.label, labelled_rows.delivery_date_deviation)
    assert roc_auc(scored.label, scored.probability) >= baseline_auc - 0.02


def test_leak_free_model_skips_only_rows_with_unseen_categories(results, labelled):
    train = labelled.query("split == 'train'")
    seen = pd.concat(
        [labelled[name].isin(train[name]) for name in CATEGORICAL_FEATURES], axis=1
    )

    skipped = results["train_leak_free"].query("probability.isna()")

    assert sorted(skipped.order_id) == sorted(labelled.order_id[~seen.all(axis=1)])


def test_top_features_match_selected_feature_indices_and_names(results, labelled):
    top_features = results["feature_importance_top"]
    selected = score_features(labelled).query("selected")

    assert list(top_features.importance_rank) == list(range(1, 11))
    assert top_features.importance.is_monotonic_decreasing
    assert set(zip(top_features.slot, top_features.name)) <= set(
        zip(selected.slot, selected.name)
    )
    assert top_features.name[0] == "delivery_date_deviation"


def test_feature_elimination_keeps_top_half_each_round(results):
    rounds = results["feature_elimination_rounds"].sort_values("round_no")
    names = [list(round_names) for round_names in rounds.names]
    validation = results["rf_predictions"].query("split == 'validation'")

    assert list(rounds.slot_count) == list(map(len, names)) == [40, 20, 10, 5]
    assert names[0][:10] == list(results["feature_importance_top"].name)
    assert all(
        set(curr) == set(prev[: len(curr)]) for prev, curr in zip(names, names[1:])
    )
    baseline_auc = roc_auc(validation.label, validation.probability)
    assert rounds.auc_roc.iloc[0] == pytest.approx(baseline_auc)


def test_backtest_trains_on_earlier_months_only(results, labelled):
    months = results["time_split_backtest"].sort_values("month_start")

    assert list(months.month_start) == sorted(labelled.month_start.unique())[-3:]
    for month in months.itertuples():
        train = labelled[labelled.month_start < month.month_start]
        test = labelled[labelled.month_start == month.month_start]
        seen = pd.concat(
            [test[name].isin(train[name]) for name in CATEGORICAL_FEATURES], axis=1
        )
        scored = test[seen.all(axis=1)]
        assert (month.train_rows, month.month_rows) == (len(train), len(test))
        assert (month.scored_rows, month.negative_rows) == (
            len(scored),
            (scored.label == 0).sum(),
        )
        assert month.auc_roc > 0.6


def test_class_weight_correction_improves_risk_calibration(results):
    bins = results["risk_calibration"]
    held_out = results["rf_predictions"].query("split != 'train'")

    def weighted_mean(column: str) -> float:
        return (bins[column] * bins.row_count).sum() / len(held_out)

    actual_rate = 1 - held_out.label.mean()
    assert weighted_mean("negative_share") == pytest.approx(actual_rate)
    assert weighted_mean("mean_risk") == pytest.approx(1 - held_out.probability.mean())
    assert (
        abs(weighted_mean("corrected_risk") - actual_rate)
        < abs(weighted_mean("mean_risk") - actual_rate) / 2
    )
    assert bins.mean_risk.between(bins.risk_from, bins.risk_from + 0.1).all()
