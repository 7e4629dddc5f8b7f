"""Test binned ROC and PR AUC estimates against the exact values from the reference SQL."""

from __future__ import annotations

from random import Random

import pytest
from cartmood.plans.evaluation import auc_binned
from cartmood.plans.evaluation_sql import AUC_ROC_PR
from tests.support import run_sql

PREDICTIONS_SCHEMA = "label double, score double"


def make_noisy_scores(num_rows: int, positive_rate: float) -> list[tuple[float, float]]:
    """Generate correlated (label, score) pairs, with about a third of the scores tied."""
    rng = Random(num_rows)
    labels = (float(rng.random() < positive_rate) for _ in range(num_rows))
    return [
        (label, rng.gauss(label, 1) if rng.randrange(3) else 0.25) for label in labels
    ]


@pytest.mark.parametrize("shop", ["medium_shop", "empty_shop"])
def test_binned_auc_approximates_exact_auc(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    [exact_auc] = run_sql(data_dir, AUC_ROC_PR).to_pylist()

    assert auc_binned(spark, data_dir).first().asDict() == pytest.approx(
        exact_auc, abs=0.005
    )
