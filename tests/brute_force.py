"""Slow and obvious versions of the statistics, in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd

from cartmood.learning.rows import FEATURES, CATEGORICAL_FEATURES


def roc_auc(labels, scores) -> float | None:
    """The share of positive-negative pairs in the right order, a tie counting half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    gaps = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((np.sign(gaps) + 1) / 2)) if gaps.size else None


def pr_auc(labels, scores) -> float | None:
    """The area under straight lines through the recall and precision of every threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    if not labels.any():
        return None
    called = [labels[scores >= threshold] for threshold in np.unique(scores)[::-1]]
    recall = np.array([0, *(hits.sum() / labels.sum() for hits in called)])
    precision = np.array([hits.mean() for hits in [called[0], *called]])
    return float(np.sum(np.diff(recall) * (precision[1:] + precision[:-1]) / 2))


def upper_tail(statistic: float, freedom: int) -> float:
    """The chi-square tail, built up from one or two degrees of freedom."""
    if freedom == 0 or statistic == 0:
        return 1.0
    half = statistic / 2
    first = math.erfc(math.sqrt(half)) if freedom % 2 else math.exp(-half)
    shapes = (steps / 2 for steps in range(2 - freedom % 2, freedom, 2))
    return first + sum(
        math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes
    )


def chi_square(values: pd.Series, labels: pd.Series) -> tuple[float, int, float]:
    """Pearson's statistic over the full table of values and labels, its freedom and its tail."""
    observed = pd.crosstab(values, labels).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    freedom = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    statistic = float(((observed - expected) ** 2 / expected).sum()) if freedom else 0.0
    return statistic, freedom, round(upper_tail(statistic, freedom), 12)


def encode(rows: pd.DataFrame, training: pd.DataFrame) -> pd.DataFrame:
    """The rows with one named column per slot, by the levels of the training rows."""
    slots = {}
    for feature in FEATURES:
        if feature in CATEGORICAL_FEATURES:
            counts = Counter(training[feature])
            for level in sorted(counts, key=lambda level: (-counts[level], level))[:-1]:
                slots[f"{feature}_{level}"] = rows[feature] == level
        else:
            slots[feature] = rows[feature]
    return pd.DataFrame(slots).astype(float)


def score_features(training: pd.DataFrame) -> pd.DataFrame:
    """The chi-square test of every slot, with the best 40 marked."""
    encoded = encode(training, training)
    scores = pd.DataFrame(
        [(name, *chi_square(encoded[name], training.label)) for name in encoded],
        columns=["name", "statistic", "degrees_of_freedom", "p_value"],
    ).reset_index(names="slot")
    best = scores.sort_values(["p_value", "slot"]).slot[:40]
    return scores.assign(selected=scores.slot.isin(best))


def build_feature_vectors(
    rows: pd.DataFrame, training: pd.DataFrame
) -> list[list[float]]:
    """The rows' selected slots, standardised by the training rows."""
    names = score_features(training).query("selected").name
    fitted = encode(training, training)[names]
    scaled = (encode(rows, training)[names] - fitted.mean()) / fitted.std()
    return scaled.replace([math.inf, -math.inf], 0.0).fillna(0.0).to_numpy().tolist()
