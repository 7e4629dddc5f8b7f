"""Tests comparing fingerprint estimates with exact generalised Jaccard similarity."""

from __future__ import annotations

import re
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from cartmood.llm.fingerprints import (
    SAMPLE_DIGITS,
    SAMPLES,
    fingerprint_documents,
    estimate_similarity,
)
from cartmood.llm.tables import read_documents
from cartmood.operators.frames import create_small_df
from tests.llm.brute_force import generalised_jaccard
from tests.llm.support import make_edge_case_documents, write_corpus
from tests.support import collect_sorted_rows

# Term frequencies for pairs of texts. In the last two pairs, both texts use the same set of words.
WEIGHTS = [
    ([1, 1, 1, 0], [0, 0, 0, 1]),
    ([1] * 200 + [0] * 100, [0] * 100 + [1] * 200),
    ([9, 1, 4, 2], [1, 9, 3, 2]),
    ([50, 20, 1], [45, 20, 2]),
]
TRIALS = 40


def make_weighted_text(weights: list[int], trial: int) -> str:
    return " ".join(
        f"w{trial}x{word_id}"
        for word_id, count in enumerate(weights)
        for _ in range(count)
    )


TEXTS = [
    make_weighted_text(weights, trial)
    for pair in WEIGHTS
    for trial in range(TRIALS)
    for weights in pair
]
DOCS = [
    *enumerate(TEXTS),
    (-1, "Été, b b."),
    (-2, "B été b"),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def fingerprints(spark, tmp_path_factory) -> list[tuple]:
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), DOCS)
    return collect_sorted_rows(
        fingerprint_documents(read_documents(spark, corpus_dir).repartition(3))
    )


def test_sample_collision_rate_approximates_generalised_jaccard(spark, fingerprints):
    by_doc_id = dict(fingerprints)
    pairs = [
        (i // (2 * TRIALS), by_doc_id[i], by_doc_id[i + 1])
        for i in range(0, len(TEXTS), 2)
    ]

    pairs_df = create_small_df(spark, pairs, "case int, a string, b string")
    estimates = pairs_df.select(
        "case", estimate_similarity(col("a"), col("b"))
    ).collect()

    for case, pair in enumerate(WEIGHTS):
        expected = generalised_jaccard(
            *(make_weighted_text(weights, 0) for weights in pair)
        )
        actual = fmean(value for case_id, value in estimates if case_id == case)
        assert actual == pytest.approx(expected, abs=0.03)


def test_every_row_is_fingerprinted_by_its_bag_of_words(fingerprints):
    by_doc_id = dict(fingerprints)

    assert [row[:1] for row in fingerprints] == collect_sorted_rows(
        row[:1] for row in DOCS
    )
    assert all(
        re.fullmatch(f"[0-9A-F]{{{SAMPLES * SAMPLE_DIGITS}}}", x)
        for x in by_doc_id.values()
    )
    assert (
        by_doc_id[-1]
        == by_doc_id[-2]
        != by_doc_id[9000]
        == by_doc_id[9001]
        == by_doc_id[9003]
    )
