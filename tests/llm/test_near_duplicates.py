"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cartmood.concurrency import map_concurrently
from cartmood.llm import near_duplicates
from cartmood.llm.components import connected_components
from cartmood.llm.minhash import shingle_sets, signatures
from cartmood.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from cartmood.operators.frames import create_small_df
from tests.llm.brute_force import least_reachable, near_duplicate_groups
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows


def mutate_text(text: str, num_changes: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] += "x"
    return " ".join(words)


def test_minhash_collision_rate_approximates_jaccard_similarity():
    word_ranges = (range(90), range(30, 120))
    texts = [
        " ".join(f"{pair}-{word}" for word in word_range)
        for pair in range(50)
        for word_range in word_ranges
    ]

    minhashes = signatures(*shingle_sets(pa.array(texts), 1), size=160, seed=0)

    assert np.mean(minhashes[0::2] == minhashes[1::2]) == pytest.approx(0.5, abs=0.02)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(1).sample(range(100, 400), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50)),
        (7, 99),
        (500, 500),
    ]

    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint").coalesce(1)
    )

    assert collect_sorted_rows(components_df) == collect_sorted_rows(
        (a, b) for a, b in least_reachable(edges).items() if a != b
    )


def test_tiling_skewed_buckets_loses_no_matches(spark):
    rng, base_text = Random(2), generate_text(1, 120)
    texts = [mutate_text(base_text, rng.randint(1, 5), rng) for _ in range(120)] + [
        generate_text(2, 90)
    ] * 40
    for _ in range(12):
        texts.append(mutate_text(texts[-1], 1, rng))
    docs = dict(zip(rng.sample(range(1000), len(texts)), texts))

    actual_df = group_near_duplicates(
        documents(spark, docs.items()), SimilarityConfig(tile_shingles=2000)
    )

    expected = near_duplicate_groups(docs, 5)
    assert 10 < sum(row[3] for row in expected) < 100
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected)


def test_prunes_templated_pages_that_cannot_reach_similarity_threshold(
    spark, monkeypatch
):
    def make_page(name: str, length: int) -> str:
        return " ".join(
            [*(f"menu{n}" for n in range(50)), *(f"{name}-{n}" for n in range(length))]
        )

    unrelated = [make_page(f"page{i}", 14 + i % 9) for i in range(400)]
    # Both subset pairs and equal-size pairs are exactly at the threshold: 80 of 100 words shared.
    subset_pages = [
        make_page(f"nested{i}", length) for i in range(4) for length in (30, 50)
    ]
    equal_size_pages = [
        make_page(f"even{n // 2}", 30) + " " + make_page(f"own{n}", 10)
        for n in range(8)
    ]
    docs = dict(enumerate([*unrelated, *subset_pages, *equal_size_pages]))
    candidate_dfs = []
    original_links = near_duplicates._links

    def spy_links(groups, *args):
        candidate_dfs.append(groups)
        return original_links(groups, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)

    config = SimilarityConfig(words_per_shingle=1, tile_shingles=200)
    actual_df = group_near_duplicates(documents(spark, docs.items()), config)

    expected = near_duplicate_groups(docs, 1)
    assert sum(not row[3] for row in expected) == 8
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected)
    assert candidate_dfs[-1].select("node").distinct().count() < len(docs) / 10


def test_tie_break_on_lowest_id_is_independent_of_row_order(spark):
    text = generate_text(1, 60)
    rows = [
        (1, text + suffix, source)
        for suffix in ("", " more")
        for source in ("web", "books", "news")
    ]
    rows += [(2, text, "archive")]
    schema = "doc_id bigint, text string, source string"
    forward_df, reversed_df = (
        create_small_df(spark, ordered_rows, schema)
        for ordered_rows in (rows, rows[::-1])
    )
    jobs = [(drop_near_duplicates, forward_df), (drop_near_duplicates, reversed_df)]
    jobs += [(group_near_duplicates, forward_df)]

    forward_result, reversed_result, groups = map_concurrently(
        spark, lambda job: collect_sorted_rows(job[0](job[1])), jobs
    )

    assert forward_result == reversed_result and [
        (doc_id, source) for doc_id, _, source in forward_result
    ] == [(1, "books")]
    assert [row[2:] for row in groups] == [(1, True)] * 6 + [(1, False)]
