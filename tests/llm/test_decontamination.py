"""Tests for detecting exact and edited benchmark items in synthetic documents."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartmood.llm.arrays import mix64, counts_to_offsets
from cartmood.llm.decontamination import drop_contaminated, find_contamination
from cartmood.llm.edit_search import PassageIndex, min_edit_distance
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows


def edited(words: list, num_edits: int, rng: Random, vocabulary: list) -> list:
    words = list(words)
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_removed] = rng.choices(vocabulary, k=num_added)
    return words


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert min_edit_distance(pattern, text) == brute_force.min_substring_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("length", [6, 15, 40, 64])
def test_search_meets_target_recall_at_max_allowed_edits(length):
    rng = Random(length)
    vocabulary = mix64(np.arange(1, 2000, dtype=np.uint64)).tolist()
    items = [
        rng.choices(vocabulary, k=size) for size in [length] * 200 + [5, 10, 30, 60]
    ]
    index = PassageIndex([np.array(item, np.uint64) for item in items], 0.2, 0.99)
    max_edits = index.allowed_edits(length)
    texts = [
        vocabulary[:9] + edited(item, max_edits, rng, vocabulary) + vocabulary[9:20]
        for item in items[:200]
    ]

    matches = index.search(
        np.array(sum(texts, []), np.uint64), counts_to_offsets(list(map(len, texts)))
    )

    assert len(matches) >= 0.97 * len(texts)
    for text_idx, passage_idx, edits in matches:
        assert (
            text_idx == passage_idx
            and edits
            == brute_force.min_substring_edit_distance(items[text_idx], texts[text_idx])
        )


def test_matches_long_items_by_passage_across_blocks(spark):
    words = generate_text(5, 150).split()
    docs = documents(spark, [(1, " ".join(words[50:])), (2, " ".join(words[:30]))])
    benchmark = documents(spark, [(7, " ".join(words))]).toDF("item_id", "text")

    matches_df = find_contamination(docs, benchmark, passages_per_block=1)

    assert collect_sorted_rows(
        matches_df.select("document.doc_id", *matches_df.columns[1:])
    ) == [
        (1, 7, 50, 50, 0),
        (1, 7, 100, 50, 0),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark.limit(0))
    ) == collect_sorted_rows(docs)


def test_matches_items_in_text_without_spaces(spark):
    # Synthetic text made of random CJK ideographs.
    characters = "".join(map(chr, Random(1).sample(range(0x4E00, 0x9FA5), 90)))
    prefix = characters[:30]
    item = characters[30:60]
    suffix = characters[60:]
    texts = [
        characters,
        prefix + item[:10] + "の" + item[12:] + suffix,
        prefix + item[:9] + suffix,
    ]
    benchmark = documents(spark, [(7, item + "？")]).toDF("item_id", "text")

    matches_df = find_contamination(documents(spark, enumerate(texts)), benchmark)

    assert collect_sorted_rows(
        matches_df.select("document.doc_id", "n_words", "edits")
    ) == [(0, 30, 0), (1, 30, 2)]
