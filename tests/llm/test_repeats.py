"""Tests for suffix arrays and substring deduplication, checked against brute-force references."""

from __future__ import annotations

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartmood.llm.repeats import remove_repeats
from cartmood.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm.brute_force import sha256, remove_duplicate_spans
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11])).map(
        b"".join
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(content):
    data = np.frombuffer(content, np.uint8)

    suffix_array = build_suffix_array(data)

    suffixes = sorted(content[start:] for start in range(len(content)))
    assert [content[start:] for start in suffix_array] == suffixes
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp


@pytest.mark.parametrize(
    "length, shard_bytes, hot_segments", [(12, 200, 10**6), (30, 500, 4)]
)
def test_sharding_and_hot_anchors_do_not_change_results(
    spark, length, shard_bytes, hot_segments
):
    rng = Random(length)
    parts = ["".join(rng.choices("abé", k=rng.randrange(1, 50))) for _ in range(25)]
    texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(150)]
    docs = documents(spark, enumerate(texts)).repartition(3)

    result = remove_repeats(docs, length, shard_bytes, hot_segments).collect()

    actual = [(list(map(tuple, row.removed)), row.kept) for row in sorted(result)]
    assert actual == remove_duplicate_spans(texts, length)
