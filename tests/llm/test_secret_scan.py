"""Tests for secret detection and masking. All keys and passwords here are fake."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, inline
from cartmood.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    mask_secrets,
    max_window_entropy,
)
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_documents, write_corpus
from tests.support import collect_sorted_rows

HEX_KEY = "9f3c1b7a5e2d4068c9a1f7e3b5d20486"
BASE64_KEY = "q7Zr+K2mXw9LbT4vN1cY/h8PdJ3sGe6U"
ACCESS_KEY = "AKIA" + "MADEUP00FORTESTS"


@pytest.mark.parametrize(
    "kind", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_max_window_entropy_matches_brute_force(spark, kind):
    choices = Random(1).choices
    texts = [
        "".join(choices(kind.alphabet[:n], k=kind.window + n - 1)) for n in range(1, 60)
    ]

    entropy_df = documents(spark, enumerate(texts)).select(
        "doc_id", max_window_entropy(col("text"), kind)
    )

    expected = [brute_force.peak_entropy(text, kind.window) for text in texts]
    assert [value for _, value in collect_sorted_rows(entropy_df)] == pytest.approx(
        expected, abs=1e-9
    )


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    allowed = [
        f"sha512-{BASE64_KEY}",
        f"{BASE64_KEY}EXAMPLE",
        "TheQuickBrownFoxJumpsOverLazyDogs",
    ]
    texts = [f"é {BASE64_KEY}.", "z" * 200 + BASE64_KEY, "z1" * 40, *allowed]
    docs_df = documents(spark, enumerate(texts))

    def collect_spans(**options) -> list[tuple]:
        return collect_sorted_rows(
            find_secrets(docs_df, **options).select("doc_id", inline("secrets"))
        )

    assert collect_spans() == [
        (0, "entropy_base64", 2, 34),
        (1, "entropy_base64", 0, 232),
    ]
    assert [row[0] for row in collect_spans(allow_list=())] == [0, 1, 3, 4, 5]


def test_masking_replaces_only_secrets(spark):
    expected_by_text = {
        f'\ufeff🙂 token="{HEX_KEY}", {ACCESS_KEY}\ufeffé': (
            '\ufeff🙂 token="[SECRET]", [SECRET]\ufeffé'
        ),
        f"{BASE64_KEY} secret=x.{HEX_KEY}.y": "[SECRET] secret=[SECRET]",
        "nothing to hide": "nothing to hide",
        "": "",
        None: None,
    }

    masked_df = mask_secrets(documents(spark, enumerate(expected_by_text)))

    assert collect_sorted_rows(masked_df) == list(enumerate(expected_by_text.values()))
