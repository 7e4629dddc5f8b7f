"""Tests for language identification, using synthetic languages and held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from cartmood.llm.language import (
    CELL_BITS,
    LanguageModel,
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from cartmood.operators.frames import create_small_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_identifies_more_than_eight_languages_and_rejects_unknown_ones(spark):
    def make_text(language: int, seed: int) -> str:
        return generate_text(seed, 50).translate(
            {c: 0x4E00 + 128 * language + c for c in range(97, 123)}
        )

    rows = [
        (seed, make_text(n, seed), f"l{n:02}") for n in range(11) for seed in range(40)
    ]
    train_df = create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    holdout_df = documents(spark, [(n, make_text(n, 99)) for n in range(12)])

    model = train_language_model(train_df, documents_per_language=20)

    predictions_df = identify_languages(
        filter_known_languages(holdout_df, model), model
    )
    assert collect_sorted_rows(predictions_df.select("doc_id", "lang_pred")) == [
        (n, f"l{n:02}") for n in range(11)
    ]


def test_scores_are_corrected_for_filter_false_positives():
    half_full_filter = np.random.default_rng(0).integers(
        0, 2, (1, 2**CELL_BITS), np.uint8
    )
    text = "".join(map(chr, np.random.default_rng(1).integers(0x4E00, 0x9000, 5000)))

    scores, _ = LanguageModel(("noise",), half_full_filter, np.array([0.25])).shares(
        pa.array([text])
    )

    assert scores[0, 0] < 0.02


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    rows = [(1, "some words", None), (2, "123", None), (3, None, None)]
    docs = create_small_df(spark, rows, "doc_id bigint, text string, lang string")

    model = train_language_model(docs)

    assert collect_sorted_rows(filter_known_languages(docs, model)) == rows[:1]
    assert collect_sorted_rows(
        identify_languages(docs, model).select("lang_pred").distinct()
    ) == [("und",)]
