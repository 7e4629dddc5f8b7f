"""Test both tokenizer stages, token counts and packing against the ``tokenizers`` library."""

from __future__ import annotations

import os
import zlib
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartmood.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from cartmood.llm.token_counts import count_tokens
from cartmood.llm.tokenizer import ByteLevelTokenizer
from tests.llm.brute_force import token_ids
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [*" \n\t\r'sStrevmld1!é\u00a0\u3000\x1c\x85²🙂", "  ", "'ll", "'re", "<|"]
PARTS = st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.characters(codec="utf-8")
TEXTS = st.lists(PARTS, max_size=25).map("".join)


@pytest.fixture(scope="module")
def tokenizer() -> ByteLevelTokenizer:
    return ByteLevelTokenizer.from_file()


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_batch_encoding_matches_reference_tokenizer(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))

    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(token_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("frequent", [0, 100])
def test_token_counts_are_independent_of_broadcast_size(
    large_scale, tokenizer, frequent
):
    docs = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(30)]

    counts_df = count_tokens(documents(large_scale, docs), tokenizer, frequent)

    assert collect_sorted_rows(counts_df.drop("n_bytes")) == [
        (i, len(token_ids(text))) for i, text in docs
    ]


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))

    keys = hilbert_keys(cells, bits)

    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_preserves_tokens_and_groups_similar_documents(
    spark, large_scale, tokenizer
):
    languages = list(SYLLABLES)
    docs = {
        doc_id: generate_text(doc_id, 150, languages[doc_id % 3])
        for doc_id in range(60)
    }

    def collect_sequences(session, num_partitions: int) -> list[tuple]:
        chunks_df = pack_documents(
            documents(session, docs.items()).repartition(num_partitions), tokenizer, 512
        )
        return collect_sorted_rows(assemble_sequences(chunks_df, 512, padding_id=7))

    sequences = collect_sequences(spark, 1)

    doc_order = [
        doc_id for doc_id, _ in groupby(i for row in sequences for i in row[2])
    ]
    expected = [
        token for doc_id in doc_order for token in (*token_ids(docs[doc_id]), 0)
    ]
    actual = np.frombuffer(b"".join(row[1] for row in sequences), "<u4").tolist()
    assert sorted(doc_order) == list(docs) and actual == expected + [7] * (
        -len(expected) % 512
    )
    assert len(list(groupby(doc_order, lambda doc_id: doc_id % 3))) <= 12
    assert collect_sequences(large_scale, 5) == sequences
