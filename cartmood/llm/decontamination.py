"""Detect and drop documents that contain exact or lightly edited copies of benchmark items.

The benchmark is indexed in blocks of bounded size. Each block's index is broadcast and every task
searches its own partition, so the corpus is scanned once per block and never shuffled.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartmood.llm.arrays import (
    CharacterClassifier,
    hash_words,
    group_indices,
    pack,
    concat_ranges,
)
from cartmood.llm.columns import (
    DOCUMENT_KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    sanitized_text,
)
from cartmood.llm.edit_search import PASSAGE_WORDS, PassageIndex
from cartmood.llm.tasks import map_blocks, checkpoint_to_scratch
from cartmood.operators.frames import create_small_df, union_by_name

EDIT_RATE = 0.2
TARGET_RECALL = 0.99
MIN_WORDS = 5

# An index of this many passages takes about 50 MB.
PASSAGES_PER_BLOCK = 2**14

# Hiragana, katakana and the Han ideographs, which are written without spaces.
_CJK_CHARACTER = (
    r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}]"
)

_MATCHES_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, item_id bigint, start bigint, n_words bigint, edits bigint"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    target_recall: float = TARGET_RECALL,
    min_words: int = MIN_WORDS,
    passages_per_block: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Return one row per ``document`` and benchmark passage found in it.

    Texts are tokenized into lowercase alphanumeric words, with each Chinese or Japanese character
    treated as a word. Items longer than 64 words are split evenly into passages; ``start`` and
    ``n_words`` locate the passage within ``item_id``. A passage matches if its word-level edit
    distance to some span of the document is at most ``edit_rate`` times its length, and ``edits``
    is the minimum such distance. Exact copies are always found, copies at the edit limit are
    found with ``target_recall``, and there are no false positives.

    Items with fewer than ``min_words`` words, including null and empty ones, are too short to
    indicate contamination and are ignored. Duplicate rows in either input count once.
    """
    if min_words < 3:
        raise ValueError("an item needs at least three words")
    texts = select_keyed_texts(docs)
    match_dfs = [
        _search_passages(texts, block, edit_rate, target_recall)
        for block in _iter_passage_blocks(
            _passages(benchmark, min_words), passages_per_block
        )
    ]
    return union_by_name(
        match_dfs or [create_small_df(docs.sparkSession, [], _MATCHES_SCHEMA)]
    ).distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows for which ``find_contamination`` reports a match."""
    contaminated = find_contamination(docs, benchmark, **options)
    return (
        select_keyed_rows(docs)
        .join(contaminated, "document", "left_anti")
        .select("row.*")
    )


def _passages(benchmark: DataFrame, min_words: int) -> DataFrame:
    def split_items(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = _words(batch["text"])
        word_counts = np.diff(offsets)
        passage_counts = -(-word_counts // PASSAGE_WORDS)
        item_idx = group_indices(passage_counts)
        starts = (
            concat_ranges(0, passage_counts)
            * word_counts[item_idx]
            // passage_counts[item_idx]
        )
        passages = pack(words, np.append(offsets[item_idx] + starts, len(words)))
        columns = {
            "item_id": batch["item_id"].take(item_idx),
            "start": starts,
            "words": passages,
        }
        return pa.record_batch(columns).filter(word_counts[item_idx] >= min_words)

    items = benchmark.select(
        col("item_id").cast("bigint"), sanitized_text().alias("text")
    )
    return map_blocks(items, split_items, "item_id bigint, start bigint, words binary")


def _iter_passage_blocks(passages: DataFrame, block_size: int) -> Iterator[list]:
    """Stream the distinct passages to the driver in blocks of at most ``block_size`` rows."""
    rows = passages.distinct().sort(passages.columns).toLocalIterator()
    while block := list(islice(rows, block_size)):
        yield block


def _search_passages(
    texts: DataFrame, passages: list, edit_rate: float, target_recall: float
) -> DataFrame:
    item_ids, starts, packed_words = zip(*passages)
    hashes = [np.frombuffer(buffer, np.uint64) for buffer in packed_words]
    index = PassageIndex(hashes, edit_rate, target_recall)
    metadata = {
        "item_id": pa.array(item_ids, pa.int64()),
        "start": starts,
        "n_words": index.lengths,
    }
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (index, pa.record_batch(metadata))
    )

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        index, metadata = broadcast_index.value
        matches = index.search(*_words(batch["text"]))
        text_idx, passage_idx, edits = np.array(matches, np.int64).reshape(-1, 3).T
        result = metadata.take(passage_idx).append_column("edits", pa.array(edits))
        return result.add_column(0, "document", batch["document"].take(text_idx))

    matches_df = checkpoint_to_scratch(
        map_blocks(texts, search_batch, _MATCHES_SCHEMA, block_bytes=2**20)
    )
    broadcast_index.destroy()
    return matches_df


@cache
def _word_character_classifier() -> CharacterClassifier:
    return CharacterClassifier(lambda char: unicodedata.category(char)[0] in "LMN")


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _CJK_CHARACTER, r" \0 "
    )
    return hash_words(
        normalized, lambda data: _word_character_classifier()(data).view(bool)
    )
