"""Language identification using bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its distinctive byte n-grams. All filters use the same hash
functions and are interleaved, one bit per language in each cell, so a single lookup returns a
bitmask of all languages that contain an n-gram. A text's hits are counted per language and
corrected for each filter's false positive rate, and the language with the highest score is
predicted.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cartmood.llm.arrays import (
    GOLDEN_RATIO_64,
    CharacterClassifier,
    uint64_windows,
    unpack,
)
from cartmood.llm.columns import sanitized_text
from cartmood.llm.tasks import map_blocks, checkpoint_to_scratch, make_text_udf

UNDETERMINED = "und"

NGRAM_SIZES = (3, 4, 6)

TRAINING_DOCUMENTS = 5_000

# A text matches a language if most of its n-grams are in that language's filter.
MIN_SCORE = 0.5

# The model is broadcast. It takes 4 MB for every eight languages.
CELL_BITS = 22
MAX_LANGUAGES = 256

# Bit offsets of the two cell indices within an n-gram's hash.
_CELL_SHIFTS = (64 - CELL_BITS, 64 - 2 * CELL_BITS)
_CELL_MASK = 2**CELL_BITS - 1

_SEPARATOR, _MARK, _LETTER = range(3)

# Row m holds the eight bits of the mask m.
_MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters: bit ``i`` of each ``slices[p]`` cell is for language ``8 * p + i``."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's corrected n-gram hit rate per language, and whether it has a letter."""
        normalized, offsets, has_letter = _normalize_texts(texts)
        mask_histograms = np.zeros((len(self.slices), len(texts) * 256), np.int64)
        ngram_counts = np.zeros(len(texts), np.int64)
        for ngram_size in NGRAM_SIZES:
            hashes, counts = _hash_ngrams(normalized, offsets, ngram_size)
            first_idx, second_idx = (
                hashes >> shift & _CELL_MASK for shift in _CELL_SHIFTS
            )
            bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
            ngram_counts += counts
            for histogram, cells in zip(mask_histograms, self.slices):
                masks = cells.take(first_idx) & cells.take(second_idx)
                histogram += np.bincount(bin_offsets + masks, minlength=len(histogram))
        hits = (mask_histograms.reshape(-1, len(texts), 256) @ _MASK_BITS).transpose(
            1, 0, 2
        )
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(ngram_counts, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1), has_letter

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the highest-scoring language and its score for each text."""
        scores, has_letter = self.shares(texts)
        # Append a fallback column, chosen only if the text has no letters or the model no languages.
        scores = np.column_stack(
            [np.where(has_letter[:, None], scores, -1), np.zeros(len(texts))]
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = TRAINING_DOCUMENTS,
    min_rate: float = 1e-6,
    min_ratio: float = 0.2,
) -> LanguageModel:
    """Build the Bloom filters from the ``text`` of rows whose ``lang`` is neither null nor ``und``.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    a hash of id and text. An n-gram is distinctive of a language if its relative frequency there
    is at least ``min_rate``, and at least ``min_ratio`` times its maximum across all languages.
    The second condition keeps quotations and mislabelled rows out of the filters.
    """
    labelled_docs = labelled_docs.filter(col("lang") != UNDETERMINED)
    doc_counts = dict(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can hold at most {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    slices = np.zeros((-(-len(languages) // 8), 2**CELL_BITS), np.uint8)
    fill_ratios = np.zeros(len(languages))
    if languages:
        lang_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
        doc_count = get(lit([doc_counts[lang] for lang in languages]), lang_id)
        sample = labelled_docs.filter(
            pmod(xxhash64("doc_id", "text"), doc_count) < documents_per_language
        )
        ngram_counts = _count_ngrams(
            sample.select(lang_id.alias("language"), sanitized_text().alias("text"))
        )
        filter_words = _build_bloom_filter_words(
            _select_distinctive_ngrams(
                ngram_counts, len(languages), min_rate, min_ratio
            )
        ).toArrow()
        lang_ids, word_idx, bits = (
            column.to_numpy() for column in filter_words.columns
        )
        for i in range(len(languages)):
            packed = np.zeros(2**CELL_BITS // 64, "<i8")
            packed[word_idx[lang_ids == i]] = bits[lang_ids == i]
            cells = np.unpackbits(packed.view(np.uint8), bitorder="little")
            slices[i // 8] |= cells << i % 8
            fill_ratios[i] = cells.mean()
    return LanguageModel(tuple(languages), slices, fill_ratios ** len(_CELL_SHIFTS))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its n-gram hit rate as ``score``.

    Each row is classified independently, using only ``text``. Ties are broken alphabetically.
    Null texts and texts without letters get ``und`` with a score of 0, as does every text if the
    model has no languages.
    """
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score above ``min_score`` in any of the model's languages.

    Texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    return docs.filter(
        _prediction_column(docs.sparkSession, model)["score"] > min_score
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return_type = "struct<lang_pred: string, score: double>"
    return make_text_udf(
        spark, lambda texts: broadcast_model.value.predict(texts), return_type
    )(sanitized_text())


def _count_ngrams(sample: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lang_ids, parts = batch["language"].to_numpy(), []
        for lang_id in np.unique(lang_ids):
            normalized, offsets, _ = _normalize_texts(
                batch["text"].filter(lang_ids == lang_id)
            )
            hashes = np.concatenate(
                [_hash_ngrams(normalized, offsets, n)[0] for n in NGRAM_SIZES]
            )
            ngrams, counts = np.unique(hashes, return_counts=True)
            parts.append((np.full(len(ngrams), lang_id), ngrams, counts))
        return pa.record_batch(
            list(map(np.concatenate, zip(*parts))), ["language", "gram", "n"]
        )

    partial_counts = map_blocks(
        sample, count_batch, "language int, gram bigint, n bigint", block_bytes=2**20
    )
    return checkpoint_to_scratch(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )


def _select_distinctive_ngrams(
    counts: DataFrame, num_languages: int, min_rate: float, min_ratio: float
) -> DataFrame:
    totals = dict(counts.groupBy("language").sum("n").collect())
    total = lit([totals.get(lang_id, 1) for lang_id in range(num_languages)])[
        col("language")
    ]
    return (
        counts.withColumn("rate", col("n") / total)
        .filter(col("rate") >= min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") >= min_ratio * col("highest"))
    )


def _build_bloom_filter_words(ngrams: DataFrame) -> DataFrame:
    """Return the non-zero 64-bit words of each Bloom filter, at most 65,536 per language."""
    cells = array(
        *(shiftright("gram", shift).bitwiseAND(_CELL_MASK) for shift in _CELL_SHIFTS)
    )
    return (
        ngrams.select("language", explode(cells).alias("cell"))
        .groupBy("language", shiftright("cell", 6).cast("int").alias("place"))
        .agg(expr("bit_or(shiftleft(1L, int(cell & 63)))").alias("bits"))
    )


@cache
def _character_classifier() -> CharacterClassifier:
    class_by_category = {"L": _LETTER, "M": _MARK}
    return CharacterClassifier(
        lambda c: class_by_category.get(unicodedata.category(c)[0], _SEPARATOR)
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercase words delimited by single spaces, text offsets, and a has-letter mask."""
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    data, offsets = unpack(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    classes = _character_classifier()(data)
    in_word = classes != _SEPARATOR
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[offsets[:-1]] = True
    keep_idx = np.flatnonzero(keep_mask)
    normalized = np.where(in_word, data, np.uint8(ord(" "))).take(keep_idx)
    has_letter = np.maximum.reduceat(classes, offsets[:-1]) == _LETTER
    return normalized, np.searchsorted(keep_idx, offsets), has_letter


def _hash_ngrams(
    data: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all byte n-grams within each text, and the n-gram count per text."""
    in_bounds = np.ones(len(data), bool)
    for step in range(1, ngram_size):
        in_bounds[np.maximum(offsets[1:] - step, offsets[:-1])] = False
    hashes = (uint64_windows(data) & np.uint64(2 ** (8 * ngram_size) - 1))[in_bounds]
    hashes *= GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    hashes *= GOLDEN_RATIO_64
    return hashes.view(np.int64), np.maximum(np.diff(offsets) - ngram_size + 1, 0)
