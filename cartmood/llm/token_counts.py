"""Count tokens by encoding each distinct pre-token in the corpus once, without storing ids.

A text's token count is the sum of frequency times piece count over its pre-tokens. The most
frequent pre-tokens would be hot keys in that join, so a bounded number of them are broadcast and
summed map-side. Only the rare ones are shuffled.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from cartmood.llm.arrays import group_indices, run_start_mask
from cartmood.llm.columns import sanitized_text
from cartmood.llm.tasks import map_blocks, checkpoint_to_scratch, make_text_udf
from cartmood.llm.tokenizer import TOKEN_BLOCK_BYTES, ByteLevelTokenizer

# Limits on the number and length of the broadcast pre-tokens.
MAX_FREQUENT_PRE_TOKENS = 2**19
_MAX_FREQUENT_PRE_TOKEN_BYTES = 64

_OCCURRENCES_SCHEMA = "pre_token binary, occurrences bigint"
_PARTIAL_COUNTS_TYPE = (
    "struct<counted: bigint, rare: array<struct<pre_token: binary, frequency: bigint>>>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    broadcast_limit: int = MAX_FREQUENT_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, without adding special tokens.

    Null and empty texts count as 0, and duplicate rows are counted separately. ``broadcast_limit``
    caps the number of broadcast pre-tokens and does not affect the counts.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    lexicon = checkpoint_to_scratch(_build_lexicon(texts, tokenizer_bc))
    lookup_bc = spark.sparkContext.broadcast(
        _collect_most_frequent(lexicon, broadcast_limit)
    )

    partial_counts_udf = make_text_udf(
        spark,
        lambda block: _compute_partial_counts(
            block, tokenizer_bc.value, lookup_bc.value
        ),
        _PARTIAL_COUNTS_TYPE,
        TOKEN_BLOCK_BYTES,
    )
    partial_counts = checkpoint_to_scratch(
        texts.select(
            "doc_id",
            octet_length("text").cast("bigint").alias("n_bytes"),
            partial_counts_udf("text").alias("tally"),
        ).select(
            monotonically_increasing_id().alias("row"), "doc_id", "n_bytes", "tally.*"
        )
    )
    rare_counts = (
        partial_counts.select("row", inline("rare"))
        .join(lexicon, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rest"))
    )
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id",
        "n_bytes",
        (col("counted") + coalesce("rest", lit(0))).alias("n_tokens"),
    )


def _build_lexicon(texts: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` and number of ``pieces``."""

    def count_occurrences(block: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens, _ = tokenizer_bc.value.pre_tokens(block["text"])
        return pa.record_batch(
            pre_tokens.value_counts().flatten(), ["pre_token", "occurrences"]
        )

    piece_count_udf = make_text_udf(
        texts.sparkSession,
        lambda block: pa.array(
            map(tokenizer_bc.value.piece_count, block.to_pylist()), pa.int32()
        ),
        "int",
    )
    return (
        map_blocks(
            texts.select("text"),
            count_occurrences,
            _OCCURRENCES_SCHEMA,
            block_bytes=TOKEN_BLOCK_BYTES,
        )
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", piece_count_udf("pre_token"))
    )


def _collect_most_frequent(lexicon: DataFrame, limit: int) -> dict[bytes, int]:
    """Collect piece counts for up to ``limit`` top pre-tokens, using a histogram to avoid a sort."""
    candidates = lexicon.filter(length("pre_token") <= _MAX_FREQUENT_PRE_TOKEN_BYTES)
    candidates = candidates.withColumn("level", floor(4 * log2("occurrences")))
    levels = []
    for level, count in sorted(
        candidates.groupBy("level").count().collect(), reverse=True
    ):
        limit -= count
        if limit >= 0:
            levels.append(level)
    frequent = (
        candidates.filter(col("level").isin(levels))
        .select("pre_token", "pieces")
        .toArrow()
    )
    return dict(
        zip(frequent["pre_token"].to_numpy(), frequent["pieces"].to_numpy().tolist())
    )


def _compute_partial_counts(
    texts: pa.Array, tokenizer: ByteLevelTokenizer, lookup: dict[bytes, int]
) -> pa.Array:
    """Return each text's token count for pre-tokens in ``lookup``, and frequencies for the rest."""
    pre_tokens, offsets = tokenizer.pre_tokens(texts)
    dict_encoded = pre_tokens.dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    dictionary = dict_encoded.dictionary
    piece_counts = np.fromiter(
        map(lookup.get, dictionary.to_numpy(False), repeat(0)), np.int64
    )[codes]
    text_indices = group_indices(np.diff(offsets))
    frequent_counts = np.bincount(text_indices, piece_counts, len(texts)).astype(
        np.int64
    )

    rare_indices = np.flatnonzero(piece_counts == 0)
    pairs = np.sort(text_indices[rare_indices] << 32 | codes[rare_indices])
    run_starts = np.flatnonzero(run_start_mask(pairs))
    entries = pa.StructArray.from_arrays(
        [
            dictionary.take(pairs[run_starts] & 0xFFFFFFFF),
            np.diff(run_starts, append=len(pairs)),
        ],
        ["pre_token", "frequency"],
    )
    rare_offsets = np.searchsorted(pairs[run_starts] >> 32, np.arange(len(texts) + 1))
    rare_frequencies = pa.ListArray.from_arrays(rare_offsets.astype(np.int32), entries)
    return pa.StructArray.from_arrays(
        [frequent_counts, rare_frequencies], ["counted", "rare"]
    )
