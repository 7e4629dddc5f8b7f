"""Pack documents into training sequences so that similar documents share a context window.

Each document's token count vector is projected to a few dimensions by hashing, normalized, and
mapped to a Hilbert curve key, so that nearby keys correspond to nearby points. Documents are then
range-sorted by key and concatenated into one token stream, which is split into sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from cartmood.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    group_indices,
    pack,
    concat_ranges,
    unpack,
)
from cartmood.llm.columns import sanitized_text
from cartmood.llm.tasks import map_blocks, checkpoint_to_scratch, make_text_udf
from cartmood.llm.tokenizer import TOKEN_BLOCK_BYTES, ByteLevelTokenizer
from cartmood.operators.ordering import with_running_totals

SEQUENCE_LENGTH = 1024

DIMENSIONS = 4
BITS_PER_DIMENSION = 15

_ENCODED_TYPE = "struct<curve_key: bigint, doc_tokens: bigint, ids: binary>"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, curve_key bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece of a document within a sequence.

    A document is encoded as its token ids followed by ``separator_id``, ``doc_tokens`` in total.
    Each piece stores ``length`` tokens from position ``start`` as little-endian 32-bit ``ids``,
    and is placed at ``offset`` in ``sequence_id``. Sequences are numbered from 0, and all but the
    last are full.

    Null and empty texts are encoded as just the separator. Every row is packed, including
    duplicates. Ties on the curve key are broken by ``doc_id`` (nulls first), then by text hash,
    so the result does not depend on the partitioning.
    """
    if sequence_length < 1 or not 0 <= separator_id < tokenizer.size:
        raise ValueError(
            "the length must be positive and the separator an id of the tokenizer"
        )
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    id_type = tokenizer.id_type
    encode_udf = make_text_udf(
        spark,
        lambda texts: _encode_documents(texts, broadcast_tokenizer.value, separator_id),
        _ENCODED_TYPE,
        TOKEN_BLOCK_BYTES,
    )
    encoded = checkpoint_to_scratch(
        docs.select(
            col("doc_id").cast("bigint"),
            xxhash64("text").alias("text_hash"),
            encode_udf(sanitized_text()).alias("encoded"),
        ).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_hash",
            "encoded.*",
        ),
        compression="zstd",
    )
    # Sort only the keys and lengths, so the token ids are shuffled just once, in the join.
    sort_keys = [col(name) for name in ("curve_key", "doc_id", "text_hash", "row")]
    stream_offsets = with_running_totals(
        encoded.drop("ids"), [], sort_keys, ["doc_tokens"]
    )
    encoded_with_offsets = encoded.join(
        stream_offsets.select("row", "doc_tokens_before"), "row"
    )
    return map_blocks(
        encoded_with_offsets.select("doc_id", "curve_key", "doc_tokens_before", "ids"),
        lambda block: _split_into_pieces(block, id_type, sequence_length),
        _PIECES_SCHEMA,
        sized_by="ids",
        block_bytes=TOKEN_BLOCK_BYTES,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids,
                4 * sequence_length,
                lit(padding_id.to_bytes(4, "little")),
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index for each row of grid coordinates below ``2**bits``.

    This is a vectorized version of Skilling's transform ("Programming the Hilbert curve", 2004).
    """
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code: XOR each with the previous output bit to decode.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _encode_documents(
    texts: pa.Array, tokenizer: ByteLevelTokenizer, separator_id: int
) -> pa.Array:
    ids, offsets = tokenizer.encode(texts)
    ids = np.insert(ids, offsets[1:], separator_id)
    offsets = offsets + np.arange(len(offsets))
    curve_keys = hilbert_keys(
        _project_to_grid(ids, offsets, tokenizer.size), BITS_PER_DIMENSION
    )
    return pa.StructArray.from_arrays(
        [curve_keys, np.diff(offsets), pack(ids, offsets)],
        ["curve_key", "doc_tokens", "ids"],
    )


def _project_to_grid(
    ids: np.ndarray, offsets: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Project each document to a grid cell, using token hash bytes as signed projection weights."""
    hashes = mix64(np.arange(1, vocabulary_size + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    weights = hashes.view(np.int8).reshape(-1, 8).T[:DIMENSIONS].copy()
    projections = [
        np.add.reduceat(axis.take(ids), offsets[:-1], dtype=np.int64)
        for axis in weights
    ]
    vectors = np.stack(projections, axis=1).astype(np.float64)
    normalized = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return ((normalized + 1) / 2 * (2**BITS_PER_DIMENSION - 1)).astype(np.int64)


def _split_into_pieces(
    block: pa.RecordBatch, id_type: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    data, byte_offsets = unpack(block["ids"])
    ids = data.view(id_type).astype("<u4")
    offsets = byte_offsets // id_type.itemsize
    stream_offsets = block["doc_tokens_before"].to_numpy()
    token_counts = np.diff(offsets)
    first_seq = stream_offsets // sequence_length
    last_seq = (stream_offsets + token_counts - 1) // sequence_length
    doc_indices = group_indices(last_seq - first_seq + 1)
    sequence_ids = concat_ranges(first_seq, last_seq - first_seq + 1)
    starts = np.maximum(sequence_ids * sequence_length - stream_offsets[doc_indices], 0)
    piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(piece_offsets),
            "doc_tokens": token_counts[doc_indices],
            "sequence_id": sequence_ids,
            "offset": (stream_offsets[doc_indices] + starts) % sequence_length,
            "curve_key": block["curve_key"].take(doc_indices),
            "ids": pack(ids, piece_offsets),
        }
    )
