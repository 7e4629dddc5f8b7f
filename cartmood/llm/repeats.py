"""Deduplicate long exact substrings across the corpus using sharded suffix arrays.

Sharding by document would require merging every shard with every other, so the data is sharded by
content instead. Each window (a substring of the minimum repeat length) has an anchor, or
minimizer: the minimum hash of its shorter substrings. Identical windows have the same anchor.
Adjacent windows usually do too, and are shuffled together as one segment. Segments are sorted by
anchor and position, then split into shards. Each shard's suffix and LCP arrays give the first
occurrence of every window in it. When an anchor spans consecutive shards, they are merged by
binary search.

Hashes are used only to partition windows and to skip those whose anchor occurs once. Duplicates
are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cartmood.llm.arrays import (
    GOLDEN_RATIO_64,
    block_slices,
    mix64,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    run_start_mask,
    find_true_runs,
    unpack,
)
from cartmood.llm.columns import gaps_between, select_keyed_texts, let
from cartmood.llm.suffix_arrays import SortedStrings, find_first_occurrences
from cartmood.llm.tasks import map_batches, checkpoint_to_scratch
from cartmood.operators.frames import with_costly_column

MIN_BYTES = 100
SHARD_BYTES = 2**16

# An anchor with more segments than this is a hot key, so its windows are partitioned individually.
HOT_SEGMENTS = 2**13

# Maximum windows per segment. Needed because the anchor never changes in periodic text.
_SEGMENT_WINDOWS = 256

_POSITION_COLUMNS = ["doc_id", "text_hash", "start"]
_RUNS_SCHEMA = "doc_id bigint, text_hash bigint, start int, windows int"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    hot_segments: int = HOT_SEGMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for every row.

    A byte of the UTF-8 text is removed if it is part of a substring of length ``min_bytes`` that
    also starts earlier, either in a document with a smaller id or in the same document. Matches
    may overlap and are evaluated against the original input. ``removed`` lists the maximal spans
    as ``(start, end)``. A span may end inside a multi-byte character, so ``kept`` is binary.

    Null ids sort first, and ties on id are broken by text hash. Duplicate rows of a document do
    not count as repeats of each other. ``kept`` is empty for null and empty texts.
    ``shard_bytes`` and ``hot_segments`` affect only how the work is partitioned.
    """
    if min_bytes < 2:
        raise ValueError("a repeat must have at least two bytes")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    candidates = checkpoint_to_scratch(
        _mark_candidate_segments(texts, min_bytes, hot_segments)
    )
    segments = _extract_segments(texts, candidates, min_bytes)
    first_occurrences = map_batches(
        segments.repartition("anchor").sortWithinPartitions(
            "anchor", *_POSITION_COLUMNS
        ),
        lambda batches: _find_first_occurrence_runs(batches, min_bytes, shard_bytes),
        _RUNS_SCHEMA,
    )
    texts_with_spans = texts.join(
        checkpoint_to_scratch(
            _find_repeated_spans(candidates, first_occurrences, min_bytes)
        ),
        "document",
        "left",
    )
    spans = coalesce("spans", array())
    texts_with_spans = with_costly_column(
        texts_with_spans, "gaps", gaps_between(spans, length("text"))
    )

    gaps = col("gaps")
    removed_spans = transform(
        F.slice(gaps, 2, size(gaps)), lambda gap, i: _span(gaps[i]["end"], gap["start"])
    )
    retained_chunks = let(
        col("text"), lambda text: transform(gaps, lambda gap: _span_bytes(text, gap))
    )
    return texts_with_spans.select(
        "document.doc_id",
        length("text").cast("bigint").alias("n_bytes"),
        removed_spans.alias("removed"),
        array_join(retained_chunks.cast("array<string>"), "")
        .cast("binary")
        .alias("kept"),
    )


def window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's anchor: the minimum hash of its substrings about a third as long."""
    hashes, ngram_size = data.astype(np.uint64), 1
    while 4 * ngram_size <= window_size:
        left = (hashes[:-ngram_size] + np.uint64(ngram_size)) * GOLDEN_RATIO_64
        hashes = (left ^ left >> np.uint64(29)) + hashes[ngram_size:]
        ngram_size *= 2
    hashes *= GOLDEN_RATIO_64
    n_covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _span_bytes(text: Column, span: Column) -> Column:
    return substring(text, span["start"] + 1, span["end"] - span["start"])


def _document_key() -> Column:
    return struct("doc_id", "text_hash").alias("document")


def _mark_candidate_segments(
    texts: DataFrame, window_size: int, hot_segments: int
) -> DataFrame:
    """For each document, collect as ``marks`` the segments whose windows may have duplicates."""
    segments = map_batches(
        texts,
        lambda batches: (_weighted_segments(batch, window_size) for batch in batches),
        f"{_RUNS_SCHEMA}, anchor bigint, weight int",
    )
    # One segment per batch holds its anchor's total weight. Salt the others to avoid skew.
    salt = when(col("weight") == 0, F.hash(*_POSITION_COLUMNS)).otherwise(0)
    segment_count = F.sum("weight").over(Window.partitionBy("anchor", salt))
    candidates = checkpoint_to_scratch(
        segments.withColumn("segments", segment_count).filter(col("segments") != 1)
    )
    hot_anchors = (
        candidates.filter(col("segments") > hot_segments).select("anchor").distinct()
    )
    return (
        candidates.join(
            checkpoint_to_scratch(hot_anchors.withColumn("is_hot", lit(True))),
            "anchor",
            "left",
        )
        .groupBy(_document_key())
        .agg(collect_set(struct("start", "windows", "anchor", "is_hot")).alias("marks"))
    )


def _weighted_segments(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Segment a batch of texts, pre-aggregating each anchor's weights onto its first segment."""
    blocks = (batch[row_slice] for row_slice in block_slices(batch["text"]))
    segments = pa.concat_batches(
        [_segment_block(block, window_size) for block in blocks]
    )
    anchors = segments["anchor"].to_numpy()
    order = np.argsort(anchors, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(anchors[order]))
    weights = np.zeros(len(order), np.int32)
    weights[order[group_starts]] = np.add.reduceat(
        segments["weight"].to_numpy()[order], group_starts
    )
    return segments.drop_columns("weight").append_column("weight", pa.array(weights))


def _segment_block(block: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Segment a block of texts. Segments that may have internal repeats get weight 2, others 1."""
    data, offsets = unpack(block["text"])
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    anchors = window_anchors(data, window_size)
    is_window_start = _window_start_mask(offsets, window_size)
    anchors = anchors[is_window_start[: len(anchors)]]
    window_offsets = counts_to_offsets(window_counts)
    is_run_start = run_start_mask(anchors)
    is_run_start[window_offsets[:-1][window_counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    segments_per_run = -(-np.diff(run_starts, append=len(anchors)) // _SEGMENT_WINDOWS)
    segment_starts = (
        np.repeat(run_starts, segments_per_run)
        + concat_ranges(0, segments_per_run) * _SEGMENT_WINDOWS
    )
    doc_indices = np.searchsorted(window_offsets, segment_starts, "right") - 1
    starts_in_doc = segment_starts - window_offsets[doc_indices]
    n_windows = np.diff(segment_starts, append=len(anchors))
    may_have_repeats = _may_have_internal_repeats(
        data, offsets[doc_indices] + starts_in_doc, n_windows, window_size
    )
    doc_id, text_hash = block["document"].take(doc_indices).flatten()
    return pa.record_batch(
        {
            "doc_id": doc_id,
            "text_hash": text_hash,
            "start": starts_in_doc.astype(np.int32),
            "windows": n_windows.astype(np.int32),
            "anchor": mix64(anchors[segment_starts]).view(np.int64),
            "weight": may_have_repeats + np.int32(1),
        }
    )


def _may_have_internal_repeats(
    data: np.ndarray, starts: np.ndarray, n_windows: np.ndarray, window_size: int
) -> np.ndarray:
    """Return whether each segment may contain two identical windows, as in periodic text.

    All windows of a segment overlap in a prefix of its last window. If two windows are identical,
    that prefix also occurs at an earlier window start. Segments with too many windows to have a
    common overlap are always flagged.
    """
    content = data.tobytes()
    last_starts = starts + n_windows - 1
    ends = np.maximum(starts + window_size, last_starts)
    bounds = zip(starts.tolist(), last_starts.tolist(), ends.tolist())
    match_positions = (
        content.find(content[last_start:end], start, end)
        for start, last_start, end in bounds
    )
    return np.fromiter(match_positions, np.int64, len(starts)) < last_starts


def _window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window fits before the end of the text."""
    sizes = np.diff(offsets)
    window_counts = np.maximum(sizes - window_size + 1, 0)
    run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Extract the ``bytes`` of each candidate segment, with its position and ``anchor`` sort key.

    A hot anchor would overload one task, so its segments are deduplicated (keeping the first
    occurrence) and exploded into windows. These are deduplicated in the same way and use their
    own hash as the anchor.
    """
    segment_bytes = substring(
        "text", col("start") + 1, col("windows") + (window_size - 1)
    )
    # Neighbouring segments overlap, so they compress well while they are still stored adjacently.
    segments = checkpoint_to_scratch(
        texts.join(candidates, "document")
        .select("document.*", "text", inline("marks"))
        .select(*_POSITION_COLUMNS, segment_bytes.alias("bytes"), "anchor", "is_hot"),
        compression="zstd",
    )

    def deduplicate_by_bytes(df: DataFrame) -> DataFrame:
        first_occurrences = df.groupBy("bytes").agg(
            F.min(struct(*_POSITION_COLUMNS)).alias("place")
        )
        return first_occurrences.select("place.*", "bytes")

    shift = col("shift")
    hot_windows = (
        deduplicate_by_bytes(segments.filter("is_hot"))
        .withColumn("shift", explode(sequence(lit(0), length("bytes") - window_size)))
        .withColumn("start", col("start") + shift)
        .withColumn("bytes", substring("bytes", shift + 1, window_size))
    )
    return (
        segments.filter(col("is_hot").isNull())
        .drop("is_hot")
        .unionByName(
            deduplicate_by_bytes(hot_windows).withColumn("anchor", xxhash64("bytes"))
        )
    )


def _find_first_occurrence_runs(
    batches: Iterator[pa.RecordBatch], window_size: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows from segments sorted by anchor and position."""
    current_anchor = None
    seen_windows = SortedStrings(window_size)
    for batch in map(_deduplicate_segments, batches):
        runs = []
        for row_slice in block_slices(batch["bytes"], shard_bytes):
            data, offsets = unpack(batch["bytes"][row_slice])
            anchors = batch["anchor"][row_slice].to_numpy()
            byte_to_segment = group_indices(np.diff(offsets))
            first_positions = find_first_occurrences(
                data, _window_start_mask(offsets, window_size), window_size
            )
            first_anchors = anchors[byte_to_segment[first_positions]]
            is_first = np.zeros(len(data), bool)
            is_first[first_positions] = True
            if anchors[0] == current_anchor:
                carryover_positions = first_positions[first_anchors == current_anchor]
                is_first[carryover_positions] = seen_windows.merge(
                    data, carryover_positions
                )
            if anchors[-1] != current_anchor:
                current_anchor = anchors[-1]
                seen_windows = SortedStrings(window_size)
                seen_windows.merge(
                    data, first_positions[first_anchors == current_anchor]
                )
            starts, ends = find_true_runs(is_first)
            segment_indices = byte_to_segment[starts]
            runs.append(
                (
                    row_slice.start + segment_indices,
                    starts - offsets[segment_indices],
                    ends - starts,
                )
            )

        segment_indices, starts_in_segment, n_windows = map(np.concatenate, zip(*runs))
        positions = batch.select(_POSITION_COLUMNS).take(segment_indices)
        starts_in_doc = (positions["start"].to_numpy() + starts_in_segment).astype(
            np.int32
        )
        columns = [
            positions["doc_id"],
            positions["text_hash"],
            starts_in_doc,
            n_windows.astype(np.int32),
        ]
        yield pa.record_batch(columns, [*_POSITION_COLUMNS, "windows"])


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Drop segments whose bytes duplicate an earlier segment in the batch.

    They contain no first occurrences and would only add passes to the suffix sort.
    """
    codes = segments["bytes"].dictionary_encode().indices.to_numpy()
    return segments.take(np.sort(np.unique(codes, return_index=True)[1]))


def _find_repeated_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window_size: int
) -> DataFrame:
    """Return each document's byte ``spans`` of candidate windows that are not first occurrences.

    First-occurrence runs are contained in candidate runs. When the boundaries of both are sorted
    together, each successive pair (first and second, third and fourth, etc.) delimits a repeat.
    """

    def get_boundaries(run: Column) -> Column:
        return array(run["start"], run["start"] + run["windows"])

    def build_spans(boundaries: Column) -> Column:
        def build_span(start: Column, i: Column) -> Column:
            end = get(boundaries, i + 1)
            return when(
                (i % 2 == 0) & (start < end), _span(start, end + (window_size - 1))
            )

        return array_compact(transform(boundaries, build_span))

    first_occurrence_boundaries = first_occurrences.groupBy(_document_key()).agg(
        collect_list(get_boundaries(struct("start", "windows"))).alias("firsts")
    )
    boundaries = concat(transform("marks", get_boundaries), coalesce("firsts", array()))
    return candidates.join(first_occurrence_boundaries, "document", "left").select(
        "document", let(sort_array(flatten(boundaries)), build_spans).alias("spans")
    )
