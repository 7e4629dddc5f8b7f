"""Group near-duplicate documents using circulant MinHash LSH and exact Jaccard verification.

Identical texts collapse into one graph node, and nodes that share a signature band fall into the
same bucket. Candidate pairs are never materialized. The first pass compares every bucket member
with a single pivot, which connects a duplicate cluster of any size in linear time. If a bucket
still spans several components, a second pass compares the nodes outside its largest component
with all members, so no link is missed. Comparisons use the full shingle sets, in bounded tiles.

Pages generated from one template can create large buckets without being near duplicates. Before
each pass, members with too many exclusive shingles to reach the threshold are therefore pruned.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartmood.llm.arrays import pack, unpack
from cartmood.llm.columns import select_keyed_rows, select_keyed_texts
from cartmood.llm.components import connected_components
from cartmood.llm.minhash import band_keys, intersection_sizes, shingle_sets, signatures
from cartmood.llm.tasks import checkpoint_to_scratch, make_text_udf

_SKETCH = "struct<n_shingles: bigint, set_hash: bigint, buckets: array<bigint>>"

# Exact-duplicate key: texts are treated as identical if both hashes (128 bits in total) match.
_CONTENT = ["text_hash", "set_hash"]

# Approximate maximum number of shingle sets per tile side, however small the sets are.
_TILE_SETS = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s**rows)**bands``. With the
    defaults, this false negative rate is 3e-6 at 0.8 and 4e-13 at 0.9.
    """

    words_per_shingle: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    seed: int = 0
    tile_shingles: int = 2**18

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at or above the
    threshold. The component id is the smallest ``doc_id`` in the connected component (nulls last),
    and every row with that ``doc_id`` is marked as kept. Null texts and texts without words have
    no shingles and are never linked.
    """
    doc_id = col("document.doc_id")
    keeper_id = col("keeper.doc_id")
    return _find_duplicate_groups(docs, similarity).select(
        doc_id,
        "n_shingles",
        keeper_id.alias("component_id"),
        doc_id.eqNullSafe(keeper_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one kept row per ``group_near_duplicates`` group, with all its columns.

    Ties on id are broken by text hash, then by the remaining columns cast to a string.
    """
    is_keeper = col("document") == col("keeper")
    keeper_keys = checkpoint_to_scratch(
        _find_duplicate_groups(docs, similarity).filter(is_keeper).select("document")
    )
    first_row = min_by("row", col("row").dropFields("text").cast("string"))
    unique_rows = (
        select_keyed_rows(docs).groupBy("document").agg(first_row.alias("row"))
    )
    return unique_rows.join(keeper_keys, "document", "left_semi").select("row.*")


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    sketches = checkpoint_to_scratch(_compute_sketches(texts, similarity))
    nodes = checkpoint_to_scratch(
        sketches.filter(col("n_shingles") > 0)
        .groupBy(*_CONTENT, "n_shingles")
        .agg(
            F.min("row").alias("node"),
            _first_document().alias("document"),
            F.first("buckets").alias("buckets"),
        )
    )
    bucket_entries = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    candidates = checkpoint_to_scratch(
        _find_shared_buckets(bucket_entries, lit(True)).drop("pivot")
    )
    sets = checkpoint_to_scratch(
        _candidate_shingle_sets(texts, nodes, candidates, similarity)
    )
    link_candidates = _filter_link_candidates(
        candidates.withColumn("root", col("node")), sets, similarity
    )
    members = checkpoint_to_scratch(
        _find_shared_buckets(link_candidates, col("as_smaller")).drop(
            "root", "as_smaller"
        )
    )

    pivot_components = connected_components(
        _links(_group_by_pivot(members), sets, similarity)
    )
    cross_candidates = _filter_link_candidates(
        checkpoint_to_scratch(
            _group_cross_component_buckets(members, pivot_components)
        ),
        sets,
        similarity,
    )
    cross_links = _links(_mark_probes(cross_candidates), sets, similarity)
    roots = connected_components(pivot_components.union(cross_links))

    nodes_with_root = checkpoint_to_scratch(
        _with_root(nodes.select("node", *_CONTENT, "document"), roots)
    )
    keepers = _prepare_for_skewed_join(
        nodes_with_root.groupBy("root").agg(_first_document().alias("keeper"))
    )
    return sketches.join(
        nodes_with_root.drop("document").join(keepers, "root"), _CONTENT, "left"
    ).select("document", "n_shingles", coalesce("keeper", "document").alias("keeper"))


def _prepare_for_skewed_join(aggregated: DataFrame) -> DataFrame:
    """Force a stage boundary after an aggregate that is joined back to its source rows.

    Adaptive query execution needs the boundary to collect size statistics, so that it can
    broadcast the aggregate or split the join's skewed partitions.
    """
    return aggregated.hint("rebalance")


def _first_document() -> Column:
    return F.min(struct(col("document.doc_id").isNull(), "document"))["document"]


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_block(block: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(block, similarity.words_per_shingle)
        minhashes = signatures(
            shingles, offsets, similarity.bands * similarity.rows, similarity.seed
        )
        bucket_keys = band_keys(minhashes, similarity.bands).ravel()
        buckets = pa.ListArray.from_arrays(
            np.arange(0, len(bucket_keys) + 1, similarity.bands), bucket_keys
        )
        set_hashes = np.diff(np.append(0, np.cumsum(shingles.view(np.int64)))[offsets])
        return pa.StructArray.from_arrays(
            [np.diff(offsets), set_hashes, buckets],
            ["n_shingles", "set_hash", "buckets"],
        )

    sketches = make_text_udf(texts.sparkSession, sketch_block, _SKETCH)("text")
    return texts.select("document", sketches.alias("sketch")).select(
        monotonically_increasing_id().alias("row"),
        "document",
        "document.text_hash",
        "sketch.*",
    )


def _find_shared_buckets(
    bucket_entries: DataFrame, pivot_condition: Column
) -> DataFrame:
    """Return the entries of buckets with multiple members, at least one meeting ``pivot_condition``.

    Adds a ``pivot`` column with the bucket's smallest node that meets the condition.
    """
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(
            F.min(when(pivot_condition, col("node"))).alias("pivot"),
            F.count("*").alias("n"),
        )
        .filter(col("pivot").isNotNull() & (col("n") > 1))
    )
    return bucket_entries.join(
        _prepare_for_skewed_join(shared_buckets.drop("n")), "bucket"
    )


def _candidate_shingle_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute shingle sets only for nodes that share a bucket.

    Storing them for every node would take more space than the corpus itself.
    """
    candidate_nodes = nodes.join(members, "node", "left_semi").select(
        "document", "node"
    )
    shingle_udf = make_text_udf(
        texts.sparkSession,
        lambda block: pack(*shingle_sets(block, similarity.words_per_shingle)),
        "binary",
    )
    return (
        texts.join(candidate_nodes, "document")
        .dropDuplicates(["document", "node"])
        .select("node", shingle_udf("text").alias("shingles"))
    )


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Group each pivot with all nodes in its buckets, marking the pivot as the only probe."""
    return members.select(
        col("pivot").alias("group"),
        "node",
        col("node").alias("root"),
        "n_shingles",
        (col("node") == col("pivot")).alias("probes"),
    ).distinct()


def _group_cross_component_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Merge buckets that span multiple components into a ``group`` keyed by their largest one.

    Merging lets a shingle set be shuffled once rather than once per band.
    """
    members_with_root = checkpoint_to_scratch(_with_root(members.drop("pivot"), roots))
    largest_component = F.min(struct(-col("count"), "root"))["root"]
    cross_component_buckets = _prepare_for_skewed_join(
        members_with_root.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("group"), F.count("*").alias("n"))
        .filter(col("n") > 1)
    )
    return (
        members_with_root.join(cross_component_buckets, "bucket")
        .select("group", "node", "root", "n_shingles")
        .distinct()
    )


def _filter_link_candidates(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could link to a member with a different ``root``.

    Sets linked at threshold ``t`` share at least ``t`` of the larger set and ``2t / (1 + t)`` of
    the smaller. Shingles exclusive to one root cannot count towards that overlap. The added
    ``as_smaller`` column flags members that could be the smaller set of such a pair.
    """

    def can_reach_overlap(min_overlap: Fraction) -> Column:
        n_shingles = col("n_shingles")
        n_exclusive = coalesce("n_own", lit(0))
        return (
            n_shingles - n_exclusive
        ) * min_overlap.denominator >= n_shingles * min_overlap.numerator

    threshold = similarity.ratio
    return checkpoint_to_scratch(
        members.join(
            checkpoint_to_scratch(_count_exclusive_shingles(members, sets)),
            "root",
            "left",
        )
        .filter(can_reach_overlap(threshold))
        .select(
            *members.columns,
            can_reach_overlap(2 * threshold / (1 + threshold)).alias("as_smaller"),
        )
    )


def _count_exclusive_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """For each ``root``, count the shingles found in all its members and no others as ``n_own``."""

    def unpack_shingles(block: pa.Array) -> pa.Array:
        data, byte_offsets = unpack(block)
        return pa.ListArray.from_arrays(byte_offsets // 8, data.view(np.int64))

    shingles = make_text_udf(sets.sparkSession, unpack_shingles, "array<bigint>")(
        "shingles"
    )
    nodes = members.select("node", "root").distinct()
    node_count = F.count("*").alias("holders")
    return (
        sets.join(nodes, "node")
        .select("root", explode(shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("root").alias("root"), F.max("root").alias("last"), node_count)
        .filter(col("root") == col("last"))
        .groupBy("root", "holders")
        .agg(F.count("*").alias("n_own"))
        .join(nodes.groupBy("root").agg(node_count), ["root", "holders"])
        .drop("holders")
    )


def _mark_probes(groups: DataFrame) -> DataFrame:
    """Add a ``probes`` flag for the members to compare against their whole group.

    Probes are either the members outside the largest component or those flagged ``as_smaller``.
    Every missing link has an endpoint in each of these sets, so probing the smaller one suffices.
    """
    is_outside_largest = col("root") != col("group")
    counts = _prepare_for_skewed_join(
        groups.groupBy("group")
        .agg(
            count_if(is_outside_largest).alias("n_outside"),
            count_if("as_smaller").alias("n_smaller"),
        )
        .filter(least("n_outside", "n_smaller") > 0)
    )
    is_probe = when(col("n_smaller") < col("n_outside"), col("as_smaller")).otherwise(
        is_outside_largest
    )
    return groups.join(counts, "group").select(
        *groups.columns, is_probe.alias("probes")
    )


def _count_blocks(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count the bounded-size ``blocks`` needed for each group, and for its probes alone."""
    block_fraction = greatest(
        col("n_shingles") / similarity.tile_shingles, lit(1 / _TILE_SETS)
    )
    block_fraction = least(block_fraction, lit(1.0))
    return groups.groupBy("group").agg(
        ceil(F.sum(block_fraction)).alias("blocks"),
        ceil(F.sum(when(col("probes"), block_fraction))).alias("probe_blocks"),
    )


def _links(
    groups: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return root pairs with the same connectivity as comparing each probe with its whole group.

    Each group is hash-partitioned into bounded-size blocks, with its probes in the first blocks.
    A tile is a pair of blocks, the first of which can contain probes.
    """
    large_groups = _prepare_for_skewed_join(
        _count_blocks(groups, similarity).filter(col("blocks") > 1)
    )
    n_blocks, n_probe_blocks = (
        coalesce(name, lit(1)) for name in ("blocks", "probe_blocks")
    )
    n_assignable_blocks = when(col("probes"), n_probe_blocks).otherwise(n_blocks)
    n_partner_blocks = when(col("probes"), n_blocks).otherwise(n_probe_blocks)

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, similarity.ratio)

    return (
        groups.join(large_groups, "group", "left")
        .join(sets, "node")
        .withColumn("block", pmod(xxhash64("node"), n_assignable_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .select("group", "left", "right", "block", "probes", "root", "shingles")
        .groupBy("group", "left", "right")
        .applyInArrow(find_tile_links, "node bigint, root bigint")
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    block_ids = tile["block"].to_numpy()
    roots = tile["root"].to_numpy()
    is_left = (block_ids == tile["left"][0].as_py()) & tile["probes"].to_numpy()
    is_right = block_ids == tile["right"][0].as_py()
    if tile["probes"].to_numpy()[is_right & ~is_left].any():
        is_left = ~is_right
    data, byte_offsets = unpack(tile["shingles"].combine_chunks())
    sizes = np.diff(byte_offsets // 8)
    intersection = intersection_sizes(
        data.view(np.uint64), byte_offsets // 8, is_left, is_right
    )
    union = sizes[is_left, None] + sizes[is_right] - intersection
    left, right = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )

    root_ids, local_ids = np.unique(roots, return_inverse=True)
    local_roots = _local_component_roots(
        len(root_ids), local_ids[is_left][left], local_ids[is_right][right]
    )
    merged = np.flatnonzero(local_roots != np.arange(len(root_ids)))
    return pa.table({"node": root_ids[merged], "root": root_ids[local_roots[merged]]})


def _local_component_roots(
    count: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Map each vertex of a small graph to the smallest vertex in its connected component."""
    parents = np.arange(count)
    while (parents[first] != parents[second]).any():
        endpoint_roots = parents[first], parents[second]
        np.minimum.at(parents, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
