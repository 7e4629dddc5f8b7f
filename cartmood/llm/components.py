"""Distributed connected components over an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from cartmood.llm.tasks import checkpoint_to_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node id in its component.

    ``edges`` has two columns of non-null node ids. Edges are undirected and may be duplicated.
    Each edge is stored as a pointer to the smaller node. In each iteration, a node keeps its
    minimum pointer and links its other targets to that minimum, followed by pointer jumping.
    Incoming pointers are never collected per node, so large components stay spread across tasks.
    """
    src, dst = edges.columns
    pointers = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        checkpointed = checkpoint_to_scratch(_keep_min_pointers(pointers))
        pointers = _jump_pointers(checkpointed)
        if pointers.filter("moved").isEmpty():
            return checkpointed.select("node", "root")


def _keep_min_pointers(pointers: DataFrame) -> DataFrame:
    """Keep and flag each node's minimum pointer, and link its other targets to that minimum."""
    is_min = col("root") == col("least")
    return (
        pointers.select("node", "root")
        .distinct()
        .withColumn("least", F.min("root").over(Window.partitionBy("node")))
        .select(
            when(is_min, col("node")).otherwise(col("root")).alias("node"),
            col("least").alias("root"),
            is_min.alias("is_least"),
        )
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    next_hops = pointers.filter("is_least").select("node", "root").toDF("via", "to")
    return pointers.join(next_hops, col("root") == col("via"), "left").select(
        "node",
        coalesce("to", "root").alias("root"),
        (col("to").isNotNull() | ~col("is_least")).alias("moved"),
    )
