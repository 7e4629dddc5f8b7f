"""DataFrame size estimates for choosing between a low-overhead plan and a scalable one.

PySpark has no public API for the statistics that Spark uses to plan broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# AQE coalesces partitions up to this size, so smaller inputs run in a single task anyway.
_SINGLE_TASK_MAX_BYTES = 2**20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the file size of a stored table, or the optimizer's estimate for a derived one."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def fits_single_task(df: DataFrame) -> bool:
    """Return whether ``df`` is so small that an extra stage costs more than processing it."""
    return estimate_size_bytes(df) <= min(
        _SINGLE_TASK_MAX_BYTES, get_broadcast_threshold(df.sparkSession)
    )
