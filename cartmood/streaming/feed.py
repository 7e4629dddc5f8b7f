"""Write streams to tables with exactly-once semantics.

Spark's checkpoint records which rows belong to each micro-batch, and the last batch may be replayed
after a restart. Every feed keys its writes by batch ID, so replays are idempotent.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartmood.sources import storage

log = logging.getLogger(__name__)

# Queries start one at a time because each temporarily modifies the session config.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame with its ``foreachBatch`` writer and a reader for its output."""

    stream: DataFrame
    save_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    folder: str

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the query with a ``trigger`` such as ``processingTime="1 minute"``."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", storage.join(self.folder, "checkpoint"))
            .foreachBatch(self.save_batch)
        )
        with _QUERY_START_LOCK, _use_state_store_defaults(self.stream.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result.

        Non-zero observed metrics, such as CSV parse error counts, are logged as warnings.
        """
        query = self.start(availableNow=True)
        query.awaitTermination()
        metrics = defaultdict(Counter)
        for progress in query.recentProgress:
            for name, counts in progress.observedMetrics.items():
                metrics[name] += Counter(counts.asDict())
        for name in filter(metrics.get, metrics):
            log.warning("%s: %s", name, dict(metrics[name]))
        return self.read()


def batch_partition(batch_id: int) -> str:
    """Return the partition directory name for a micro-batch in an append-only table."""
    return f"batch={batch_id}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows reused within a micro-batch. Temporary tables would accumulate as a feed runs."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup.

    There is no watermark, so state grows with the number of orders and must be stored on disk.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the row count for progress metrics adds a read before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
