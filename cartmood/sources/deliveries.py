"""Log of a saved base table's incremental batches (deliveries), kept as history for later ones."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from cartmood.concurrency import map_concurrently
from cartmood.sources import storage
from cartmood.sources.exports import overwrite
from cartmood.sources.schemas import ORDERS, REVIEWS
from cartmood.sources.tables import ChangedInputsError

SAVED = "saved"
MERGED = "merged"


@dataclass(frozen=True)
class Delivery:
    """An incremental batch of orders and reviews that arrived after the base table was saved."""

    orders: DataFrame
    reviews: DataFrame


@dataclass(frozen=True)
class DeliveryLog:
    """Stores deliveries by content digest, with commit markers for the saved and merged states."""

    spark: SparkSession
    folder: str

    def check_start(self, orders: DataFrame, reviews: DataFrame) -> None:
        """Raise if input row counts changed since the first delivery, to avoid double counting."""
        row_counts = map_concurrently(
            self.spark, lambda df: df.count(), [orders, reviews]
        )
        path = storage.join(self.folder, "start.json")
        if not storage.exists(self.spark, path):
            storage.write_json_atomic(self.spark, path, row_counts)
        if storage.read_json(self.spark, path) != row_counts:
            raise ChangedInputsError(
                "the orders or reviews that the saved table began with have changed;"
                " bring new rows as a delivery, or choose another output folder"
            )

    def add(self, delivery: Delivery) -> None:
        """Save a delivery, unless one with identical rows has already been saved.

        The rows are staged in a single pass to a temp folder, committed only if the digest is new.
        """
        staging_dir = storage.create_temp_folder(self.spark, self._path())
        digest = self._write(delivery, staging_dir)
        if digest in self.names(SAVED):
            return
        if storage.exists(self.spark, self._path(digest)):
            # An interrupted run left this data without a commit marker, so it may be incomplete.
            self._write(delivery, self._path(digest))
        else:
            storage.commit_temp_folder(self.spark, staging_dir, self._path(digest))
        self.mark(SAVED, digest)

    def mark(self, state: str, digest: str) -> None:
        """Atomically write a delivery's commit marker for the given state."""
        storage.write_json_atomic(
            self.spark, storage.join(self.folder, state, digest), {}
        )

    def names(self, state: str) -> set[str]:
        """Return the digests of the deliveries that have reached the given state."""
        return set(storage.list_names(self.spark, storage.join(self.folder, state)))

    def read(self, digests: set[str]) -> Delivery:
        """Read the union of the given deliveries."""

        def read_table(table: str, schema: StructType) -> DataFrame:
            paths = [self._path(digest, table) for digest in sorted(digests)]
            return self.spark.read.schema(schema).parquet(*paths)

        return Delivery(read_table("orders", ORDERS), read_table("reviews", REVIEWS))

    def _write(self, delivery: Delivery, output_dir: str) -> str:
        """Write the delivery and return its content digest, computed during the write."""
        tables = {"orders": delivery.orders, "reviews": delivery.reviews}

        def write_table(table: str) -> tuple:
            observation = Observation()
            overwrite(
                tables[table].observe(observation, *_checksum()),
                storage.join(output_dir, table),
            )
            return tuple(observation.get.values())

        checksums = map_concurrently(self.spark, write_table, tables)
        return hashlib.sha256(repr(checksums).encode()).hexdigest()[:32]

    def _path(self, *segments: str) -> str:
        return storage.join(self.folder, "rows", *segments)


def _checksum() -> list[Column]:
    """Return order-independent checksum aggregates. Hashing JSON captures which fields are null."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28,0)")
    return [count("*").alias("rows"), F.sum(row_hash).alias("hashes")]
