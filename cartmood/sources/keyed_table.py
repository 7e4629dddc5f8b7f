"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartmood.operators.frames import create_small_df, union_by_name
from cartmood.operators.skew import skew_aware_join
from cartmood.sources import storage
from cartmood.sources.exports import overwrite

_COMMIT_MARKER = "_COMMITTED"
_MAX_VERSIONS = 10**10

Span = tuple[int, int]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for its (non-null) keys.

    Each upsert writes only its own rows, as a numbered version that becomes visible once its commit
    marker exists. Committed data is immutable, so readers always see a consistent snapshot.
    Every ``merge_factor`` versions are compacted into one folder, and so are those folders in turn,
    so readers open few folders and each row is rewritten only a logarithmic number of times.
    """

    spark: SparkSession
    folder: str
    key: str
    schema: StructType
    merge_factor: int = 8

    def next_version(self) -> int:
        """Return the next version number, which equals the number of committed versions."""
        spans = self._live_spans()
        return spans[-1][1] + 1 if spans else 0

    def has_version(self, version: int) -> bool:
        """Return whether the version is committed."""
        return self._is_committed((version, version))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as the zero-based ``version`` unless it exists, then compact if due."""
        if not self.has_version(version):
            self._commit(df, (version, version))
        length = 1
        while (version + 1) % (length * self.merge_factor) == 0:
            length *= self.merge_factor
        target_span = (version + 1 - length, version)
        if not self._is_committed(target_span):
            spans = [
                span
                for span in self._live_spans(version + 1)
                if span[0] >= target_span[0]
            ]
            self._commit(self._newest_rows(spans), target_span)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``."""
        return self._newest_rows(self._live_spans(before))

    def superseded_folders(self) -> list[str]:
        """List folders that are no longer needed by readers or by a retry of the last upsert."""
        last = self.next_version() - 1
        needed = {*self._live_spans(), *self._live_spans(last)}
        return [
            self._path(span)
            for span in self._spans()
            if span not in needed and span[1] < last
        ]

    def _newest_rows(self, spans: list[Span]) -> DataFrame:
        if len(spans) < 2:
            return (
                self._rows(spans[0])
                if spans
                else create_small_df(self.spark, [], self.schema)
            )
        dfs = [self._rows(span).withColumn("_version", lit(span[1])) for span in spans]
        # The oldest span is the largest. It is not shuffled as long as few keys have changed since.
        changed_keys = (
            union_by_name(dfs[1:])
            .groupBy(self.key)
            .agg(F.max("_version").alias("_newest"))
        )
        return (
            skew_aware_join(union_by_name(dfs), changed_keys, self.key, "left")
            .filter(col("_newest").isNull() | (col("_newest") == col("_version")))
            .select(self.schema.names)
        )

    def _live_spans(self, before: int | None = None) -> list[Span]:
        """Return the fewest committed spans that cover the versions, oldest first.

        Paths are derived from version numbers, which avoids a directory listing.
        """
        spans = []
        end = _MAX_VERSIONS if before is None else before
        while span := self._longest_span(spans[-1][1] + 1 if spans else 0, end):
            spans.append(span)
        return spans

    def _longest_span(self, start: int, end: int) -> Span | None:
        candidates, length = [], 1
        while start % length == 0 and start + length <= end:
            candidates.append((start, start + length - 1))
            length *= self.merge_factor
        return next(filter(self._is_committed, reversed(candidates)), None)

    def _spans(self) -> list[Span]:
        names = storage.list_names(self.spark, self.folder)
        return [
            (int(first), int(last))
            for first, last in (name.split("-") for name in names)
        ]

    def _commit(self, df: DataFrame, span: Span) -> None:
        overwrite(df.select(self.schema.names), self._path(span))
        storage.write_json(
            self.spark, storage.join(self._path(span), _COMMIT_MARKER), span
        )

    def _is_committed(self, span: Span) -> bool:
        return storage.exists(
            self.spark, storage.join(self._path(span), _COMMIT_MARKER)
        )

    def _rows(self, span: Span) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._path(span))

    def _path(self, span: Span) -> str:
        return storage.join(self.folder, f"{span[0]:010d}-{span[1]:010d}")
