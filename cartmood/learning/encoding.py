"""Feature vector encoding: one slot per numeric feature, with one-hot encoded categorical features.

The number of category combinations grows with the shop, so levels are kept in a distributed
table and joined to the input rows. They are never collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    desc,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from cartmood.functions.names import column, quoted
from cartmood.learning.rows import FEATURES, Features, value_counts
from cartmood.operators.frames import create_small_df
from cartmood.operators.ordering import with_running_totals
from cartmood.operators.skew import skew_aware_join
from cartmood.sources import storage
from cartmood.sources.exports import overwrite
from cartmood.sources.workspace import materialize

OTHER_LEVEL = "other"

# Estimated overhead per level in a join's hash table, excluding the string itself.
_ENTRY_BYTES = 48

_LEVELS_SCHEMA = (
    "feature string, level string, row_count bigint, level_index int, is_last boolean"
)


def rank_levels(counts_df: DataFrame) -> DataFrame:
    """Index the categorical levels from ``value_counts`` by descending frequency, then code point.

    Each level keeps its label counts and gains the feature-wide totals for significance testing.
    """
    levels_df = counts_df.filter(col("level").isNotNull()).drop("value")
    ranked_df = with_running_totals(
        levels_df.withColumn("levels", lit(1)),
        by=["feature"],
        order=[desc("row_count"), asc("level")],
        amounts=["levels", "positives", "negatives"],
    )
    return ranked_df.select(
        *levels_df.columns,
        col("levels_before").cast("int").alias("level_index"),
        (col("levels_before") + 1 == col("levels_total")).alias("is_last"),
        col("positives_total").alias("all_positives"),
        col("negatives_total").alias("all_negatives"),
    )


@dataclass(frozen=True)
class Encoding:
    """One-hot encoding of the levels seen in training.

    Each feature's last level has no slot and is encoded as all zeros.
    """

    levels: DataFrame
    level_counts: dict[str, int]
    level_bytes: dict[str, int]
    features: Features

    @classmethod
    def fit(cls, counts_df: DataFrame, features: Features = Features()) -> Encoding:
        """Fit on ``value_counts`` output, observing level counts and sizes while materializing."""
        entry_bytes = octet_length("level") + _ENTRY_BYTES
        level_counts = Observation()
        level_bytes = Observation()
        levels_df = materialize(
            rank_levels(counts_df)
            .observe(level_counts, *_sum_per_categorical_feature(features, lit(1)))
            .observe(level_bytes, *_sum_per_categorical_feature(features, entry_bytes))
        )
        return cls(levels_df, level_counts.get, level_bytes.get, features)

    @classmethod
    def fit_rows(cls, df: DataFrame) -> Encoding:
        """Fit the encoding on labelled rows."""
        features = Features.of(df)
        return cls.fit(value_counts(df, features.texts), features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        """Load an encoding written by :meth:`save`."""
        levels_df = spark.read.schema(_LEVELS_SCHEMA).parquet(
            storage.join(path, "levels")
        )
        metadata = storage.read_json(spark, storage.join(path, "level_sizes.json"))
        feature_names = tuple(metadata.pop("features", FEATURES))
        categorical_names = tuple(
            name for name in feature_names if name in metadata["level_counts"]
        )
        return cls(
            levels_df, **metadata, features=Features(feature_names, categorical_names)
        )

    def save(self, path: str) -> None:
        """Write the levels table and a JSON sidecar with feature names and level sizes."""
        overwrite(self.listing(), storage.join(path, "levels"))
        storage.write_json(
            self.levels.sparkSession,
            storage.join(path, "level_sizes.json"),
            {
                "features": self.features.names,
                "level_counts": self.level_counts,
                "level_bytes": self.level_bytes,
            },
        )

    @property
    def slot_count(self) -> int:
        """The length of the encoded vector."""
        return sum(map(self._width, self.features.names))

    @property
    def first_slots(self) -> dict[str, int]:
        """The starting slot index of each feature, in base table column order."""
        names = self.features.names
        return dict(zip(names, accumulate(map(self._width, names), initial=0)))

    def listing(self) -> DataFrame:
        """Return every level with its frequency and index."""
        return self.levels.select(
            "feature", "level", "row_count", "level_index", "is_last"
        )

    def indicators(self) -> DataFrame:
        """Return the levels that have a one-hot slot."""
        return self.levels.filter(~col("is_last"))

    def with_slots(self, entries_df: DataFrame) -> DataFrame:
        """Add ``slot`` and ``name`` to indicator rows and numeric feature rows (null level)."""
        offset_map = create_map(
            *(lit(x) for pair in self.first_slots.items() for x in pair)
        )
        return entries_df.withColumns(
            {
                "slot": offset_map[col("feature")] + coalesce("level_index", lit(0)),
                "name": concat_ws("_", "feature", "level"),
            }
        )

    def slot_names(self) -> DataFrame:
        """Return one row per vector slot with its name, feature and level."""
        numeric_df = create_small_df(
            self.levels.sparkSession,
            [[name] for name in self.features.numbers],
            "feature string",
        )
        entries_df = self.indicators().unionByName(numeric_df, allowMissingColumns=True)
        return self.with_slots(entries_df).select("slot", "name", "feature", "level")

    def mark_scorable(self, df: DataFrame) -> DataFrame:
        """Add a ``scorable`` flag, true for rows with no missing features or unseen levels."""
        unseen_flags = array(
            *(isnull(self._index_name(name)) for name in self.features.texts)
        )
        is_scorable = self.features.all_given() & ~array_contains(unseen_flags, True)
        input_cols = map(quoted, df.columns)
        return self._with_level_indexes(df).select(
            *input_cols, is_scorable.alias("scorable")
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector: ``slot_count``, the non-zero ``slots`` and ``slot_values``."""
        entries = F.filter(
            array(*map(self._entry, self.features.names)),
            lambda entry: entry["value"] != 0,
        ).alias("entries")
        return (
            self._with_level_indexes(df)
            .select("*", entries)
            .select(
                *map(quoted, df.columns),
                lit(self.slot_count).alias("slot_count"),
                col("entries.slot").alias("slots"),
                col("entries.value").alias("slot_values"),
            )
        )

    def _width(self, feature: str) -> int:
        return (
            max(self.level_counts[feature] - 1, 0)
            if feature in self.features.texts
            else 1
        )

    def _entry(self, feature: str) -> Column:
        offset, value = lit(0), column(feature)
        if feature in self.features.texts:
            offset = col(self._index_name(feature))
            value = offset < self._width(feature)
        slot = offset + self.first_slots[feature]
        return struct(slot.alias("slot"), value.cast("double").alias("value"))

    def _index_name(self, feature: str) -> str:
        return f"_level_index_{self.features.texts.index(feature)}"

    def _with_level_indexes(self, df: DataFrame) -> DataFrame:
        indexed_df = df
        for name in self.features.texts:
            lookup_df = self.levels.filter(col("feature") == name).select(
                col("level").alias("_level"),
                col("level_index").alias(self._index_name(name)),
            )
            indexed_df, keys_df = (
                frame.withColumn("_level", column(name)) for frame in (indexed_df, df)
            )
            size = self.level_bytes[name]
            indexed_df = skew_aware_join(
                indexed_df, lookup_df, "_level", "left", keys_df, lookup_bytes=size
            )
        return indexed_df


def group_rare_levels(df: DataFrame, feature: str, top_n: int) -> DataFrame:
    """Replace all but the ``top_n`` most frequent levels with ``OTHER_LEVEL``; add ``is_folded``."""
    top_levels_df = (
        df.groupBy(feature)
        .agg(count("*").alias("frequency"))
        .orderBy(desc("frequency"), feature)
        .limit(top_n)
    )
    is_rare = col("frequency").isNull()
    return (
        df.join(broadcast(top_levels_df), feature, "left")
        .withColumn(feature, when(is_rare, OTHER_LEVEL).otherwise(col(feature)))
        .select(*df.columns, is_rare.alias("is_folded"))
    )


def _sum_per_categorical_feature(features: Features, value: Column) -> list[Column]:
    return [
        zeroifnull(F.sum(when(col("feature") == name, value))).alias(name)
        for name in features.texts
    ]
