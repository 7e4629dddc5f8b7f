"""The weighted random forest that predicts an order's sentiment from its features."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, least, lit, sequence, when

from cartmood.concurrency import run_concurrently
from cartmood.functions.draws import SEED
from cartmood.functions.names import quoted
from cartmood.functions.sentiment import NEGATIVE_WEIGHT, class_weight
from cartmood.learning.feature_space import FeatureSpace, Slot
from cartmood.learning.rows import Features
from cartmood.operators.frames import with_costly_column
from cartmood.sources import storage
from cartmood.sources.exports import check_safe_to_overwrite
from cartmood.sources.workspace import checkpoint_preserving_layout

# A partition of this many rows uses about 400 MB when training 150 trees.
ROWS_PER_PARTITION = 250_000

# Small tables are still split into up to this many partitions to use all of a machine's cores.
_SMALL_TABLE_PARTITIONS = 8

# Each partition shuffles one histogram per tree node, so it needs enough rows to justify the cost.
# Forests trained concurrently already saturate the cores and run faster on larger partitions.
_MIN_PARTITION_ROWS_SERIAL = 1000
_MIN_PARTITION_ROWS_CONCURRENT = 25_000

_BLOCK_ROWS = 1000

# Enough sort key bits to distinguish the rows of a partition; more would only add generated code.
_KEY_BITS = 20

# Declaring two classes saves MLlib a pass and handles training data with only one label.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True, order=True)
class ForestParams:
    """Random forest hyperparameters. The defaults are the baseline used without tuning."""

    num_trees: int = 100
    max_depth: int = 12
    min_node_rows: int = 10

    def most_nodes(self, row_count: int) -> int:
        """Estimate the maximum node count of a forest trained on ``row_count`` rows."""
        max_leaves = min(2**self.max_depth, math.ceil(row_count / self.min_node_rows))
        return self.num_trees * 2 * max_leaves


def repartition_for_training(df: DataFrame, concurrent: bool = False) -> DataFrame:
    """Repartition and sort the rows deterministically, based only on their content.

    MLlib samples rows for each tree by partition and position, so a seed reproduces a forest only
    on the same layout. This layout is independent of the input files and the cluster, and is
    checkpointed so that a retried task reads its rows in the same order. Duplicate rows are
    distributed in blocks to avoid partition skew.

    Set ``concurrent`` when several forests will be trained at the same time.
    """
    row_count = df.count()
    if row_count == 0:
        raise NoTrainingRowsError(
            "no labelled row with all features is left for training"
        )
    # Sort by features so adjacent rows reach the same tree nodes, improving CPU cache locality.
    columns = [*map(quoted, Features.of(df).names), "label", "order_id"]
    copy_count = col("_copies")
    block_start = col("_block")
    block_size = least(copy_count - block_start, lit(_BLOCK_ROWS))
    return checkpoint_preserving_layout(
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_block", explode(sequence(lit(0), copy_count - 1, lit(_BLOCK_ROWS)))
        )
        .repartition(_partition_count(row_count, concurrent), *columns, block_start)
        .sortWithinPartitions(*columns)
        .withColumn("_copy", explode(sequence(lit(1), block_size)))
        .select(*columns)
    )


def training_columns(
    space: FeatureSpace, negative_weight: float = NEGATIVE_WEIGHT
) -> list[Column]:
    """Return the ``features``, ``label`` and ``weight`` columns that MLlib expects."""
    return [
        array_to_vector(space.features()).alias("features"),
        col("label").alias("label", metadata=_BINARY_LABEL_METADATA),
        class_weight(col("label"), negative_weight).alias("weight"),
    ]


def train_forest(
    examples_df: DataFrame, params: ForestParams, seed: int = SEED
) -> RandomForestClassificationModel:
    """Fit a random forest to a DataFrame with the columns from :func:`training_columns`."""
    classifier = RandomForestClassifier(
        weightCol="weight",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_node_rows,
        seed=seed,
        # Avoid sending all partially built trees to every task at every level. MLlib periodically
        # checkpoints these ids to shared storage, so losing an executor repeats only a few passes.
        cacheNodeIds=True,
    )
    # Copying drops the training summary, which would serialise the session into every task.
    return classifier.fit(examples_df).copy()


@dataclass(frozen=True)
class SentimentModel:
    """A fitted feature space and the random forest trained on it."""

    space: FeatureSpace
    forest: RandomForestClassificationModel
    negative_weight: float

    @classmethod
    def fit(
        cls,
        space: FeatureSpace,
        train_df: DataFrame,
        params: ForestParams = ForestParams(),
        negative_weight: float = NEGATIVE_WEIGHT,
        seed: int = SEED,
    ) -> SentimentModel:
        """Train a model on the output of :func:`repartition_for_training`."""
        examples_df = train_df.select(*training_columns(space, negative_weight))
        return cls(space, train_forest(examples_df, params, seed), negative_weight)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        """Load a model written by :meth:`save`, without refitting."""
        space, forest = run_concurrently(
            spark,
            lambda: FeatureSpace.load(spark, storage.join(path, "features")),
            lambda: RandomForestClassificationModel.load(storage.join(path, "forest")),
        )
        return cls(
            space,
            forest,
            **storage.read_json(spark, storage.join(path, "weights.json")),
        )

    def save(self, path: str) -> None:
        """Write the feature space, forest and class weight, overwriting any existing model."""
        spark = self.space.spark
        forest_path = storage.join(path, "forest")
        check_safe_to_overwrite(spark, forest_path, "data", "metadata", "treesMetadata")
        run_concurrently(
            spark,
            lambda: self.space.save(storage.join(path, "features")),
            lambda: self.forest.write().overwrite().save(forest_path),
        )
        weights = {"negative_weight": self.negative_weight}
        storage.write_json(spark, storage.join(path, "weights.json"), weights)

    @property
    def setting(self) -> ForestParams:
        """The hyperparameters that the forest was trained with."""
        get_param = self.forest.getOrDefault
        return ForestParams(
            *map(get_param, ("numTrees", "maxDepth", "minInstancesPerNode"))
        )

    def importances(self) -> list[tuple[Slot, float]]:
        """Return each slot with its impurity-based feature importance, highest first."""
        slot_importances = zip(
            self.space.slots, self.forest.featureImportances.toArray().tolist()
        )
        return sorted(slot_importances, key=lambda pair: (-pair[1], pair[0].slot))

    def predict(self, df: DataFrame, sort: bool = True) -> DataFrame:
        """Add the ``probability`` of a positive review and the ``prediction`` to scorable rows.

        Prediction is faster when similar rows are adjacent. Disable ``sort`` if they already are.
        """
        features = self.space.features()
        input_df = self._alike_together(df) if sort and not df.isStreaming else df
        pred_df = self.forest.transform(
            input_df.withColumn("features", array_to_vector(features))
        )
        # Below a plain projection, Spark would drop the sort once an aggregate or shuffle follows.
        return (
            with_costly_column(
                pred_df, "probability", vector_to_array("probability")[1]
            )
            .select(*map(quoted, df.columns), "probability")
            .withColumn("prediction", (col("probability") > 0.5).cast("double"))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Like :meth:`predict` for any base table rows, with nulls where ``scorable`` is false."""
        flagged_df = self.space.encoding.mark_scorable(df)
        return self.predict(flagged_df).withColumns(
            {
                name: when(col("scorable"), col(name))
                for name in ("probability", "prediction")
            }
        )

    def _alike_together(self, df: DataFrame) -> DataFrame:
        """Sort within partitions so adjacent rows share tree paths, improving CPU cache locality.

        The sort key has one bit per slot, most important first, set if the value is above the mean.
        Sorting by raw values would cluster rows on the first continuous feature only. Deriving the
        bits from the feature array would generate more code than the JIT will compile.
        """
        top_slots = [slot for slot, _ in self.importances()[:_KEY_BITS]]
        bits = (
            when(slot.is_above_mean(), 2**bit).otherwise(0)
            for bit, slot in enumerate(reversed(top_slots))
        )
        keyed_df = df.withColumn(
            "features", reduce(lambda key, bit: key.bitwiseOR(bit), bits)
        )
        return keyed_df.sortWithinPartitions("features").drop("features")


def _partition_count(row_count: int, concurrent: bool) -> int:
    min_rows = (
        _MIN_PARTITION_ROWS_CONCURRENT if concurrent else _MIN_PARTITION_ROWS_SERIAL
    )
    min_partitions = min(row_count / min_rows, _SMALL_TABLE_PARTITIONS)
    return 2 ** math.ceil(
        math.log2(max(row_count / ROWS_PER_PARTITION, min_partitions, 1))
    )
