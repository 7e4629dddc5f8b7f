"""Feature engineering jobs that turn the base table into vectors for the random forest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartmood.concurrency import run_concurrently
from cartmood.learning import selection
from cartmood.learning.encoding import Encoding, group_rare_levels
from cartmood.learning.experiments import prepare_labelled_splits
from cartmood.learning.feature_space import FeatureSpace
from cartmood.learning.rows import NUMERIC_FEATURES, compute_class_balance, value_counts
from cartmood.plans.basetables import (
    load_training_basetable,
    load_holdout_basetable,
    load_labelled_rows,
)
from cartmood.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

FEATURES_FOLDER = "features"


def model_rows(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """The base table rows that a model can learn from, with the review encoded as a label.

    A row with a null or empty feature is skipped; how many were is logged.
    """
    return prepare_labelled_splits(
        load_training_basetable(spark, data_dir, basetable_dir)
    ).drop("split")


def train_val_test_split(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Split the labelled orders deterministically: 70% train, 15% validation and 15% test.

    The split hashes the order ID, so new orders or a different file layout do not change
    existing assignments.
    """
    labelled_df = prepare_labelled_splits(
        load_training_basetable(spark, data_dir, basetable_dir)
    )
    return labelled_df.select("order_id", "label", "split")


def class_weights(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Compute the class balance before and after weighting negative reviews 2.5 to 1."""
    return compute_class_balance(load_labelled_rows(spark, data_dir, basetable_dir))


def string_index(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Index the levels of each categorical feature by descending frequency."""
    return Encoding.fit_rows(
        load_labelled_rows(spark, data_dir, basetable_dir)
    ).listing()


def feature_names(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Return the name of each feature vector slot, for interpreting scores and importances."""
    return Encoding.fit_rows(
        load_labelled_rows(spark, data_dir, basetable_dir)
    ).slot_names()


def feature_matrix(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Encode each labelled order as a sparse vector; one-hot encoding drops the last level."""
    labelled_df = materialize(load_labelled_rows(spark, data_dir, basetable_dir))
    encoded_df = Encoding.fit_rows(labelled_df).encode(labelled_df)
    return encoded_df.select("order_id", "label", "slot_count", "slots", "slot_values")


def cap_rare_categories(
    spark: SparkSession,
    data_dir: str,
    basetable_dir: str | None = None,
    keep: int = 100,
) -> DataFrame:
    """Group all but the ``keep`` most frequent category combinations into one level.

    New combinations keep appearing as a shop grows, and each would widen the feature vector.
    """
    categories_df = load_labelled_rows(spark, data_dir, basetable_dir).select(
        "order_id", "categories"
    )
    return group_rare_levels(materialize(categories_df), "categories", keep)


def chi2_scores(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Run a chi-square test of each feature vector slot against the label and flag the top 40.

    Each distinct value of a slot is treated as a category, regardless of cardinality.
    """
    _, scores_df = selection.score_slots(
        load_labelled_rows(spark, data_dir, basetable_dir)
    )
    selected_slots = [
        row.slot for row in selection.select_top_slots(scores_df).collect()
    ]
    return scores_df.select(
        "slot",
        "name",
        "statistic",
        "degrees_of_freedom",
        "p_value",
        col("slot").isin(selected_slots).alias("selected"),
    )


def chi2_binned_scores(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Compute the chi-square statistic of each numeric feature after binning it into deciles.

    Amounts are nearly unique, so the unbinned test has about one row per category.
    """
    labelled_df = load_labelled_rows(spark, data_dir, basetable_dir)
    return selection.compute_binned_chi_square(
        value_counts(labelled_df, NUMERIC_FEATURES)
    )


def standard_scale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    basetable_dir: str | None = None,
) -> DataFrame:
    """Fit and save encoding, selection and scaling, and return each labelled order's vector."""
    labelled_df = materialize(load_labelled_rows(spark, data_dir, basetable_dir))
    feature_space = FeatureSpace.fit(labelled_df)
    feature_space.save(resolve_output_folder(spark, output_dir, FEATURES_FOLDER))
    return labelled_df.select(
        "order_id", "label", feature_space.features().alias("features")
    )


def holdout_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    holdout_dir: str | None = None,
) -> DataFrame:
    """Vectorize the holdout orders with a saved feature space, fitting one if none is given.

    Rows with a missing feature or a level unseen in training are skipped; their count is logged.
    """

    def load_or_fit_feature_space() -> FeatureSpace:
        folder = features_dir or resolve_output_folder(
            spark, output_dir, FEATURES_FOLDER
        )
        if not features_dir:
            FeatureSpace.fit(load_labelled_rows(spark, data_dir)).save(folder)
        return FeatureSpace.load(spark, folder)

    feature_space, holdout_df = run_concurrently(
        spark,
        load_or_fit_feature_space,
        lambda: materialize(load_holdout_basetable(spark, data_dir, holdout_dir)),
    )
    flagged_df = feature_space.encoding.mark_scorable(holdout_df)
    skipped_count = flagged_df.filter(~col("scorable")).count()
    log.info(
        "skipped %d holdout rows that lack a feature or have an unseen level",
        skipped_count,
    )
    return flagged_df.filter("scorable").select(
        "order_id", feature_space.features().alias("features")
    )
