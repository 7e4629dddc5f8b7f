"""Feature profiling reports for the base table, to review before relying on a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmood.learning import profiles
from cartmood.learning.correlations import correlate_features
from cartmood.plans.basetables import (
    load_training_basetable,
    load_holdout_basetable,
    load_labelled_rows,
)


def feature_profile(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Report each feature's distinct count, range, mean and stddev, and flag constant features."""
    return profiles.describe_features(
        load_labelled_rows(spark, data_dir, basetable_dir)
    )


def feature_auc(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature.

    An AUC of 0.5 means no class separation. Below 0.5, larger values indicate negative reviews.
    """
    return profiles.compute_class_separation(
        load_labelled_rows(spark, data_dir, basetable_dir)
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each pair of numeric features.

    Highly correlated features crowd out others in feature selection and split their importance.
    """
    return correlate_features(load_labelled_rows(spark, data_dir, basetable_dir))


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Estimate each numeric feature's quantiles per label, for box plots and bin edges."""
    return profiles.estimate_quantiles(
        load_labelled_rows(spark, data_dir, basetable_dir)
    )


def approx_feature_cardinality(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Estimate each feature's cardinality, to anticipate the size of the encoded vector."""
    return profiles.estimate_cardinality(
        load_training_basetable(spark, data_dir, basetable_dir)
    )


def holdout_feature_drift(
    spark: SparkSession,
    data_dir: str,
    basetable_dir: str | None = None,
    holdout_dir: str | None = None,
) -> DataFrame:
    """Measure each feature's drift between the training and holdout data.

    Numeric features use the mean difference in training standard deviations. Categorical features
    use the total variation distance.
    """
    return profiles.drift(
        load_training_basetable(spark, data_dir, basetable_dir),
        load_holdout_basetable(spark, data_dir, holdout_dir),
    )
