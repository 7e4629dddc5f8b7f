"""Jobs that evaluate prediction quality.

Each job evaluates the saved output of ``rf_predictions`` or ``train_leak_free`` if provided,
and otherwise the delivery-timing baseline, which any trained model has to beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmood.functions.sentiment import NEGATIVE_WEIGHT
from cartmood.learning.rows import TEST, VALIDATION, filter_by_split
from cartmood.operators import curves, metrics
from cartmood.operators.baseline import build_labelled_baseline
from cartmood.operators.items import get_order_categories
from cartmood.operators.skew import skew_aware_join
from cartmood.sources.schemas import LABELLED_PREDICTIONS
from cartmood.sources.tables import read_path, read_table, read_tables


def load_predictions(
    spark: SparkSession, data_dir: str, predictions_dir: str | None = None
) -> DataFrame:
    """Load saved or baseline predictions as ``order_id``, ``label``, ``score`` and ``prediction``.

    Saved predictions are filtered to the validation and test splits, since training rows would
    inflate the metrics.
    """
    if not predictions_dir:
        return baseline_predictions(spark, data_dir)
    saved_df = read_path(spark, predictions_dir, LABELLED_PREDICTIONS)
    scored_df = filter_by_split(saved_df, VALIDATION, TEST).dropna(subset="probability")
    return scored_df.withColumnRenamed("probability", "score").drop("split")


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reviewed order's sentiment from how early or late it was delivered.

    The score is the estimated minus the actual delivery time, in seconds. An order that was late,
    or whose delivery time is unknown, is predicted negative.
    """
    return build_labelled_baseline(
        *read_tables(spark, data_dir, "shop_orders", "order_reviews")
    )


def binary_metrics(
    spark: SparkSession, data_dir: str, predictions_dir: str | None = None
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall, F1 and error rates.

    Metrics refer to the positive class, and a rate with a zero denominator is 0.
    """
    return metrics.classification_metrics(
        load_predictions(spark, data_dir, predictions_dir)
    )


def confusion_rates(
    spark: SparkSession, data_dir: str, predictions_dir: str | None = None
) -> DataFrame:
    """Return the confusion matrix with totals and rates normalized by actual class."""
    return metrics.confusion_matrix(binary_metrics(spark, data_dir, predictions_dir))


def auc_roc_pr(
    spark: SparkSession, data_dir: str, predictions_dir: str | None = None
) -> DataFrame:
    """Compute the exact ROC AUC and PR AUC, which are threshold-independent."""
    predictions_df = load_predictions(spark, data_dir, predictions_dir)
    return curves.curve_areas(curves.score_counts(predictions_df))


def auc_binned(
    spark: SparkSession, data_dir: str, predictions_dir: str | None = None
) -> DataFrame:
    """Approximate ROC AUC and PR AUC from about 1000 curve points, without sorting the scores."""
    return curves.thinned_areas(load_predictions(spark, data_dir, predictions_dir))


def threshold_curve(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    negative_weight: float = NEGATIVE_WEIGHT,
) -> DataFrame:
    """Return all ROC and PR curve points, flagging the threshold with the lowest weighted error.

    A false positive (a missed negative review) costs ``negative_weight`` times as much as a
    false negative.
    """
    return curves.thresholds(
        load_predictions(spark, data_dir, predictions_dir), negative_weight
    )


def metrics_by_category(
    spark: SparkSession, data_dir: str, predictions_dir: str | None = None
) -> DataFrame:
    """Compute metrics per product category to show where predictions are weakest.

    A prediction counts once in each category of its order.
    """
    predictions_df = load_predictions(spark, data_dir, predictions_dir)
    hot_key_source_df = (
        predictions_df
        if predictions_dir
        else read_table(spark, data_dir, "shop_orders")
    )
    items_df, products_df = read_tables(spark, data_dir, "order_items", "products")
    categories_df = get_order_categories(
        items_df, products_df.dropna(subset="product_category_name")
    )
    joined_df = skew_aware_join(
        predictions_df, categories_df, "order_id", census=hot_key_source_df
    )
    return curves.evaluate(joined_df, ["product_category_name"]).select(
        "product_category_name", *metrics.CELLS, "f1", "specificity", "auc_roc"
    )
