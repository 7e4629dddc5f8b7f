"""Jobs for training, tuning and evaluating the sentiment models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from cartmood.concurrency import map_concurrently, run_concurrently
from cartmood.functions.sentiment import NEGATIVE_WEIGHT
from cartmood.learning import experiments, tuning
from cartmood.learning.experiments import Experiment
from cartmood.learning.feature_space import FeatureSpace
from cartmood.learning.forest import (
    ForestParams,
    SentimentModel,
    repartition_for_training,
)
from cartmood.learning.rows import TEST, TRAIN, VALIDATION, filter_by_split
from cartmood.learning.selection import score_slots
from cartmood.learning.text import classify_texts
from cartmood.operators.basetable import build_basetable
from cartmood.operators.curves import evaluate
from cartmood.operators.frames import materialize_small_df, create_small_df
from cartmood.operators.metrics import CELLS, RATES, confusion_matrix
from cartmood.operators.orders import get_order_months
from cartmood.operators.skew import skew_aware_join
from cartmood.plans.basetables import (
    TRAINING_FOLDER,
    basetable_training,
    load_training_basetable,
    load_labelled_rows,
)
from cartmood.sources import storage
from cartmood.sources.exports import export, overwrite, read_export
from cartmood.sources.schemas import LABELLED_PREDICTIONS
from cartmood.sources.tables import Shop, read_table
from cartmood.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

MODEL_FOLDER = "model"
METRICS_FOLDER = "metrics"


def load_or_train_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> SentimentModel:
    """Load the model from ``model_dir`` if given, else train the default forest on ``data_dir``."""
    if model_dir:
        return SentimentModel.load(spark, model_dir)
    return Experiment.prepare(load_training_basetable(spark, data_dir)).fit()


def get_top_features(model: SentimentModel, top_n: int = 10) -> DataFrame:
    """Return the model's top feature slots with their names, ranked by importance."""
    ranked = enumerate(model.importances()[:top_n], start=1)
    return create_small_df(
        model.space.spark,
        [
            (rank, slot.slot, slot.name, importance)
            for rank, (slot, importance) in ranked
        ],
        "importance_rank int, slot int, name string, importance double",
    )


def compute_held_out_metrics(
    model: SentimentModel, labelled_df: DataFrame
) -> DataFrame:
    """Return one metrics row each for the validation and test splits, even if a split is empty."""
    predictions = model.predict(filter_by_split(labelled_df, VALIDATION, TEST))
    metrics = evaluate(predictions.withColumnRenamed("probability", "score"), ["split"])
    metric_cols = ["row_count", *CELLS, *RATES]
    param_cols = (
        lit(value).alias(name) for name, value in asdict(model.setting).items()
    )
    return (
        create_small_df(
            labelled_df.sparkSession, [[VALIDATION], [TEST]], "split string"
        )
        .join(metrics, "split", "left")
        .fillna(0, metric_cols)
        .select("split", *metric_cols, "auc_roc", *param_cols)
    )


def train_tuned_model(
    basetable: DataFrame,
    output_dir: str,
    param_grid: Sequence[ForestParams] = tuning.GRID,
) -> DataFrame:
    """Tune and refit the forest, save it with its reports, and return its held-out metrics."""
    spark = basetable.sparkSession
    experiment = Experiment.prepare(basetable, side_by_side=True)
    trials = tuning.cross_validate(experiment.space, experiment.train, param_grid)
    model = experiment.fit(tuning.best_setting(trials))

    _, metrics = run_concurrently(
        spark,
        lambda: model.save(storage.join(output_dir, MODEL_FOLDER)),
        lambda: materialize_small_df(compute_held_out_metrics(model, experiment.rows)),
    )
    reports = {
        METRICS_FOLDER: metrics,
        "confusion_matrices": confusion_matrix(metrics, ["split"]),
        "feature_importances": get_top_features(model, len(model.space.slots)),
        "tuning": tuning.trial_table(spark, trials),
    }

    def save_report(name: str) -> None:
        overwrite(reports[name].coalesce(1), storage.join(output_dir, name))

    map_concurrently(spark, save_report, reports)
    _log_table("most important features", get_top_features(model))
    _log_table("confusion matrices", reports["confusion_matrices"])
    return metrics


def train_on_shop(shop: Shop, output_dir: str) -> DataFrame:
    """Save the shop's base table and a default forest, and return each feature slot's importance.

    Extra columns in the shop's orders become features, so use this to try out a new feature.
    Slots not selected by the chi-square test have a null importance.
    """
    spark = shop.orders.sparkSession
    basetable_dir = storage.join(output_dir, TRAINING_FOLDER)
    basetable = build_basetable(shop)
    export(basetable, basetable_dir)
    labelled_df = experiments.prepare_labelled_splits(
        read_export(spark, basetable_dir, basetable.schema)
    )
    (encoding, scores), train_df = run_concurrently(
        spark,
        lambda: score_slots(labelled_df),
        lambda: repartition_for_training(filter_by_split(labelled_df, TRAIN)),
    )
    model = SentimentModel.fit(FeatureSpace.select(encoding, scores), train_df)
    model.save(storage.join(output_dir, MODEL_FOLDER))
    importances = get_top_features(model, len(model.space.slots)).select(
        "slot", "importance"
    )
    return scores.join(broadcast(importances), "slot", "left").select(
        "slot",
        "name",
        lit(labelled_df.count()).cast("bigint").alias("row_count"),
        "statistic",
        col("importance").isNotNull().alias("selected"),
        "importance",
    )


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    basetable_dir: str | None = None,
) -> DataFrame:
    """Tune and evaluate a forest on a saved base table, building the table if none is given.

    Saves the model for scoring, along with its metrics, confusion matrices, feature importances
    and tuning results. Returns the metrics for the validation and test splits.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    if basetable_dir:
        basetable = load_training_basetable(spark, data_dir, basetable_dir)
    else:
        basetable = basetable_training(spark, data_dir, output_dir)
    return train_tuned_model(basetable, output_dir)


def rf_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    basetable_dir: str | None = None,
    num_trees: int = ForestParams.num_trees,
    max_depth: int = ForestParams.max_depth,
    min_node_rows: int = ForestParams.min_node_rows,
    negative_weight: float = NEGATIVE_WEIGHT,
) -> DataFrame:
    """Train and save a random forest without tuning, and score every labelled order.

    The forest is fitted on the train split only. Unless overridden, it uses the default
    hyperparameters and weights negative reviews 2.5 to 1.
    """
    experiment = Experiment.prepare(
        load_training_basetable(spark, data_dir, basetable_dir)
    )
    model = experiment.fit(
        ForestParams(num_trees, max_depth, min_node_rows), negative_weight
    )
    model.save(resolve_output_folder(spark, output_dir, MODEL_FOLDER))
    return model.predict(experiment.rows).select(LABELLED_PREDICTIONS.names)


def train_leak_free(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Score every labelled order with features and a forest fitted on the train split only.

    Selecting features on all rows leaks held-out labels and inflates the metrics. The trade-off
    here is that rows with a categorical level unseen in training get a null prediction.
    """
    experiment = Experiment.prepare(
        load_training_basetable(spark, data_dir, basetable_dir), leak_free=True
    )
    return experiment.fit().score(experiment.rows).select(LABELLED_PREDICTIONS.names)


def cv_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    basetable_dir: str | None = None,
) -> DataFrame:
    """Run 3-fold cross-validation on the 12 parameter sets, then refit and save the best model."""
    basetable = load_training_basetable(spark, data_dir, basetable_dir)
    experiment = Experiment.prepare(basetable, side_by_side=True)
    trials = tuning.cross_validate(experiment.space, experiment.train)
    experiment.fit(tuning.best_setting(trials)).save(
        resolve_output_folder(spark, output_dir, MODEL_FOLDER)
    )
    return tuning.trial_table(spark, trials)


def feature_importance_top(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the ten most important features of the saved model, or else the default forest."""
    return get_top_features(load_or_train_model(spark, data_dir, model_dir))


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    basetable_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the forest with the delivery-rule baseline on each split, to see if it adds value.

    The gap between the train split and the others shows how much the forest overfits.
    """
    comparison_df = experiments.compare_with_delivery_rule(
        *_load_model_and_splits(spark, data_dir, basetable_dir, model_dir)
    )
    return comparison_df.select(
        "model", "split", "row_count", *CELLS, *RATES, "auc_roc", "auc_pr"
    )


def risk_calibration(
    spark: SparkSession,
    data_dir: str,
    basetable_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare predicted risk with the observed negative review rate on held-out orders.

    Class weights inflate the risk scores, so check this report before using them as probabilities.
    """
    model, labelled_df = _load_model_and_splits(
        spark, data_dir, basetable_dir, model_dir
    )
    return experiments.compute_calibration(
        model, filter_by_split(labelled_df, VALIDATION, TEST)
    )


def class_weight_comparison(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Report the trade-off between detected negative reviews and false alarms per class weight."""
    experiment = Experiment.prepare(
        load_training_basetable(spark, data_dir, basetable_dir)
    )
    comparison_df = experiments.compare_class_weights(experiment)
    return comparison_df.select("negative_weight", *CELLS, "recall", "specificity")


def feature_elimination_rounds(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Run recursive feature elimination, refitting on the more important half each round."""
    experiment = Experiment.prepare(
        load_training_basetable(spark, data_dir, basetable_dir)
    )
    return experiments.eliminate_features(experiment)


def time_split_backtest(
    spark: SparkSession, data_dir: str, basetable_dir: str | None = None
) -> DataFrame:
    """Backtest on each of the last three months, training on all earlier orders.

    A random split ignores that a production model always scores orders newer than its training set.
    """
    labelled_df = load_labelled_rows(spark, data_dir, basetable_dir)
    orders = read_table(spark, data_dir, "shop_orders")
    with_month_df = skew_aware_join(
        labelled_df, get_order_months(orders), "order_id", census=orders
    )
    return experiments.backtest(with_month_df)


def review_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text sentiment classifier and apply it to every review with text, rated or not."""
    classified_df = classify_texts(read_table(spark, data_dir, "order_reviews"))
    return classified_df.select(
        "review_id", "order_id", "sentiment", "split", "predicted"
    )


def _load_model_and_splits(
    spark: SparkSession, data_dir: str, basetable_dir: str | None, model_dir: str | None
) -> tuple[SentimentModel, DataFrame]:
    """Return the saved model (or a default forest) and the labelled rows with their splits."""
    basetable = load_training_basetable(spark, data_dir, basetable_dir)
    if model_dir:
        return SentimentModel.load(
            spark, model_dir
        ), experiments.prepare_labelled_splits(basetable)
    experiment = Experiment.prepare(basetable)
    return experiment.fit(), experiment.rows


def _log_table(title: str, small_df: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info("%s:\n%s", title, small_df.toPandas().to_string(index=False))
