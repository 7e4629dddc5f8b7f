"""Random forest training from a base table, and model comparison experiments."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    zeroifnull,
)

from cartmood.concurrency import map_concurrently, run_concurrently
from cartmood.functions.sentiment import NEGATIVE_WEIGHT
from cartmood.learning.feature_space import FeatureSpace
from cartmood.learning.forest import (
    ForestParams,
    SentimentModel,
    repartition_for_training,
)
from cartmood.learning.rows import (
    SPLIT_PERCENTS,
    TRAIN,
    VALIDATION,
    filter_by_split,
    is_trainable,
    get_labelled_rows,
    with_split,
)
from cartmood.operators.curves import curve_areas, evaluate, score_counts
from cartmood.operators.frames import create_small_df, union_by_name
from cartmood.operators.metrics import classification_metrics
from cartmood.sources.workspace import materialize

log = logging.getLogger(__name__)

COMPARED_WEIGHTS = (1.0, NEGATIVE_WEIGHT, 5.0)


def prepare_labelled_splits(basetable_df: DataFrame) -> DataFrame:
    """Assign splits and materialize the labelled rows, logging skipped rows and split sizes."""
    trainable = is_trainable(basetable_df)
    counts = Observation()
    observed_df = with_split(basetable_df).observe(
        counts,
        count_if(~trainable).alias("skipped"),
        *(
            count_if(trainable & (col("split") == name)).alias(name)
            for name in SPLIT_PERCENTS
        ),
    )
    labelled_df = materialize(get_labelled_rows(observed_df, "split"))
    log.info(
        "skipped %(skipped)d base table rows that lack a feature or a label", counts.get
    )
    log.info(
        "split sizes: %(train)d train, %(validation)d validation, %(test)d test",
        counts.get,
    )
    return labelled_df


@dataclass(frozen=True)
class Experiment:
    """Labelled rows, a fitted feature space and a training set partitioned for the random forest."""

    rows: DataFrame
    space: FeatureSpace
    train: DataFrame

    @classmethod
    def prepare(
        cls,
        basetable_df: DataFrame,
        leak_free: bool = False,
        side_by_side: bool = False,
    ) -> Experiment:
        """Split the base table and fit features on all rows (training rows if ``leak_free``)."""
        labelled_df = prepare_labelled_splits(basetable_df)
        train_df = filter_by_split(labelled_df, TRAIN)
        return cls.on(
            labelled_df, train_df, train_df if leak_free else labelled_df, side_by_side
        )

    @classmethod
    def on(
        cls,
        labelled_df: DataFrame,
        train: DataFrame,
        fit_features_on: DataFrame,
        side_by_side: bool = False,
    ) -> Experiment:
        """Prepare an experiment from a custom split.

        Set ``side_by_side`` when other forests are trained concurrently.
        """
        feature_space, repartitioned_df = run_concurrently(
            labelled_df.sparkSession,
            lambda: FeatureSpace.fit(fit_features_on),
            lambda: repartition_for_training(train, side_by_side),
        )
        return cls(labelled_df, feature_space, repartitioned_df)

    def fit(
        self,
        params: ForestParams = ForestParams(),
        negative_weight: float = NEGATIVE_WEIGHT,
    ) -> SentimentModel:
        """Train a random forest on the full training set."""
        return SentimentModel.fit(self.space, self.train, params, negative_weight)


def compare_with_delivery_rule(model: SentimentModel, df: DataFrame) -> DataFrame:
    """Compute per-split metrics for the random forest and the delivery rule baseline.

    The baseline predicts positive for every order that was not late. Both are evaluated on the
    same rows: those the forest can score.
    """
    days_early = col("delivery_date_deviation")
    model_outputs = {
        "forest": (col("probability"), col("prediction")),
        "delivery_rule": (days_early.cast("double"), (days_early >= 0).cast("double")),
    }
    prediction_structs = (
        struct(
            lit(name).alias("model"),
            score.alias("score"),
            prediction.alias("prediction"),
        )
        for name, (score, prediction) in model_outputs.items()
    )
    scored_df = model.score(df).filter("scorable")
    predictions_df = scored_df.select(
        "split", "label", inline(array(*prediction_structs))
    )
    return evaluate(predictions_df, ["model", "split"])


def compute_calibration(
    model: SentimentModel, df: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compare mean predicted risk with the observed negative review rate in each risk bin.

    Class weighting multiplies the odds of a negative review by the weight; ``corrected_risk``
    removes that bias.
    """
    risk = 1 - col("probability")
    corrected_risk = risk / (risk + model.negative_weight * (1 - risk))
    return (
        model.score(df)
        .filter("scorable")
        .groupBy(
            (least(floor(risk * num_bins), lit(num_bins - 1)) / num_bins).alias(
                "risk_from"
            )
        )
        .agg(
            count("*").alias("row_count"),
            avg(risk).alias("mean_risk"),
            avg(corrected_risk).alias("corrected_risk"),
            avg(1 - col("label")).alias("negative_share"),
        )
    )


def compare_class_weights(
    experiment: Experiment, weights: Sequence[float] = COMPARED_WEIGHTS
) -> DataFrame:
    """Compute validation metrics for the default forest with each negative class weight."""
    spark = experiment.rows.sparkSession
    validation_df = filter_by_split(experiment.rows, VALIDATION)

    def evaluate_weight(weight: float) -> DataFrame:
        predictions_df = experiment.fit(negative_weight=weight).predict(validation_df)
        return classification_metrics(predictions_df).withColumn(
            "negative_weight", lit(weight)
        )

    return union_by_name(map_concurrently(spark, evaluate_weight, map(float, weights)))


def eliminate_features(experiment: Experiment, fewest: int = 5) -> DataFrame:
    """Run recursive feature elimination and report the validation AUC of each round.

    Refits on the top half of the slots by importance until at most ``fewest`` remain.
    """
    validation_df = filter_by_split(experiment.rows, VALIDATION)
    rankings, score_dfs = [], []
    while True:
        model = experiment.fit()
        ranked_slots = [slot for slot, _ in model.importances()]
        round_no = len(rankings) + 1
        rankings.append(
            (round_no, len(ranked_slots), [slot.name for slot in ranked_slots])
        )
        score_dfs.append(
            _select_scores(model.predict(validation_df), round_no=round_no)
        )
        if len(ranked_slots) <= max(fewest, 1):
            break
        top_slots = sorted(
            ranked_slots[: math.ceil(len(ranked_slots) / 2)], key=lambda slot: slot.slot
        )
        experiment = replace(
            experiment, space=replace(experiment.space, slots=tuple(top_slots))
        )

    # Materialize before the union to avoid serializing every forest into each task.
    score_dfs = map_concurrently(validation_df.sparkSession, materialize, score_dfs)
    rounds_df = create_small_df(
        validation_df.sparkSession,
        rankings,
        "round_no int, slot_count int, names array<string>",
    )
    return _with_auc_metrics(rounds_df, union_by_name(score_dfs), "round_no").select(
        *rounds_df.columns, "auc_roc"
    )


def backtest(df: DataFrame, num_months: int = 3) -> DataFrame:
    """Run an expanding-window backtest over the last ``num_months`` months.

    Each month is scored with a feature space and model fitted only on earlier rows. ``df`` must
    contain labelled rows with a ``month_start`` column.
    """
    spark = df.sparkSession
    df = materialize(df)
    month = col("month_start")
    counts = dict(df.groupBy(month).count().collect())
    test_months = sorted(counts)[1:][-num_months:]

    def score_month(start: date) -> DataFrame:
        train_df = df.filter(month < start)
        model = Experiment.on(
            df, train=train_df, fit_features_on=train_df, side_by_side=True
        ).fit()
        scored_df = model.score(df.filter(month == start)).filter("scorable")
        # Materialize before the union to avoid serializing every month's forest into each task.
        return materialize(_select_scores(scored_df, month_start=start))

    empty_df = create_small_df(
        spark, [], "month_start date, label double, score double"
    )
    scores_df = union_by_name(
        [empty_df, *map_concurrently(spark, score_month, test_months)]
    )
    periods_df = create_small_df(
        spark,
        [
            (start, sum(counts[m] for m in counts if m < start), counts[start])
            for start in test_months
        ],
        "month_start date, train_rows bigint, month_rows bigint",
    )
    return _with_auc_metrics(periods_df, scores_df, "month_start").select(
        *periods_df.columns,
        zeroifnull(col("positives") + col("negatives")).alias("scored_rows"),
        zeroifnull("negatives").alias("negative_rows"),
        "auc_roc",
    )


def _select_scores(predictions_df: DataFrame, **tags: object) -> DataFrame:
    tag_cols = (lit(value).alias(name) for name, value in tags.items())
    return predictions_df.select(*tag_cols, "label", col("probability").alias("score"))


def _with_auc_metrics(
    summary_df: DataFrame, scores_df: DataFrame, key: str
) -> DataFrame:
    return summary_df.join(
        curve_areas(score_counts(scores_df, [key]), [key]), key, "left"
    )
