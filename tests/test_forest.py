"""Test random forest training and tuning on a synthetic base table with one predictive feature."""

from __future__ import annotations

import math
import re
from dataclasses import replace
from itertools import groupby
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_date,
    sequence,
    spark_partition_id,
    when,
)

from cartmood.concurrency import map_concurrently
from cartmood.functions.draws import draw
from cartmood.learning import experiments
from cartmood.learning.experiments import Experiment
from cartmood.learning.explanations import explain_risks, compute_reference_values
from cartmood.learning.forest import (
    ForestParams,
    NoTrainingRowsError,
    SentimentModel,
    repartition_for_training,
)
from cartmood.learning.rows import (
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    TRAIN,
    filter_by_split,
    with_split,
)
from cartmood.sources.exports import OccupiedPathError
from cartmood.sources.schemas import TRAINING_BASETABLE
from tests.brute_force import roc_auc
from tests.support import assert_same_rows, collect_sorted_rows, table

SMALL_FOREST = ForestParams(num_trees=12, max_depth=5, min_node_rows=10)

# The JVM does not JIT-compile methods above this bytecode size, however often they run.
JIT_METHOD_BYTES = 8000


def make_synthetic_rows(num_orders: int = 3000) -> list[dict]:
    """Generate orders where bank slips predict negative reviews, plus duplicate and invalid rows."""
    rng = Random(3)

    def make_row(index: int) -> dict:
        payment_type = rng.choice(
            ["card", "card", "bank_slip", "bank_slip", "wallet", "gift"]
        )
        negative_probability = 0.9 if payment_type == "bank_slip" else 0.1
        return {
            **{name: rng.randrange(30) for name in NUMERIC_FEATURES},
            "order_id": f"o{index}",
            "order_status": "delivered",
            "categories": f"rare{index}" if index % 100 == 0 else rng.choice("abcdef"),
            "payment_type": payment_type,
            "review": "negative" if rng.random() < negative_probability else "positive",
        }

    rows = [make_row(index) for index in range(num_orders)]
    invalid_rows = [{**rows[1], "total_price": None}, {**rows[2], "categories": ""}]
    return rows + rows[:50] + invalid_rows


@pytest.fixture(scope="module")
def basetable(spark):
    return table(spark, TRAINING_BASETABLE, *make_synthetic_rows())


@pytest.fixture(scope="module")
def experiment(basetable):
    return Experiment.prepare(basetable)


@pytest.fixture(scope="module")
def model(experiment):
    return experiment.fit(SMALL_FOREST)


def collect_probabilities(model, df) -> list[tuple]:
    return collect_sorted_rows(model.score(df).select("order_id", "probability"))


def test_forest_learns_predictive_feature_and_ranks_it_first(model, experiment):
    holdout_pdf = model.predict(experiment.rows.where(col("split") != TRAIN)).toPandas()

    slots, importances = zip(*model.importances())

    assert roc_auc(holdout_pdf.label, holdout_pdf.probability) > 0.85
    assert slots[0].name == "payment_type_bank_slip"
    assert sum(importances) == pytest.approx(1)


def test_training_is_independent_of_row_order_and_partitioning(
    model, basetable, large_scale
):
    shuffled_df = table(
        large_scale, TRAINING_BASETABLE, *make_synthetic_rows()[::-1]
    ).repartition(5)

    retrained_model = Experiment.prepare(shuffled_df).fit(SMALL_FOREST)

    assert collect_probabilities(retrained_model, shuffled_df) == collect_probabilities(
        model, basetable
    )


def test_save_and_load_preserve_params_and_predictions(
    spark, model, basetable, tmp_path
):
    for _ in range(2):
        model.save(str(tmp_path))

    loaded_model = SentimentModel.load(spark, str(tmp_path))

    assert (loaded_model.setting, loaded_model.negative_weight) == (
        SMALL_FOREST,
        model.negative_weight,
    )
    assert collect_probabilities(loaded_model, basetable) == collect_probabilities(
        model, basetable
    )


def test_save_does_not_overwrite_unrelated_files(model, tmp_path):
    notes_path = tmp_path / "forest" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")

    with pytest.raises(OccupiedPathError, match="notes.txt"):
        model.save(str(tmp_path))
    assert notes_path.read_text() == "keep me"


def test_missing_value_or_unseen_category_yields_null_prediction(spark, model):
    row = make_synthetic_rows(3)[1]
    overrides = [
        {},
        {"total_price": None},
        {"categories": ""},
        {"payment_type": "Card"},
    ]
    rows = [
        {**row, **override, "order_id": str(i)} for i, override in enumerate(overrides)
    ]

    scored_rows = collect_probabilities(model, table(spark, TRAINING_BASETABLE, *rows))

    assert [probability is None for _, probability in scored_rows] == [
        False,
        True,
        True,
        True,
    ]


def test_predict_sorts_similar_rows_together_and_preserves_probabilities(
    model, experiment
):
    df = experiment.rows.coalesce(1)
    features_df = df.withColumn("features", array_to_vector(model.space.features()))
    unsorted_df = model.forest.transform(features_df).select(
        "order_id", vector_to_array("probability")[1]
    )

    predictions = model.predict(df).collect()

    is_bank_slip = [row.payment_type == "bank_slip" for row in predictions]
    assert [key for key, _ in groupby(is_bank_slip)] == [False, True]
    actual = [(row.order_id, row.probability) for row in predictions]
    assert sorted(actual) == sorted(map(tuple, unsorted_df.collect()))


def test_sort_before_prediction_is_not_optimized_away_by_aggregation(model, experiment):
    max_probability_df = (
        model.predict(experiment.rows).groupBy("split").agg(F.max("probability"))
    )

    plan = max_probability_df._jdf.queryExecution().optimizedPlan().toString()

    assert "Sort [" in plan[plan.rindex("UDF(") :]


@pytest.mark.parametrize("method", ["predict", "score"])
def test_generated_code_stays_within_jit_method_limit(
    model, experiment, capsys, method
):
    predictions_df = getattr(model, method)(experiment.rows)
    predictions_df.collect()

    predictions_df.explain("codegen")

    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_METHOD_BYTES


def test_streaming_predictions_match_batch(spark, model, experiment, tmp_path):
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("in", "out", "progress")
    )
    experiment.rows.write.parquet(input_dir)

    predictions_df = model.predict(
        spark.readStream.schema(experiment.rows.schema).parquet(input_dir)
    )
    writer = predictions_df.writeStream.trigger(availableNow=True)
    writer.start(output_dir, checkpointLocation=checkpoint_dir).awaitTermination()

    assert collect_sorted_rows(spark.read.parquet(output_dir)) == collect_sorted_rows(
        model.predict(experiment.rows)
    )


def test_leak_free_model_is_independent_of_holdout_labels(spark, basetable):
    review_col = when(col("split") == TRAIN, col("review")).otherwise("negative")
    relabelled_df = with_split(basetable).withColumn("review", review_col).drop("split")

    def fit_and_score(df) -> list[tuple]:
        return collect_probabilities(
            Experiment.prepare(df, leak_free=True).fit(SMALL_FOREST), basetable
        )

    original_scores, relabelled_scores = map_concurrently(
        spark, fit_and_score, [basetable, relabelled_df]
    )

    assert original_scores == relabelled_scores
    assert any(probability is None for _, probability in original_scores)


def test_duplicate_rows_are_preserved_and_spread_across_partitions(experiment):
    train_df = filter_by_split(experiment.rows, TRAIN)
    duplicates_df = train_df.limit(1).withColumn(
        "copy", explode(sequence(lit(1), lit(20_000)))
    )

    repartitioned_df = repartition_for_training(
        train_df.union(duplicates_df.drop("copy"))
    )

    partition_sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == train_df.count() + 20_000
    assert max(partition_sizes) < 20_000 / 2


def test_training_accepts_single_class_but_rejects_empty_input(experiment):
    positive_df = repartition_for_training(experiment.rows.where("label = 1"))

    model = replace(experiment, train=positive_df).fit(SMALL_FOREST)

    assert collect_sorted_rows(
        model.predict(experiment.rows).select("prediction").distinct()
    ) == [(1.0,)]
    with pytest.raises(NoTrainingRowsError):
        repartition_for_training(experiment.rows.limit(0))


def test_training_handles_overflowing_amounts(spark):
    rows = make_synthetic_rows(300)
    rows[0] = {**rows[0], "total_price": math.inf, "order_payment": 1e300}
    experiment = Experiment.prepare(table(spark, TRAINING_BASETABLE, *rows))

    predictions_pdf = experiment.fit(SMALL_FOREST).predict(experiment.rows).toPandas()

    assert roc_auc(predictions_pdf.label, predictions_pdf.probability) > 0.85


def test_feature_effect_is_risk_minus_risk_at_reference_value(spark, model, experiment):
    rows = make_synthetic_rows()[1:9]
    training_pdf = experiment.rows.toPandas()
    reference = {
        name: sorted(training_pdf[name])[(len(training_pdf) - 1) // 2]
        for name in NUMERIC_FEATURES
    }
    reference |= {name: training_pdf[name].mode()[0] for name in CATEGORICAL_FEATURES}
    perturbed_rows = [
        r | {n: reference[n], "order_id": r["order_id"] + n}
        for r in rows
        for n in reference
    ]
    probabilities = dict(
        collect_probabilities(
            model, table(spark, TRAINING_BASETABLE, *rows, *perturbed_rows)
        )
    )
    holdout_df = table(
        spark, TRAINING_BASETABLE, *rows, rows[0], {**rows[0], "total_price": None}
    )

    explanations_df = explain_risks(
        model, holdout_df, compute_reference_values(experiment.rows)
    )

    expected = [
        (
            key,
            name,
            row[name] == value,
            1 - probabilities[key],
            probabilities[key + name] - probabilities[key],
        )
        for key, row in ((row["order_id"], row) for row in [*rows, rows[0]])
        for name, value in reference.items()
    ]
    assert_same_rows(explanations_df, expected)


def uses_forest_udf(scores_df) -> bool:
    return "UDF(" in scores_df._jdf.queryExecution().optimizedPlan().toString()


def test_backtest_unions_monthly_scores_without_model_lineage(experiment, monkeypatch):
    monkeypatch.setattr(
        experiments,
        "score_counts",
        score_counts_spy := Mock(wraps=experiments.score_counts),
    )
    month_col = make_date(lit(2024), draw(col("order_id"), 3) + 1, lit(1))

    monthly_metrics = experiments.backtest(
        experiment.rows.withColumn("month_start", month_col)
    ).collect()

    assert [row.auc_roc > 0.85 for row in monthly_metrics] == [True, True]
    assert not uses_forest_udf(score_counts_spy.call_args.args[0])


def test_feature_elimination_unions_scores_without_model_lineage(
    experiment, monkeypatch
):
    monkeypatch.setattr(
        experiments,
        "score_counts",
        score_counts_spy := Mock(wraps=experiments.score_counts),
    )

    steps = sorted(experiments.eliminate_features(experiment, fewest=20).collect())

    baseline_pdf = (
        experiment.fit()
        .predict(experiment.rows.where("split = 'validation'"))
        .toPandas()
    )
    assert [step.slot_count for step in steps] == [40, 20]
    assert steps[0].auc_roc == pytest.approx(
        roc_auc(baseline_pdf.label, baseline_pdf.probability)
    )
    assert not uses_forest_udf(score_counts_spy.call_args.args[0])
