"""Test the review text classifier. The short review texts in this module are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    sequence,
    transform,
    when,
)

from cartmood.learning.text import classify_texts
from cartmood.plans.training import review_text_sentiment
from cartmood.sources.schemas import REVIEWS
from tests.support import collect_sorted_rows, table

REVIEW_TEXT_BY_SCORE = {
    5: "good, I am happy",
    3: "so so, it will do",
    1: "not good, I am not happy",
}


def create_reviews_df(
    spark,
    *extra_rows: tuple[str, str | None, int | None],
    wordings=REVIEW_TEXT_BY_SCORE,
):
    """Create scored reviews that differ by a numeric suffix, plus extra (id, text, score) rows."""
    base_rows = [
        (f"r{score}-{i}", f"{text} {i}", score)
        for score, text in wordings.items()
        for i in range(40)
    ]
    columns = ("review_id", "review_text", "review_score")
    return table(
        spark, REVIEWS, *(dict(zip(columns, row)) for row in [*base_rows, *extra_rows])
    )


def test_held_out_accuracy_beats_majority_class_baseline(spark, medium_shop):
    test = review_text_sentiment(spark, medium_shop).where("split = 'test'").toPandas()

    baseline_accuracy = test.sentiment.value_counts(normalize=True).max()

    assert len(test) >= 500
    assert (test.predicted == test.sentiment).mean() >= baseline_accuracy + 0.03


def test_every_non_blank_review_is_classified_on_full_text(spark):
    reviews = create_reviews_df(
        spark,
        ("shouted", "NOT GOOD", None),
        ("long", "filler " * 5000 + "so so, it will do", None),
        ("unknown", "\t茶器", None),
        ("blank", "   ", 5),
        ("silent", None, 5),
    )

    classified = classify_texts(reviews).toPandas().set_index("review_id")

    assert not {"blank", "silent"} & set(classified.index)
    assert list(classified.predicted[["shouted", "long"]]) == ["negative", "neutral"]
    assert (
        classified.split["unknown"] == "unscored" and classified.predicted.notna().all()
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    classified = classify_texts(create_reviews_df(spark))
    relabelled = classified.withColumn(
        "review_score", expr("if(split = 'test', 1, review_score)")
    )

    reclassified = classify_texts(relabelled.select(REVIEWS.names))

    columns = ("review_id", "split", "predicted")
    assert collect_sorted_rows(reclassified.select(*columns)) == collect_sorted_rows(
        classified.select(*columns)
    )


def test_texts_without_tokens_fall_back_to_majority_class(spark):
    punctuation_rows = [
        (f"r{length}", "!" * length, 5 if length % 5 else 1) for length in range(1, 40)
    ]

    classified = classify_texts(
        create_reviews_df(spark, *punctuation_rows, wordings={})
    )

    assert collect_sorted_rows(classified.select("predicted").distinct()) == [
        ("positive",)
    ]


def test_single_class_or_empty_training_set_yields_constant_prediction(spark):
    for text_by_score, expected in (({5: "good"}, "positive"), ({}, "neutral")):
        classified = classify_texts(
            create_reviews_df(spark, ("open", "hm", None), wordings=text_by_score)
        )

        assert collect_sorted_rows(classified.select("predicted").distinct()) == [
            (expected,)
        ]


def test_all_terms_are_used_regardless_of_vocabulary_size_or_partitioning(spark):
    review_id = col("id") % 1000
    words = transform(
        sequence(lit(1), lit(200)), lambda n: concat_ws("x", review_id, n)
    )
    # Each scored review has 399 terms unique to it. The unscored one with its ID has one of them.
    is_scored = col("id") < 1000
    reviews = spark.range(2000).select(
        review_id.alias("review_id"),
        when(is_scored, array_join(words, " "))
        .otherwise(words[0])
        .alias("review_text"),
        when(is_scored, 1 + review_id % 2 * 4).alias("review_score"),
    )

    first_run, second_run = (
        collect_sorted_rows(
            classify_texts(reviews.repartition(n)).select(
                "review_id", "split", "predicted"
            )
        )
        for n in (2, 5)
    )

    train_ids = {review_id for review_id, split, _ in first_run if split == "train"}
    assert first_run == second_run and len(train_ids) * 399 > 2**18
    assert all(
        predicted == ("negative", "positive")[n % 2]
        for n, _, predicted in first_run
        if n in train_ids
    )
