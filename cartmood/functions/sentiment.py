"""Expressions that map review scores to sentiments and sentiments to labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count_if, lit, when

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
UNSCORED = "unscored"
SENTIMENTS = (POSITIVE, NEUTRAL, NEGATIVE)

# Sentiment thresholds on the five-star scale.
LOWEST_POSITIVE_SCORE = 4
HIGHEST_NEGATIVE_SCORE = 2

# Cost of misclassifying a negative review relative to misclassifying a positive one.
NEGATIVE_WEIGHT = 2.5


def binary_sentiment(score: Column) -> Column:
    """Map a score to positive or negative. Null is negative, as it does not imply satisfaction."""
    return when(score >= LOWEST_POSITIVE_SCORE, POSITIVE).otherwise(NEGATIVE)


def three_way_sentiment(score: Column) -> Column:
    """Map a score to positive, neutral or negative, preserving nulls."""
    return (
        when(score >= LOWEST_POSITIVE_SCORE, POSITIVE)
        .when(score <= HIGHEST_NEGATIVE_SCORE, NEGATIVE)
        .when(score.isNotNull(), NEUTRAL)
    )


def sentiment_counts(score: Column) -> list[Column]:
    """Return aggregate expressions that count positive, neutral, negative and unscored rows."""
    sentiment = coalesce(three_way_sentiment(score), lit(UNSCORED))
    return [
        count_if(sentiment == name).alias(f"{name}_count")
        for name in (*SENTIMENTS, UNSCORED)
    ]


def sentiment_to_label(sentiment: Column) -> Column:
    """Return 1.0 for positive, 0.0 for negative and null otherwise."""
    return when(sentiment == POSITIVE, 1.0).when(sentiment == NEGATIVE, 0.0)


def class_weight(label: Column, negative_weight: float = NEGATIVE_WEIGHT) -> Column:
    """Return a row's training weight: ``negative_weight`` for label 0, otherwise 1.0."""
    return when(label == 0, float(negative_weight)).otherwise(1.0)
