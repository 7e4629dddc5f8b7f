"""Sentiment classification from review text, including reviews that have no score."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    trim,
    try_divide,
    unhex,
    when,
)

from cartmood.functions.draws import SEED, weighted_choice
from cartmood.functions.sentiment import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    SENTIMENTS,
    UNSCORED,
)
from cartmood.functions.statistics import chi_square_term, deterministic_sum
from cartmood.learning.rows import TEST, TRAIN
from cartmood.operators.reviews import classify_reviews
from cartmood.operators.skew import skew_aware_join
from cartmood.sources.workspace import materialize

SPLIT_PERCENTS = {TRAIN: 70, TEST: 30}

# A word in any script, or a single symbol such as an emoji.
_TOKEN = r"[\p{L}\p{M}\p{N}']+|\p{So}"


def prepare_text_reviews(reviews_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Label reviews that have a comment by score, assigning identical texts to the same split."""
    text = col("review_text")
    split = when(col("sentiment").isNull(), UNSCORED).otherwise(
        weighted_choice(text, SPLIT_PERCENTS, seed)
    )
    return classify_reviews(reviews_df.filter(trim(text) != "")).withColumn(
        "split", split
    )


def classify_texts(reviews_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Fit on the train split and add ``predicted`` to every review that has a comment.

    The model is naive Bayes over each text's distinct unigrams and bigrams; bigrams distinguish
    "not good" from "good". The term counts are joined to the terms, so the full vocabulary is used
    without collecting it to the driver. With no training data, every text is classified as neutral.
    """
    comments_df = prepare_text_reviews(reviews_df, seed)
    keyed_df = comments_df.withColumn("text_key", unhex(sha2("review_text", 256)))
    is_train = col("split") == TRAIN
    texts_df = materialize(
        keyed_df.groupBy("text_key", "review_text")
        .agg(
            *(count_if(is_train & (col("sentiment") == s)).alias(s) for s in SENTIMENTS)
        )
        .select("text_key", *SENTIMENTS, _words().alias("words"))
    )
    terms_df = texts_df.select(
        "text_key", *SENTIMENTS, explode(_extract_terms(col("words"))).alias("term")
    )
    pred_df = materialize(
        _predict_sentiment(terms_df.select("text_key", "term"), _count_terms(terms_df))
    )
    return skew_aware_join(keyed_df, pred_df, "text_key", "left").select(
        *comments_df.columns, coalesce("predicted", lit(NEUTRAL)).alias("predicted")
    )


def top_negative_words(reviews_df: DataFrame, top_n: int) -> DataFrame:
    """Return words more frequent in negative than positive comments, by descending chi-square.

    Each word is counted once per comment, so long comments carry no more weight than short ones.
    """
    comments_df = prepare_text_reviews(reviews_df).filter(
        col("sentiment").isin(POSITIVE, NEGATIVE)
    )
    count_aggs = [
        count_if(col("sentiment") == s).alias(s) for s in (POSITIVE, NEGATIVE)
    ]
    total_positive, total_negative = map(lit, comments_df.agg(*count_aggs).first())
    words = array_distinct(_words())

    positive = col(POSITIVE)
    negative = col(NEGATIVE)
    chi2_with_word = chi_square_term(positive, negative, total_positive, total_negative)
    chi2_without_word = chi_square_term(
        total_positive - positive,
        total_negative - negative,
        total_positive,
        total_negative,
    )
    return (
        comments_df.select("sentiment", explode(words).alias("word"))
        .groupBy("word")
        .agg(*count_aggs)
        .filter(
            try_divide(negative, total_negative) > try_divide(positive, total_positive)
        )
        .select(
            "word",
            negative.alias("negative_count"),
            positive.alias("positive_count"),
            F.round(chi2_with_word + chi2_without_word, 6).alias("statistic"),
        )
        .orderBy(desc("statistic"), "word")
        .limit(top_n)
    )


def _words() -> Column:
    return regexp_extract_all(lower("review_text"), lit(_TOKEN), 0)


def _extract_terms(words: Column) -> Column:
    """Return a text's distinct unigrams and bigrams, plus an empty term shared by all texts."""
    bigrams = transform(
        words, lambda word, i: concat(get(words, i - 1), lit(" "), word)
    )
    return array_distinct(concat(lit([""]), words, array_compact(bigrams)))


def _count_terms(terms_df: DataFrame) -> DataFrame:
    """Count the training rows that contain each term, per sentiment."""
    train_df = terms_df.filter(sum(map(col, SENTIMENTS)) > 0)
    return materialize(
        train_df.groupBy("term").agg(*(F.sum(s).alias(s) for s in SENTIMENTS))
    )


def _predict_sentiment(terms_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Predict each text's sentiment from its in-vocabulary terms, with add-one smoothing."""
    aggs = (array(F.sum(when(col("term") == "", col(s))), F.sum(s)) for s in SENTIMENTS)
    vocab_size, *class_totals = counts_df.agg(count("*"), *aggs).first()

    def log_score(sentiment: str, doc_count: int, term_count: int) -> Column:
        if not doc_count:
            return lit(-math.inf)
        likelihood = (col(sentiment) + 1) / (term_count + vocab_size)
        return deterministic_sum(log(likelihood)) + math.log(doc_count)

    scores = (
        struct(log_score(s, *totals).alias("evidence"), lit(s).alias("sentiment"))
        for s, totals in zip(SENTIMENTS, class_totals)
    )
    matched_df = skew_aware_join(terms_df, counts_df, "term")
    return matched_df.groupBy("text_key").agg(
        greatest(*scores)["sentiment"].alias("predicted")
    )
