"""Prepare training data from the base table: features, labels, splits and class weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType

from cartmood.functions.draws import SEED, weighted_choice
from cartmood.functions.names import join_sorted_names, quoted, sql_string_literal
from cartmood.functions.sentiment import (
    NEGATIVE_WEIGHT,
    class_weight,
    sentiment_to_label,
)
from cartmood.sources.schemas import SCORING_BASETABLE

FEATURES = tuple(name for name in SCORING_BASETABLE.names if name != "order_id")
CATEGORICAL_FEATURES = ("order_status", "categories", "payment_type")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

# Columns added during training and scoring.
_RESERVED_NAMES = {
    "label",
    "split",
    "features",
    "scorable",
    "probability",
    "prediction",
}

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLIT_PERCENTS = {TRAIN: 70, VALIDATION: 15, TEST: 15}


@dataclass(frozen=True)
class Features:
    """A table's ordered feature columns (``names``) and the categorical subset (``texts``)."""

    names: tuple[str, ...] = FEATURES
    texts: tuple[str, ...] = CATEGORICAL_FEATURES

    @classmethod
    def of(cls, df: DataFrame) -> Features:
        """Return the standard features plus any extra order columns between the first two."""
        first_idx, second_idx = map(df.columns.index, FEATURES[:2])
        extras = [
            name
            for name in df.columns[first_idx + 1 : second_idx]
            if name not in FEATURES
        ]
        if conflicts := _RESERVED_NAMES.intersection(map(str.lower, extras)):
            raise ValueError(f"rename the order columns {', '.join(sorted(conflicts))}")
        names = (FEATURES[0], *extras, *FEATURES[1:])
        return cls(names, tuple(name for name in names if _is_string_column(df, name)))

    @property
    def numbers(self) -> tuple[str, ...]:
        """The names of the numeric features."""
        return tuple(name for name in self.names if name not in self.texts)

    def lacks(self, name: str) -> Column:
        """Return whether the feature is missing (null or an empty string)."""
        return expr(self._lacks_sql(name))

    def all_given(self) -> Column:
        """Return whether the row has no missing features, as the model requires."""
        return ~expr(" OR ".join(map(self._lacks_sql, self.names)))

    def _lacks_sql(self, name: str) -> str:
        null_check = f"{quoted(name)} IS NULL"
        return (
            f"{null_check} OR {quoted(name)} = ''" if name in self.texts else null_check
        )


def is_trainable(basetable: DataFrame) -> Column:
    """Return whether a base table row has all features and a label."""
    return (
        Features.of(basetable).all_given()
        & sentiment_to_label(col("review")).isNotNull()
    )


def get_labelled_rows(basetable: DataFrame, *extra_columns: str) -> DataFrame:
    """Return trainable rows with the review encoded as ``label``, plus any ``extra_columns``."""
    features = map(quoted, Features.of(basetable).names)
    return basetable.filter(is_trainable(basetable)).select(
        "order_id",
        *features,
        sentiment_to_label(col("review")).alias("label"),
        *extra_columns,
    )


def get_skipped_rows(basetable: DataFrame) -> DataFrame:
    """Return the incomplete rows with the names and count of their missing features."""
    features = Features.of(basetable)
    missing = array_compact(
        array(*(when(features.lacks(n), n) for n in features.names))
    )
    return basetable.filter(~features.all_given()).select(
        "order_id",
        "review",
        join_sorted_names(missing).alias("lacking_features"),
        size(missing).alias("lacking_count"),
    )


def with_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split``, derived from the order id so an order's rows always get the same split."""
    return df.withColumn(
        "split", weighted_choice(col("order_id"), SPLIT_PERCENTS, seed)
    )


def filter_by_split(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return df.filter(col("split").isin(*splits))


def compute_class_balance(
    df: DataFrame, negative_weight: float = NEGATIVE_WEIGHT
) -> DataFrame:
    """Compute each label's row count and share, before and after class weighting."""
    weight = class_weight(col("label"), negative_weight)
    return (
        df.groupBy("label", weight.alias("class_weight"))
        .agg(count("*").alias("row_count"))
        .withColumn("weighted_rows", col("row_count") * col("class_weight"))
        .agg(
            collect_list(struct("*")).alias("both_labels"),
            F.sum("row_count").alias("all_rows"),
            F.sum("weighted_rows").alias("all_weight"),
        )
        .select(inline("both_labels"), "all_rows", "all_weight")
        .select(
            "label",
            "row_count",
            (col("row_count") / col("all_rows")).alias("share"),
            "class_weight",
            "weighted_rows",
            (col("weighted_rows") / col("all_weight")).alias("weighted_share"),
        )
    )


def unpivot_features(
    df: DataFrame, id_columns: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot to long format: ``feature`` with a numeric ``value`` or a categorical ``level``."""
    stack_args = (
        (
            f"{sql_string_literal(name)}, double(null), {quoted(name)}"
            if _is_string_column(df, name)
            else f"{sql_string_literal(name)}, double({quoted(name)}), string(null)"
        )
        for name in features
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(features)}, {', '.join(stack_args)}) AS (feature, value, level)",
    )


def value_counts(df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Count the rows for each value of each feature, in total and per label.

    Levels, chi-square scores, means, standard deviations, bins and single-feature curves are all
    derived from this table, so the labelled rows are scanned only once.
    """
    return (
        unpivot_features(df, ["label"], features or Features.of(df).names)
        .groupBy("feature", "value", "level")
        .agg(
            count("*").alias("row_count"),
            count_if(col("label") == 1).alias("positives"),
        )
        .withColumn("negatives", col("row_count") - col("positives"))
    )


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)
