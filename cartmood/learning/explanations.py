"""Explain an order's predicted risk by replacing one feature at a time with a reference value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc, col, expr, inline, lit, struct, when

from cartmood.functions.names import column
from cartmood.learning.forest import SentimentModel
from cartmood.learning.rows import value_counts
from cartmood.operators.ordering import with_running_totals
from cartmood.sources.workspace import materialize


def compute_reference_values(df: DataFrame) -> dict[str, float | str]:
    """Return each feature's lower median (numeric) or mode (categorical) over labelled rows."""
    count = col("row_count")
    offset = col("row_count_before")
    sort_order = [asc("value"), count.desc(), asc("level")]
    ranked_df = with_running_totals(
        value_counts(df), ["feature"], sort_order, ["row_count"]
    )
    position = when(
        col("level").isNull(), expr("(row_count_total - 1) DIV 2")
    ).otherwise(0)
    reference_rows = ranked_df.filter(
        position.between(offset, offset + count - 1)
    ).collect()
    return {
        row.feature: row.value if row.level is None else row.level
        for row in reference_rows
    }


def explain_risks(
    model: SentimentModel, basetable: DataFrame, reference: dict[str, float | str]
) -> DataFrame:
    """Return the row's ``risk`` and the feature's ``effect`` for each scorable row and feature.

    The effect is the decrease in risk when the feature is set to its reference value. Rows are
    rescored only where that substitution can change the prediction.
    """
    risk = 1 - col("probability")
    scored_df = model.score(basetable).filter("scorable")
    scored_df = materialize(
        scored_df.select("order_id", *map(column, reference), risk.alias("risk"))
    )
    feature_structs = (
        struct(lit(name).alias("feature"), (column(name) == value).alias("is_typical"))
        for name, value in reference.items()
    )
    exploded_df = scored_df.select("*", inline(array(*feature_structs)))

    feature = col("feature")
    needs_rescore = ~col("is_typical") & feature.isin(
        [s.feature for s in model.space.slots]
    )
    perturbed_df = exploded_df.filter(needs_rescore).withColumns(
        {c: when(feature == c, reference[c]).otherwise(column(c)) for c in reference}
    )
    output_columns = ("order_id", "feature", "is_typical", "risk")
    # Skip the sort: the perturbed copies of a row are similar and already adjacent.
    return (
        model.predict(perturbed_df, sort=False)
        .select(*output_columns, (col("risk") - risk).alias("effect"))
        .union(exploded_df.filter(~needs_rescore).select(*output_columns, lit(0.0)))
    )
