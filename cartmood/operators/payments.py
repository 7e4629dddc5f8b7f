"""Order-level payment aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from cartmood.functions.amounts import sum_amounts
from cartmood.functions.names import join_sorted_names
from cartmood.operators.name_sets import choose_set_encoding


def build_payment_features(payments: DataFrame) -> DataFrame:
    """Aggregate payment types, maximum instalments and total paid per order. Supports streaming."""
    set_encoding = choose_set_encoding(payments, "payment_type", grouped=payments)
    return (
        payments.groupBy("order_id")
        .agg(
            set_encoding.gather(col("payment_type")).alias("types"),
            F.max("payment_installments").alias("max_installments"),
            sum_amounts(col("payment_value")).alias("order_payment"),
        )
        .withColumn("types", set_encoding.members(col("types")))
        .select(
            "order_id",
            join_sorted_names(col("types")).alias("payment_type"),
            "max_installments",
            # Use the set size to avoid the extra shuffle of a distinct count.
            size("types").cast("bigint").alias("unique_payment_type"),
            "order_payment",
        )
    )
