"""Product catalogue cleaning and aggregation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartmood.operators.name_sets import NameSets

DIMENSION_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")

# Carriers bill this many cubic centimetres as one kilogram.
CUBIC_CM_PER_KG = 5000


def volumetric_weight() -> Column:
    """Return the package's volumetric weight in kilograms as an exact decimal."""
    length, height, width = (
        col(dimension).cast("decimal(10,0)") for dimension in DIMENSION_COLUMNS
    )
    return F.round(length * height * width * lit(1 / Decimal(CUBIC_CM_PER_KG)), 2)


def clean_products(products: DataFrame) -> DataFrame:
    """Drop exact duplicates and all-null rows, and replace dimensions with volumetric weight.

    Rows that share a product ID but differ in other columns are all kept.
    """
    return (
        products.distinct()
        .withColumn("volumetric_weight", volumetric_weight().cast("double"))
        .drop(*DIMENSION_COLUMNS)
        .dropna(how="all")
    )


def aggregate_product_totals(products: DataFrame, set_encoding: NameSets) -> DataFrame:
    """Aggregate the distinct catalogue rows into one row per product ID.

    A sold item counts once per distinct version of its product. Pre-aggregating means each item
    joins to a single row, which avoids join fan-out for best sellers with many versions.
    """
    return (
        products.filter(col("product_id").isNotNull())
        .distinct()
        .groupBy("product_id")
        .agg(
            count("*").alias("versions"),
            F.sum("product_name_lenght").alias("name_length"),
            count("product_name_lenght").alias("names"),
            F.sum("product_description_lenght").alias("description_length"),
            count("product_description_lenght").alias("descriptions"),
            F.sum("product_photos_qty").alias("photos"),
            F.sum("product_weight_g").alias("weight_g"),
            F.sum((volumetric_weight() * 100).cast("double")).alias(
                "volumetric_hundredths"
            ),
            set_encoding.gather(col("product_category_name")).alias("category_set"),
        )
    )


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return the distinct product ID and category pairs. The category may be null."""
    return products.select("product_id", "product_category_name").distinct()
