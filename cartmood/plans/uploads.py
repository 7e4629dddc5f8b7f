"""Jobs for validating and importing uploaded CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cartmood.concurrency import map_concurrently, run_concurrently
from cartmood.operators import uploads
from cartmood.operators.reviews import classify_reviews
from cartmood.plans.basetables import TRAINING_FOLDER, save_basetable
from cartmood.sources import storage
from cartmood.sources.exports import export, overwrite, read_export
from cartmood.sources.schemas import SHOP_TABLES, TRAINING_BASETABLE
from cartmood.sources.tables import Shop, read_table, read_upload_files
from cartmood.sources.workspace import materialize, resolve_output_folder

QUARANTINE = "quarantine"


def get_quarantine_tables(validated_df: DataFrame) -> dict[str, DataFrame]:
    """Return the invalid lines and rejected files, keyed by output table name."""
    return {
        QUARANTINE: uploads.get_invalid_lines(validated_df),
        "refused_files": uploads.refused_files(validated_df),
    }


def build_import_tables(validated_df: DataFrame) -> dict[str, DataFrame]:
    """Return the five typed tables and the quarantine tables, keyed by output table name."""
    return {
        **{name: uploads.good_rows(validated_df, name) for name in SHOP_TABLES},
        **get_quarantine_tables(validated_df),
    }


def table_path(import_dir: str, name: str, *partition: str) -> str:
    """Return an imported table's path. Other jobs can use ``import_dir`` as their data folder."""
    return storage.join(import_dir, f"{name}.parquet", *partition)


def save_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    *partition: str,
) -> None:
    """Overwrite each table, or one partition of each, so that reruns are idempotent."""

    def save_table(name: str) -> None:
        overwrite(tables[name], table_path(output_dir, name, *partition))

    map_concurrently(spark, save_table, tables)


def collect_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV files into the uploads table read by the import jobs, and list them.

    Each file must be in a subfolder named after its target table, such as
    ``order_items/monday.csv``. The output folder can then be used as the import's data folder.
    """
    path = table_path(resolve_output_folder(spark, output_dir), "csv_uploads")
    overwrite(read_upload_files(spark, data_dir), path)
    return spark.read.parquet(path).drop("csv_text")


def scan_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of each uploaded file into raw string fields for inspection.

    Values are not trimmed or cast. Lines with invalid quoting have null ``fields``.
    """
    return uploads.parse_raw_fields(read_table(spark, data_dir, "csv_uploads"))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and extra columns in each uploaded file's header.

    Matching ignores case and column order. Any problem other than an extra column rejects the file.
    """
    return uploads.find_header_errors(read_table(spark, data_dir, "csv_uploads"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each uploaded file from all of its values.

    Picks the narrowest of int, bigint, double, timestamp and string that fits every value.
    """
    return uploads.infer_types(read_table(spark, data_dir, "csv_uploads"))


def csv_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lines with invalid quoting, a wrong field count or a type mismatch."""
    path = table_path(resolve_output_folder(spark, output_dir), QUARANTINE)
    invalid_df = uploads.get_invalid_lines(
        uploads.validate_lines(read_table(spark, data_dir, "csv_uploads"))
    )
    overwrite(invalid_df, path)
    return spark.read.schema(invalid_df.schema).parquet(path)


def import_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the uploaded files into five typed tables, and report on each file.

    Files with invalid headers are rejected and invalid lines are quarantined, without failing the
    import. The output folder can be used as the data folder for the other jobs.
    """
    validated_df = materialize(
        uploads.validate_lines(read_table(spark, data_dir, "csv_uploads"))
    )
    save_tables(
        spark,
        build_import_tables(validated_df),
        resolve_output_folder(spark, output_dir),
    )
    return uploads.file_report(validated_df).drop("received_at")


def basetable_from_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the training base table from CSV uploads, quarantining invalid input."""
    output_dir = resolve_output_folder(spark, output_dir)
    basetable_dir = storage.join(output_dir, TRAINING_FOLDER)
    validated_df = materialize(
        uploads.validate_lines(read_table(spark, data_dir, "csv_uploads"))
    )
    shop = Shop(*(uploads.good_rows(validated_df, name) for name in SHOP_TABLES))
    run_concurrently(
        spark,
        lambda: save_basetable(shop, basetable_dir),
        lambda: save_tables(spark, get_quarantine_tables(validated_df), output_dir),
    )
    return read_export(spark, basetable_dir, TRAINING_BASETABLE)


def analyze_review_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Import the review files, classify each review, and export the rows and sentiment counts."""
    output_dir = resolve_output_folder(spark, output_dir)
    uploads_df = read_table(spark, data_dir, "csv_uploads")
    validated_df = materialize(
        uploads.validate_lines(
            uploads_df.filter(uploads_df.target_table == "order_reviews")
        )
    )
    reviews = uploads.good_rows(validated_df, "order_reviews", "upload_id", "line_no")
    classified_df = classify_reviews(
        reviews.drop("review_creation_date", "review_answer_timestamp")
    )
    counts = classified_df.groupBy("sentiment").agg(count("*").alias("review_count"))
    run_concurrently(
        spark,
        lambda: export(
            classified_df, storage.join(output_dir, "classed_reviews"), file_format
        ),
        lambda: export(
            counts, storage.join(output_dir, "sentiment_counts"), file_format
        ),
        lambda: save_tables(spark, get_quarantine_tables(validated_df), output_dir),
    )
    return classified_df
