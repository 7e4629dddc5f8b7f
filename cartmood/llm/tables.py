"""Readers for the input tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmood.sources import storage


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(storage.join(data_dir, "documents.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items to exclude from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(storage.join(data_dir, "benchmark.parquet"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(storage.join(data_dir, "pages.parquet"))
