"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Every stage except the last preserves its input columns. Run as a script to write the sequences:

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from cartmood.llm.decontamination import drop_contaminated
from cartmood.llm.language import filter_known_languages, train_language_model
from cartmood.llm.near_duplicates import drop_near_duplicates
from cartmood.llm.packing import assemble_sequences, pack_documents
from cartmood.llm.secret_scan import mask_secrets
from cartmood.llm.tables import read_benchmark, read_documents
from cartmood.llm.tasks import checkpoint_to_scratch
from cartmood.llm.tokenizer import ByteLevelTokenizer
from cartmood.session import get_session
from cartmood.sources.exports import overwrite


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match none of the languages in the ``lang`` column.

    Each row is classified by its text alone, since its own label may be null or wrong.
    """
    return filter_known_languages(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest document ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``. All rows are kept and null texts are unchanged."""
    return mask_secrets(docs).withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into chunks that pack into full sequences."""
    return pack_documents(docs, ByteLevelTokenizer.from_file())


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a corpus folder and save its sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="where the sequences are saved")
    args = parser.parse_args()
    overwrite(assemble_sequences(run(get_session(), args.corpus_dir)), args.output_dir)


if __name__ == "__main__":
    main()
