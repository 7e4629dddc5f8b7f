"""Helpers for building small synthetic corpora."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartmood.operators.frames import create_small_df

SYLLABLES = {
    "en": ["th", "er", "ing", "ou", "wh", "ed", "sh", "ly"],
    "de": ["sch", "ung", "keit", "ü", "pf", "ei", "tz", "ß"],
    "ru": ["ст", "ов", "ни", "ка", "ый", "ла", "пр", "щ"],
}

# Column names the operators use internally. Input tables may have extra columns with these names.
CONFLICTING_COLUMN_NAMES = (
    "document row key start end score label words kept node root bucket ids text_hash "
    "secrets lang_pred held_out language fingerprint host path rule verdict count"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate synthetic words from the given language's syllables."""
    rng = Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_documents(
    first_id: int = 9000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null and empty values, a long text, a duplicate row and a duplicate ID."""
    texts = [
        None,
        "",
        " \t\n",
        "?!",
        "\x00 é 茶 🙂",
        generate_text(10**7, 20_000) + " " + "x" * 3000,
    ]
    duplicate_row = (first_id + 10, generate_text(10**6, 40))
    duplicate_id = first_id + 11
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_id, generate_text(10**6 + 1, 30)),
        (duplicate_id, generate_text(10**6 + 2, 30)),
        (None, generate_text(10**6 + 3, 30)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_small_df(spark, rows, "doc_id bigint, text string")


def write_corpus(corpus_dir: Path, docs=(), benchmark=(), pages=()) -> str:
    """Write the corpus tables, padding short rows with nulls and adding conflicting columns."""
    tables = {
        "documents": (docs, ["doc_id", "text", "lang", "source", "n_chars"]),
        "benchmark": (benchmark, ["item_id", "text"]),
        "pages": (pages, ["page_id", "url", "html"]),
    }
    for name, (rows, columns) in tables.items():
        names = [*columns, *CONFLICTING_COLUMN_NAMES]
        dtypes = [
            pa.int64() if n.endswith(("_id", "_chars")) else pa.string() for n in names
        ]
        records = [
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, "other") | dict(zip(columns, row))
            for row in rows
        ]
        table = pa.Table.from_pylist(records, pa.schema(zip(names, dtypes)))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
