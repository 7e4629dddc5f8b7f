"""Detect license notices by diagonal voting, using only DataFrame functions.

Every word trigram of a text is hashed and joined to its positions in the templates. A hit at word
``p`` of the text and word ``q`` of the template votes for the diagonal ``p - q``, the position at
which the notice would start. An exact match puts all its votes on one diagonal. Inserted or
deleted words shift later votes to a neighbouring diagonal, so nearby diagonals are merged. Each
span with enough votes is then verified against the template's text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    flatten,
    get,
    greatest,
    lag,
    least,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from cartmood.llm.columns import select_keyed_texts
from cartmood.operators.frames import create_small_df, with_costly_column

NGRAM_WORDS = 3

# Templates are broadcast, so their total length is limited.
MAX_TEMPLATE_CHARS = 2**20

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed singly:
# Java regex uses a lookup table for single characters but tests ranges in turn, which is far slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class Template:
    """A license label and the notice text that identifies it, at least three words long."""

    label: str
    wording: str

    @property
    def words(self) -> list[str]:
        lowered = self.wording.translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        return re.findall(_WORD, lowered)


# The shortest phrases that unambiguously identify a license.
KEY_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Standard notices and opening lines of common licenses.
NOTICES = (
    Template("agpl-3", "GNU Affero General Public License, version 3"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution 4.0 International License"),
    Template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    Template("cc-by-sa", "CC BY-SA"),
    Template(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"
    ),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
    ),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def word_count(text: Column) -> Column:
    """Count words using the same tokenization as the positions from ``find_licenses``."""
    return regexp_count(text, lit(_WORD))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = KEY_PHRASES + NOTICES,
    min_score: float = 0.8,
    min_votes: float = 0.5,
    drift: int = 4,
) -> DataFrame:
    """Return one row per license notice found.

    The columns are ``document``, ``label``, ``wording``, ``start``, ``end`` and ``score``.
    Positions are zero-based word offsets, and ``end`` is exclusive. Only A-Z are lowercased. A
    span must match at least a ``min_votes`` fraction of its template's trigrams, on diagonals at
    most ``drift`` apart. Its score is one minus its edit distance to the template, normalized by
    the length of the longer string.

    Every exact match is reported with a score of 1, even if it overlaps others. An inexact span
    is dropped if it overlaps a higher-scoring one, and ties are all kept. Null and empty texts
    produce no rows, and the notices of a duplicated document are reported once.
    """
    templates_df, positions_df = _build_template_tables(docs.sparkSession, templates)
    diagonals = _count_diagonal_votes(select_keyed_texts(docs), positions_df, drift)
    spans = _merge_nearby_diagonals(diagonals, drift).filter(
        col("votes") >= min_votes * _max_votes()
    )
    verified = _verify_spans(spans.join(broadcast(templates_df), "template"), drift)
    return _resolve_overlaps(verified.filter(col("score") >= min_score))


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, DataFrame]:
    """Build lookup tables of the distinct templates and of their trigram positions."""
    if sum(len(template.wording) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates may hold at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    template_rows, position_rows = [], []
    for template_id, template in enumerate(dict.fromkeys(templates)):
        words = template.words
        if len(words) < NGRAM_WORDS:
            raise ValueError(f"{template.wording!r} has fewer than {NGRAM_WORDS} words")
        template_rows.append(
            (template_id, template.label, template.wording, " ".join(words))
        )
        position_rows += [
            (
                template_id,
                len(words),
                i,
                words[i - 1] if i else None,
                words[i : i + NGRAM_WORDS],
            )
            for i in range(len(words) - NGRAM_WORDS + 1)
        ]
    position_schema = (
        "template int, length int, place int, word_before string, gram array<string>"
    )
    return (
        create_small_df(
            spark,
            template_rows,
            "template int, label string, wording string, expected string",
        ),
        create_small_df(spark, position_rows, position_schema).withColumn(
            "gram", _ngram_hash_at(col("gram"), lit(0))
        ),
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much cheaper, but would also change non-ASCII letters."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def _ngram_hash_at(words: Column, position: Column) -> Column:
    return xxhash64(*(get(words, position + offset) for offset in range(NGRAM_WORDS)))


def _max_votes() -> Column:
    return col("length") - (NGRAM_WORDS - 1)


def _context_start(drift: int) -> Column:
    return greatest(col("diagonal") - drift, lit(0))


def _count_diagonal_votes(
    texts: DataFrame, positions_df: DataFrame, drift: int
) -> DataFrame:
    """Aggregate trigram hits per diagonal, keeping the context words to avoid a second scan."""
    lowered = _lower_ascii(col("text"))
    words, position = col("words"), col("at")
    ngrams = (
        with_costly_column(texts, "words", regexp_extract_all(lowered, lit(_WORD), 0))
        .select("document", "words", posexplode(words).alias("at", "word"))
        .withColumn("gram", _ngram_hash_at(words, position))
    )
    continues_run = coalesce(get(words, position - 1) == col("word_before"), lit(False))
    context = F.slice(words, _context_start(drift) + 1, col("length") + 2 * drift)
    return (
        ngrams.join(broadcast(positions_df), "gram")
        .withColumn("diagonal", position - col("place"))
        .withColumn("context", explode(array(when(~continues_run, context))))
        .groupBy("document", "template", "length", "diagonal")
        .agg(
            collect_set("place").alias("places"),
            F.min(position).alias("start"),
            (F.max(position) + NGRAM_WORDS).alias("end"),
            first("context", ignorenulls=True).alias("context"),
        )
    )


def _merge_nearby_diagonals(diagonals: DataFrame, drift: int) -> DataFrame:
    """Merge nearby diagonals into one row per band. A fully matched diagonal is its own band."""
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    is_full_match = size("places") == _max_votes()
    continues_band = (
        (col("diagonal") - lag("diagonal").over(window) <= drift)
        & ~is_full_match
        & ~lag(is_full_match).over(window)
    )
    best_diagonal = F.max(struct(size("places"), "diagonal", "context"))
    return (
        diagonals.repartition("document")
        .withColumn("opens", when(continues_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(window))
        .groupBy("document", "template", "length", "band")
        .agg(
            size(array_distinct(flatten(collect_set("places")))).alias("votes"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            best_diagonal["diagonal"].alias("diagonal"),
            best_diagonal["context"].alias("context"),
        )
    )


def _verify_spans(spans: DataFrame, drift: int) -> DataFrame:
    """Score each span's text against its template, which also rules out hash collisions."""
    context_start = _context_start(drift)
    start = greatest("start", context_start)
    end = least("end", context_start + size("context"))
    span_text = array_join(
        F.slice("context", start - context_start + 1, end - start), " "
    )
    edits = when(span_text == col("expected"), 0).otherwise(
        levenshtein(span_text, "expected")
    )
    score = 1 - edits / greatest(length(span_text), length("expected"))
    return with_costly_column(spans, "score", score).select(
        "document", "label", "wording", start.alias("start"), end.alias("end"), "score"
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("document").orderBy("start", "end", "label", "wording")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", when(col("start") < prev_max_end, 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(window))
        .withColumn(
            "best", F.max("score").over(Window.partitionBy("document", "passage"))
        )
        .filter(col("score") == col("best"))
        .select(*spans.columns)
    )
