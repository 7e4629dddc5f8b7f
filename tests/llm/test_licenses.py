"""Tests for detecting verbatim and reworded license notices."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from cartmood.llm.licenses import Template, find_licenses, word_count
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows

BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)


def test_reworded_notices_are_merged_across_diagonals_and_verified(spark):
    texts = [
        f"one two {BSD}",
        BSD.replace("binary forms", "compiled binary forms").replace(" that", "")
        + " more words",
        "Redistribution and use in source form is not allowed",
        " ".join(BSD.split()[10:] + BSD.split()[:10]),
        "the GNU General Public License, version 2, or the GNU General Public License version 3",
    ]

    matches_df = find_licenses(documents(spark, enumerate(texts)))

    assert collect_sorted_rows(
        matches_df.select(
            "document.doc_id", "label", "start", "end", matches_df.score == 1
        )
    ) == [
        (0, "bsd", 2, 23, True),
        (1, "bsd", 0, 21, False),
        (4, "gpl-2", 1, 7, True),
        (4, "gpl-3", 9, 15, True),
    ]


def test_word_count_splits_on_character_class_without_ranges(spark, capsys):
    chars = [*map(chr, range(300)), "\u2028", "茶", "🙂"]
    expected = {
        f"a{char}b": 2 if char.isascii() and not char.isalnum() else 1 for char in chars
    }
    expected |= {"": 0, " ?! ": 0, " a,  b. ": 2, None: None}
    docs = documents(spark, enumerate(expected)).repartition(2)

    counts_df = docs.select("text", word_count(col("text")))

    assert dict(counts_df.collect()) == expected
    counts_df.explain()
    assert not re.search(r"\\x\w\w-\\x\w\w", capsys.readouterr().out)


def test_builtin_lower_is_used_only_for_ascii_text(spark, capsys):
    kelvin = "\N{KELVIN SIGN}"
    texts = [
        "KEEP IT FREE",
        "É KEEP IT FREE",
        f"{kelvin}EEP IT FREE",
        "USO é LIVRE",
        "USO É LIVRE",
    ]
    docs = documents(spark, enumerate([*texts, "", None])).repartition(2)

    matches_df = find_licenses(
        docs, [Template("en", "Keep it free"), Template("pt", "Uso é livre")]
    )

    notices = collect_sorted_rows(
        matches_df.select("document.doc_id", "label", "start", "score")
    )
    assert notices == [(0, "en", 0, 1.0), (1, "en", 1, 1.0), (3, "pt", 0, 1.0)]
    matches_df.explain()
    assert "THEN lower(" in capsys.readouterr().out


def test_rejects_template_with_fewer_than_three_words(spark):
    with pytest.raises(ValueError, match="fewer than 3"):
        find_licenses(documents(spark, []), [Template("mit", "MIT license")])
