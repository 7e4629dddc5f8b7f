"""Tests for the end-to-end corpus pipeline and properties shared by its operators."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cartmood.concurrency import map_concurrently
from cartmood.llm.fingerprints import fingerprint_documents
from cartmood.llm.licenses import find_licenses
from cartmood.llm.near_duplicates import group_near_duplicates
from cartmood.llm.packing import pack_documents
from cartmood.llm.repeats import remove_repeats
from cartmood.llm.secret_scan import find_secrets, mask_secrets
from cartmood.llm.tables import read_documents
from cartmood.llm.token_counts import count_tokens
from cartmood.llm.tokenizer import ByteLevelTokenizer
from tests.llm.brute_force import token_ids
from tests.llm.support import documents, generate_text, write_corpus
from tests.support import fail_each_task_once, collect_sorted_rows


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, monkeypatch
):
    benchmark_text = generate_text(50, 30)
    clean_rows = [(n, generate_text(n, 200), "en", "web", 0) for n in range(10)]
    clean_rows += [
        (10, generate_text(10, 20_000), "en"),
        (11, generate_text(11, 50)),
        (None, generate_text(12, 50), "en"),
    ]
    rejected_rows = [
        (20, None, "en"),
        (21, "12345 !!", "en"),
        (22, generate_text(22, 50, "ru")),
        (23, clean_rows[3][1] + " ering", "en"),
        (24, f"{generate_text(24, 50)} {benchmark_text}", "en"),
        clean_rows[4],
    ]
    # Dummy password for testing.
    secret_row = (30, f"{generate_text(30, 50)} password=made-up-value", "en")
    corpus_dir = write_corpus(
        tmp_path, [*rejected_rows, secret_row, *clean_rows], [(1, benchmark_text)]
    )
    stage_inputs = []

    def spy_on_stage(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, corpus_dir).sort("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )

    masked_text = secret_row[1].replace("made-up-value", "[SECRET]")
    assert tokens_by_doc == {
        row[0]: [*token_ids(row[1]), 0] for row in [*clean_rows, (30, masked_text)]
    }
    assert [docs.count() for docs in stage_inputs] == [20, 17, 15, 14, 14]
    assert all(
        docs.dtypes == read_documents(spark, corpus_dir).dtypes for docs in stage_inputs
    )
    assert stage_inputs[-1].where("doc_id = 30").first().n_chars == len(masked_text)


def test_task_retries_do_not_change_results(spark):
    docs = documents(
        spark, [(n, generate_text(n % 20, 100 + n)) for n in range(30)]
    ).repartition(3)
    tokenizer = ByteLevelTokenizer.from_file()
    operators = [
        group_near_duplicates,
        lambda df: remove_repeats(df).drop("removed"),
        lambda df: count_tokens(df, tokenizer),
        lambda df: pack_documents(df, tokenizer),
    ]

    def run_operators(df) -> list:
        return map_concurrently(
            spark, lambda operator: collect_sorted_rows(operator(df)), operators
        )

    assert run_operators(fail_each_task_once(docs)) == run_operators(docs)


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # Deliberately invalid UTF-8.
    docs = (
        spark.range(1).toDF("doc_id").withColumn("text", lit(b"a\xffb").cast("string"))
    )

    counts_df = count_tokens(docs, ByteLevelTokenizer.from_file())

    assert collect_sorted_rows(counts_df) == [(0, 5, len(token_ids("a\ufffdb")))]


@pytest.mark.parametrize(
    "operator", [find_licenses, fingerprint_documents, find_secrets, mask_secrets]
)
def test_native_operators_use_no_python_udfs_or_cross_joins(spark, operator, capsys):
    operator(documents(spark, [(1, "text")]).repartition(2)).explain()

    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
