"""Weighted MinHash fingerprints (consistent weighted sampling) using only DataFrame functions.

A text is treated as a bag of lowercase words weighted by term frequency. Following Ioffe
("Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010), ``r`` and ``c`` are
drawn from Gamma(2, 1) and ``b`` from Uniform(0, 1) for every word, seeded by the word and the
sample index. A word with weight ``w`` has level ``t = floor(ln(w) / r + b)``, and the word that
minimizes ``ln(c) - r * (t - b + 1)`` is the sample. Two texts sample the same word and level with
probability ``sum(min(w, v)) / sum(max(w, v))``, their generalised Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    log,
    log1p,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartmood.llm.columns import sanitized_text
from cartmood.operators.frames import with_costly_column

SAMPLES = 64

# Hex digits stored per sample. Different samples collide with probability 1/65,536.
SAMPLE_DIGITS = 4

# Size of the quantile lookup table for Gamma variates. A lookup is much cheaper than a logarithm.
_QUANTILES = 2**14

_CODEGEN_MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"

_WORD = r"[\p{L}\p{M}\p{N}]+"


def fingerprint_documents(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Return the ``keep`` columns and the ``fingerprint`` of ``text`` for each input row.

    A fingerprint depends only on the text. All texts without words, including null and empty
    ones, share the same fingerprint. Term frequencies are computed within each row and partially
    aggregated map-side, so only the samples are shuffled.
    """
    # Without whole-stage codegen, the quantile tables would be copied into every term row.
    if samples + len(keep) + 2 > int(
        docs.sparkSession.conf.get(_CODEGEN_MAX_FIELDS_KEY)
    ):
        raise ValueError(
            f"so many samples and kept columns need a higher {_CODEGEN_MAX_FIELDS_KEY}"
        )
    terms = _weighted_terms(docs, keep)
    terms = terms.withColumns(_gamma_tables(docs.sparkSession))
    # The minimum value identifies the word and level that produced it, so use it as the sample.
    min_exprs = [
        expr(f"min({_sample_value_sql(sample_idx)})") for sample_idx in range(samples)
    ]
    sampled = terms.groupBy("kept", "text_hash").agg(
        array(*min_exprs).alias("samples"), count_if("is_first").alias("copies")
    )
    digits = transform(
        "samples", lambda value: F.right(_hex_hash(value), lit(SAMPLE_DIGITS))
    )
    return sampled.select(
        "kept",
        array_join(digits, "").alias("fingerprint"),
        explode(sequence(lit(1), "copies")),
    ).select("kept.*", "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    sample_pattern = lit(f".{{{SAMPLE_DIGITS}}}")
    left_samples, right_samples = (
        regexp_extract_all(col, sample_pattern, 0) for col in (left, right)
    )
    matches = array_remove(
        zip_with(left_samples, right_samples, lambda a, b: a == b), False
    )
    return size(matches) * SAMPLE_DIGITS / length(left)


def _weighted_terms(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per distinct word of a text by run-length encoding its sorted word hashes."""
    words = regexp_extract_all(lower(sanitized_text()), lit(_WORD), 0)
    hashes = F.col("hashes")
    run_ends = F.col("ends")
    rank = F.col("rank")
    df = docs.select(
        struct(*keep).alias("kept"), xxhash64("text").alias("text_hash"), "text"
    )
    df = with_costly_column(
        df, "hashes", sort_array(transform(words, lambda word: xxhash64(word)))
    )
    run_end_or_null = transform(
        hashes, lambda x, i: when(~x.eqNullSafe(get(hashes, i + 1)), i)
    )
    df = with_costly_column(df, "ends", array_compact(run_end_or_null))
    weight = F.col("end") - coalesce(get(run_ends, rank - 1), lit(-1))
    return df.select("*", posexplode_outer(run_ends).alias("rank", "end")).select(
        "kept",
        "text_hash",
        coalesce(get(hashes, "end"), lit(0)).alias("term"),
        coalesce(when(weight > 1, log(weight)), lit(0.0)).alias("log_weight"),
        coalesce(rank == 0, lit(True)).alias("is_first"),
    )


def _gamma_tables(spark: SparkSession) -> dict[str, Column]:
    """Return lookup tables of Gamma(2, 1) quantiles and their logarithms as scalar subqueries.

    The quantile at ``p`` is found by solving ``x - ln(1 + x) = -ln(1 - p)`` with Newton's method.
    """

    def compute_quantile(rank: Column) -> Column:
        target = -log1p(-(rank + 0.5) / _QUANTILES)
        return aggregate(
            sequence(lit(1), lit(5)),
            target + sqrt(2 * target),
            lambda x, _: x - (x - log1p(x) - target) * (1 + x) / x,
        )

    gamma = transform(sequence("id", lit(_QUANTILES - 1)), compute_quantile)
    tables = {"gamma": gamma, "log_gamma": transform(gamma, lambda x: log(x))}
    return {
        name: spark.range(0, 1, 1, 1).select(table).scalar()
        for name, table in tables.items()
    }


def _sample_value_sql(sample_idx: int) -> str:
    """Build the SQL for a term's value in one sample, deriving all three variates from one hash."""
    hash_sql = f"xxhash64(term ^ {sample_idx})"
    r = f"gamma[int({hash_sql} & {_QUANTILES - 1})]"
    log_c = f"log_gamma[int(shiftright({hash_sql}, 16) & {_QUANTILES - 1})]"
    b = f"(shiftrightunsigned({hash_sql}, 32) * {2.0**-32}D)"
    return f"{log_c} - {r} * (if(log_weight = 0, 0, floor(log_weight / {r} + {b})) - {b} + 1)"


def _hex_hash(value: Column) -> Column:
    return lpad(F.hex(xxhash64(value)), 16, "0")
