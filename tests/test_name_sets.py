"""Test the bitset and array encodings of per-group name sets against Python sets."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, lit, sort_array, unhex

from cartmood.operators.frames import create_small_df
from cartmood.operators.name_sets import (
    MAX_NAMES,
    WORD_BITS,
    ArraySets,
    BitSets,
    choose_set_encoding,
)
from tests.awkward_shop import EDGE_CASE_STRINGS

ROWS = "team int, part int, name string"


def make_memberships(name_count: int) -> list[tuple]:
    """Build one team with all names, one with none, and one per name with up to three others."""
    rng = Random(name_count)
    names = list(dict.fromkeys([*EDGE_CASE_STRINGS, *map(str, range(name_count))]))[
        :name_count
    ]
    teams = [names, [None], *([name, None, *rng.choices(names, k=3)] for name in names)]
    teams[2::2] = [team[:2] for team in teams[2::2]]
    return [
        (i, rng.randrange(3), name) for i, team in enumerate(teams) for name in team * 2
    ]


@pytest.mark.parametrize(
    "name_count, kind",
    [
        (0, ArraySets),
        (1, BitSets),
        (WORD_BITS, BitSets),
        (WORD_BITS + 1, BitSets),
        (MAX_NAMES, BitSets),
        (MAX_NAMES + 1, ArraySets),
    ],
)
def test_gather_and_merge_return_distinct_names_per_group(
    large_scale, name_count, kind
):
    rows = make_memberships(name_count)
    df = create_small_df(large_scale, rows, ROWS)

    encoding = choose_set_encoding(df, "name", grouped=df)
    partial_sets = df.groupBy("team", "part").agg(
        encoding.gather(col("name")).alias("names")
    )
    merged = partial_sets.groupBy("team").agg(
        encoding.merge(col("names")).alias("names")
    )
    actual = dict(
        merged.select("team", sort_array(encoding.members(col("names")))).collect()
    )

    assert isinstance(encoding, kind)
    expected = {}
    for team, _, name in rows:
        expected.setdefault(team, set()).add(name)
    assert actual == {team: sorted(names - {None}) for team, names in expected.items()}


def test_small_and_streaming_inputs_use_array_encoding(spark, large_scale, tmp_path):
    small_df = create_small_df(spark, make_memberships(5), ROWS)
    stream_df = large_scale.readStream.schema(ROWS).parquet(str(tmp_path))

    assert choose_set_encoding(small_df, "name", grouped=small_df) == ArraySets()
    assert choose_set_encoding(stream_df, "name", grouped=stream_df) == ArraySets()


def test_invalid_utf8_names_use_array_encoding(large_scale):
    # Synthetic value: the byte 0xFF never occurs in valid UTF-8.
    df = large_scale.range(3).select(unhex(lit("41FF")).cast("string").alias("name"))

    assert choose_set_encoding(df, "name", grouped=df) == ArraySets()


def test_bitset_encoding_raises_on_unknown_name(spark):
    df = create_small_df(spark, [(1, 1, "card"), (1, 1, "wallet")], ROWS)

    with pytest.raises(Exception, match="input changed"):
        df.agg(BitSets(("card",)).gather(col("name"))).collect()
