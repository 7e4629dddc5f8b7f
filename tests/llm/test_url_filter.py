"""Test the URL rule trie against a brute-force scan of all rules. All URLs are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from cartmood.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie
from tests.llm.brute_force import url_decision
from tests.llm.support import write_corpus

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("/x1", max_size=4).map("/".__add__)
RULES = st.lists(
    st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), min_size=10
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(RULES, HOSTS, PATHS)
def test_longest_match_wins_and_ties_resolve_to_block(rules, host, path):
    rule = RuleTrie(rules).longest_match(host, path) or Rule(ALLOW, "")

    _, _, expected_name, expected_verdict = url_decision(f"x://{host}{path}", rules)
    assert (len(rule.name), rule.verdict) == (
        len(expected_name or ""),
        expected_verdict,
    )


@pytest.mark.parametrize(
    "rule", [Rule("maybe", "org"), Rule(BLOCK, "a/b"), Rule(BLOCK, "a", "b")]
)
def test_rejects_malformed_rule(rule):
    with pytest.raises(ValueError, match="not a valid rule"):
        RuleTrie([rule])
