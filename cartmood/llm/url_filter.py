"""Allow or block URLs using a broadcast trie of rules.

A lookup traverses the URL's host labels from right to left, and the path segments under each
matching host. Its cost is therefore independent of the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
)

from cartmood.llm.tasks import make_text_udf

ALLOW, BLOCK = "allow", "block"

# The trie is broadcast, so the total length of its rules is limited.
MAX_RULE_CHARS = 2**24

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = re.compile(r"^.*@|\.?(:\d*)?\Z", re.DOTALL)
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)

# Reserved trie keys. Host labels and path segments never contain a slash, so they cannot collide.
_PATHS, _ENDINGS = "/paths", "/endings"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


class RuleTrie:
    """A nested-dictionary trie of rules, keyed by reversed host labels and then path segments."""

    def __init__(self, rules: Iterable[Rule]):
        self._root: dict = {}
        total_chars = 0
        for verdict, host, path in rules:
            total_chars += len(host) + len(path)
            if total_chars > MAX_RULE_CHARS:
                raise ValueError(
                    f"rules may hold at most {MAX_RULE_CHARS} characters in all"
                )
            if (
                verdict not in (ALLOW, BLOCK)
                or not host
                or "/" in host
                or path[:1] not in "/"
            ):
                raise ValueError(f"not a valid rule: {verdict} {host!r} {path!r}")
            self._add(Rule(verdict, host.translate(_LOWER_CASE), path))

    def longest_match(self, host: str, path: str) -> Rule | None:
        """Return the matching rule with the longest name, preferring a block rule on ties."""
        return max(
            self._matches(host, path),
            key=lambda rule: (len(rule.name), rule.verdict == BLOCK),
            default=None,
        )

    def _add(self, rule: Rule) -> None:
        *segments, last_segment = rule.path.split("/")
        node = self._root
        for key in (*reversed(rule.host.split(".")), _PATHS, *segments):
            node = node.setdefault(key, {})
        # A rule's last segment is matched as a prefix of the URL's segment, so index it by length.
        rules_by_prefix = node.setdefault(_ENDINGS, {}).setdefault(
            len(last_segment), {}
        )
        if last_segment not in rules_by_prefix or rule.verdict == BLOCK:
            rules_by_prefix[last_segment] = rule

    def _matches(self, host: str, path: str) -> Iterator[Rule]:
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.get(label)) is None:
                return
            path_node = host_node.get(_PATHS)
            for segment in path.split("/"):
                if path_node is None:
                    break
                for length, rules_by_prefix in path_node.get(_ENDINGS, {}).items():
                    if rule := rules_by_prefix.get(segment[:length]):
                        yield rule
                path_node = path_node.get(segment)


def apply_url_rules(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the matched ``rule`` and the ``verdict``.

    The host follows the first ``://``, with A-Z lower-cased, and the path ends before the query
    or fragment. Both are empty if the URL is null or has no ``://``. The longest matching rule
    applies, and block rules take precedence on ties.

    If no rule matches, ``rule`` is null. The verdict then comes from matching the host without its
    userinfo, port and trailing dot, so that these cannot bypass a rule, and falls back to
    ``default``. Each row is evaluated independently.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    trie_bc = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def evaluate_urls(urls: pa.Array) -> pa.Array:
        names, verdicts = zip(
            *(_evaluate_url(x, trie_bc.value, default) for x in urls.to_pylist())
        )
        columns = [pa.array(names, pa.string()), pa.array(verdicts, pa.string())]
        return pa.StructArray.from_arrays(columns, ["rule", "verdict"])

    url = make_valid_utf8(coalesce(col("url"), lit("")))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    evaluate_udf = make_text_udf(
        pages.sparkSession, evaluate_urls, "struct<rule: string, verdict: string>"
    )
    decision = evaluate_udf(concat("host", "path"))
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    return parsed.withColumns(
        {"rule": decision["rule"], "verdict": decision["verdict"]}
    )


def _evaluate_url(
    host_and_path: str, trie: RuleTrie, default: str
) -> tuple[str | None, str]:
    host, slash, rest = host_and_path.partition("/")
    if rule := trie.longest_match(host, slash + rest):
        return rule.name, rule.verdict
    if ":" in host or "@" in host or host.endswith("."):
        rule = trie.longest_match(_HOST_STRIP_PATTERN.sub("", host), slash + rest)
    return None, rule.verdict if rule else default
