"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from tokenizers import Tokenizer

from cartmood.llm.tokenizer import DEFAULT_FILE

KEY_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# (secret type, regex, capture group containing the secret, minimum secret length)
SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def key_phrase_summary(text: str | None) -> tuple:
    """Return the word count, key phrase match count, first and last match offsets, and labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in KEY_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({x for _, x in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def peak_entropy(text: str, window: int) -> float:
    return max(
        -sum(
            n / window * math.log2(n / window)
            for n in Counter(text[i : i + window]).values()
        )
        for i in range(len(text) - window + 1)
    )


def remove_duplicate_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text, deduplicating in corpus order."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            window = content[start : start + min_length]
            if window in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        remaining = b"".join(
            content[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", duplicate_mask)], remaining)
        )
    return results


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    count = max(len(words) - size + 1, 1) if words else 0
    return frozenset(tuple(words[i : i + size]) for i in range(count))


def least_reachable(edges: list[tuple[int, int]]) -> dict[int, int]:
    adjacency, roots = defaultdict(list), {}
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots


def near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    """Return (ID, shingle count, lowest ID in group, keep flag) at a Jaccard threshold of 0.8."""
    sets_by_id = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(sets_by_id.items(), 2)
        if left and 4 * len(left) <= 5 * len(right) and 4 * len(right) <= 5 * len(left)
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    roots = least_reachable(edges)
    return [
        (i, len(shingle_set), roots.get(i, i), roots.get(i, i) == i)
        for i, shingle_set in sets_by_id.items()
    ]


def min_substring_edit_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    prev_row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        row = [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (word != pattern_word),
                )
            )
        prev_row = row
    return min(prev_row)


def generalised_jaccard(left: str, right: str) -> float:
    left_counts = Counter(left.split())
    right_counts = Counter(right.split())
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def url_decision(url: str | None, rules) -> tuple:
    """Return the URL's host and path, plus the name and verdict of the longest matching rule."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith("." + domain)) and path.startswith(prefix)
    ]
    _, verdict, name = max(matching_rules, default=(0, "allow", None))
    return host, path, name, verdict
