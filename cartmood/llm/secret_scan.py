"""Detect and mask credentials using only built-in DataFrame functions, without a shuffle.

Regular expressions detect known secret formats. Other secrets are detected by entropy: a window
slides over every run of characters from one class, and the run is flagged if the Shannon entropy
of any window reaches the class's threshold. Entropy is updated incrementally from the counts of
the characters entering and leaving the window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    instr,
    least,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cartmood.llm.columns import gaps_between, let, running_sums, sanitized_text


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is the secret. The group must end where the match ends."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet to scan, with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float

    @property
    def regex(self) -> str:
        escaped_chars = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.alphabet
        )
        return f"(?<![{escaped_chars}])[{escaped_chars}]{{{self.window},}}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# A random window has about 3.4 bits of entropy per character in hexadecimal, and 4.2 in Base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=24, min_entropy=3.0),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=24, min_entropy=4.0
    ),
)

# Common false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[^0-9]+$",  # long words, identifiers and paths
    r"^[^A-Za-z]+$",  # numbers and dates
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity checksums
    r"([/_-][A-Za-z][a-z]{2,}){3}",  # URL paths and slugs made of words
    r"(?i)example|placeholder|abcdefgh|12345678",  # placeholder values in documentation
)

MASK = "[SECRET]"

_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string>>"


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end)`` spans, in code points with end exclusive.

    Spans of the same kind are leftmost, non-overlapping matches; different kinds may overlap.
    Spans are sorted by start, with ties broken by the order of ``patterns`` and then ``classes``.
    ``allow_list`` contains regular expressions and suppresses only entropy-based matches. Rows are
    scanned independently, and null or empty texts have no secrets.

    By default a span covers only the secret. With ``whole_matches`` it covers the full regex
    match, so an assignment includes the key name as well as the value.
    """
    spans = let(
        sanitized_text(),
        lambda text: _find_secret_spans(
            text, patterns, classes, allow_list, whole_matches
        ),
    )
    return docs.withColumn("secrets", spans)


def mask_secrets(
    docs: DataFrame,
    mask: str = MASK,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in ``text`` with ``mask``.

    Overlapping or adjacent spans share one mask. No rows are dropped, and texts without secrets,
    including nulls, are unchanged.
    """

    def mask_text(text: Column) -> Column:
        return let(
            _find_secret_spans(text, patterns, classes, allow_list),
            lambda spans: when(size(spans) > 0, _replace_spans(text, spans, mask)),
        )

    return docs.withColumn(
        "text", coalesce(let(sanitized_text(), mask_text), col("text"))
    )


def max_window_entropy(candidate: Column, character_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, over all full windows of ``candidate``.

    The string must consist of characters from the class. For character counts ``c`` in a window
    of size ``w``, entropy is ``log2(w) - sum(c * log2(c)) / w``, so the accumulator tracks the
    counts, that sum, and the minimum sum so far.
    """
    alphabet = character_class.alphabet
    window_size = character_class.window

    def entropy_term(count: Column) -> Column:
        return when(count > 1, count * log2(count)).otherwise(0.0)

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(symbols: Column, acc: Column, position: Column) -> Column:
        incoming = symbols[position]
        outgoing = get(symbols, position - window_size)
        in_count = acc["counts"][incoming]
        out_count = get(acc["counts"], outgoing)
        delta = (
            entropy_term(in_count + 1)
            - entropy_term(in_count)
            + entropy_term(out_count - 1)
            - entropy_term(out_count)
        )
        total = acc["total"] + when(incoming == outgoing, 0.0).otherwise(delta)
        counts = transform(
            acc["counts"],
            lambda count, i: count
            + (i == incoming).cast("int")
            - i.eqNullSafe(outgoing).cast("int"),
        )
        return make_state(
            counts, total, when(position >= window_size - 1, least(acc["least"], total))
        )

    def compute_max_entropy(symbols: Column) -> Column:
        return aggregate(
            sequence(lit(0), size(symbols) - 1),
            make_state(
                array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
            ),
            lambda acc, position: slide_window(symbols, acc, position),
            lambda acc: math.log2(window_size) - acc["least"] / window_size,
        )

    return let(
        transform(split(candidate, ""), lambda c: instr(lit(alphabet), c) - 1),
        compute_max_entropy,
    )


def _find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern],
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    whole_matches: bool = False,
) -> Column:
    def make_length_predicate(pattern: SecretPattern) -> Callable[[Column], Column]:
        return lambda value: F.length(value) >= pattern.min_length

    def make_entropy_predicate(
        character_class: CharacterClass,
    ) -> Callable[[Column], Column]:
        allow_regex = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"
        # Tolerate rounding error in the running sum for windows exactly at the threshold.
        threshold = character_class.min_entropy - 1e-9
        return lambda value: ~value.rlike(allow_regex) & (
            max_window_entropy(value, character_class) >= threshold
        )

    rules = [(pattern, make_length_predicate(pattern)) for pattern in patterns]
    rules += [
        (
            SecretPattern(char_class.kind, char_class.regex),
            make_entropy_predicate(char_class),
        )
        for char_class in classes
    ]
    spans_per_rule = [
        _locate_matches(text, pattern, rank, predicate, whole_matches)
        for rank, (pattern, predicate) in enumerate(rules)
    ]
    return transform(
        sort_array(concat(array().cast(_SPANS_TYPE), *spans_per_rule)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _locate_matches(
    text: Column,
    pattern: SecretPattern,
    rank: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool,
) -> Column:
    """Return the spans of the matches that satisfy ``predicate``.

    Offsets are derived from the cumulative lengths of all matches and the gaps between them.
    """
    regex = lit(pattern.regex)

    def build_spans(lengths: Column) -> Column:
        strides = zip_with(
            split(text, pattern.regex),
            regexp_extract_all(text, regex, 0),
            lambda gap, match: F.length(gap) + F.length(match),
        )
        spans = zip_with(
            lengths,
            running_sums(strides),
            lambda length, end: struct(end - length, lit(rank), end, lit(pattern.kind)),
        ).cast(_SPANS_TYPE)
        return when(
            array_max(lengths).isNotNull(),
            F.filter(spans, lambda s: s["start"].isNotNull()),
        ).otherwise(array().cast(_SPANS_TYPE))

    def length_if_accepted(value: Column, span_text: Column) -> Column:
        return when(predicate(value), F.length(span_text))

    values = regexp_extract_all(text, regex, pattern.group)
    if whole_matches and pattern.group:
        return let(
            zip_with(values, regexp_extract_all(text, regex, 0), length_if_accepted),
            build_spans,
        )
    return let(
        transform(values, lambda value: length_if_accepted(value, value)), build_spans
    )


def _replace_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace ``spans`` with ``mask``, slicing as UTF-32 for constant-time code point indexing."""

    def decode_gap(utf32_text: Column, gap: Column) -> Column:
        gap_bytes = substring(
            utf32_text, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
        return decode(concat(lit(b"\x00\x00\xfe\xff"), gap_bytes), "UTF-32")

    def decode_gaps(utf32_text: Column) -> Column:
        return transform(
            gaps_between(spans, F.length(text)), lambda gap: decode_gap(utf32_text, gap)
        )

    return array_join(let(encode(text, "UTF-32"), decode_gaps), mask)
