"""Detect credentials in text using known patterns and the entropy of token-like strings.

Uses only built-in column expressions, so it needs no Python UDFs and no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm import corpus
from tableferry.llm.expressions import let, prefix_sums


@dataclass(frozen=True)
class SecretRule:
    """Regex for a known secret format. The captured ``group`` must be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A token alphabet and the entropy threshold, in bits per character, for flagging a window."""

    alphabet: str
    min_entropy: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# A random 20-character string has about 3.35 bits per character in hex and 4.05 in Base64.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 3.0),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 3.8),
)

# High-entropy strings that are not secrets. Each pattern must match the entire candidate.
ALLOW_LIST = (
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,4}+(?![A-Za-z0-9])|[_/-])++",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i).*(?:example|placeholder|abcdefghij|0123456789).*",
    r"[0-9]+",
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = 20,
) -> DataFrame:
    """Add a ``secrets`` column: an array of spans with ``kind``, ``start`` and ``end``.

    Offsets are in code points, and ``end`` is exclusive. Each rule reports the full span of its
    leftmost, non-overlapping matches. In addition, every run of at least ``window`` characters
    from one class is a candidate. It is reported with the kind ``entropy`` if any of its windows
    reaches the class's Shannon entropy threshold, unless it matches ``allow_list``. The default
    list covers words, identifiers and paths made of words, UUIDs, placeholders and numbers. The
    allow list never suppresses a rule match. Spans are sorted by start, then by rule, with
    ``entropy`` last.

    Null or empty text has no spans. Each row is scanned in full and independently of its id, so
    duplicate rows are preserved and empty input gives empty output. An existing ``secrets`` column
    is replaced.
    """
    if window < 2:
        raise ValueError("a window needs at least two characters")
    text = corpus.text()
    span_arrays = [
        _to_spans(_rule_matches(text, rule), rank, rule.kind)
        for rank, rule in enumerate(rules)
    ]
    span_arrays += [
        _to_spans(
            _high_entropy_matches(text, char_class, allow_list, window),
            len(rules),
            "entropy",
        )
        for char_class in classes
    ]
    secrets = F.transform(
        let(F.sort_array(F.concat(*span_arrays)), _deduplicate_spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", secrets)


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, over a sliding ``window`` of ``value``.

    ``value`` must contain only characters from ``alphabet``. Returns 0 if it is shorter than the
    window. The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts
    ``c``. Each step changes two counts, so only two terms of the sum need updating.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    term_deltas = F.lit([curr - prev for prev, curr in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def scan_windows(symbols: Column) -> Column:
        def update_state(acc: Column, index: Column) -> Column:
            counts = acc["counts"]
            incoming = symbols[index]
            outgoing = F.get(symbols, index - window)
            decrease = F.when(
                index >= window, term_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            delta = F.when(incoming == outgoing, 0.0).otherwise(
                term_deltas[counts[incoming]] - decrease
            )
            total = acc["total"] + delta
            return make_state(
                _increment_count(_increment_count(counts, outgoing, -1), incoming, 1),
                total,
                F.least(acc["lowest"], F.when(index >= window - 1, total)),
            )

        initial = make_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(terms[-1])
        )
        indices = F.transform(symbols, lambda _, index: index)
        return (
            terms[-1] - F.aggregate(indices, initial, update_state)["lowest"]
        ) / window

    chars = F.array_remove(F.split(value, ""), "")
    return let(
        F.transform(chars, lambda char: F.instr(F.lit(alphabet), char) - 1),
        scan_windows,
    )


def _increment_count(counts: Column, symbol: Column, amount: int) -> Column:
    return F.transform(
        counts,
        lambda count, index: F.when(index == symbol, count + amount).otherwise(count),
    )


def _matches(text: Column, pattern: str) -> Column:
    """Return the ``value`` and ``start`` of each match. Only text with a match is scanned twice."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            F.slice(prefix_sums(lengths), 2, F.size(values)),
            lambda value, end: F.struct(
                value.alias("value"), (end - F.length(value)).alias("start")
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _rule_matches(text: Column, rule: SecretRule) -> Column:
    def meets_min_length(match: Column) -> Column:
        group = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(group) >= rule.min_length

    return F.filter(_matches(text, rule.pattern), meets_min_length)


def _high_entropy_matches(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], window: int
) -> Column:
    allow_pattern = "^(?:" + "|".join(f"(?:{pattern})" for pattern in allow_list) + ")$"

    def is_likely_secret(match: Column) -> Column:
        entropy = peak_entropy(match["value"], char_class.alphabet, window)
        return ~match["value"].rlike(allow_pattern) & (
            entropy >= char_class.min_entropy
        )

    char_pattern = f"[{re.escape(char_class.alphabet)}]"
    return F.filter(
        _matches(text, f"(?<!{char_pattern}){char_pattern}{{{window},}}"),
        is_likely_secret,
    )


def _to_spans(matches: Column, rank: int, kind: str) -> Column:
    """Convert matches to span structs whose field order defines the output sort order."""
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"),
            F.lit(rank).alias("rank"),
            (match["start"] + F.length(match["value"])).alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def _deduplicate_spans(sorted_spans: Column) -> Column:
    return F.filter(
        sorted_spans,
        lambda span, index: ~span.eqNullSafe(F.get(sorted_spans, index - 1)),
    )
