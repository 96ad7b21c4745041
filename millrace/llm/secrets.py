"""Detect credentials in text using only DataFrame functions, without a shuffle.

Known formats are matched by regex. Unknown formats are detected by entropy: a window slides over
every long run of a character class, and spans with high Shannon entropy are reported unless the
run matches the allow-list. The window's character counts and entropy are updated incrementally
as one character enters and another leaves.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """Regex rule: leftmost matches of `regex` whose `group` is at least `min_length` long."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: `window` characters from `alphabet` with at least `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 16, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.6),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 24, 4.1
    ),
)

# Known false positives of entropy detection.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-])++$",  # words, paths and identifiers
    r"^[A-Z_]+$",  # uppercase words
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # Subresource Integrity hashes
    r"(?i)example|placeholder|abcdefgh|0123456789",  # placeholders and alphabets
)

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SUM_BLOCK = 64

# Fixed-point units per bit of entropy, so rounding error does not accumulate as the window slides.
_UNITS = 1 << 40


def scan_secrets(
    documents: DataFrame,
    patterns: Sequence[Pattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return `doc_id` and the `secrets` detected in the full text of each input row.

    Each secret has a `kind`, a `start` and an exclusive `end` in code points. Secrets are sorted by
    start, then by rule order in `patterns` and `classes`. Spans of different kinds may overlap. The
    allow-list contains regular expressions and applies only to entropy detection. Null or empty
    text produces an empty list.
    """
    text = F.coalesce("text", F.lit(""))
    rule_spans = [_pattern_spans(text, pattern) for pattern in patterns]
    rule_spans += [
        _entropy_spans(text, character_class, allow_list) for character_class in classes
    ]
    kinds = F.lit([rule.kind for rule in (*patterns, *classes)])

    def add_rule_index(spans: Column, index: Column) -> Column:
        return F.transform(
            spans, lambda s: _struct(start=s["start"], rule=index, end=s["end"])
        )

    secrets = F.transform(
        F.sort_array(F.flatten(F.transform(F.array(*rule_spans), add_rule_index))),
        lambda s: _struct(kind=F.get(kinds, s["rule"]), start=s["start"], end=s["end"]),
    )
    return documents.select("doc_id", secrets.alias("secrets"))


def _pattern_spans(text: Column, pattern: Pattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        group = F.regexp_extract(match["value"], pattern.regex, pattern.group)
        return F.length(group) >= pattern.min_length

    valid_matches = F.filter(_find_regex_matches(text, pattern.regex), meets_min_length)
    return F.transform(
        valid_matches, lambda match: _struct(start=match["start"], end=match["end"])
    )


def _entropy_spans(
    text: Column, rule: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_candidate(run: Column) -> Column:
        return ~F.array_contains(
            F.array(F.lit(False), *map(run["value"].rlike, allow_list)), True
        )

    runs = _find_regex_matches(text, f"{_class_regex(rule.alphabet)}{{{rule.window},}}")
    return F.flatten(
        F.transform(
            F.filter(runs, is_candidate), lambda run: _scan_entropy_windows(run, rule)
        )
    )


def _scan_entropy_windows(run: Column, rule: CharacterClass) -> Column:
    """Return the merged spans of a run's high-entropy windows.

    A window of n characters has entropy log2(n) - mass / n, where mass sums c * log2(c) over the
    character counts c. Incrementing a count from c to c + 1 adds `deltas[c]` to the mass.
    """
    masses = [
        round(_UNITS * count * math.log2(count or 1))
        for count in range(rule.window + 1)
    ]
    deltas = F.array(
        *(F.lit(curr - prev).cast("long") for prev, curr in zip(masses, masses[1:]))
    )
    max_mass = (
        round(_UNITS * rule.window * (math.log2(rule.window) - rule.min_bits))
        + rule.window
    )

    def slide_window(state: Column, position: Column, codes: Column) -> Column:
        incoming = F.get(codes, position)
        outgoing = F.get(codes, position - rule.window)
        counts, spans = state["counts"], state["cover"]
        added = F.get(
            deltas, F.get(counts, incoming) - incoming.eqNullSafe(outgoing).cast("int")
        )
        removed = F.coalesce(F.get(deltas, F.get(counts, outgoing) - 1), F.lit(0))
        mass = state["mass"] + added - removed
        end = run["start"] + position + 1

        def update_count(count: Column, code: Column) -> Column:
            return (
                count
                + (code == incoming).cast("int")
                - code.eqNullSafe(outgoing).cast("int")
            )

        is_high_entropy = (position >= rule.window - 1) & (mass <= max_mass)
        spans = F.when(
            is_high_entropy, _merge_window_into_spans(spans, end - rule.window, end)
        ).otherwise(spans)
        return _struct(counts=F.transform(counts, update_count), mass=mass, cover=spans)

    empty_spans = F.array().cast(_SPANS_TYPE)
    initial_state = _struct(
        counts=F.array_repeat(F.lit(0), len(rule.alphabet)),
        mass=F.lit(0).cast("long"),
        cover=_struct(closed=empty_spans, open=empty_spans),
    )
    return _bind_once(
        F.transform(
            F.split(run["value"], ""), lambda c: F.position(c, F.lit(rule.alphabet)) - 1
        ),
        lambda codes: F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1),
            initial_state,
            lambda state, position: slide_window(state, position, codes),
            lambda state: _finalize_spans(state["cover"]),
        ),
    )


def _merge_window_into_spans(spans: Column, start: Column, end: Column) -> Column:
    """Merge a window into `spans`. Only the last span is `open`, to avoid copying the others."""
    last = F.get(spans["open"], 0)
    can_merge = last["end"] >= start
    return _struct(
        closed=F.when(can_merge, spans["closed"]).otherwise(_finalize_spans(spans)),
        open=F.array(
            _struct(start=F.when(can_merge, last["start"]).otherwise(start), end=end)
        ),
    )


def _finalize_spans(spans: Column) -> Column:
    return F.concat(spans["closed"], spans["open"])


def _find_regex_matches(text: Column, regex: str) -> Column:
    """Return each match's `value`, with `start` and `end` derived from match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            _bind_once(strides, _prefix_sums),
            lambda value, end: _struct(
                value=value, start=end - F.length(value), end=end
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return _bind_once(F.regexp_extract_all(text, F.lit(regex), 0), add_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array. A two-level scan keeps large arrays fast."""

    def append_sum(acc: Column, number: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + number)

    def prefix_sums(numbers: Column, offset: Column) -> Column:
        sums = F.aggregate(numbers, F.array(offset), append_sum)
        return F.slice(sums, 2, F.size(numbers))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        offsets = F.slice(
            F.array_prepend(prefix_sums(totals, F.lit(0)), 0), 1, F.size(blocks)
        )
        return F.zip_with(blocks, offsets, prefix_sums)

    block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK))
    blocks = F.transform(block_starts, lambda start: F.slice(values, start, _SUM_BLOCK))
    return F.flatten(_bind_once(blocks, scan_blocks))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if a lambda in `func` reuses it."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _class_regex(alphabet: str) -> str:
    return "[" + "".join(c if c.isalnum() else f"\\{c}" for c in alphabet) + "]"
