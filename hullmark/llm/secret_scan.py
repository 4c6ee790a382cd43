"""Detect secrets in text, using regexes for known formats and sliding-window entropy for other random strings."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hullmark.llm.columns import select_id_and_text


class SecretPattern(NamedTuple):
    """Regex rule: a ``pattern`` match is a secret if its capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """Entropy rule for the regex character class ``characters``.

    A run of ``window`` characters is flagged if its entropy is at least ``min_bits`` per character.
    """

    kind: str
    characters: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretPattern("hex", r"[0-9a-f]{32,}", 0, 32),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0),
    CharacterClass("entropy_upper", "0-9A-Z", 20, 3.6),
    CharacterClass("entropy_mixed", "0-9A-Za-z+/_-", 24, 4.1),
)

# High-entropy false positives: UUIDs, integrity hashes, placeholders, alphabet sequences and paths made of words.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefgh|01234567|12345678",
    r"^[/_-]*(([A-Z]?[a-z]+|[A-Z]+|[0-9]++)[0-9]*+([/_-]+|$))++$",
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Scan each row for secrets, returning ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of different kinds may overlap, and are
    sorted by start, then by rule order. An entropy *candidate* is a run of one class's characters containing a letter
    and a digit. A candidate matching ``allow_list`` is suppressed along with any nested in it; ``SECRET_PATTERNS``
    matches never are. There is no shuffle, and a vectorised prefilter skips most texts before the per-row Python scan.

    Null or empty text has no spans. Texts are never truncated. Duplicate rows and null ids pass through unchanged,
    other columns are ignored, and empty input gives an empty result.
    """
    scan = partial(
        _scan_batches,
        classes=tuple(classes),
        allowed=[re.compile(regex, re.ASCII) for regex in allow_list],
    )
    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return select_id_and_text(docs).mapInArrow(scan, schema)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of ``text``.

    Entropy is ``log2(window) - sum(n * log2(n)) / window`` over the character counts. Each step changes only two
    counts, so the sum is updated incrementally.
    """
    deltas = [(n + 1) * math.log2(n + 1) - n * math.log2(n or 1) for n in range(window)]
    counts, total = Counter(), 0.0
    for start, char in enumerate(text, 1 - window):
        total += deltas[counts[char]]
        counts[char] += 1
        if start >= 0:
            yield math.log2(window) - total / window
            counts[text[start]] -= 1
            total -= deltas[counts[text[start]]]


def _find_high_entropy_spans(
    candidate: str, window: int, min_bits: float
) -> list[list[int]]:
    """Merge high-entropy windows into spans, including any gaps or edges too short to score as a full window."""
    spans: list[list[int]] = []
    for start, entropy in enumerate(window_entropies(candidate, window)):
        if entropy >= min_bits:
            end = (
                start + window
                if start + 2 * window <= len(candidate)
                else len(candidate)
            )
            if spans and start - spans[-1][1] < window:
                spans[-1][1] = end
            else:
                spans.append([start if start >= window else 0, end])
    return spans


def _find_spans(
    text: str, classes: Sequence[CharacterClass], allowed: Sequence[re.Pattern]
) -> list[tuple]:
    spans = [
        (rule.kind, *match.span())
        for rule in SECRET_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    candidates = [
        (match, char_class)
        for char_class in classes
        for match in re.finditer(char_class.pattern, text)
    ]
    allowed_until = 0
    for match, char_class in sorted(
        candidates, key=lambda candidate: (candidate[0].start(), -candidate[0].end())
    ):
        if match.end() <= allowed_until:
            continue
        if any(pattern.search(match[0]) for pattern in allowed):
            allowed_until = match.end()
        elif any(map(str.isdigit, match[0])) and any(map(str.isalpha, match[0])):
            entropy_spans = _find_high_entropy_spans(
                match[0], char_class.window, char_class.min_bits
            )
            spans += [
                (char_class.kind, match.start() + start, match.start() + end)
                for start, end in entropy_spans
            ]
    kinds = [rule.kind for rule in (*SECRET_PATTERNS, *classes)]
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def _scan_batches(
    batches: Iterator[pa.RecordBatch],
    classes: Sequence[CharacterClass],
    allowed: Sequence[re.Pattern],
) -> Iterator[pa.RecordBatch]:
    prefilter_pattern = "|".join(rule.pattern for rule in (*SECRET_PATTERNS, *classes))
    for batch in batches:
        spans: list[Sequence[tuple]] = [()] * len(batch)
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], prefilter_pattern)
        ).to_pylist():
            spans[row_index] = _find_spans(
                batch["text"][row_index].as_py(), classes, allowed
            )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
        )
