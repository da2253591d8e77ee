"""Credential detection using regex signatures and entropy. Uses only built-in Spark functions and does not shuffle."""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.columns import alias_columns
from taskloom.llm.expressions import evaluate_once, let, running_sums
from taskloom.llm.frames import sanitize_text, unpack_row, pack_row


@dataclass(frozen=True)
class Signature:
    """Regex rule that flags matches of ``pattern`` whose capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of ``alphabet`` characters if any ``window`` reaches ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex that matches candidate runs of at least ``window`` characters."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Signature("access", "AKIA[A-Z0-9]{14,}"),
    Signature("hex", "[0-9a-f]{16,}"),
)
# About 95% of random windows reach these entropy thresholds.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)
# High-entropy false positives: UUIDs, plain numbers, words and compound identifiers, placeholders, alphabet sequences.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^[0-9+/_-]++$",
    r"^(?:[A-Z]?[a-z]{2,}+|[0-9]{0,4}+[+/_-]|(?<=[/_-])(?:[0-9]++$|[a-z](?=[/_-])))++$",
    r"^[A-Z/_-]++$",
    r"(?i)example|placeholder|changeme|redacted|your[_-]?(key|token|secret)",
    r"(?i)0123456789|abcdefghij",
)

# Entropy terms use fixed-point arithmetic (multiples of 2^-32) so the sliding window accumulates no rounding error.
_FIXED_POINT_SCALE = 2**32
_SPAN_TYPE = (
    "STRUCT<start: BIGINT, rank: INT, end: BIGINT, kind: STRING, entropy: DOUBLE>"
)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``value`` and ``end`` offset (in code points) of each leftmost non-overlapping match, or null if none."""

    def add_end_offsets(values: Column) -> Column:
        def compute_end_offsets(gaps: Column) -> Column:
            return running_sums(
                F.transform(
                    values, lambda value, i: F.length(gaps[i]) + F.length(value)
                )
            )

        ends = let(F.split(text, pattern), compute_end_offsets)
        return F.when(
            F.size(values) > 0,
            F.zip_with(
                values, ends, lambda v, e: F.struct(*alias_columns(value=v, end=e))
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over the sliding windows of ``candidate``.

    ``candidate`` must contain only characters from the class's alphabet. A window's entropy is
    ``log2(w) - sum(c * log2(c)) / w`` over its character counts. Each step decrements one count and increments one, so
    the sum is updated incrementally from a lookup table.
    """
    window = char_class.window
    alphabet_size = len(char_class.alphabet)
    terms = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(window + 1)
    ]
    term_lookup = F.lit(terms).cast("array<bigint>")

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(*alias_columns(counts=counts, total=total, least=min_total))

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        counts = state["counts"]
        count = F.element_at(counts, symbol)
        updated = F.concat(
            F.slice(counts, 1, symbol - 1),
            F.array(count + delta),
            F.slice(counts, symbol + 1, alphabet_size),
        )
        return build_state(
            updated,
            state["total"] + term_lookup[count + delta] - term_lookup[count],
            state["least"],
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, position: Column) -> Column:
            def update_min(state: Column) -> Column:
                return state.withField(
                    "least",
                    F.least(
                        state["least"], F.when(position >= window - 1, state["total"])
                    ),
                )

            after_removal = F.when(
                position >= window, update_count(acc, symbols[position - window], -1)
            ).otherwise(acc)
            return let(
                let(
                    after_removal,
                    lambda state: update_count(state, symbols[position], 1),
                ),
                update_min,
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), alphabet_size),
            F.lit(0).cast("long"),
            F.lit(None).cast("long"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["least"]

    symbol_indices = F.transform(
        F.split(candidate, ""),
        lambda char: F.position(char, F.lit(char_class.alphabet)),
    )
    return F.round(
        math.log2(window)
        - let(symbol_indices, compute_min_total) / (window * _FIXED_POINT_SCALE),
        6,
    )


def _build_span(
    match: Column, rank: int, kind: str, entropy: Column | None = None
) -> Column:
    start = match["end"] - F.length(match["value"])
    return F.struct(
        *alias_columns(
            start=start, rank=rank, end=match["end"], kind=kind, entropy=entropy
        )
    ).cast(_SPAN_TYPE)


def _find_signature_spans(text: Column, signature: Signature, rank: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(
                F.regexp_extract(match["value"], signature.pattern, signature.group)
            )
            >= signature.min_length
        )

    matches = F.filter(_find_matches(text, signature.pattern), is_long_enough)
    return F.transform(matches, lambda match: _build_span(match, rank, signature.kind))


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    candidates = _find_matches(text, char_class.pattern)
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    spans = F.transform(
        candidates,
        lambda m: _build_span(
            m, rank, char_class.kind, max_window_entropy(m["value"], char_class)
        ),
    )
    return F.filter(spans, lambda span: span["entropy"] >= char_class.min_bits)


def scan_secrets(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``entropy`` of each span detected in ``text``.

    A span covers a full signature match or a full character class run. Offsets are in code points and ``end`` is
    exclusive. Spans are sorted by start, then by the order in which the rules are listed; spans of different kinds may
    overlap. Candidates containing an allow list match produce no entropy span, but signature matches are never
    suppressed. Null or empty text has no spans. Each row, including duplicates, is scanned independently and in full.
    An existing ``secrets`` column is overwritten. Empty input returns no rows.
    """

    def find_spans(text: Column) -> Column:
        rule_spans = [
            _find_signature_spans(text, signature, rank)
            for rank, signature in enumerate(signatures)
        ]
        rule_spans += [
            _find_entropy_spans(text, char_class, rank, allow_list)
            for rank, char_class in enumerate(classes, len(signatures))
        ]
        spans = F.sort_array(
            F.flatten(
                F.array_compact(
                    F.array(*rule_spans).cast(f"ARRAY<ARRAY<{_SPAN_TYPE}>>")
                )
            )
        )
        fields = ("kind", "start", "end", "entropy")
        return F.transform(
            spans,
            lambda span: F.struct(*(span[field].alias(field) for field in fields)),
        )

    scanned_df = docs.select(
        pack_row(docs), evaluate_once(let(sanitize_text(), find_spans)).alias("secrets")
    )
    return unpack_row(scanned_df, {"secrets": F.col("secrets")})
