"""Detect credentials by regex pattern and Shannon entropy, using only built-in SQL functions.

The scan is a narrow transformation and requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.expressions import bind, characters, find_match_spans

# Fixed-point scale for entropy sums, which prevents floating-point drift as the window slides.
_UNITS_PER_BIT = 10**9


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose last capture ``group`` is a secret if at least ``min_length`` characters long.

    The reported span covers that group, or the entire match if ``whole`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole: bool = False


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of characters from ``alphabet``.

    A run is a secret if any ``window`` in it has at least ``min_bits`` of entropy per character.
    """

    kind: str
    alphabet: str
    min_bits: float
    window: int = 20

    @property
    def pattern(self) -> str:
        escaped_chars = "".join(f"\\x{{{ord(char):x}}}" for char in self.alphabet)
        return f"(?<![{escaped_chars}])[{escaped_chars}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# A random 20-character string averages 3.4 bits per character in hexadecimal and 4.0 in Base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, min_bits=3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", min_bits=3.8
    ),
)

# Common false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[^0-9]*$",  # words and identifiers
    r"^[^A-Za-z]*$",  # numbers
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # subresource integrity hashes
    r"^/?([A-Za-z]?[a-z]*+[0-9]{0,8}+[/_-]){2,32}+[A-Za-z]?[a-z]*+[0-9]{0,8}$",  # paths and slugs
    r"(?i)example|sample|dummy|placeholder|changeme|redacted",  # placeholders
    r"(?i)0123456789|1234567890|abcdefghij",  # sequential characters
)


def scan_secrets(
    df: DataFrame,
    text_col: str = "text",
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end, entropy`` sorted by start, then rule order.

    Offsets are in code points, and the end is exclusive. Matches of the patterns in ``shapes`` are
    always reported, with a null entropy. A high-entropy run is reported unless it contains an
    ``allow_list`` match or the preceding span already covers it. Null or empty text has no secrets.
    Each row is scanned independently and in full, including duplicates, and empty input gives empty
    output. An existing ``secrets`` column is overwritten.
    """
    return df.withColumn(
        "secrets", find_secrets(F.col(text_col), shapes, char_classes, allow_list)
    )


def redact_secrets(text: Column, replacement: str = "[secret]") -> Column:
    """Replace each contiguous region reported by :func:`scan_secrets` with ``replacement``."""

    def redact_spans(spans: Column) -> Column:
        # Sort starts and ends independently to handle overlapping spans: unredacted text then lies
        # only between an end and the next start.
        ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
        starts = F.array_append(spans["start"], F.length(text).cast("long"))
        gaps = F.zip_with(
            ends, starts, lambda end, start: F.substr(text, end + 1, start - end)
        )
        parts = F.filter(
            gaps, lambda gap, i: (gap != "") | (i == 0) | (i == F.size(spans))
        )
        return F.when(F.size(spans) > 0, F.array_join(parts, replacement)).otherwise(
            text
        )

    return bind(find_secrets(text), redact_spans)


def find_secrets(
    text: Column,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Build the ``secrets`` column expression for :func:`scan_secrets`."""
    content = F.coalesce(text, F.lit(""))
    span_arrays = [
        _find_pattern_spans(content, rule, rank) for rank, rule in enumerate(shapes)
    ]
    for rank, char_class in enumerate(char_classes, len(shapes)):
        span_arrays.append(
            _find_high_entropy_spans(content, char_class, allow_list, rank)
        )

    def drop_covered_spans(spans: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["entropy"].isNull()
            | (span["end"] > F.zeroifnull(F.get(spans, i - 1)["end"])),
        )

    spans = bind(F.sort_array(F.concat(*span_arrays)), drop_covered_spans)
    fields = ("kind", "start", "end", "entropy")
    return F.transform(
        spans, lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )


def _make_span(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        F.lit(kind).alias("kind"),
        match["end"].alias("end"),
        entropy.cast("double").alias("entropy"),
    )


def _find_pattern_spans(text: Column, rule: SecretPattern, rank: int) -> Column:
    matches = find_match_spans(text, rule.pattern, rule.group, rule.whole)
    valid_matches = F.filter(
        matches, lambda match: F.length(match["value"]) >= rule.min_length
    )
    return F.transform(
        valid_matches, lambda match: _make_span(match, rank, rule.kind, F.lit(None))
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], rank: int
) -> Column:
    runs = find_match_spans(text, char_class.pattern)
    if allow_list:
        allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list)
        runs = F.filter(runs, lambda r: ~r["value"].rlike(allow_regex))
    spans = F.transform(
        runs,
        lambda r: _make_span(
            r, rank, char_class.kind, peak_entropy(r["value"], char_class)
        ),
    )
    return F.filter(spans, lambda span: span["entropy"] >= char_class.min_bits)


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy of ``run``, in bits per character.

    ``run`` must contain only characters from ``char_class``. A window's entropy is
    ``log2(w) - sum(c * log2(c)) / w`` over its character counts. Each step changes only two counts,
    so the sum is updated incrementally.
    """
    window = char_class.window
    terms = [0] + [
        round(_UNITS_PER_BIT * c * math.log2(c)) for c in range(1, window + 2)
    ]
    deltas = F.array(
        *(F.lit(high - low).cast("long") for low, high in zip(terms, terms[1:]))
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"),
            total.cast("long").alias("total"),
            min_total.cast("long").alias("lowest"),
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide(acc: Column, i: Column) -> Column:
            entering = symbols[i]
            leaving = F.get(symbols, i - window)
            added = deltas[acc["counts"][entering]]
            # ``leaving`` is null until the first window fills. Use ``get``, since only it returns
            # null for an out-of-range index.
            removed = F.zeroifnull(F.get(deltas, F.get(acc["counts"], leaving) - 1))
            total = acc["total"] + F.when(entering == leaving, 0).otherwise(
                added - removed
            )
            counts = F.transform(
                acc["counts"],
                lambda count, symbol: count
                + (symbol == entering).cast("int")
                - symbol.eqNullSafe(leaving).cast("int"),
            )
            return make_state(
                counts, total, F.least(acc["lowest"], F.when(i >= window - 1, total))
            )

        init = make_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0), F.lit(None)
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(symbols) - 1), init, slide)[
            "lowest"
        ]

    symbols = F.transform(
        characters(run), lambda c: F.position(c, F.lit(char_class.alphabet)) - 1
    )
    return math.log2(window) - bind(symbols, compute_min_total) / (
        window * _UNITS_PER_BIT
    )
