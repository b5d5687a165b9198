"""Column expressions that generate keyed, format-preserving surrogates for PII.

An entity is a ``kind:value`` string whose value is normalised for case and formatting. Its
surrogate is another such entity. Each key defines a permutation of the values of each format, so
the mapping is one-to-one and consistent across the corpus without a lookup table or a join.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemesh.llm.expressions import bind, characters
from tastemesh.llm.pii_patterns import (
    ALPHABETS,
    IDENTIFIERS,
    SURNAME_ENDINGS,
    letter_ranges,
)

# These kinds are permuted cyclically within their group, so they cannot collide with each other.
RING_KINDS = ("given_name", "initial")

_DIGIT_KINDS = ("card", "ssn", "phone")
# Identify a phone number by its trailing digits, so it matches with or without a country code.
_PHONE_DIGITS = 9
_CONTEXT_SYMBOLS = 32

# Three capture groups per kind: a preserved prefix, the part to replace and a preserved suffix.
_PART_PATTERNS = {
    "email": r"()(.*)(\.[^.]*)",
    "card": "(.)(.*)(.)",
    "ssn": "(.)(.*)()",
    "phone": "()(.*)()",
    "surname": f"()(.{{1,3}}+.*?)({'|'.join(SURNAME_ENDINGS)}|)",
}

Shift = Callable[[Column, Column], Column]


class SurrogateGenerator:
    """Generates deterministic surrogates from a secret key and lists of given names."""

    def __init__(self, key: str, given_names: Mapping[tuple[str, str], Sequence[str]]):
        if not key:
            raise ValueError("surrogates need a key")

        def compute_hmac(message: str) -> str:
            return hmac.digest(key.encode(), message.encode(), "sha256").hex()

        self._secret = compute_hmac("surrogate symbols")
        successors = {}
        for names in [*given_names.values(), *ALPHABETS]:
            ring = sorted(
                {name.lower() for name in names} - successors.keys(), key=compute_hmac
            )
            successors |= zip(ring, [*ring[1:], *ring[:1]])
        self._next_name = F.str_to_map(
            F.lit(",".join(map(":".join, successors.items())))
        )
        self._lists = {
            group: " ".join(names).lower() for group, names in given_names.items()
        }

    def entity(self, mention: Column, names_by_gender: Column) -> Column:
        """Classify and normalise a detected mention into a ``kind:value`` entity.

        ``names_by_gender`` holds the text's given names, grouped by the gender of their title.
        """
        digits = F.regexp_replace(mention, r"\D", "")
        lowercased = F.lower(mention)
        digits_by_kind = {
            "card": digits,
            "ssn": digits,
            "phone": F.right(digits, F.lit(_PHONE_DIGITS)),
        }
        identifiers = (
            F.when(
                mention.rlike(f"^(?:{pattern})$"),
                _make_entity(F.lit(kind), digits_by_kind.get(kind, lowercased)),
            )
            for kind, pattern in IDENTIFIERS.items()
        )
        ring_kind = F.when(F.length(lowercased) == 1, "initial").otherwise("given_name")
        name_kind = F.when(self._given_name(lowercased).isNotNull(), ring_kind)
        for (script, gender), names in self._lists.items():
            matches_group = F.array_contains(
                names_by_gender[gender], lowercased
            ) & lowercased.rlike(f"[{_distinct_letters(names)}]")
            name_kind = name_kind.when(matches_group, f"{script}_{gender}")
        return F.coalesce(
            *identifiers, _make_entity(name_kind.otherwise("surname"), lowercased)
        )

    def draw(self, entity: Column, attempt: Column) -> Column:
        """Generate a surrogate for the entity. It varies by ``attempt``, except for ``RING_KINDS``."""
        kind = entity_kind(entity)
        value = _entity_value(entity)
        tweak = F.concat_ws(":", F.lit(self._secret), kind, attempt)
        patterns = (
            F.when(kind == name, f"^{pattern}$")
            for name, pattern in _PART_PATTERNS.items()
        )
        pattern = F.coalesce(*patterns)
        prefix, core, suffix = (
            F.regexp_extract_all(value, pattern, group)[0] for group in (1, 2, 3)
        )
        core = F.array_join(_permute(characters(core), _shift_character, tweak), "")
        ip_address = F.array_join(
            _permute(F.split(value, r"\."), _shift_octet, tweak), "."
        )

        def append_suffix(body: Column) -> Column:
            return F.concat(
                body,
                F.when(kind == "card", _check_digit(value, body)).otherwise(suffix),
            )

        surrogate = F.when(kind.isin(*RING_KINDS), self._given_name(value))
        surrogate = surrogate.when(kind == "ipv4", ip_address).otherwise(
            bind(F.concat(prefix, core), append_suffix)
        )
        name_lists = (
            F.when(kind == "_".join(group), names)
            for group, names in self._lists.items()
        )
        candidate_names = F.split(F.coalesce(*name_lists, F.lit(None)), " ")
        selected_name = F.get(
            candidate_names,
            (_keyed_hash(tweak, value) % F.size(candidate_names)).cast("int"),
        )
        return F.coalesce(
            _make_entity(F.lit("given_name"), selected_name),
            _make_entity(kind, surrogate),
        )

    def _given_name(self, name: Column) -> Column:
        return F.try_element_at(self._next_name, name)


def entity_kind(entity: Column) -> Column:
    return F.substring_index(entity, ":", 1)


def format_like_mention(entity: Column, mention: Column) -> Column:
    """Format the entity's value with the separators and letter case of ``mention``."""
    value = _entity_value(entity)

    def replace_digit(char: Column, i: Column) -> Column:
        remaining_digits = F.regexp_count(F.substr(mention, i + 1), F.lit(r"\d"))
        should_replace = char.between("0", "9") & (remaining_digits <= F.length(value))
        return F.when(
            should_replace, F.substr(value, -remaining_digits, F.lit(1))
        ).otherwise(char)

    def match_case(new_char: Column, old_char: Column) -> Column:
        return F.when(old_char != F.lower(old_char), F.upper(new_char)).otherwise(
            new_char
        )

    formatted_digits = F.transform(characters(mention), replace_digit)
    cased_chars = F.zip_with(characters(value), characters(mention), match_case)
    is_number = entity_kind(entity).isin(*_DIGIT_KINDS)
    formatted = F.array_join(
        F.when(is_number, formatted_digits).otherwise(cased_chars), ""
    )
    return F.when(mention == F.upper(mention), F.upper(formatted)).otherwise(formatted)


def _distinct_letters(words: str) -> str:
    return "".join(sorted(set(filter(str.isalpha, words))))


def _keyed_hash(*parts: Column) -> Column:
    return F.conv(
        F.left(F.sha2(F.concat_ws(":", *parts), 256), F.lit(12)), 16, 10
    ).cast("long")


def _make_entity(kind: Column, value: Column) -> Column:
    return F.concat(kind, F.lit(":"), value)


def _entity_value(entity: Column) -> Column:
    return F.substring_index(entity, ":", -1)


def _permute(symbols: Column, shift: Shift, tweak: Column) -> Column:
    """Shift each symbol by a keyed hash of the preceding symbols, forwards and then backwards.

    Each pass is invertible symbol by symbol, so distinct inputs give distinct outputs.
    """

    def apply_pass(acc: Column, direction: Column) -> Column:
        def shift_symbol(symbol: Column, i: Column) -> Column:
            context_length = F.least(i, F.lit(_CONTEXT_SYMBOLS))
            context = F.slice(acc, i - context_length + 1, context_length)
            return shift(symbol, _keyed_hash(tweak, direction, i, context))

        return F.reverse(F.transform(acc, shift_symbol))

    return F.aggregate(F.lit(["forwards", "backwards"]), symbols, apply_pass)


def _shift_character(character: Column, amount: Column) -> Column:
    def shift_in_alphabet(alphabet: Column) -> Column:
        index = (F.position(character, alphabet) + amount) % F.length(alphabet)
        return F.substr(alphabet, index.cast("int") + 1, F.lit(1))

    def shift_in_range(bounds: Column) -> Column:
        code_point = bounds[0] + (F.ascii(character) + amount) % (bounds[1] - bounds[0])
        return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")

    matching_alphabets = F.filter(
        F.lit(list(ALPHABETS)), lambda alphabet: alphabet.contains(character)
    )
    ranges = F.expr(
        f"array({', '.join(f'array({r.start}, {r.stop})' for r in letter_ranges())})"
    )
    matching_ranges = F.filter(
        ranges, lambda bounds: F.ascii(character).between(bounds[0], bounds[1] - 1)
    )
    return F.coalesce(
        bind(F.get(matching_alphabets, 0), shift_in_alphabet),
        bind(F.get(matching_ranges, 0), shift_in_range),
        character,
    )


def _shift_octet(octet: Column, amount: Column) -> Column:
    """Shift an IPv4 octet to a value below 256 with the same number of digits."""
    range_start, range_size = (
        F.lit(lookup)[F.length(octet) - 1] for lookup in ([0, 10, 100], [10, 90, 156])
    )
    return (range_start + (octet.cast("int") + amount) % range_size).cast("string")


def _check_digit(card: Column, body: Column) -> Column:
    """Compute the check digit that gives ``body`` the Luhn remainder of ``card``, valid or not."""

    def luhn_sum(number: Column) -> Column:
        weighted = F.transform(
            F.reverse(characters(number)),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        digit_sums = F.transform(
            weighted, lambda term: F.when(term > 9, term - 9).otherwise(term)
        )
        return F.aggregate(digit_sums, F.lit(0), lambda total, term: total + term)

    return F.pmod(
        luhn_sum(card) - luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)
    ).cast("string")
