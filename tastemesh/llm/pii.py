"""Replacing personal data by realistic surrogates, in SQL functions only.

E-mail addresses, phone, card and social security numbers, IPv4 addresses and names of persons are
replaced by others of the same kind, layout, script and gender. Every row is rewritten where it is
read; nothing is shuffled, however often an entity occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.expressions import bind
from tastemesh.llm.pii_patterns import (
    NAME_CUES,
    GIVEN_NAMES,
    IDENTIFIERS,
    NAME_STOPWORDS,
    PARTICLES,
    TITLES,
    WORD_CHARACTER,
)
from tastemesh.llm.pii_surrogates import (
    RING_KINDS,
    SurrogateGenerator,
    entity_kind,
    format_like_mention,
)


def _alternation_pattern(words: Iterable[str]) -> str:
    """A pattern for any of the words, as written or in capitals."""
    spellings = (spelling for word in words for spelling in (word, word.upper()))
    return f"(?:{'|'.join(map(re.escape, spellings)) or '(?!)'})"


_BEGIN = f"(?<!{WORD_CHARACTER})"
_END = f"(?!{WORD_CHARACTER})"
_TITLE = _alternation_pattern(title for titles in TITLES.values() for title in titles)
_LETTERS = r"[\p{Ll}\p{Lu}\p{M}]{1,30}+"
_WORD = (
    f"(?!(?:{_TITLE}|{_alternation_pattern(NAME_STOPWORDS)}){_END})"
    rf"(?:\p{{Lu}}['’])?\p{{Lu}}{_LETTERS}(?:-\p{{Lu}}{_LETTERS}){{0,2}}{_END}"
)
# What may stand between the words of a name: initials, then particles.
_NAME_PREFIX = rf"(?:\p{{Lu}}(?:\.[ -]?| )){{0,3}}(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
# The name of a mailbox fills its field, which keeps the "Ask" of "Ask Jo Zulu <...>" out of it.
_FIELD_START = r"""(?:^|(?<=[\n"])|(?<=[:,;]\s{1,8}))"""
_BEFORE_ADDRESS = r"""(?="? ?<[^\s<>@]{1,64}+@)"""
_MAX_ATTEMPTS = 64


def replace_personal_data(
    rows: DataFrame,
    key: str,
    text: str = "text",
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Rewrite ``text`` and add ``pii``, an array of ``kind, surrogate, redrawn`` per mention.

    A person is recognised by a title, a listed given name, a phrase such as "my name is" or a
    mailbox such as ``From: Jo Zulu <jo@example.com>``. The name runs on for up to four capitalised
    words, with initials and particles among them. Its words are then replaced all over the document
    and in any letter case, even where they are ordinary words, and so are the initials before them.

    Under one ``key`` an entity has the same surrogate in every document and spelling, unless it
    collides in a document with another surrogate or a real value there. It is then ``redrawn`` for
    that document, and becomes a numbered placeholder if no value of its shape is free. Initials and
    listed given names only trade places, since one alone identifies nobody. Another given name gets
    a listed one if its title shows the gender, and is otherwise respelled like a surname.

    Whoever holds the key, or the query plan that embeds what is derived from it, can undo the
    replacement. A null text stays null, and a text without personal data stays as it is. Rows are
    rewritten one by one and whole, repeated ones too, so an empty table stays empty; an input
    column ``pii`` is replaced.
    """
    surrogates = SurrogateGenerator(key, given_names)
    known = [name for names in given_names.values() for name in names]
    content = F.col(text)
    persons = F.col("pii")
    pattern = F.col("pii.pattern")
    wanted = bind(
        _extract_name_words(persons), lambda names: _mention_pattern(content, names)
    )
    mentions = F.coalesce(F.regexp_extract_all(content, pattern, 0), F.array())
    replacements = bind(
        mentions, lambda own: _build_replacements(own, F.col("pii.titled"), surrogates)
    )
    # Each step hands its result on in the one column that may be overwritten.
    return (
        rows.withColumn("pii", _extract_person_names(content, known))
        .withColumn(
            "pii",
            F.struct(
                wanted.alias("pattern"), _given_names_by_gender(persons).alias("titled")
            ),
        )
        .withColumn(
            "pii",
            bind(
                replacements,
                lambda chosen: _apply_replacements(content, pattern, chosen),
            ),
        )
        .withColumns({text: F.col("pii.text"), "pii": F.col("pii.mentions")})
    )


def _extract_person_names(text: Column, known: Sequence[str]) -> Column:
    """The distinct whole names in a text, with their titles, one per line."""
    first = f"{_NAME_PREFIX}{_WORD}"
    further = f"(?: {_NAME_PREFIX}{_WORD})"
    titled = rf"(?:{_TITLE}\.? ){{1,3}}+{first}{further}{{0,3}}"
    listed = f"(?={_alternation_pattern(known)}[ -]){_WORD}{further}{{1,3}}"
    cued = rf"(?<={_alternation_pattern(NAME_CUES)}\s{{1,8}}){first}{further}{{1,3}}"
    mailbox = f"{_FIELD_START}{first}{further}{{1,3}}{_BEFORE_ADDRESS}"
    forms = "|".join((titled, listed, cued, mailbox))
    # The look-ahead spares most capitals the long lists of alternatives.
    likely = rf"(?=\p{{Lu}}[\p{{L}}-]{{0,62}}+\.? {_NAME_PREFIX}\p{{Lu}}){_BEGIN}"
    found = F.regexp_extract_all(text, F.lit(f"{likely}(?:{forms})"), 0)
    return F.array_join(F.array_distinct(found), "\n")


def _extract_name_words(persons: Column) -> Column:
    """The distinct words of the names. Both halves of a double name count on their own."""
    words = F.regexp_extract_all(persons, F.lit(f"{_BEGIN}{_WORD}"), 0)
    return F.array_distinct(
        F.flatten(F.transform(words, lambda word: F.split(word, "-")))
    )


def _given_names_by_gender(persons: Column) -> Column:
    """By gender, the first of several words of a name after a title of that gender."""

    def after(titles: Sequence[str]) -> Column:
        title = rf"{_BEGIN}{_alternation_pattern(titles)}\.? (?:{_TITLE}\.? )*+"
        found = F.regexp_extract_all(persons, F.lit(f"{title}({_WORD}) "), 1)
        return F.transform(found, lambda name: F.lower(name))

    return F.struct(
        *(after(titles).alias(gender) for gender, titles in TITLES.items() if gender)
    )


def _mention_pattern(text: Column, names: Column) -> Column:
    """The pattern of all mentions in this text, or null if it cannot have any."""
    name = F.concat(F.lit("(?iu:"), F.array_join(names, "|"), F.lit(")"))
    # Without its full stop, a capital is an initial only if it is not the English "A" or "I".
    initial = F.lit(rf"|\p{{Lu}}(?=(?:\.[ -]?|(?<![AI]) ){_NAME_PREFIX}(?=\p{{Lu}})")
    persons = F.when(
        F.size(names) > 0, F.concat(name, initial, name, F.lit(f"{_END})"))
    )
    choices = F.concat_ws("|", F.lit("|".join(IDENTIFIERS.values())), persons)
    pattern = F.concat(F.lit(f"{_BEGIN}(?:"), choices, F.lit(f"){_END}"))
    return F.when((F.size(names) > 0) | text.rlike(r"[\d@]"), pattern)


def _build_replacements(
    mentions: Column, titled: Column, surrogates: SurrogateGenerator
) -> Column:
    """``kind, surrogate, redrawn`` for each mention."""

    def proposed(entity: Column) -> Column:
        return F.struct(
            entity.alias("real"), surrogates.draw(entity, F.lit(0)).alias("drawn")
        )

    def settle(proposals: Column) -> Column:
        def with_redraws(redraws: Column) -> Column:
            return F.zip_with(
                mentions, proposals, lambda m, p: _build_replacement(m, p, redraws)
            )

        return bind(_resolve_collisions(proposals, surrogates), with_redraws)

    entities = F.transform(mentions, lambda mention: surrogates.entity(mention, titled))
    return bind(F.transform(entities, proposed), settle)


def _build_replacement(mention: Column, proposal: Column, redraws: Column) -> Column:
    kind = entity_kind(proposal["drawn"])
    number = F.array_position(redraws["real"], proposal["real"])
    drawn = F.when(number == 0, proposal["drawn"]).otherwise(
        F.get(redraws["drawn"], (number - 1).cast("int"))
    )
    placeholder = F.format_string("[%s %d]", kind, number)
    surrogate = bind(
        drawn, lambda new: F.nvl2(new, format_like_mention(new, mention), placeholder)
    )
    return F.struct(
        kind.alias("kind"), surrogate.alias("surrogate"), (number > 0).alias("redrawn")
    )


def _resolve_collisions(proposals: Column, surrogates: SurrogateGenerator) -> Column:
    """The ``real`` entities whose surrogates collide, and the free ones ``drawn`` for them."""

    def repeated(values: Column) -> Column:
        return F.filter(values, lambda value, at: value == F.get(values, at - 1))

    def colliding(contested: Column) -> Column:
        movable = F.filter(
            proposals, lambda one: ~entity_kind(one["real"]).isin(*RING_KINDS)
        )
        losers = F.filter(
            movable, lambda one: F.array_contains(contested, one["drawn"])
        )
        return F.array_distinct(losers["real"])

    def redraw(taken: Column, entities: Column) -> Column:
        def first_free(so_far: Column, entity: Column) -> Column:
            def if_free(new: Column) -> Column:
                seen = F.array_position(taken, new) + F.array_position(so_far, new)
                return F.when(seen == 0, new)

            found = F.aggregate(
                F.sequence(F.lit(1), F.lit(_MAX_ATTEMPTS)),
                F.lit(None).cast("string"),
                lambda free, n: F.coalesce(
                    free, bind(surrogates.draw(entity, n), if_free)
                ),
            )
            return F.array_append(so_far, found)

        drawn = F.aggregate(entities, F.array().cast("array<string>"), first_free)
        return F.struct(entities.alias("real"), drawn.alias("drawn"))

    def resolve(taken: Column) -> Column:
        return bind(
            bind(repeated(taken), colliding), lambda entities: redraw(taken, entities)
        )

    # Every entity and its surrogate are listed once, so whatever is listed twice is a collision.
    pairs = F.transform(
        proposals, lambda one: F.concat_ws(" ", one["real"], one["drawn"])
    )
    listed = F.flatten(
        F.transform(F.array_distinct(pairs), lambda pair: F.split(pair, " "))
    )
    return bind(F.sort_array(listed), resolve)


def _apply_replacements(text: Column, pattern: Column, replacements: Column) -> Column:
    gaps = F.split(text, pattern)
    pieces = F.zip_with(
        gaps, replacements["surrogate"], lambda gap, new: F.concat_ws("", gap, new)
    )
    result = F.when(F.size(replacements) > 0, F.array_join(pieces, "")).otherwise(text)
    return F.struct(result.alias("text"), replacements.alias("mentions"))
