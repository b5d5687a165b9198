"""Detect license texts and notices in documents.

Templates and documents are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003). An
inverted index over the templates maps shared fingerprints to candidates, each a template and an
estimated start offset. A banded, word-level local alignment around that offset then gives the
coverage and span. The index is serialized with the tasks, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tastemesh.llm.batches import row_wise_udf, run_starts, sanitise_text
from tastemesh.llm.license_templates import TEMPLATES, Template

# Any shared run of _GRAM_SIZE + _WINDOW - 1 alphanumeric characters yields a shared fingerprint.
_GRAM_SIZE = 12
_WINDOW = 6
_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD = re.compile(r"[^\W_]+")
# Minimum fraction of a template's fingerprints that a candidate must have within the band.
_MIN_SHARED = 0.1
_MAX_DRIFT = 32
_MATCH, _PENALTY = 2, 1


class Match(NamedTuple):
    """A template match spanning word indices ``first`` to ``last``, inclusive."""

    score: int
    coverage: float
    license: str
    first: int
    last: int


def scan_licenses(
    df: DataFrame, text_col: str = "text", templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add a ``licenses`` column: an array of ``license, coverage, start, end`` sorted by position.

    Case, punctuation and layout are ignored. Coverage is the fraction of template words that were
    aligned. Offsets are in code points, and ``end`` is exclusive. An alignment must include the
    template's distinguishing words and must not skip document words that would change the terms,
    so an unknown variant goes unreported rather than being labelled as a more permissive license.

    Overlapping matches are resolved by alignment score, then coverage, then license name. Null or
    empty texts have no matches. Every row, including duplicates, is scanned independently and in
    full, and empty input returns no rows. An existing ``licenses`` column is replaced.
    """
    schema = "array<struct<license: string, coverage: double, start: long, end: long>>"
    scan_udf = row_wise_udf(TemplateIndex(templates).scan, schema)
    return df.withColumn("licenses", scan_udf(sanitise_text(text_col)))


class TemplateIndex:
    """Inverted index from each fingerprint to its (template ID, word index) postings."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = templates
        self._words = [_words(template.text) for template in templates]
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._sizes = []
        for template_id, words in enumerate(self._words):
            fingerprints, offsets = winnow("".join(words))
            if not fingerprints:
                raise ValueError(
                    f"too short to fingerprint: {templates[template_id].text!r}"
                )
            self._sizes.append(len(fingerprints))
            for fingerprint, word_idx in zip(
                fingerprints, _word_indices(words, offsets)
            ):
                self._postings[fingerprint].append((template_id, word_idx))

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        words = _words(text)
        matches = best_matches(self._matches(words))
        spans = [word.span() for word in _WORD.finditer(text)] if matches else []
        return [
            (match.license, match.coverage, spans[match.first][0], spans[match.last][1])
            for match in matches
        ]

    def _votes(self, words: list[str]) -> dict[int, Counter[int]]:
        """Count shared fingerprints by template and implied starting word index."""
        fingerprints, offsets = winnow("".join(words))
        votes: dict[int, Counter[int]] = defaultdict(Counter)
        if not self._postings.keys().isdisjoint(fingerprints):
            for fingerprint, word_idx in zip(
                fingerprints, _word_indices(words, offsets)
            ):
                for template_id, template_word_idx in self._postings.get(
                    fingerprint, ()
                ):
                    votes[template_id][word_idx - template_word_idx] += 1
        return votes

    def _matches(self, words: list[str]) -> Iterator[Match]:
        for template_id, votes in self._votes(words).items():
            template, template_words = (
                self._templates[template_id],
                self._words[template_id],
            )
            drift = min(len(template_words) // 3, _MAX_DRIFT)
            visited = set()
            for start, _ in votes.most_common():
                band = range(start - drift, start + drift + 1)
                if start in visited or sum(
                    votes.get(i, 0) for i in band
                ) < self._needed(template_id):
                    continue
                visited.update(band)
                band_words = set(
                    words[max(band.start, 0) : max(band.stop + len(template_words), 0)]
                )
                if (
                    sum(word in band_words for word in template_words)
                    / len(template_words)
                    >= template.min_coverage
                ):
                    if match := alignment_to_match(
                        template, words, *align(template_words, words, start, drift)
                    ):
                        yield match

    def _needed(self, template_id: int) -> float:
        return _MIN_SHARED * self._sizes[template_id]


def alignment_to_match(
    template: Template, words: list[str], score: int, aligned: list[int]
) -> Match | None:
    """Convert an alignment to a match, or return None if coverage is too low or the terms differ."""
    coverage = len(aligned) / len(_words(template.text))
    if not aligned or coverage < template.min_coverage:
        return None
    skipped = {words[i] for i in {*range(aligned[0], aligned[-1])} - {*aligned}}
    if template.tolerates(skipped) and {words[i] for i in aligned}.issuperset(
        template.telling
    ):
        return Match(score, coverage, template.license, aligned[0], aligned[-1])
    return None


def best_matches(matches: Iterable[Match]) -> list[Match]:
    """Greedily select the best non-overlapping matches and return them sorted by position."""
    covered, selected = set(), []
    for match in sorted(matches, key=lambda m: (-m.score, -m.coverage, *m[2:])):
        if covered.isdisjoint(span := range(match.first, match.last + 1)):
            covered.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def winnow(text: str) -> tuple[list[int], np.ndarray]:
    """Return each window's minimum k-gram hash (rightmost on ties) and its start offset."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    gram_count = len(code_points) - _GRAM_SIZE + 1
    if gram_count < _WINDOW:
        return [], np.empty(0, np.int64)
    hashes = np.zeros(gram_count, np.uint32)
    for shift in range(_GRAM_SIZE):
        hashes += code_points[shift : shift + gram_count]
        hashes *= _MULTIPLIER
    sort_keys = hashes.astype(np.int64) << 31 | np.arange(gram_count - 1, -1, -1)
    shifted = (
        sort_keys[shift : gram_count - _WINDOW + 1 + shift] for shift in range(_WINDOW)
    )
    window_minima = reduce(np.minimum, shifted)
    selected = window_minima[run_starts(window_minima)]
    return (selected >> 31).tolist(), gram_count - 1 - (selected & (1 << 31) - 1)


def align(
    template_words: list[str], words: list[str], start: int, drift: int
) -> tuple[int, list[int]]:
    """Compute the best banded local alignment (Smith and Waterman, 1981).

    The band extends ``drift`` either side of the diagonal where ``template_words`` begins at
    ``start``. Returns the score and the matched indices in ``words``.
    """
    vocab = {word: word_id for word_id, word in enumerate(template_words)}
    search_range = range(start - drift, start + drift + len(template_words))
    word_ids = np.array(
        [vocab.get(words[i], -1) if 0 <= i < len(words) else -1 for i in search_range]
    )
    width = 2 * drift + 1
    is_match = sliding_window_view(word_ids, width) == np.array(
        [[vocab[word]] for word in template_words]
    )
    match_scores = np.where(is_match, _MATCH, -_PENALTY)
    # Row r holds the scores after r template words. Columns are diagonals, plus a final column of
    # zeros that pads the band.
    scores = np.zeros((len(template_words) + 1, width + 1), np.int64)
    gap_penalties = _PENALTY * np.arange(width)
    for row, row_match_scores in enumerate(match_scores):
        from_prev_row = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] - _PENALTY),
            0,
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(from_prev_row + gap_penalties) - gap_penalties
        )
    row, column = divmod(int(scores.argmax()), width + 1)
    best_score, aligned = int(scores[row, column]), []
    while scores[row, column]:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                aligned.append(search_range[row + column])
        elif scores[row, column] == scores[row - 1, column + 1] - _PENALTY:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return best_score, aligned[::-1]


def _words(text: str) -> list[str]:
    # Dotted capital I (U+0130) is the only letter whose lowercase form would split a word in two.
    return _WORD.findall(text.replace("İ", "I").lower())


def _word_indices(words: list[str], offsets: np.ndarray) -> list[int]:
    """Map character offsets in the concatenated words to word indices."""
    return np.searchsorted(
        np.cumsum([*map(len, words)]), offsets, side="right"
    ).tolist()
