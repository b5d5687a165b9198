"""Sampling-based frequent phrase mining (Toivonen, 1996) and collocation scoring.

Candidate phrases are mined from a sample at a lowered support threshold. One full pass then counts
the candidates and their negative border exactly. Any frequent phrase missed by that pass contains
a frequent border phrase, called a *failure*. Failures are added to the candidates, and further
passes count the newly reachable phrases until the candidate set converges. Those passes read only
the text segments that contain a failure.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.batches import sanitise_text
from tastemesh.llm.phrase_counting import CandidateFilter, PhraseScan
from tastemesh.operators.ranking import top_per_group
from tastemesh.operators.skew import skew_join
from tastemesh.sources.workspace import IterationCheckpoint, materialize, scratch_scope

log = logging.getLogger(__name__)

# The ISO 639 code for an undetermined language.
UNKNOWN_LANGUAGE = "und"


@dataclass(frozen=True)
class Sampling:
    """Candidate generation settings. These affect performance only, not the result.

    ``share`` is the fraction of rows to sample. A phrase becomes a candidate if its sample count is
    at most ``margin`` standard deviations below the scaled threshold. Candidates are broadcast in a
    filter of at most ``max_filter_bytes``; the more saturated it is, the more phrases are counted.
    """

    share: float = 0.1
    margin: float = 2.0
    max_filter_bytes: int = 64 << 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.share <= 1:
            raise ValueError("share must be above 0 and at most 1")

    def lowered(self, min_count: int) -> int:
        expected = self.share * min_count
        return max(
            math.ceil(expected - self.margin * math.sqrt(expected * (1 - self.share))),
            1,
        )


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Find all phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``lang, phrase, count``. Texts are read in full, with ASCII letters lowercased. Phrases
    never cross punctuation or line breaks, and occurrences may overlap. The empty phrase matches
    any word, so its count is the total word count for the language.

    A null ``lang`` becomes ``und``, and a null or empty text has no words. Duplicate rows are all
    counted, empty input returns no rows, and columns other than ``lang`` and ``text`` are ignored.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    lang = F.make_valid_utf8(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(lang.alias("lang"), sanitise_text("text").alias("text"))
    with scratch_scope():
        sample = materialize(texts.sample(sampling.share, seed=sampling.seed))
        sample_bytes = _text_bytes(sample)
        sample_min_count = sampling.lowered(min_count)
        # Maximum-length phrases need not be candidates: the negative border counts them anyway.
        candidates = PhraseScan(max_words - 1, CandidateFilter.everything()).frequent(
            sample, sample_bytes, sample_min_count
        )
        scan = PhraseScan(
            max_words,
            CandidateFilter.of(materialize(candidates), sampling.max_filter_bytes),
        )

    text_bytes = int(sample_bytes / sampling.share)
    all_phrases = new_phrases = materialize(scan.frequent(texts, text_bytes, min_count))
    checkpoint = IterationCheckpoint()
    while True:
        expanded_filter = scan.proposed.including(
            new_phrases.where(F.size(_words()) < max_words)
        )
        if expanded_filter == scan.proposed:
            return all_phrases
        scan = PhraseScan(max_words, expanded_filter, earlier=scan.proposed)
        texts = checkpoint.replace(scan.open_pieces(texts))
        text_bytes = _text_bytes(texts)
        log.info(
            "the negative border failed; counting on in %d bytes of text", text_bytes
        )
        new_phrases = materialize(scan.frequent(texts, text_bytes, min_count))
        all_phrases = all_phrases.union(new_phrases)


def _text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]


def _words() -> Column:
    return F.split("phrase", " ")


def score_collocations(phrases: DataFrame, absorb_percent: int = 100) -> DataFrame:
    """Score frequent phrases by their minimum lift over all two-way splits.

    Returns ``lang, phrase, count, left_count, right_count, word_count, score``. Lift is the ratio
    of the observed count to the count expected if the two parts were independent. It is computed
    with exact arithmetic, scaled by 1000 and rounded down. Ties go to the earliest split. A phrase
    is excluded if a longer frequent phrase contains it and has at least ``absorb_percent`` percent
    of its count.
    """
    totals = phrases.where("phrase = ''").selectExpr("lang", "count as word_count")
    split_position = F.explode(F.sequence(F.lit(1), F.size(_words()) - 1))
    splits = phrases.where(F.col("phrase").contains(" ")).withColumn(
        "cut", split_position
    )
    parts = {
        "left": F.array_join(F.slice(_words(), 1, "cut"), " "),
        "right": F.array_join(
            F.slice(_words(), F.col("cut") + 1, F.size(_words())), " "
        ),
    }
    splits = materialize(
        skew_join(splits.withColumns(parts), materialize(totals), "lang")
    )
    for side in parts:
        counts = phrases.selectExpr(
            "lang", f"phrase as {side}", f"count as {side}_count"
        )
        splits = materialize(skew_join(splits, counts, ["lang", side]))

    subsumed = splits.selectExpr(
        "lang",
        "count",
        "stack(2, left, left_count, right, right_count) as (phrase, own_count)",
    ).where(100 * F.col("count") >= absorb_percent * F.col("own_count"))
    count_cols = "count", "word_count", "left_count", "right_count"
    observed, total, left, right = (
        f"cast({name} as decimal(17))" for name in count_cols
    )
    score = F.expr(f"(1000 * {observed} * {total}) div ({left} * {right})").alias(
        "score"
    )
    min_split = F.min(F.struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    return (
        splits.groupBy("lang", "phrase")
        .agg(
            F.max("count").alias("count"),
            F.max("word_count").alias("word_count"),
            min_split,
        )
        .join(
            subsumed.select("lang", "phrase").distinct(),
            ["lang", "phrase"],
            "left_anti",
        )
        .select("lang", "phrase", "count", "weakest.*", "word_count")
        .select(
            "lang",
            "phrase",
            "count",
            "left_count",
            "right_count",
            "word_count",
            "score",
        )
    )


def top_collocations(
    phrases: DataFrame, k: int, absorb_percent: int = 100
) -> DataFrame:
    """Return the top ``k`` rows of :func:`score_collocations` per language, with a 1-based ``rank``.

    Ties are broken by descending count, then by phrase in byte order.
    """
    scored = materialize(score_collocations(phrases, absorb_percent))
    return top_per_group(
        scored, ["lang"], [F.desc("score"), F.desc("count"), "phrase"], k, "rank"
    )
