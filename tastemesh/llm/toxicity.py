"""Score toxicity using maximal-scoring segments.

Each word is scored by its log-odds of coming from a toxic text, estimated under a Dirichlet prior.
One scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999). In ``n`` clean words,
about ``K * n * exp(-decay * s)`` segments score ``s`` or more (Karlin and Altschul, 1990). The
negative log of this E-value is a segment's surprise. The summed surprise is mapped to a
probability, so a short passage counts even in a long text and length alone does not raise the score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tastemesh.llm.batches import row_wise_udf, sanitise_text
from tastemesh.llm.parity_sketch import Resemblance, split_words
from tastemesh.operators.skew import skew_join
from tastemesh.sources.workspace import IterationCheckpoint, materialize, scratch_scope

# Kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED = "぀-ヿ㐀-鿿"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")
# A word's stems are the prefixes left after stripping a short suffix.
_MIN_STEM = 4
_MAX_SUFFIX = 5
# Cap each word's contribution to a stem, so a stem must be predictive across several word forms.
_WORD_WEIGHT_CAP = 10
# Smaller log-odds reflect the mix of languages and topics, and would accumulate over a long text.
_MIN_LOG_ODDS = 3.0
# Subtracted from every word's score so that a passage does not extend beyond its evidence.
_GAP_PENALTY = 0.02
_FOLDS = 4
# Factor by which the bottom-k signature size grows on each near-duplicate detection pass.
_SKETCH_GROWTH = 8


class Segment(NamedTuple):
    """Words ``start`` to ``end``, where the cumulative score rises from ``low`` to ``high``."""

    start: int
    end: int
    low: float
    high: float

    @property
    def score(self) -> float:
        return self.high - self.low


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all disjoint maximal-scoring segments in linear time.

    A new segment is merged with the most recent one that has a lower ``low``, if that one also has
    a lower ``high``. ``predecessors`` points from each segment to the most recent one with a lower
    ``low``, so no segment is skipped over twice.
    """
    totals = np.cumsum(np.append(0.0, scores))
    segments: list[Segment] = []
    predecessors: list[int] = []
    for i in np.flatnonzero(scores > 0).tolist():
        current = Segment(i, i + 1, totals.item(i), totals.item(i + 1))
        prev_idx = len(segments) - 1
        while prev_idx >= 0:
            previous = segments[prev_idx]
            predecessor_idx = predecessors[prev_idx]
            if previous.low < current.low:
                if previous.high >= current.high:
                    break
                current = Segment(
                    previous.start, current.end, previous.low, current.high
                )
                del segments[prev_idx:], predecessors[prev_idx:]
            prev_idx = predecessor_idx
        segments.append(current)
        predecessors.append(prev_idx)
    return segments


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of words and stems. An unknown word falls back to its highest stem score, or 0."""

    words: dict[str, float]
    stems: dict[str, float]

    @cached_property
    def _roots(self) -> set[str]:
        return {stem[:_MIN_STEM] for stem in self.stems}

    def log_odds(self, word: str) -> float:
        if word in self.words or word[:_MIN_STEM] not in self._roots:
            return self.words.get(word, 0.0)
        return max(self.stems.get(word[:-n], 0.0) for n in range(1, _MAX_SUFFIX + 1))

    def segments(self, words: list[str]) -> list[Segment]:
        scores = {word: self.log_odds(word.lower()) for word in set(words)}
        return maximal_segments(
            np.fromiter(map(scores.get, words), float, len(words)) - _GAP_PENALTY
        )


@dataclass(frozen=True)
class NullDistribution:
    """The extreme value distribution of segment scores in clean text."""

    log_k: float
    decay: float

    def surprise(self, score: float, word_count: int) -> float:
        """Return the negative log of the expected number of segments scoring at least ``score``."""
        return self.decay * score - self.log_k - math.log(word_count)

    def evidence(self, scores: list[float], word_count: int) -> float:
        """Return ``log1p`` of the summed surprise of the segments with an E-value below 1."""
        return math.log1p(
            sum(max(self.surprise(score, word_count), 0.0) for score in scores)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model in which a text's toxicity log-odds are ``intercept + slope * evidence``."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float

    def judge(self, text: str, significance: float) -> tuple[float, list[tuple]]:
        """Return the probability that ``text`` is toxic, and its significant passages."""
        words = _WORD.findall(text)
        segments = self.lexicon.segments(words)
        evidence = self.chance.evidence(
            [segment.score for segment in segments], len(words)
        )
        passages, spans = [], None
        for segment in segments:
            e_value = math.exp(
                min(-self.chance.surprise(segment.score, len(words)), 30)
            )
            if (p_value := -math.expm1(-e_value)) <= significance:
                spans = spans or [match.span() for match in _WORD.finditer(text)]
                start = spans[segment.start][0]
                end = spans[segment.end - 1][1]
                passages.append((start, end, segment.score, p_value))
        return float(_logistic(self.intercept + self.slope * evidence)), passages


def score_toxicity(
    df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    significance: float = 0.05,
) -> DataFrame:
    """Add ``toxicity``: a ``score`` from 0 to 1 and the statistically significant ``passages``.

    Each passage has ``start, end`` offsets in code points, ``log_odds`` and ``p_value``. Null or
    empty text gets the same baseline score as any text with no evidence. Each row is scored
    independently and in full, including duplicates, and empty input gives empty output. An existing
    ``toxicity`` column is overwritten.
    """
    return df.withColumn("toxicity", _score_text(model, text_col, significance))


def drop_toxic(
    df: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    return df.where(_score_text(model, text_col, significance=0)["score"] < threshold)


def _score_text(model: ToxicityModel, text_col: str, significance: float) -> Column:
    passage_type = "struct<start: long, end: long, log_odds: double, p_value: double>"
    score_udf = row_wise_udf(
        lambda text: model.judge(text, significance),
        f"score double, passages array<{passage_type}>",
    )
    return score_udf(sanitise_text(text_col))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 2.0,
    max_labels: int = 500_000,
    max_terms: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Labels are downsampled by hash to at most ``max_labels``. Near-duplicate candidates are found
    with MinHash, which can miss some, and are deduplicated only if :class:`Resemblance` confirms
    the match. The lexicon holds every significant word and stem, each with a Dirichlet prior of
    ``prior`` pseudocounts. A word's pseudocounts follow the class ratio of its stem. The lexicon is
    shipped to every task, so more than ``max_terms`` words or stems raises an error; it is never
    truncated.

    Label rows containing a null are ignored, and an id with conflicting labels is treated as toxic.
    If either class has no words, as with empty input, the model scores every text 0.5.
    """
    with scratch_scope():
        return _fit(
            materialize(_labelled_texts(docs, labels, max_labels)), prior, max_terms
        )


def _fit(examples: DataFrame, prior: float, max_terms: int) -> ToxicityModel:
    *fold_lexicons, lexicon = _fit_lexicons(examples, prior, max_terms)

    # In-sample scores are optimistically biased, so score each text with its out-of-fold lexicon.
    def scan(text: str, fold: int) -> tuple[int, list[float]]:
        words = _WORD.findall(text)
        return len(words), [
            segment.score for segment in fold_lexicons[fold].segments(words)
        ]

    result = row_wise_udf(scan, "word_count long, scores array<double>")(
        "text", "fold"
    ).alias("found")
    scans = materialize(examples.select("toxic", result).select("toxic", "found.*"))
    null_dist = _fit_null_distribution(scans.where("not toxic"))
    return ToxicityModel(lexicon, null_dist, *_fit_logistic(scans, null_dist))


def _labelled_texts(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    # Pre-sample to about twice the limit to keep the top-k sort small without changing its result.
    fraction = (
        2
        * max_labels
        / max(labels.agg(F.approx_count_distinct("doc_id")).first()[0], 1)
    )
    sampled_labels = (
        labels.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )

    labelled = docs.select("doc_id", sanitise_text("text").alias("text"))
    labelled = labelled.join(F.broadcast(sampled_labels), "doc_id")
    hashed = materialize(
        labelled.select(_bottom_k_signature(1).alias("min_hash"), "toxic", "text")
    )
    return _drop_near_duplicates(hashed).selectExpr(
        "text", "toxic", f"min_hash % {_FOLDS} as fold"
    )


def _bottom_k_signature(count: int) -> Column:
    """Combine the ``count`` smallest shingle hashes of ``text`` into a single integer."""

    def compute_signature(text: bytes) -> int:
        min_hashes = Resemblance().addresses(split_words(text) or [b""])[:count]
        return int(np.bitwise_xor.reduce(min_hashes) >> 1)

    return row_wise_udf(compute_signature, "long")(F.col("text").cast("binary"))


def _drop_near_duplicates(hashed: DataFrame) -> DataFrame:
    """Return ``min_hash, toxic, text`` with confirmed near-duplicates removed within each class.

    Each text is compared with the first text in its ``min_hash`` bucket. A shared passage alone can
    cause a collision, so unmatched texts are rebucketed with larger signatures until none remain.
    """

    def differs(text: bytes, first: bytes) -> bool:
        return split_words(text) != split_words(first) and not Resemblance().links(
            text, first
        )

    bucket_key = ["min_hash", "toxic"]
    sketch_key = ["min_hash", "toxic", "sketch"]
    is_distinct = row_wise_udf(differs, "boolean")(
        F.expr("binary(text)"), F.expr("binary(first)")
    )
    collisions = materialize(hashed.groupBy(*bucket_key).count().where("count > 1"))
    deduplicated = skew_join(hashed, collisions, bucket_key, "left_anti")
    pending = skew_join(hashed, collisions, bucket_key, "left_semi")
    k = 1
    keyed_checkpoint = IterationCheckpoint()
    pending_checkpoint = IterationCheckpoint()
    while not pending.isEmpty():
        keyed = keyed_checkpoint.replace(
            pending.withColumn("sketch", _bottom_k_signature(k))
        )
        canonical = materialize(
            keyed.groupBy(*sketch_key).agg(F.min("text").alias("first"))
        )
        deduplicated = deduplicated.unionByName(
            canonical.selectExpr(*bucket_key, "first as text")
        )
        unmatched = skew_join(keyed, canonical, sketch_key).where(is_distinct)
        pending = pending_checkpoint.replace(unmatched.select(*hashed.columns))
        k *= _SKETCH_GROWTH
    return deduplicated


@dataclass(frozen=True)
class _CountColumns:
    """The per-class count column names for one training split, and its overall toxic ``share``."""

    toxic: str
    clean: str
    share: float

    def telling(self, threshold: float) -> Column:
        """Test whether a term skews toxic with a likelihood-ratio statistic >= ``threshold``."""
        toxic = F.col(self.toxic)
        clean = F.col(self.clean)
        statistic = 2 * sum(
            F.when(
                count > 0, count * F.log(count / ((toxic + clean) * class_share))
            ).otherwise(0)
            for count, class_share in ((toxic, self.share), (clean, 1 - self.share))
        )
        return (toxic > self.share * (toxic + clean)) & (statistic >= threshold)

    def log_odds(self, counts: Row, prior: float, prior_log_odds: float = 0.0) -> float:
        """Return the log-odds under the posterior mean, or 0 if too small to be reliable."""
        base_log_odds = math.log(self.share / (1 - self.share))
        pseudocount = prior * _logistic(base_log_odds + prior_log_odds)
        odds = (counts[self.toxic] + pseudocount) / (
            counts[self.clean] + prior - pseudocount
        )
        return (
            score if (score := math.log(odds) - base_log_odds) >= _MIN_LOG_ODDS else 0.0
        )


def _fit_lexicons(examples: DataFrame, prior: float, max_terms: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all examples."""
    words, splits, vocab_size = _count_words(examples)
    # Correct for multiple testing, so that hardly any word or stem is significant by chance.
    threshold = 2 * math.log1p(vocab_size * (1 + _MAX_SUFFIX))
    significance_flags = F.array(*(split.telling(threshold) for split in splits))

    def collect_terms(terms: DataFrame, force_include: Column) -> list[Row]:
        flagged = terms.withColumn("telling", significance_flags)
        selected = materialize(
            flagged.where(F.array_contains("telling", True) | force_include)
        )
        if (count := selected.count()) > max_terms:
            raise ValueError(
                f"{count} terms tell the classes apart; raise max_terms to hold them"
            )
        return selected.collect()

    stem_rows = collect_terms(_count_stems(words, splits), F.lit(False))
    stem_lexicons = []
    for i, split in enumerate(splits):
        scored = (
            (row.term, split.log_odds(row, prior))
            for row in stem_rows
            if row.telling[i]
        )
        stem_lexicons.append(
            Lexicon({}, {stem: score for stem, score in scored if score})
        )
    # Also include words with a toxic stem, since their own counts may show they are not toxic.
    has_toxic_stem = row_wise_udf(
        lambda w: any(lex.log_odds(w) for lex in stem_lexicons), "boolean"
    )
    word_rows = collect_terms(words, has_toxic_stem("term"))
    lexicons = []
    for i, (split, stem_lexicon) in enumerate(zip(splits, stem_lexicons)):
        word_scores = {
            row.term: split.log_odds(row, prior, stem_log_odds)
            for row in word_rows
            if (stem_log_odds := stem_lexicon.log_odds(row.term)) or row.telling[i]
        }
        lexicons.append(Lexicon(word_scores, stem_lexicon.stems))
    return lexicons


def _count_words(examples: DataFrame) -> tuple[DataFrame, list[_CountColumns], int]:
    """Compute per-class document frequencies of each ``term``, per held-out fold and overall.

    Return the counts, the count columns of each training split, and the vocabulary size.
    """

    def extract_terms(text: str) -> list[str]:
        return list({word.lower() for word in _WORD.findall(text)})

    terms = examples.withColumn(
        "term", F.explode(row_wise_udf(extract_terms, "array<string>")("text"))
    )
    col_names = [
        (f"toxic_{held_out}", f"clean_{held_out}") for held_out in range(_FOLDS + 1)
    ]
    count_exprs = (
        F.count_if((F.col("toxic") == is_toxic) & (F.col("fold") != held_out)).alias(
            name
        )
        for held_out, pair in enumerate(col_names)
        for name, is_toxic in zip(pair, (True, False))
    )
    words = materialize(terms.groupBy("term").agg(*count_exprs))
    sum_exprs = (
        (F.zeroifnull(F.sum(name)) + 1).alias(name) for name in words.columns[1:]
    )
    totals = words.agg(F.count("*").alias("terms"), *sum_exprs).first()
    splits = [
        _CountColumns(a, b, totals[a] / (totals[a] + totals[b])) for a, b in col_names
    ]
    return words, splits, totals.terms


def _count_stems(words: DataFrame, splits: list[_CountColumns]) -> DataFrame:
    suffix_lengths = F.sequence(F.lit(1), F.lit(_MAX_SUFFIX))
    stems = F.transform(suffix_lengths, lambda n: F.left("term", F.length("term") - n))
    capped_sums = (
        F.expr(
            f"sum({name} / greatest(1, ({s.toxic} + {s.clean}) / {_WORD_WEIGHT_CAP})) as {name}"
        )
        for s in splits
        for name in (s.toxic, s.clean)
    )
    stemmed = words.withColumn("term", F.explode(stems)).where(
        F.length("term") >= _MIN_STEM
    )
    return stemmed.groupBy("term").agg(*capped_sums)


def _fit_null_distribution(clean_scans: DataFrame) -> NullDistribution:
    """Fit an exponential tail to the rate, median and upper quartile of clean-text segment scores.

    Quartiles are robust to mislabelled texts. The decay is at most 1, its value for true log-odds.
    """
    word_count = clean_scans.agg(F.zeroifnull(F.sum("word_count"))).first()[0]
    scores = clean_scans.select(F.explode("scores").alias("score"))
    count, quartiles = scores.selectExpr(
        "count(*)", "percentile(round(score, 1), array(0.5, 0.75))"
    ).first()
    median, upper_quartile = quartiles or (0.0, 0.0)
    scale = max((upper_quartile - median) / math.log(2), 1.0)
    location = max(median - scale * math.log(2), 0.0)
    return NullDistribution(
        math.log((count + 1) / (word_count + 1)) + location / scale, 1 / scale
    )


def _fit_logistic(scans: DataFrame, null_dist: NullDistribution) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method on a histogram, with a weak Gaussian prior."""
    log_kn = null_dist.log_k + F.log("word_count")
    surprises = F.transform("scores", lambda score: null_dist.decay * score - log_kn)
    total_surprise = F.aggregate(
        surprises, F.lit(0.0), lambda acc, x: F.greatest(acc + x, acc)
    )
    evidence = F.round(F.log1p(total_surprise), 2)
    examples = scans.where("word_count > 0").select(evidence.alias("evidence"), "toxic")
    histogram = sorted(examples.groupBy("evidence", "toxic").count().collect())
    if len({row.toxic for row in histogram}) < 2:
        return 0.0, 0.0
    values, labels, weights = np.array(histogram, float).T
    design = np.stack([np.ones_like(values), values])
    coefs = np.zeros(2)
    l2_penalty = 0.05
    for _ in range(200):
        probs = _logistic(coefs @ design)
        gradient = design @ (weights * (labels - probs)) - l2_penalty * coefs
        hessian = (
            design * weights * probs * (1 - probs)
        ) @ design.T + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(np.abs(step).max(), 1)
    return coefs.item(0), coefs.item(1)


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
