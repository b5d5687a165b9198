"""Plain-Python reference implementation of the toxicity model for whitespace-delimited text."""

import math
from collections import defaultdict

import numpy as np


def logistic(value):
    return 1 / (1 + np.exp(-value))


def get_stems(word):
    return [
        word[:-suffix_len] for suffix_len in range(1, 6) if len(word) - suffix_len >= 4
    ]


def fit_lexicon(examples, vocab_size):
    """Fit a lexicon on ``(words, toxic)`` examples and return a function mapping a word to its log-odds."""
    word_counts = defaultdict(lambda: np.zeros(2))
    stem_counts = defaultdict(lambda: np.zeros(2))
    for words, toxic in examples:
        for word in set(words):
            word_counts[word] += toxic, not toxic
    for word, counts in word_counts.items():
        for stem in get_stems(word):
            stem_counts[stem] += counts / max(1, counts.sum() / 10)
    totals = sum(word_counts.values()) + 1
    class_priors = totals / totals.sum()
    base_log_odds = math.log(totals[0] / totals[1])

    def is_significantly_toxic(counts):
        expected = counts.sum() * class_priors
        g_statistic = 2 * sum(
            n * math.log(n / mean) for n, mean in zip(counts, expected) if n
        )
        return counts[0] > expected[0] and g_statistic >= 2 * math.log1p(6 * vocab_size)

    def posterior(counts, stem_log_odds):
        prior = logistic(base_log_odds + stem_log_odds)
        value = (
            math.log((counts[0] + 2 * prior) / (counts[1] + 2 * (1 - prior)))
            - base_log_odds
        )
        return value if value >= 3 else 0

    def log_odds(word):
        stem_log_odds = max(
            [
                0,
                *(
                    posterior(stem_counts[s], 0)
                    for s in get_stems(word)
                    if is_significantly_toxic(stem_counts[s])
                ),
            ]
        )
        return (
            posterior(word_counts[word], stem_log_odds)
            if stem_log_odds or is_significantly_toxic(word_counts[word])
            else 0
        )

    return log_odds


def fit(examples, find_segments):
    """Fit the model on ``(text, toxic, fold)`` examples and return a function that scores a text."""
    examples = [(text.lower().split(), toxic, fold) for text, toxic, fold in examples]
    vocab_size = len({word for words, _, _ in examples for word in words})
    lexicons = {
        held_out_fold: fit_lexicon(
            [row[:2] for row in examples if row[2] != held_out_fold], vocab_size
        )
        for held_out_fold in [*range(4), None]
    }

    def score_segments(words, fold=None):
        return [
            total
            for *_, total in find_segments([lexicons[fold](w) - 0.02 for w in words])
        ]

    scored_examples = [
        (score_segments(words, fold), len(words), toxic)
        for words, toxic, fold in examples
    ]
    clean_scores = [
        round(total, 1)
        for totals, _, toxic in scored_examples
        if not toxic
        for total in totals
    ]
    n_clean_words = sum(length for _, length, toxic in scored_examples if not toxic)
    median, upper_quartile = np.quantile(clean_scores or [0], [0.5, 0.75])
    scale = max((upper_quartile - median) / math.log(2), 1)
    location = max(median - scale * math.log(2), 0)
    rate = (len(clean_scores) + 1) / (n_clean_words + 1)

    def compute_evidence(totals, length):
        expected = (
            rate * length * math.exp((location - total) / scale) for total in totals
        )
        return math.log1p(sum(-math.log(count) for count in expected if count < 1))

    features = np.array(
        [(1, round(compute_evidence(*example[:2]), 2)) for example in scored_examples]
    )
    labels, weights = np.array([toxic for *_, toxic in scored_examples]), np.zeros(2)
    # Using a fixed bound on the Hessian ensures that every step improves the objective.
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + 0.05 * np.eye(2))
    for _ in range(5_000):
        weights += inv_hessian_bound @ (
            features.T @ (labels - logistic(features @ weights)) - 0.05 * weights
        )

    def score(text):
        words = text.lower().split()
        return logistic(
            weights @ (1, compute_evidence(score_segments(words), len(words)))
        )

    return score
