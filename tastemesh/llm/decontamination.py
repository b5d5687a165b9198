"""Detect benchmark contamination in a training corpus.

Each word n-gram of a benchmark item is looked up in the corpus's positional index. The index is
built once, so checking a new benchmark does not require rescanning the corpus.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.llm.batches import sanitise_text
from tastemesh.llm.positional_index import (
    WORD_PATTERN,
    PositionalIndex,
    build_positional_index,
    find_phrases,
)
from tastemesh.llm.selection import filter_by_row_keys
from tastemesh.operators.skew import tiled_join
from tastemesh.sources.workspace import materialize


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Report the benchmark overlap of every indexed row.

    Returns ``doc_id, text_hash, n_words, n_hit, spans, item_ids``. A *window* is ``width``
    consecutive words of an item's ``text``, or the entire text if it is shorter. A match may
    include up to ``slop`` intervening words. ``spans`` holds the merged ``start, end`` word ranges
    covered by matches, and ``n_hit`` is their total length. ``item_ids`` holds the sorted, distinct
    IDs of the matching items.

    Null or empty texts have no words in either input, and long texts are not truncated. Items with
    a null ID contribute to spans but are not listed. Duplicate items count once, while duplicate
    documents each get a row. An empty benchmark matches nothing. Other columns are ignored.
    """
    windows = materialize(benchmark_windows(benchmark, width))
    matches = materialize(find_phrases(index, windows, slop).drop("doc_id"))
    item_matches = tiled_join(
        matches.select("row_no", "phrase").distinct(), windows, "phrase"
    )
    items = item_matches.groupBy("row_no").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    report = index.documents().join(
        _merge_spans(matches).join(items, "row_no"), "row_no", "left"
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    n_hit = F.zeroifnull("n_hit").alias("n_hit")
    return report.select("doc_id", "text_hash", "n_words", n_hit, *array_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the rest unchanged."""
    report = find_contamination(build_positional_index(docs), benchmark, width, slop)
    contaminated_keys = materialize(
        report.where("n_hit > 0").select("doc_id", "text_hash").distinct()
    )
    return filter_by_row_keys(docs, contaminated_keys, "left_anti")


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct ``item_id, phrase`` pairs for all sliding windows of ``width`` words."""
    if width < 1:
        raise ValueError("width must be positive")
    lowercased = F.translate(
        sanitise_text("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
    phrases = benchmark.select("item_id", words).select(
        "item_id", F.explode(windows).alias("phrase")
    )
    return phrases.where("phrase != ''").distinct()


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches, returning ``row_no, n_hit, spans``."""
    window_spec = Window.partitionBy("row_no").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn(
        "begins", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    with_span_ids = flagged.withColumn("span", F.count_if("begins").over(window_spec))
    spans = with_span_ids.groupBy("row_no", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("row_no").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
