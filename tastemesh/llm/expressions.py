"""Column expression helpers for text operators that use only built-in Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_BLOCK = 128


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside a lambda, Spark would otherwise re-evaluate the expression at every reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def characters(text: Column) -> Column:
    return F.split(text, "")


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def prefix_sums(initial: Column, terms: Column) -> Column:
        return F.aggregate(
            terms,
            F.array(initial.cast("long")),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(terms: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(terms), F.lit(1)), F.lit(_SUM_BLOCK)
        )
        return F.transform(starts, lambda start: F.slice(terms, start, _SUM_BLOCK))

    def sum_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def accumulate_block(offset: Column, block: Column) -> Column:
        return F.slice(prefix_sums(offset, block), 2, _SUM_BLOCK)

    def accumulate_all(blocks: Column) -> Column:
        offsets = F.slice(
            prefix_sums(F.lit(0), F.transform(blocks, sum_block)), 1, F.size(blocks)
        )
        return F.flatten(F.zip_with(offsets, blocks, accumulate_block))

    return bind(bind(values, split_into_blocks), accumulate_all)


def find_match_spans(
    text: Column, pattern: str, group: int = 0, span_full_match: bool = False
) -> Column:
    """Return the leftmost, non-overlapping regex matches as ``array<value, start, end>``.

    Offsets are in code points. ``value`` is the given capture group, which must extend to the end
    of the match. ``start`` refers to the group, or to the full match if ``span_full_match`` is set.
    """

    def with_length(value: Column, span_text: Column) -> Column:
        return F.struct(value.alias("value"), F.length(span_text).alias("length"))

    def to_span(match: Column, end: Column) -> Column:
        start = end - match["length"]
        return F.struct(
            match["value"].alias("value"), start.alias("start"), end.alias("end")
        )

    def compute_spans(values: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0) if group else values
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(F.size(values) > 0, running_sums(deltas)).otherwise(F.array())
        return F.zip_with(
            F.zip_with(values, matches if span_full_match else values, with_length),
            ends,
            to_span,
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), group), compute_spans)
