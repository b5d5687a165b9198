"""Bloom filters that prune business pairs not linked by any request before the shuffle.

A business's filter is replicated to each of its ratings, so popular businesses need small filters.
Each link is therefore stored only on its lower-degree endpoint, as in triangle counting, and each
filter is sized by its link count. The false positive rate is about 1% regardless of the endpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.skew import HotKeys
from tastemesh.sources.workspace import materialize

_LINKS_PER_WORD = 4
# Width of the hash identifying a linked business. It bounds the size of a filter and its tag set.
_TAG_BITS = 20
# A filter can always be replicated to this many ratings. Above that, it is omitted from a rating
# if it is larger than the pairs it could prune, at roughly _WORDS_PER_PAIR words per pair.
_REPLICATION_ALLOWANCE = 64
_WORDS_PER_PAIR = 8


def with_link_filters(
    cells: DataFrame, histories: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return linked businesses' cells with ``is_target`` and a nullable Bloom filter, ``links``."""
    target_is_rarer = _is_rarer(
        "business_id", "business_degree", "other_id", "other_degree"
    )
    endpoints = histories.selectExpr(
        f"stack(2, business_id, if({target_is_rarer}, {_tag_sql('other_id')}, null), true,"
        f" other_id, if({target_is_rarer}, null, {_tag_sql('business_id')}), false)"
        " as (business_id, tag, is_target)"
    )
    group_cols = ["business_id", "is_target"]
    # Only the first groupBy shuffles. Negative tags are placeholders that preserve empty words.
    filters = (
        endpoints.groupBy("business_id")
        .agg(
            F.bool_or("is_target").alias("is_target"),
            F.collect_set("tag").alias("tags"),
        )
        .selectExpr("*", f"int(size(tags) div {_LINKS_PER_WORD} + 1) as words")
        .selectExpr(
            *group_cols, "words", "explode(concat(tags, sequence(-words, -1))) as tag"
        )
        .groupBy(*group_cols, F.expr("pmod(tag, words) as word"))
        .agg(F.expr(f"bit_or(if(tag < 0, 0, {_bitmask_sql('tag')})) as bits"))
        .groupBy(*group_cols)
        .agg(F.expr("sort_array(collect_list((word, bits))).bits as links"))
    )
    keep_filter = f"business_degree <= {_REPLICATION_ALLOWANCE} or size(links) <= {_WORDS_PER_PAIR} * user_degree"
    joined = hot_keys.join(cells, materialize(filters), "business_id")
    return joined.withColumn("links", F.expr(f"if({keep_filter}, links, null)"))


def may_be_linked() -> Column:
    """Test whether two joined cells, suffixed ``_1`` and ``_2``, may be linked (no false negatives)."""

    def might_contain(filter_col: str, business_col: str) -> str:
        tag = _tag_sql(business_col)
        return f"{filter_col} is null or ~{filter_col}[{tag} % size({filter_col})] & {_bitmask_sql(tag)} = 0"

    endpoint_cols = (
        f"business_{name}_{side}" for side in (1, 2) for name in ("id", "degree")
    )
    in_first = might_contain("links_1", "business_id_2")
    in_second = might_contain("links_2", "business_id_1")
    return F.expr(f"if({_is_rarer(*endpoint_cols)}, {in_first}, {in_second})")


def _is_rarer(business_id: str, degree: str, other_id: str, other_degree: str) -> str:
    return f"({degree} < {other_degree} or {degree} = {other_degree} and {business_id} <= {other_id})"


def _tag_sql(business_col: str) -> str:
    return f"int(xxhash64({business_col}) >>> {64 - _TAG_BITS})"


def _bitmask_sql(tag: str) -> str:
    """Return SQL for a tag's three-bit mask. Shifts use only the low six bits of the distance."""
    return (
        "("
        + " | ".join(f"shiftleft(1L, hash({tag}) >> {6 * n})" for n in range(3))
        + ")"
    )
