"""Test that the Bloom prefilter keeps every row with a matching join key, and few others."""

from tastemesh.operators.narrowing import bloom_prefilter
from tests.support import create_df, collect_tuples


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(strained):
    df = strained.range(20_000).selectExpr(
        "id", "string(id % 100) as a", "id div 100 as b"
    )
    retained_ids = [
        row.id
        for row in bloom_prefilter(df, df.where("id % 10 = 0"), "a", "b").collect()
    ]
    assert (
        set(retained_ids) >= set(range(0, 20_000, 10))
        and len(set(retained_ids)) == len(retained_ids) < 2_200
    )


def test_bloom_prefilter_keeps_matches_when_key_types_differ(strained):
    df, keys_df = (
        create_df(strained, [(7,)], f"key {key_type}") for key_type in ("int", "bigint")
    )
    assert collect_tuples(bloom_prefilter(df, keys_df, "key")) == [(7,)]
