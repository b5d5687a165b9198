"""Fixed-size set sketches.

Each sketch is partially aggregated before the shuffle, so a set of any size produces one row
per task. Sketches of two disjoint sets can be merged into the sketch of their union.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_WORDS = 4
FINGERPRINT_WORDS = 2
FILTER_WORDS = 8


@dataclass(frozen=True)
class Banding:
    """LSH banding configuration for MinHash signatures of ``bands * rows`` hash functions.

    With ``sort_band``, the values in a band are compared in sorted order, which yields slightly
    more candidates than comparing them by position.
    """

    bands: int = 40
    rows: int = 3
    sort_band: bool = True
    seed: int = 42

    def __post_init__(self) -> None:
        if self.bands < 1 or self.rows < 1:
            raise ValueError("bands and rows must be at least 1")

    @property
    def num_hashes(self) -> int:
        return self.bands * self.rows

    def buckets(self, signature_col: str) -> Column:
        """Return one LSH bucket id per band, hashed from the band's index and values."""
        keys = [
            f"slice({signature_col}, {i * self.rows + 1}, {self.rows})"
            for i in range(self.bands)
        ]
        keys = [f"sort_array({key})" for key in keys] if self.sort_band else keys
        return F.expr(
            f"array({', '.join(f'xxhash64({i}, {key})' for i, key in enumerate(keys))})"
        )

    def collision_chance(self, similarity: Column) -> Column:
        """Return the probability that at least one band matches by position at this similarity."""
        return 1 - F.pow(1 - F.pow(similarity, self.rows), self.bands)


def minhash(hash_col: str, num_hashes: int, seed: int) -> Column:
    """Aggregate ``hash_col`` into a MinHash signature of one 63-bit minimum per hash function."""
    min_exprs = (
        f"min(shiftrightunsigned(xxhash64(`{hash_col}` ^ {_hash_salt(seed, index)}L), 1))"
        for index in range(num_hashes)
    )
    return F.expr(f"array({', '.join(min_exprs)})")


def _hash_salt(seed: int, index: int) -> int:
    return (
        int.from_bytes(hashlib.sha256(f"{seed}:{index}".encode()).digest()[:8], "big")
        >> 1
    )


def parity_bitmap(hash_col: str) -> Column:
    """Aggregate members into a bitmap by flipping one bit for each. Members must be distinct."""
    return _words([F.bit_xor(word) for word in _one_hot_words(hash_col, BITMAP_WORDS)])


def bloom_filter(member_col: str) -> Column:
    """Aggregate ``member_col`` into a small Bloom filter for use with :func:`may_contain`."""
    return F.array(
        *map(F.bit_or, _one_hot_words(f"xxhash64({member_col})", FILTER_WORDS))
    )


def may_contain(filter_col: str, member_col: str) -> Column:
    """Test membership in a :func:`bloom_filter`. May give false positives, never false negatives."""
    position = f"pmod(xxhash64({member_col}), {64 * FILTER_WORDS})"
    return F.expr(f"getbit({filter_col}[{position} div 64], {position} % 64) = 1")


def _one_hot_words(hash_expr: str, num_words: int) -> list[Column]:
    """Return a bitmap as 64-bit words, with only the bit selected by the hash set."""
    position = f"pmod({hash_expr}, {64 * num_words})"
    bit_mask = f"shiftleft(1L, {position} % 64)"
    return [
        F.expr(f"if({position} div 64 = {i}, {bit_mask}, 0)") for i in range(num_words)
    ]


def fingerprint(*member_cols: str) -> Column:
    """Aggregate members into an order-independent 128-bit set hash. Members must be distinct."""
    return _words(
        [
            F.bit_xor(F.xxhash64(F.lit(i), *member_cols))
            for i in range(FINGERPRINT_WORDS)
        ]
    )


def merge_words(left_col: str, right_col: str, num_words: int) -> Column:
    """Merge the bitmaps or fingerprints of two disjoint sets into that of their union."""
    return _words(_xor_words(left_col, right_col, num_words))


def _words(values: list[Column]) -> Column:
    return F.struct(*(value.alias(f"word_{i}") for i, value in enumerate(values)))


def _xor_words(left_col: str, right_col: str, num_words: int) -> list[Column]:
    return [
        F.expr(f"{left_col}.word_{i} ^ {right_col}.word_{i}") for i in range(num_words)
    ]


def jaccard(overlap: Column) -> Column:
    """Compute Jaccard similarity from ``size_1``, ``size_2`` and the intersection size ``overlap``."""
    return overlap / (F.col("size_1") + F.col("size_2") - overlap)


def may_reach_threshold(threshold: float) -> Column:
    """Check that a pair's size and bitmap upper bounds on Jaccard similarity reach ``threshold``.

    Each differing bit implies a member that is in only one set, so the filter prunes most
    dissimilar pairs with no false negatives (Sandes et al., "Bitmap Filter", 2020).
    """
    diff_words = _xor_words("bitmap_1", "bitmap_2", BITMAP_WORDS)
    max_overlap = (
        F.col("size_1") + F.col("size_2") - sum(map(F.bit_count, diff_words))
    ) / 2
    return (jaccard(F.least("size_1", "size_2")) >= threshold) & (
        jaccard(max_overlap) >= threshold
    )
