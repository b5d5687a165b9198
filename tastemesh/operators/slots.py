"""Heavy-hitter detection without shuffling a count for every key.

Keys are hashed into slots, whose number depends only on the cluster. A slot's row count is an upper
bound for each of its keys, so only keys in the few heavy slots need exact counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.operators.skew import NO_HOT_KEYS, HotKeys, fits_broadcast, most_parts

_SLOTS_PER_PART = 4


@dataclass(frozen=True)
class SlotHistogram:
    """Row ``counts`` per hash slot, and the SQL expression that computes a row's ``slot``."""

    slot: str
    counts: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> SlotHistogram:
        slot_sql = (
            f"pmod(xxhash64(`{key}`), {_SLOTS_PER_PART * most_parts(df.sparkSession)})"
        )
        return cls(slot_sql, dict(df.groupBy(F.expr(slot_sql)).count().collect()))

    @property
    def total(self) -> int:
        return sum(self.counts.values())

    def may_exceed(self, threshold: float) -> Column | None:
        """Return a predicate for keys that may exceed ``threshold`` rows, or None if none can."""
        heavy_slots = [
            f"{slot}L" for slot, count in self.counts.items() if count > threshold
        ]
        return (
            F.expr(f"{self.slot} in ({', '.join(heavy_slots)})")
            if heavy_slots
            else None
        )


def may_be_heavy(df: DataFrame, key: str) -> Column | None:
    """Apply :meth:`SlotHistogram.may_exceed` for hot keys above an eighth of one task's share."""
    if fits_broadcast(df):
        return None
    spark = df.sparkSession
    histogram = SlotHistogram.of(df, key)
    return histogram.may_exceed(
        max(settings.get_max_join_key_rows(spark), histogram.total / most_parts(spark))
    )


def find_heavy_keys(df: DataFrame, key: str) -> HotKeys:
    """Find enough hot keys to balance work that is linear in a key's row count."""
    in_heavy_slot = may_be_heavy(df, key)
    return (
        NO_HOT_KEYS
        if in_heavy_slot is None
        else HotKeys.of(df.where(in_heavy_slot), key)
    )
