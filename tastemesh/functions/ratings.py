"""Rating validation expressions and rating scale constants."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating scale bounds and the fallback prediction for cold-start pairs.
MIN_STARS = 1.0
MAX_STARS = 5.0
DEFAULT_STARS = 2.75

SIDES = ("user", "business")
PAIR = ["user_id", "business_id"]
BUSINESS_PAIR = ["business_id_1", "business_id_2"]

# Possessive quantifiers prevent backtracking, so matching stays linear on adversarial input.
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def opposite_side(side: str) -> str:
    return SIDES[1 - SIDES.index(side)]


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. The result is never null."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def has_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("business_id").isNotNull()


def is_valid_rating() -> Column:
    """Check that both ids are non-null and ``stars`` is finite, even if outside the rating scale."""
    return has_ids() & is_finite(F.col("stars"))


def parse_stars(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, or return null. A plain cast would accept ``4d``."""
    parsed = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(parsed) < math.inf), parsed)


def clip(value: Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key rounded to nine decimals, so floating-point error cannot break ties."""
    return F.rint(value * 1e9) + 0.0


def squared_error(prediction: Column) -> Column:
    error = F.col("stars") - prediction
    return error * error
