"""Dictionary encoding of user and business ids as dense integer codes.

An index has the columns ``side, id, code``. Codes start at 0 and follow id order within each side,
so they are independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import SIDES
from tastemesh.operators.prepare import unpivot_sides, join_sides, select_side
from tastemesh.operators.ranking import running_totals
from tastemesh.operators.skew import HotKeys


def build_id_index(ratings: DataFrame) -> DataFrame:
    """Assign a code to every distinct user and business id in ``ratings``."""
    return _assign_codes(_distinct_ids(ratings))


def new_index_entries(index: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return entries for ids missing from ``index``, numbered after each side's highest code."""
    new_ids = _distinct_ids(ratings).join(index, ["side", "id"], "left_anti")
    next_codes = dict(index.groupBy("side").agg(F.max("code") + 1).take(len(SIDES)))
    user_offset, business_offset = (next_codes.get(side, 0) for side in SIDES)
    offset = F.when(F.col("side") == "user", user_offset).otherwise(business_offset)
    return _assign_codes(new_ids).withColumn("code", F.col("code") + offset)


def _distinct_ids(ratings: DataFrame) -> DataFrame:
    return unpivot_sides(ratings).where(F.col("id").isNotNull()).distinct()


def _assign_codes(ids: DataFrame) -> DataFrame:
    ranked = running_totals(ids, ["side"], ["id"], position=F.lit(1))
    return ranked.select("side", "id", (F.col("position") - 1).alias("code"))


def encode_ids(df: DataFrame, index: DataFrame) -> DataFrame:
    """Encode both ids as ``user_code`` and ``business_code``, and set the id columns to null.

    A row with either id missing from the index keeps its ids and gets null codes.
    """
    is_indexed = F.col("user_code").isNotNull() & F.col("business_code").isNotNull()
    code_columns = {
        f"{side}_code": F.when(is_indexed, F.col(f"{side}_code")) for side in SIDES
    }
    id_columns = {
        f"{side}_id": F.when(~is_indexed, F.col(f"{side}_id")) for side in SIDES
    }
    return join_sides(df, index, "code").withColumns(code_columns | id_columns)


def decode_ids(df: DataFrame, index: DataFrame) -> DataFrame:
    """Restore the ids encoded by :func:`encode_ids`. Rows without codes are left unchanged."""
    hot_keys = HotKeys.for_lookup(df, index, "user_code", "business_code")
    for side in SIDES:
        id_column = f"{side}_id"
        existing_id = F.col(id_column) if id_column in df.columns else F.lit(None)
        lookup = select_side(index, side, "code").withColumnRenamed(
            id_column, "decoded"
        )
        df = hot_keys.join(df, lookup, f"{side}_code", "left")
        df = df.withColumn(id_column, F.coalesce("decoded", existing_id)).drop(
            "decoded"
        )
    return df
