"""Helpers for building reports with a fixed set of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def report(
    rows: DataFrame, row_specs: Iterable[Mapping[str, Column | str | float]]
) -> DataFrame:
    """Build one row of labels and aggregates per spec, in a single pass over ``rows``.

    Unlike ``groupBy``, this emits an output row even if no input rows contribute to it.
    """
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    )
    return rows.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.zeroifnull(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )


def union_with_labels(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, prepending ``label_col`` with each row's source table name."""
    labelled = (
        table.select(F.lit(name).alias(label_col), "*")
        for name, table in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
