"""Run large jobs in sequential passes to limit peak disk usage.

A query retains all its shuffle files until it finishes, and concurrent queries add to the total.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.concurrency import run_concurrently
from tastemesh.sources.workspace import materialize


def get_pass_count(table: DataFrame, max_passes: int = 8) -> int:
    """Return the number of passes needed to process a materialized table.

    Each pass rescans the table, so the count is capped at ``max_passes``.
    """
    size_bytes = int(table._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return min(
        size_bytes // settings.get_max_bytes_per_pass(table.sparkSession) + 1,
        max_passes,
    )


def run_actions_by_table_size(
    table: DataFrame, *actions: Callable[[], Any]
) -> list[Any]:
    """Run actions concurrently if ``table`` is small, else sequentially, and return the results."""
    if get_pass_count(table) == 1:
        return run_concurrently(table.sparkSession, *actions)
    return [action() for action in actions]


def run_in_passes(
    process_bucket: Callable[[Column], DataFrame], key: str, num_passes: int
) -> DataFrame:
    """Process one hash bucket of ``key`` per pass and union the materialized results.

    ``process_bucket`` is called with the filter predicate that selects the bucket's rows.
    """
    bucket = F.pmod(F.xxhash64(key, F.lit(num_passes)), F.lit(num_passes))
    results = [
        materialize(process_bucket(bucket == i), compact=True)
        for i in range(num_passes)
    ]
    return reduce(DataFrame.union, results)
