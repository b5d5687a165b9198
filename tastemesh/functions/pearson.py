"""Pearson correlation from six running sums (sufficient statistics).

Unlike ``corr`` results, the sums can be combined before a shuffle, persisted and incrementally
added to or subtracted from. They also allow a fallback weight for zero variance instead of an error.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENTS = ("shared_count", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
MOMENT_SCHEMA = ", ".join(
    f"{name} {'double' if i else 'long'}" for i, name in enumerate(MOMENTS)
)

# Whole and half stars sum exactly. Other values have rounding error far below this relative tolerance.
_EPSILON = 1e-12


def moment_sql(x: str, y: str) -> dict[str, str]:
    """Return SQL expressions for one co-rating's contribution to each moment."""
    return dict(zip(MOMENTS, ("1", x, y, f"{x} * {x}", f"{y} * {y}", f"{x} * {y}")))


def moment_sums(x: str, y: str) -> list[Column]:
    """Return the ``MOMENTS`` aggregates of two columns, which must be null in the same rows."""
    terms = moment_sql(x, y)
    sums = [F.expr(f"sum({terms[name]}) as {name}") for name in MOMENTS[1:]]
    return [F.count(x).alias("shared_count"), *sums]


def moment_terms(x: str, y: str) -> dict[str, Column]:
    """Return one co-rating's contribution to each moment, or 0 if either column is null."""
    return {
        name: F.expr(f"if({x} is null or {y} is null, 0, {term})")
        for name, term in moment_sql(x, y).items()
    }


def moments_by_group(
    group_ids: np.ndarray, count: int, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Aggregate co-ratings into ``count`` groups, with the ``MOMENTS`` along the first axis."""
    terms = None, x, y, x * x, y * y, x * y
    return np.array([np.bincount(group_ids, term, count) for term in terms], float)


def moment_columns(moments: np.ndarray) -> dict[str, np.ndarray]:
    """Convert a moments array to columns matching ``MOMENT_SCHEMA``."""
    return dict(zip(MOMENTS, (moments[0].astype(np.int64), *moments[1:])))


def pearson(constant: float | None, no_overlap: float | None = None) -> Column:
    """Compute the Pearson correlation from a row's ``MOMENTS``; zero covariance gives exactly 0.

    Return ``no_overlap`` if there are no co-ratings and ``constant`` if either variance is zero.
    """
    variance_x = F.expr("shared_count * sum_xx - sum_x * sum_x")
    variance_y = F.expr("shared_count * sum_yy - sum_y * sum_y")
    covariance = F.expr("shared_count * sum_xy - sum_x * sum_y")
    tolerance_x = F.expr("shared_count * (sum_xx + 1)") * _EPSILON
    tolerance_y = F.expr("shared_count * (sum_yy + 1)") * _EPSILON
    return (
        F.when(F.zeroifnull("shared_count") == 0, no_overlap)
        .when((variance_x <= tolerance_x) | (variance_y <= tolerance_y), constant)
        .when(covariance * covariance <= tolerance_x * tolerance_y, 0.0)
        .otherwise(covariance / F.sqrt(variance_x * variance_y))
    )


def correlations(moments: np.ndarray, constant: float, no_overlap: float) -> np.ndarray:
    """Compute :func:`pearson` for a NumPy array with the ``MOMENTS`` along its first axis."""
    count, sum_x, sum_y, sum_xx, sum_yy, sum_xy = moments
    variance_x = count * sum_xx - sum_x * sum_x
    variance_y = count * sum_yy - sum_y * sum_y
    covariance = count * sum_xy - sum_x * sum_y
    tolerance_x = count * (sum_xx + 1) * _EPSILON
    tolerance_y = count * (sum_yy + 1) * _EPSILON
    with np.errstate(divide="ignore", invalid="ignore"):
        weights = covariance / np.sqrt(variance_x * variance_y)
    np.putmask(weights, covariance * covariance <= tolerance_x * tolerance_y, 0.0)
    np.putmask(
        weights, (variance_x <= tolerance_x) | (variance_y <= tolerance_y), constant
    )
    np.putmask(weights, count == 0, no_overlap)
    return weights
