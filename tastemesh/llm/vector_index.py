"""An inverted file (IVF) index with randomly rotated one-bit quantization.

Each vector is assigned to the cell whose unit centroid has the highest cosine similarity. Its
projection onto that centroid is stored exactly. The residual is randomly rotated and quantized to
sign bits, which with two correction scalars give an unbiased estimate of any inner product and an
error bound (Gao and Long, "RaBitQ", 2024). Tighter cells give smaller errors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.batches import unflatten_bytes, flatten_bytes, run_starts
from tastemesh.sources.workspace import materialize

_ROWS_PER_BATCH = 512
_QUERIES_PER_PRODUCT = 64
_SAMPLE_PER_CELL = 32
_CLUSTERING_STEPS = 6
_SCALARS = ("along", "across", "scale", "spread")


@dataclass(frozen=True)
class Quantizer:
    """A quantizer with unit centroids (``axes``) and an orthonormal map into the code space."""

    axes: np.ndarray
    rotation: np.ndarray

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        return _matrix(vectors, self.axes.shape[1])

    def encode(self, vectors: np.ndarray) -> pa.Array:
        """Encode each vector as its ``cell``, packed sign bits (``code``) and four scalars.

        The scalars are the projection onto the centroid (``along``), the residual norm
        (``across``), the estimator's ``scale`` and its standard error factor (``spread``).
        """
        bits = self.rotation.shape[1]
        cell = _nearest_axes(vectors, self.axes)
        projection = (vectors * self.axes[cell]).sum(axis=1)
        directions, residual_norm = _normalise_rows(
            vectors - projection[:, None] * self.axes[cell]
        )
        rotated = directions @ self.rotation
        # Cosine similarity between the residual and its code; a zero residual has no error.
        cosine = np.where(
            residual_norm > 0, np.abs(rotated).sum(axis=1) / math.sqrt(bits), 1.0
        )
        scale = residual_norm / (cosine * math.sqrt(bits))
        error_factor = (
            residual_norm * np.sqrt(np.maximum(1 - cosine**2, 0) / (bits - 1)) / cosine
        )
        codes = unflatten_bytes(
            np.packbits(rotated > 0), np.arange(len(cell) + 1) * (bits // 8)
        )
        columns = [
            cell.astype(np.int32),
            codes,
            projection,
            residual_norm,
            scale,
            error_factor,
        ]
        return pa.StructArray.from_arrays(columns, ["cell", "code", *_SCALARS])

    def decode(self, entries: pa.RecordBatch) -> np.ndarray:
        """Reconstruct each entry's approximate vector for estimating inner products."""
        packed = flatten_bytes(entries["code"])[0].reshape(len(entries), -1)
        residual = (2.0 * np.unpackbits(packed, axis=1) - 1) @ self.rotation.T
        residual *= entries["scale"].to_numpy()[:, None]
        axes = self.axes[entries["cell"].to_numpy()]
        return (
            residual
            + axes
            * (entries["along"].to_numpy() - (residual * axes).sum(axis=1))[:, None]
        )

    def split(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a query's projection and residual norm per centroid, with rounding tolerance."""
        projection = self.axes @ query
        return projection, np.sqrt(
            np.maximum((1 + 1e-12) * (query @ query) - projection**2, 0)
        )


@dataclass(frozen=True)
class Cells:
    """Per-cell statistics: entry count, projection range and maximum residual norm."""

    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    radius: np.ndarray

    def bounds(self, projection: np.ndarray, residual_norm: np.ndarray) -> np.ndarray:
        """Return each cell's score upper bound for a query split by :meth:`Quantizer.split`."""
        upper = (
            np.maximum(projection * self.low, projection * self.high)
            + residual_norm * self.radius
        )
        return np.where(self.sizes > 0, upper, -np.inf)


@dataclass(frozen=True)
class VectorIndex:
    """An index whose ``entries`` hold a unique ``slot``, ``vec_id``, ``vector`` and encoding."""

    entries: DataFrame
    quantizer: Quantizer
    cells: Cells


def build_vector_index(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    min_bits: int = 1_024,
    max_sample_values: int = 1 << 22,
    seed: int = 42,
) -> VectorIndex:
    """Index all valid vectors, using one bit per dimension and at least ``min_bits`` per code.

    Centroids are fitted on a sample of at most ``max_sample_values`` components, which also limits
    the number of centroids. They affect the cost of a search, not which vectors it can find.

    Rows are dropped if the key is null, or if the vector is null, empty, all zeros or has a null
    or non-finite component. Shorter vectors are zero-padded to the longest length. Duplicate rows
    become separate entries, other columns are ignored, and empty input produces an empty index.
    """
    valid = select_valid_vectors(df, key, vector)
    num_rows, dim = valid.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    sample_size = max(
        min(_SAMPLE_PER_CELL * math.isqrt(num_rows), max_sample_values // dim), 1
    )
    sampled = valid.where(
        F.xxhash64("vec_id") / 2.0**64 + 0.5 <= 2 * sample_size / max(num_rows, 1)
    )
    sample = (
        sampled.orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    bits = 64 * math.ceil(max(min_bits, dim) / 64)
    gaussian = np.random.default_rng(seed).standard_normal((bits, dim))
    quantizer = Quantizer(_fit_axes(_matrix(sample, dim)), np.linalg.qr(gaussian).Q.T)

    @F.arrow_udf(f"cell int, code binary, {' double, '.join(_SCALARS)} double")
    def encode(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [quantizer.encode(_matrix(batch, dim)) for batch in _iter_batches(vectors)]
        )

    encoded = (
        valid.select("*", encode("vector").alias("coded"))
        .select("*", "coded.*")
        .drop("coded")
    )
    entries = materialize(encoded.withColumn("slot", F.monotonically_increasing_id()))
    aggregations = F.count("*"), F.min("along"), F.max("along"), F.max("across")
    cell_stats = np.zeros((len(quantizer.axes), len(aggregations)))
    for cell, *stats in entries.groupBy("cell").agg(*aggregations).collect():
        cell_stats[cell] = stats
    return VectorIndex(entries, quantizer, Cells(*cell_stats.T))


def estimate_products(
    queries: np.ndarray, entries: pa.Table, quantizer: Quantizer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's estimated inner products with the entries and their standard errors."""
    decoded = np.concatenate(
        [quantizer.decode(batch) for batch in entries.to_batches(_ROWS_PER_BATCH)]
    )
    cell = entries["cell"].to_numpy().astype(np.intp)
    error_factor = entries["spread"].to_numpy()
    for query_batch in _iter_batches(queries, _QUERIES_PER_PRODUCT):
        for query, estimates in zip(query_batch, query_batch @ decoded.T):
            yield estimates, quantizer.split(query)[1][cell] * error_factor


def select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``vec_id, vector`` for valid rows, preserving single precision to save space."""
    df = df.select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _fit_axes(sample: np.ndarray) -> np.ndarray:
    """Fit unit centroids on a shuffled sample, ordered so that similar ones are adjacent."""
    if not len(sample):
        return np.eye(1, sample.shape[1])
    axes = _cluster(
        _normalise_rows(sample)[0], math.ceil(len(sample) / _SAMPLE_PER_CELL)
    )
    return axes[
        np.argsort(
            _nearest_axes(axes, _cluster(axes, math.isqrt(len(axes)))), kind="stable"
        )
    ]


def _cluster(directions: np.ndarray, count: int) -> np.ndarray:
    """Run spherical k-medians. Medians keep outliers from pulling centroids off tight clusters.

    Farthest-first initialisation prevents distant clusters from sharing a cell, which would make
    that cell's bounds too loose for pruning.
    """
    axes = np.empty((count, directions.shape[1]))
    max_similarity = np.full(len(directions), -np.inf)
    for cell in range(count):
        axes[cell] = directions[max_similarity.argmin()]
        max_similarity = np.maximum(max_similarity, directions @ axes[cell])
    for _ in range(_CLUSTERING_STEPS):
        assignments = _nearest_axes(directions, axes)
        order = np.argsort(assignments)
        for members in np.split(order, run_starts(assignments[order]))[1:]:
            centroid, norm = _normalise_rows(
                np.median(directions[members], axis=0, keepdims=True)
            )
            if norm.item():
                axes[assignments[members[0]]] = centroid
    return axes


def _nearest_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [(batch @ axes.T).argmax(axis=1) for batch in _iter_batches(vectors)]
    )


def _iter_batches(
    rows: np.ndarray | pa.Array, batch_size: int = _ROWS_PER_BATCH
) -> Iterator:
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded or truncated to ``dim`` columns."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim))
    has_value = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _normalise_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their original norms. Zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms
