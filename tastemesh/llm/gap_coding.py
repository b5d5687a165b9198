"""Gap (delta) encoding for integer sequences that mostly increase by small amounts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def encode_gaps(values: np.ndarray) -> bytes:
    """Delta-encode 32-bit values, split the deltas into byte planes and compress with zstd.

    Negative deltas wrap around, so the input may be a concatenation of sorted lists.
    """
    gaps = np.diff(values.astype("<u4"), prepend=np.uint32(0))
    return pa.compress(
        gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def decode_gaps(encoded: bytes | pa.Buffer, count: int) -> np.ndarray:
    """Decode the ``count`` values encoded by :func:`encode_gaps`."""
    planes = np.frombuffer(pa.decompress(encoded, 4 * count, "zstd"), np.uint8).reshape(
        4, count
    )
    return np.cumsum(planes.T.ravel().view("<u4"), dtype=np.uint32)
