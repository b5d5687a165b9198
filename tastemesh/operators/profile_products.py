"""Vectorized pairwise moments of hub profiles, computed as masked matrix products.

With one row per profile and one column per hub, let ``X`` be the rating matrix and ``M`` the mask
of its observed entries. Over the hubs that two profiles share, the count is ``M1 M2'``, the first
profile's sum is ``X1 M2'``, the sum of products is ``X1 X2'``, and so on.

For profiles with the same hub set, only the other side's ratings on those hubs matter, and most
other profiles are duplicates once projected onto them. Deduplicating them first keeps the number
of columns from growing with the number of profiles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Blocks are sized so that their six moment matrices fit in the CPU cache.
_BLOCK_ROWS = 32
_BLOCK_COLUMNS = 1_024
# Deduplicating the columns on one hub costs about as much as multiplying them by this many rows.
_ROWS_PER_MERGED_HUB = 2


class Profiles:
    """An Arrow column of hub profiles. A null profile is treated as empty."""

    def __init__(self, column: pa.ChunkedArray):
        self._column = column
        list_array = column.combine_chunks()
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        entries = list_array.flatten()
        self._bounds = np.cumsum(np.append(0, lengths))
        self._owners = np.repeat(np.arange(len(list_array)), lengths)
        self._hubs, self._stars = (
            entries.field(name).to_numpy() for name in ("hub", "stars")
        )

    def __len__(self) -> int:
        return len(self._column)

    def facing(
        self, others: Profiles, totals: np.ndarray
    ) -> Iterator[tuple[list[int], Profiles, Profiles, np.ndarray]]:
        """Group these profiles by hub set and deduplicate ``others`` on each group's hubs.

        ``totals`` has one column per profile in ``others``. Yields each group's row indices, its
        profiles, one representative per equivalence class of ``others``, and the totals per class.
        Groups too small to benefit are yielded together, with ``others`` and ``totals`` unchanged.
        """
        rows_by_hubs = defaultdict(list)
        remaining_rows = []
        for row, hubs in enumerate(np.split(self._hubs, self._bounds[1:])[:-1]):
            rows_by_hubs[tuple(hubs.tolist())].append(row)
        for hubs, rows in rows_by_hubs.items():
            if len(rows) < _ROWS_PER_MERGED_HUB * len(hubs):
                remaining_rows += rows
                continue
            first_indices, class_ids = others._kinds_on(hubs)
            class_totals = np.array([np.bincount(class_ids, total) for total in totals])
            yield rows, self._take(rows), others._take(first_indices), class_totals
        if remaining_rows:
            yield remaining_rows, self._take(remaining_rows), others, totals

    def row_blocks(self) -> Iterator[slice]:
        """Return the row slices to pass to :meth:`moments`."""
        return self._ranges(_BLOCK_ROWS)

    def moments(
        self, rows: slice, others: Profiles
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the column slice and the ``MOMENTS`` matrices for each block of ``others``."""
        hubs = np.unique(self._hubs[self._bounds[rows.start] : self._bounds[rows.stop]])
        has_x, x = self._dense(rows, hubs)
        for columns in others._ranges(_BLOCK_COLUMNS):
            has_y, y = others._dense(columns, hubs)
            factors = (
                (has_x, has_y),
                (x, has_y),
                (has_x, y),
                (x * x, has_y),
                (has_x, y * y),
                (x, y),
            )
            sums = np.empty((len(factors), len(x), len(y)))
            for product, (left, right) in zip(sums, factors):
                np.matmul(left, right.T, out=product)
            yield columns, sums

    def _take(self, rows: list[int] | np.ndarray) -> Profiles:
        return Profiles(self._column.take(rows))

    @cached_property
    def _digits(self) -> np.ndarray:
        """The stars of each entry, dictionary-encoded with codes starting at 1."""
        return np.unique(self._stars, return_inverse=True)[1] + 1

    def _kinds_on(self, hubs: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Group profiles into equivalence classes by their ratings on ``hubs``.

        Returns the index of each class's first profile and the class id of each profile.
        """
        base = self._digits.max(initial=0) + 1
        codes = np.zeros(len(self), np.int64)
        for hub in hubs:
            if codes.max(initial=0) >= np.iinfo(np.int64).max // base:
                codes = np.unique(codes, return_inverse=True)[1]
            entries = np.flatnonzero(self._hubs == hub)
            codes *= base
            codes[self._owners[entries]] += self._digits[entries]
        return np.unique(codes, return_index=True, return_inverse=True)[1:]

    def _ranges(self, block_size: int) -> Iterator[slice]:
        count = len(self)
        return (
            slice(start, min(start + block_size, count))
            for start in range(0, count, block_size)
        )

    def _dense(self, rows: slice, hubs: np.ndarray) -> np.ndarray:
        """Return dense mask and rating matrices for ``rows``, restricted to the sorted ``hubs``."""
        entries = slice(self._bounds[rows.start], self._bounds[rows.stop])
        in_hubs = np.isin(self._hubs[entries], hubs)
        row_idx = self._owners[entries][in_hubs] - rows.start
        col_idx = np.searchsorted(hubs, self._hubs[entries][in_hubs])
        matrices = np.zeros((2, rows.stop - rows.start, len(hubs)))
        matrices[0, row_idx, col_idx], matrices[1, row_idx, col_idx] = (
            1,
            self._stars[entries][in_hubs],
        )
        return matrices
