"""Sending rows of codes and stars to numbered blocks, a column at a time.

A shuffled row spends eight bytes on every field. Rows for one block therefore travel together in a
*parcel*, sorted and as the gaps between their codes, where a rating takes three to four bytes.
Every row has two codes, its *key* and its *member*, and then any number of doubles.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]
Columns = list[np.ndarray]

PACKED_BATCH_SCHEMA = "block int, kind string, columns array<binary>"
# How many numbers a packed column has, and how many bytes each.
_HEADER_FORMAT = "<IB"


def hash_to_block(codes: np.ndarray, count: int) -> np.ndarray:
    """The block that each code is hashed to."""
    return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32).view(
        np.int64
    ) % count


def pack_rows(rows: DataFrame, kind: str, count: int, at_once: int) -> DataFrame:
    """The parcels that take ``rows`` to the blocks of their keys, packed so many ``at_once``."""

    def packed(held: list[pa.RecordBatch]) -> Batches:
        columns = [column.to_numpy() for column in pa.Table.from_batches(held).columns]
        return pack_by_block(kind, hash_to_block(columns[0], count), *columns)

    def send(batches: Batches) -> Batches:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= at_once:
                yield from packed(held)
                held, size = [], 0
        if size:
            yield from packed(held)

    return rows.mapInArrow(send, PACKED_BATCH_SCHEMA)


def repartition_by_block(posted: DataFrame, count: int) -> DataFrame:
    """The parcels of each block in a partition of its own."""
    return posted.repartitionById(count, "block")


def pack_by_block(kind: str, blocks: np.ndarray, *columns: np.ndarray) -> Batches:
    """One parcel for each of the rows' ``blocks``."""
    order = np.lexsort((columns[1], columns[0], blocks))
    for rows in split_by_label(order, blocks[order]):
        yield pack_batch(kind, blocks[rows[0]], *(column[rows] for column in columns))


def pack_batch(
    kind: str, block: int, keys: np.ndarray, members: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """The parcel of some rows that are sorted by key and member."""
    starts = find_group_starts(keys)
    gaps = np.diff(members, prepend=0)
    gaps[starts] = members[starts]
    lists = np.diff(keys[starts], prepend=0), np.diff(starts, append=len(keys)), gaps
    columns = [_compress_ints(numbers) for numbers in lists]
    for own in values:
        distinct, places = factorize(own.astype(float, copy=False))
        columns += [distinct.tobytes(), _compress_ints(places)]
    fields = {
        "block": pa.array([block], pa.int32()),
        "kind": [kind],
        "columns": [columns],
    }
    return pa.record_batch(fields)


def unpack_batches(batches: Batches) -> dict[str, Columns]:
    """The rows that a block has received, by kind and in order of their keys."""
    received = defaultdict(list)
    for batch in batches:
        for kind, columns in zip(
            batch["kind"].to_pylist(), batch["columns"].to_pylist()
        ):
            received[kind].append(_decode_rows(columns))
    for kind, parts in received.items():
        columns = [np.concatenate(column) for column in zip(*parts)]
        order = np.argsort(columns[0], kind="stable")
        received[kind] = [column[order] for column in columns]
    return dict(received)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and each value's place among them."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)


def find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns begins."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(begins)


def split_by_label(values: np.ndarray, labels: np.ndarray) -> Iterable[np.ndarray]:
    """The values cut wherever their label changes."""
    return np.split(values, find_group_starts(labels))[1:]


def _decode_rows(columns: list[bytes]) -> Columns:
    steps, sizes, gaps = map(_decompress_ints, columns[:3])
    sums = np.cumsum(gaps)
    starts = np.cumsum(sizes) - sizes
    members = sums - np.repeat(sums[starts] - gaps[starts], sizes)
    coded = zip(columns[3::2], columns[4::2])
    values = (
        np.frombuffer(distinct)[_decompress_ints(places)] for distinct, places in coded
    )
    return [np.repeat(np.cumsum(steps), sizes), members, *values]


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Numbers from 0 up. Their first bytes are compressed together, then the second, and so on."""
    width = int(numbers.max()).bit_length() // 8 + 1
    planes = numbers.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T[:width]
    frames = (pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes)
    return struct.pack(_HEADER_FORMAT, len(numbers), width) + b"".join(frames)


def _decompress_ints(packed: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], count * width, "zstd"
    )
    numbers = np.zeros((count, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    return numbers.view("<i8").ravel()
