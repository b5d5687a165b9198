"""Write WARC archives and read them in parallel from arbitrary byte ranges.

A record's magic bytes can also occur inside a payload, so a task that starts mid-file cannot
identify record boundaries on its own. It emits every candidate offset with a pointer to the next
record. A candidate is a real record only if it is reachable through these pointers from the start
of the file, which pointer jumping determines in a logarithmic number of passes.

Archives can be on any storage accessible to both Spark and ``pyarrow.fs``: shared disks, HDFS, S3
or GCS.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemesh import settings
from tastemesh.llm.warc_format import (
    ArchiveReader,
    InvalidRecordError,
    digest,
    build_page_record,
)
from tastemesh.operators.skew import HotKeys, skew_join
from tastemesh.sources.filesystem import StoragePath
from tastemesh.sources.workspace import materialize

_BATCH_BYTES = 16 << 20
_TASK_BYTES = 128 << 20

_ARCHIVES_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_CANDIDATES_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "onward": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row; return ``path, records, bytes`` per file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    is stored as a response and the others as revisit records. Null ids sort lowest, and rows tied
    for the largest id are all responses. Null HTML is treated as empty, a null URL becomes
    ``about:blank``, and other columns are ignored. Large pages are never split across records, and
    empty input produces no records. ``output_dir`` must be new or empty.
    """
    target = StoragePath(pages.sparkSession, output_dir)
    if target.children():
        raise FileExistsError(output_dir)
    output_dir = target.qualified()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = (
            build_page_record(date=date, compress=compress, **row) for row in rows
        )
        if first := next(records, None):
            suffix = ".warc.gz" if compress else ".warc"
            yield _write_archive(output_dir, suffix, chain([first], records))

    planned = _plan_revisits(pages, min_revisit_bytes)
    return materialize(
        planned.mapInArrow(write_partition, from_arrow_schema(_ARCHIVES_SCHEMA))
    )


def _plan_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id, url, payload, content`` and ``revisits``, the referenced page's id."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.sha2(payload, 256).alias("content")
    hashed = pages.select("page_id", "url", payload.alias("payload"), content_hash)
    duplicates = materialize(
        hashed.where(F.length("payload") >= min_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("revisits"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    hot_keys = HotKeys.of_counts(duplicates, "copies", "content")
    joined = hot_keys.join(hashed, duplicates.drop("copies"), "content", "left")
    return joined.withColumn("revisits", F.nullif("revisits", "page_id"))


def _write_archive(
    output_dir: str, suffix: str, records: Iterator[bytes]
) -> pa.RecordBatch:
    """Write to a hidden temporary file and rename it, so task retries leave one complete file."""
    task = TaskContext.get()
    name = f"part-{task.partitionId():06d}{suffix}"
    filesystem, fs_path = _resolve_filesystem(output_dir)
    filesystem.create_dir(fs_path)
    temp_path = f"{fs_path}/.{name}.{task.taskAttemptId()}"
    num_records = num_bytes = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in records:
            stream.write(record)
            num_records, num_bytes = num_records + 1, num_bytes + len(record)
    filesystem.move(temp_path, f"{fs_path}/{name}")
    return pa.record_batch(
        [[f"{output_dir}/{name}"], [num_records], [num_bytes]], _ARCHIVES_SCHEMA
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read the WARC files matching a path or glob with :func:`read_archives`."""
    files = spark.read.format("binaryFile").load(path)
    return read_archives(
        files.select("path", F.col("length").alias("bytes")), split_bytes, strict
    )


def read_archives(
    files: DataFrame, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read records from the files listed as ``path, bytes``, uncompressed or gzipped per record.

    The columns are ``path, offset, record_type, record_id, url, page_id, refers_to_record,
    headers, payload, payload_digest``. The digest is computed from the payload as read. In
    ``strict`` mode, a corrupt record raises an error with its path and offset; otherwise the rest
    of that file is skipped.
    """
    files = materialize(files.where("bytes > 0").select("path", "bytes"))
    total_bytes, max_bytes = files.agg(
        F.zeroifnull(F.sum("bytes")), F.zeroifnull(F.max("bytes"))
    ).first()
    num_partitions = max(
        settings.get_fanout_partitions(files.sparkSession), total_bytes // _TASK_BYTES
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield _find_candidate_records(**split)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_records(**split, strict=strict)

    def to_splits(offsets: DataFrame) -> DataFrame:
        end = f"least((offset div {split_bytes} + 1) * {split_bytes}, bytes) as end"
        return offsets.repartition(num_partitions, "path", "offset").selectExpr(
            "path", "offset", end
        )

    starts = F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long")
    )
    splits = to_splits(files.withColumn("offset", F.explode(starts)))
    candidates = materialize(
        splits.mapInArrow(scan_splits, from_arrow_schema(_CANDIDATES_SCHEMA))
    )
    reachable_offsets = _find_reachable_offsets(
        candidates, math.ceil(max_bytes / split_bytes)
    )
    read_offsets = files.withColumn("offset", F.lit(0)).unionByName(
        files.join(reachable_offsets, "path").where("offset < bytes")
    )
    records = to_splits(read_offsets).mapInArrow(
        read_splits, from_arrow_schema(_RECORDS_SCHEMA)
    )
    return records.selectExpr(
        "path",
        "offset",
        "headers['warc-type'] as record_type",
        "headers['warc-record-id'] as record_id",
        "headers['warc-target-uri'] as url",
        "try_cast(headers['page-id'] as long) as page_id",
        "headers['warc-refers-to'] as refers_to_record",
        "headers",
        "payload",
        "payload_digest",
    )


def _find_candidate_records(path: str, offset: int, end: int) -> pa.RecordBatch:
    """Find a split's candidate records and the offset where each successor chain exits the split.

    Candidates whose chain breaks inside the split are dropped.
    """
    successors: dict[int, int] = {}
    with _open(path) as stream:
        reader = ArchiveReader(stream)
        for candidate in reader.magic_places(offset, end):
            with suppress(InvalidRecordError):
                successors[candidate] = reader.successor(candidate)
    exits: dict[int, int] = {}
    for candidate, next_offset in reversed(successors.items()):
        if next_offset >= end or next_offset in exits:
            exits[candidate] = exits.get(next_offset, next_offset)
    return pa.record_batch(
        [[path] * len(exits), [*exits], [*exits.values()]], _CANDIDATES_SCHEMA
    )


def _find_reachable_offsets(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return ``path, offset`` wherever the record chain from a file's start enters a later split.

    Uses pointer jumping: each pass marks the targets of reachable candidates as reachable and
    doubles the number of hops that every pointer covers.
    """
    keys = ["path", "offset"]
    targets = candidates.selectExpr(
        "path", "explode(array(onward, 0)) as offset"
    ).distinct()
    nodes = candidates.join(targets, keys, "left_semi")
    nodes = nodes.selectExpr("*", "onward as jump", "offset = 0 as reached")
    for _ in range(max(max_splits - 1, 0).bit_length()):
        nodes = materialize(nodes)
        reachable = nodes.where("reached").selectExpr(
            "path", "jump as offset", "true as marked"
        )
        next_jumps = nodes.selectExpr("path", "offset as jump", "jump as further")
        nodes = (
            nodes.join(reachable, keys, "left")
            .join(next_jumps, ["path", "jump"], "left")
            .selectExpr(
                *keys,
                "onward",
                "further as jump",
                "coalesce(marked, reached) as reached",
            )
        )
    return nodes.where("reached").selectExpr("path", "onward as offset")


def _read_records(
    path: str, offset: int, end: int, strict: bool
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the records that start before ``end``, from a verified ``offset``."""
    rows, buffered_bytes = [], 0
    with _open(path) as stream:
        reader = ArchiveReader(stream)
        while offset < end:
            try:
                headers, payload, next_offset = reader.record(offset)
            except InvalidRecordError as exc:
                if strict:
                    raise ValueError(
                        f"{path} is damaged at byte {offset}: {exc}"
                    ) from None
                break
            rows.append((path, offset, headers, payload, digest(payload)))
            offset, buffered_bytes = next_offset, buffered_bytes + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch([*zip(*rows)], _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch([*zip(*rows)], _RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` per record.

    A revisit takes its size and digest from the response it references, and ``refers_to`` is that
    response's page id. All three are null if the response is missing from ``records``.
    """
    metadata = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    metadata = materialize(metadata.drop("path", "offset", "headers", "payload"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_columns = ["payload_bytes", "payload_digest"]
    originals = metadata.where(~is_revisit).selectExpr(
        "record_id as refers_to_record", "page_id as refers_to", *payload_columns
    )
    revisits = metadata.where(is_revisit).drop(*payload_columns)
    resolved = skew_join(revisits, originals.distinct(), "refers_to_record", "left")
    combined = metadata.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )
    return combined.select(
        "page_id", *payload_columns, "record_type", "refers_to", "url"
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _open(path: str) -> BinaryIO:
    filesystem, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), 1 << 20)
