"""WARC round-trip tests, including record-like payloads and arbitrary split boundaries."""

import base64
import gzip
import hashlib
import re

import pytest

from tastemesh.llm import queries
from tastemesh.llm.warc import read_archives, read_warc, resolve_revisits, write_warc
from tastemesh.llm.warc_format import build_page_record
from tests.llm.corpus import generate_text, read_table_rows
from tests.support import assert_same_rows, create_df, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def record(page_id, payload, compress=False):
    return build_page_record(
        page_id, "http://example.com/", payload, "", None, "2024", compress
    )


def expected_index(rows, min_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            row[0]
            for row in rows
            if (row[2] or "") == (html or "") and row[0] is not None
        ]
        original_id = max(matching_ids, default=None)
        is_response = original_id == page_id or len(payload) < min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if is_response else ("revisit", original_id)
        )


@pytest.mark.parametrize(("compress", "min_bytes"), [(False, 0), (True, 3)])
def test_edge_case_pages_round_trip(strained, tmp_path, compress, min_bytes):
    record_like_payload = (record(999, b"not a page") * 12).decode()
    payloads = [
        None,
        "",
        "é",
        "é",
        "😀\r\n\r\n",
        record_like_payload,
        generate_text(1, 3_000),
        *["a crowd"] * 30,
    ]
    url = "http://example.com/a b\r\nPage-ID: 5"
    rows = [(page_id, url, html) for page_id, html in enumerate(payloads)]
    rows += [(None, None, "a crowd"), (None, None, "no id"), rows[-1]]
    pages_df = create_df(
        strained, [(*row, 0) for row in rows], f"{PAGES_SCHEMA}, content int"
    )
    files = write_warc(pages_df, str(tmp_path / "an archive"), min_bytes, compress)
    records_df = read_archives(files, split_bytes=700)
    index_df = resolve_revisits(records_df).drop("url")
    assert_same_rows(collect_tuples(index_df), list(expected_index(rows, min_bytes)))
    stored_payloads = collect_tuples(
        records_df.where("record_type = 'response'").select("page_id", "payload")
    )
    assert set(stored_payloads) <= {
        (page_id, (html or "").encode()) for page_id, _, html in rows
    }


def test_gzip_members_inside_payload_are_not_parsed_as_records(spark, tmp_path):
    payload = record(999, b"not a page", compress=True) * 20
    members = [
        gzip.compress(record(page_id, payload), compresslevel=0) for page_id in range(3)
    ]
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(members))
    result_df = read_warc(spark, str(tmp_path), split_bytes=1_000).select(
        "page_id", "payload"
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, payload),
        (1, payload),
        (2, payload),
    ]


def test_ignores_embedded_record_ending_at_real_record_boundary(spark, tmp_path):
    embedded_record = record(999, b"ends with its host").removesuffix(b"\r\n\r\n")
    (tmp_path / "a.warc").write_bytes(
        record(1, b"." * 600 + embedded_record) + record(2, b"next")
    )
    result_df = read_warc(spark, str(tmp_path), split_bytes=500).select("page_id")
    assert sorted(collect_tuples(result_df)) == [(1,), (2,)]


def test_corrupt_record_raises_in_strict_mode_and_stops_read_otherwise(spark, tmp_path):
    # The second record is intentionally truncated.
    (tmp_path / "a.warc").write_bytes(
        record(1, b"whole") + record(2, b"cut short")[:-7]
    )
    assert collect_tuples(
        read_warc(spark, str(tmp_path), strict=False).select("page_id")
    ) == [(1,)]
    with pytest.raises(Exception, match=f"damaged at byte {len(record(1, b'whole'))}"):
        read_warc(spark, str(tmp_path)).collect()


def test_writes_standard_warc_files_and_refuses_to_overwrite(spark, tmp_path):
    pages_df = create_df(spark, [(7, "http://example.com/", "<p>é</p>")], PAGES_SCHEMA)
    write_warc(pages_df, str(tmp_path))
    (path,) = tmp_path.iterdir()
    header, _, body = gzip.decompress(path.read_bytes()).partition(b"\r\n\r\n")
    assert path.name.endswith(".warc.gz") and header.startswith(
        b"WARC/1.1\r\nWARC-Type: response"
    )
    assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(body) - 4
    assert body.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    files = write_warc(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert resolve_revisits(read_archives(files)).count() == 0


def test_query_returns_every_page(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "pages", "page_id", "url", "html")
    result_df = queries.archived_pages(spark, corpus_dir).drop("url")
    assert_same_rows(collect_tuples(result_df), list(expected_index(rows)))
