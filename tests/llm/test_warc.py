"""Tests for WARC I/O. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import re
from pathlib import Path

import pytest

from starmart.llm import jobs
from starmart.llm.warc import (
    find_reachable_ranges,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import (
    PAGES_SCHEMA,
    assert_matches_sql,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, values


def make_warc_record(
    block: bytes, record_type: str = "resource", extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}content-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read_blocks_sequentially(archive: bytes) -> list[bytes]:
    """Parse an archive sequentially from the start and return each record's content block."""
    blocks = []
    while archive:
        header, rest = archive.split(b"\r\n\r\n", 1)
        length = int(
            re.fullmatch(rb"(?s)WARC/1\.1\r\n.*\r\nContent-Length: (\d+)", header)[1]
        )
        assert rest[length : length + 4] == b"\r\n\r\n"
        blocks.append(rest[:length])
        archive = rest[length + 4 :]
    return blocks


def test_round_trip_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.archive_pages(spark, corpus_dir), "archive_pages", corpus_dir
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_round_trip_preserves_payloads_with_embedded_records(
    spark, table, tmp_path, gzip_level
):
    embedded_records = (make_warc_record(b"inner") * 30).decode()
    htmls = [
        embedded_records,
        embedded_records.removesuffix("\r\n\r\n"),
        "WARC/1.1\r\n" * 50,
        "é\0😀",
        make_random_text(1, 3_000),
    ]
    pages = table(
        PAGES_SCHEMA,
        *((n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)),
    )
    output_dir = tmp_path / "with space"
    manifest_df = write_archives(
        pages.coalesce(1), str(output_dir), gzip_level=gzip_level
    )
    assert values(manifest_df, "records") == [5]

    records_df = read_archives(spark, str(output_dir), split_bytes=700)
    assert collect_rows(records_df, "page_id", "url", "payload") == [
        (n, f"http://example.org/{n}", html.encode()) for n, html in enumerate(htmls)
    ]
    (content,) = map(Path.read_bytes, output_dir.iterdir())
    blocks = read_blocks_sequentially(
        gzip.decompress(content) if gzip_level else content
    )
    assert sorted(
        block.partition(b"\r\n\r\n")[2].decode() for block in blocks
    ) == sorted(htmls)


def test_gzip_members_nested_in_stored_payloads_are_not_read_as_records(
    spark, tmp_path
):
    nested = gzip.compress(make_warc_record(b"inner")) * 20
    members = [
        gzip.compress(make_warc_record(block), 0)
        for block in (nested, b"second", nested)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("not an archive")
    records_df = read_archives(spark, str(tmp_path), split_bytes=256)
    assert collect_rows(records_df, "offset", "record_type", "payload") == [
        (0, "resource", nested),
        (len(members[0]), "resource", b"second"),
        (len(members[0] + members[1]), "resource", nested),
    ]


def test_parses_http_headers_only_for_http_content_type(spark, tmp_path):
    content_type_header = "content-type: Application/HTTP\r\n"
    target_uri_header = "WARC-Target-URI: file:/application/http\r\n"
    records = [
        make_warc_record(b"POST / HTTP/1.1\r\n\r\nq=1", "request", content_type_header),
        make_warc_record(
            b"HTTP/1.0 200 OK\r\n\r\nquoted", "resource", target_uri_header
        ),
        make_warc_record(
            b"HTTP/1.0 200 OK\nA: b\n\none\r\n\r\ntwo", "response", content_type_header
        ),
        make_warc_record(b"HTTP/1.1 304 Not Modified", "revisit", content_type_header),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    assert collect_rows(
        read_archives(spark, str(tmp_path)), "record_type", "http_headers", "payload"
    ) == [
        ("request", "POST / HTTP/1.1", b"q=1"),
        ("resource", None, b"HTTP/1.0 200 OK\r\n\r\nquoted"),
        ("response", "HTTP/1.0 200 OK\nA: b", b"one\r\n\r\ntwo"),
        ("revisit", "HTTP/1.1 304 Not Modified", b""),
    ]


def test_pointer_jumping_keeps_only_ranges_reachable_from_file_start(table):
    reachable = [("a", offset, offset + 10) for offset in range(0, 90, 10)] + [
        ("b", 0, 35)
    ]
    unreachable = [
        ("a", 5, 15),
        ("a", 15, 25),
        ("a", 25, 30),
        ("b", 10, 20),
        ("c", 10, 20),
    ]
    candidates = table(
        "file string, offset bigint, exit bigint", *reachable, *unreachable
    )
    assert collect_rows(find_reachable_ranges(candidates, most_hops=8)) == reachable


@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(
        pack(make_warc_record(b"whole")) + pack(make_warc_record(b"cut short"))[:-6]
    )
    with pytest.raises(ValueError, match=name):
        read_archives(spark, str(tmp_path))
    assert values(read_archives(spark, str(tmp_path), strict=False), "payload") == [
        b"whole"
    ]


def test_payload_deduplication_handles_tied_and_null_ids(
    spark, table, tmp_path, as_if_large
):
    ids_by_html = {"a": [1, 2, 3, 3, None], "b": [None, None]}
    pages = table(
        PAGES_SCHEMA,
        *(
            (page_id, None, html)
            for html, page_ids in ids_by_html.items()
            for page_id in page_ids
        ),
    )
    write_archives(
        with_conflicting_columns(pages), str(tmp_path / "out"), min_revisit_bytes=1
    )
    resolved_df = resolve_revisits(
        read_archives(spark, str(tmp_path)), "page_id", "payload"
    )
    assert collect_rows(
        resolved_df, "page_id", "record_type", "url", "payload", "original.payload"
    ) == [
        (1, "revisit", None, b"", b"a"),
        (2, "revisit", None, b"", b"a"),
        (3, "response", None, b"a", None),
        (3, "response", None, b"a", None),
        (None, "response", None, b"b", None),
        (None, "response", None, b"b", None),
        (None, "revisit", None, b"", b"a"),
    ]


def test_rejects_existing_output_directory(table, tmp_path):
    with pytest.raises(FileExistsError):
        write_archives(table(PAGES_SCHEMA), str(tmp_path))
