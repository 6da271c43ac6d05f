"""WARC round-trip tests using synthetic pages and some deliberately corrupted archives."""

import gzip
import hashlib
import json
import zlib

import pytest

from cartilha.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.llm import corpus
from tests.support import assert_rows


def make_external_record(record_type, block, extra_headers=b""):
    header = b"WARC/1.0\r\nwarc-type: %s\r\n%sContent-Length: %d\r\n\r\n" % (
        record_type,
        extra_headers,
        len(block),
    )
    return header + block + b"\r\n\r\n"


def test_round_trip_preserves_pages_and_stores_large_duplicates_as_revisits(
    spark, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    nested_record = make_external_record(b"response", b"inner").decode()
    pages = [
        # Page ID, URL, HTML and, for revisits, the expected ID of the referenced page.
        (1, "http://a.example/", large_html, 3),
        (3, "http://a.example/ação\r\nWARC-Type: x", large_html, None),
        (None, None, large_html, 3),
        (-2, "", large_html, 3),
        (4, "u", small_html, None),
        (5, "u", small_html, None),
        (6, "u", None, None),
        (7, "u", "", None),
        (8, "u", nested_record, None),
        (8, "u", nested_record, None),
        (9, "u", "long " * 1_000_000, None),
    ]
    pages_df = corpus.make_dataframe(
        spark, "page_id bigint, url string, html string, response bigint", pages
    )
    raw_dir = str(tmp_path / "whole files")
    normalised_dir = str(tmp_path / "members")
    assert write_archives(pages_df.coalesce(3), raw_dir) == len(pages)
    normalised_archives = normalise_archives(spark, raw_dir, normalised_dir).collect()
    assert sum(archive.records for archive in normalised_archives) == len(pages)

    def make_expected_row(page_id, _, html, refers_to):
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            stored_payload,
        )

    records_df = read_records(spark, normalised_dir).drop(
        "url", "file", "offset", "length"
    )
    assert_rows(records_df, [make_expected_row(*page) for page in pages])
    filtered_index_df = read_index(spark, normalised_dir).filter(
        "url LIKE '%/a%C3%A7%C3%A3o%0D%0AWARC-Type:%20x'"
    )
    assert_rows(
        read_records(spark, normalised_dir, filtered_index_df).select("page_id"), [(3,)]
    )


def test_normalise_writes_each_external_record_unchanged_to_own_gzip_member(
    spark, tmp_path
):
    response_headers = (
        b"Content-Type: application/http\r\nWARC-Target-URI:\r\n http://b.example/\r\n"
    )
    records = [
        make_external_record(b"warcinfo", b"software: none\r\n"),
        make_external_record(
            b"response",
            b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n\r\n\x00\xff",
            response_headers,
        ),
        make_external_record(b"metadata", b""),
    ]
    source = tmp_path / "source"
    target = tmp_path / "target"
    source.mkdir()
    (source / "crawl 1.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    normalise_archives(spark, str(source), str(target))

    content = (target / "crawl 1.warc.gz").read_bytes()
    entries = map(
        json.loads, (target / "crawl 1.warc.gz.index").read_text().splitlines()
    )
    members = [content[entry["offset"] :][: entry["length"]] for entry in entries]
    assert [zlib.decompress(member, 31) for member in members] == records
    assert b"".join(members) == content and gzip.decompress(content) == b"".join(
        records
    )
    responses_df = read_records(spark, str(target)).filter("record_type = 'response'")
    assert_rows(
        responses_df.select("page_id", "url", "payload"),
        [(None, "http://b.example/", b"\r\n\x00\xff")],
    )


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(make_external_record(b"resource", bytes(range(256))))[:-20],
        gzip.compress(make_external_record(b"resource", b"twenty bytes of text")[:-10]),
        gzip.compress(b"not an archive\r\n\r\n"),
    ],
    ids=["cut-off stream", "cut-off record", "no record"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="ArchiveError: .*bad.warc.gz"):
        normalise_archives(spark, str(tmp_path), str(tmp_path / "_target"))
    assert not list((tmp_path / "_target").glob("bad*"))
