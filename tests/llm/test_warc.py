"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import base64
import hashlib
import io
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import create_df, collect_records, values
from velolake.llm import queries, task_files, warc

PAGES_SCHEMA = "page_id long, url string, html string"
PAGE_TEMPLATE = (
    f"<html><nav>{random_text(random.Random(0), 200, 'south')}</nav><p>{{}}</p></html>"
)


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Return the bytes of one archive and a mapping from page ID to its record's byte range."""
    rng = random.Random(10)
    output_dir = tmp_path_factory.mktemp("archive")
    pages = [
        (n, f"https://example.org/{n}", PAGE_TEMPLATE.format(random_text(rng, 30)))
        for n in range(100)
    ]
    pages.append((-1, "https://example.org/copy", pages[7][2]))
    warc.write_archives(
        create_df(spark, PAGES_SCHEMA, pages).coalesce(1),
        str(output_dir),
        datetime(2025, 6, 3, tzinfo=UTC),
    )
    (file,) = (output_dir / "data").iterdir()
    manifest = collect_records(task_files.read_manifest(spark, str(output_dir)))
    return file.read_bytes(), {
        row["page_id"]: slice(row["offset"], row["offset"] + row["length"])
        for row in manifest
    }


def test_each_record_is_a_separate_zstd_frame_after_the_dictionary(archive):
    content, byte_ranges = archive
    magic, size = struct.unpack("<II", content[:8])
    assert magic == 0x184D2A5D and content[8:12] == bytes.fromhex("37a430ec")
    assert min(byte_range.start for byte_range in byte_ranges.values()) == 8 + size
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + size])
    )
    response, revisit = (
        decompressor.decompress(content[byte_ranges[page_id]]) for page_id in (7, -1)
    )
    assert response.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and response.endswith(b"</html>\r\n\r\n")
    assert (
        b"WARC-Date: 2025-06-03T00:00:00Z\r\n" in response and b"<html>" not in revisit
    )
    assert (
        response.splitlines()[2].replace(b"WARC-Record-ID", b"WARC-Refers-To")
        in revisit.splitlines()
    )
    assert len(content[byte_ranges[7]]) < len(zstandard.compress(response)) / 2


def test_reads_record_at_offset_and_detects_corruption(archive):
    content, byte_ranges = archive
    assert (
        next(warc.read_records(io.BytesIO(content), byte_ranges[42].start)).url
        == "https://example.org/42"
    )
    # Deliberately corrupted copies.
    for corrupted in (
        content[:-20],
        content[8:],
        content[:-40] + bytes(8) + content[-32:],
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc.read_records(io.BytesIO(corrupted)))


def test_edge_case_pages_round_trip(spark, no_broadcasts, tmp_path):
    injection_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    large_html = "long " * 1_000_000
    pages = [
        (1, None, None),
        (2, "http://a/ü x\r\nPage-ID: 9", ""),
        (3, "http://b", injection_html),
        (3, "http://b", injection_html),
        (3, "http://a", injection_html),
        (None, "http://c", injection_html),
        (4, "", large_html),
    ]
    warc.write_archives(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, pages)),
        str(tmp_path),
        file_bytes=1,
    )
    assert values(warc.read_archives(spark, str(tmp_path))) == [
        (None, "http://c", "revisit", 3, 38, digest(injection_html), None),
        (1, "about:blank", "revisit", 2, 0, digest(""), None),
        (
            2,
            "http://a/%C3%BC%20x%0D%0APage-ID:%209",
            "response",
            None,
            0,
            digest(""),
            b"",
        ),
        (3, "http://a", "revisit", 3, 38, digest(injection_html), None),
        *[
            (
                3,
                "http://b",
                "response",
                None,
                38,
                digest(injection_html),
                injection_html.encode(),
            )
        ]
        * 2,
        (4, "", "response", None, 5_000_000, digest(large_html), large_html.encode()),
    ]


def test_deduplicates_only_payloads_of_at_least_min_revisit_bytes(
    spark, no_broadcasts, tmp_path
):
    pages_df = spark.range(3000).selectExpr(
        "id AS page_id", "'http://a' AS url", "if(id % 2 = 0, 'abc', 'ab') AS html"
    )
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    counts_df = (
        warc.read_archives(spark, str(tmp_path))
        .groupBy("payload_bytes", "refers_to")
        .count()
    )
    assert values(counts_df) == [(2, None, 1500), (3, None, 1), (3, 2998, 1499)]


def test_empty_input_round_trips(spark, tmp_path):
    warc.write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()


def test_sample_pages_round_trip(spark, data_dir, duck):
    pages_sql = "SELECT page_id, coalesce(html, '') AS body, max(page_id) OVER (PARTITION BY body) FROM pages ORDER BY 1"
    assert values(queries.archive_round_trip(spark, data_dir)) == [
        (
            page_id,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if page_id == max_page_id
                else ("revisit", max_page_id)
            ),
        )
        for page_id, html, max_page_id in duck.sql(pages_sql).fetchall()
    ]
