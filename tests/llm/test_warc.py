import gzip
import random

import pytest
from pyspark.sql import functions as F

from playtally.llm.warc import WarcArchive, coalesce_byte_ranges
from tests.llm.corpus import sort_rows, generate_text, collect_sorted_rows, table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Page 6 is crafted to mislead a parser: its body contains a fake record header and its URL contains a line break.
PAGES = [
    (1, "http://example.com/a", "<p>same</p>"),
    (2, "http://example.com/ä b", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (4, "http://example.com/null", None),
    (5, "", ""),
    (
        6,
        "http://example.com/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀\x00",
    ),
    (7, "http://example.com/long", generate_text(random.Random(1), 50_000)),
    (8, "http://example.com/twice", "twice"),
    (8, "http://example.com/twice", "twice"),
    (None, "http://example.com/nameless", "twice"),
]
REFERS_TO = {1: 3, 2: 3, 4: 5, None: 8}


def write_test_archive(spark, directory, pages=PAGES, **options):
    archive = WarcArchive(spark, str(directory))
    archive.write(
        table(spark, pages, PAGES_SCHEMA)
        .coalesce(2)
        .withColumn("payload", F.lit("mine")),
        **options,
    )
    return archive


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write_test_archive(
        spark, tmp_path_factory.mktemp("archive") / "with space", file_bytes=1_000
    )


def expected_records(pages):
    return sort_rows(
        (
            page_id,
            url,
            "revisit" if page_id in REFERS_TO else "response",
            REFERS_TO.get(page_id),
            (html or "").encode(),
        )
        for page_id, url, html in pages
    )


def test_pages_round_trip_with_full_payloads(archive):
    assert collect_sorted_rows(archive.read_pages()) == expected_records(PAGES)


def test_resolves_revisit_when_response_is_filtered_out(archive):
    assert collect_sorted_rows(
        archive.read_pages(F.col("page_id").isin(1, 6))
    ) == expected_records([PAGES[0], PAGES[5]])


def test_index_entries_point_to_valid_warc_records(archive):
    index = archive.index().collect()
    assert len(index) == len(PAGES) and len({entry.file for entry in index}) > 2
    for entry in index:
        with open(f"{archive.path}/records/{entry.file}", "rb") as file:
            content = file.read()
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        raw_headers, _, block = gzip.decompress(
            content[entry.offset :][: entry.length]
        ).partition(b"\r\n\r\n")
        headers = dict(
            line.split(": ", 1)
            for line in raw_headers.decode("ascii").split("\r\n")[1:]
        )
        assert headers["WARC-Type"] == entry.record_type
        assert headers["WARC-Payload-Digest"] == f"sha1:{entry.digest}"
        assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, no_broadcast
):
    index = write_test_archive(spark, tmp_path, min_revisit_bytes=6).index()
    assert collect_sorted_rows(index.filter("record_type = 'revisit'"), "page_id") == [
        (1,),
        (2,),
    ]


def test_read_records_raises_on_digest_mismatch(archive):
    with pytest.raises(Exception, match="does not match its digest"):
        archive.read_records(
            archive.index().withColumn("digest", F.lit("A" * 32))
        ).collect()


def test_coalesces_byte_ranges_across_small_gaps_within_a_file():
    locations = [
        ("a", 0),
        ("a", 10),
        ("a", 25),
        ("a", 41),
        ("a", 51),
        ("a", 61),
        ("a", 71),
        ("b", 81),
    ]
    entries = [
        {"file": file, "offset": offset, "length": 10} for file, offset in locations
    ]
    groups = coalesce_byte_ranges(entries, max_gap=5, max_bytes=35)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41, 51, 61],
        [71],
        [81],
    ]


def test_empty_archive_returns_no_pages(spark, tmp_path):
    assert (
        collect_sorted_rows(write_test_archive(spark, tmp_path, []).read_pages()) == []
    )
