import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest

from tests.compare import assert_rows_equal, records
from tests.llm.corpus import generate_text, with_conflicting_columns
from tremorlake.llm import queries, warc, warc_format

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 1, 2, tzinfo=UTC)
COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "digest_matches",
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(
        set(pages), key=lambda page: (page[0] is None, page[0])
    ):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_ref,
                True,
            )
        )
    return expected


def test_round_trip_query_returns_every_page(spark, data_dir, table):
    pages = [(row["page_id"], row["url"], row["html"]) for row in table("pages")]
    assert_rows_equal(
        queries.warc_round_trip(spark, data_dir).select(COLUMNS),
        expected_records(pages),
    )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    # The URL and payload that resemble WARC headers are synthetic test data.
    long_page = "é" + generate_text(1, 40_000)
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nWARC-Type: revisit é", fake_header),
        (None, "u", "é" * 50),
    ]
    pages += [(n, "u", "x" * 99) for n in (4, 5)] + [
        (n, "u", "é" * 50) for n in (8, 6, 7, 7)
    ]
    pages += [(n, "u", long_page) for n in (10, 9, 9)] + [(11, "u", "y" * 2000)]
    archive_dir = str(tmp_path / "my archives")
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, SCHEMA), "payload", "uri"
    )
    archives = records(
        warc.archive_pages(
            pages_df, archive_dir, CAPTURED_AT, chunk_bytes=1000, archive_bytes=200_000
        )
    )
    assert len(archives) > 1 and sum(row["records"] for row in archives) == len(
        set(pages)
    )

    chunks_df = warc.read_archives(spark, archive_dir, chunk_bytes=777)
    payloads_df = warc.record_payloads(chunks_df)
    assert_rows_equal(payloads_df.select(COLUMNS), expected_records(pages))
    expected_uris = [
        ("about:blank",),
        ("about:blank",),
        ("http://a/%0D%0AWARC-Type:%20revisit%20é",),
    ]
    assert_rows_equal(
        payloads_df.where("page_id <= 3").select("target_uri"), expected_uris
    )
    payload = b""
    for chunk in records(
        chunks_df.join(payloads_df.where("page_id = 9"), "record_id").orderBy(
            "chunk_no"
        )
    ):
        payload += chunk["data"]
        assert len(chunk["data"]) <= 777
        assert (chunk["bytes_so_far"], chunk["digest_so_far"]) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
    assert payload == long_page.encode()
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "my archives").glob("*.warc.gz")
    )
    assert (
        decompressed.count(payload) == 1
        and decompressed.count(warc.REVISIT_PROFILE.encode()) == 4
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        warc.archive_pages(
            spark.createDataFrame([], SCHEMA), str(tmp_path), CAPTURED_AT
        ).count()
        == 0
    )
    assert warc.record_payloads(warc.read_archives(spark, str(tmp_path))).count() == 0


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk, num_chunks = b"x" * 2**16, 1000
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as stream:
        warc_format.write_record(
            stream,
            [("WARC-Type", "resource")],
            b"",
            num_chunks * len(chunk),
            [chunk] * num_chunks,
        )
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        bytes_read = max(
            row["bytes_so_far"] for row in warc_format.read_chunks(stream, len(chunk))
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == num_chunks * len(chunk) and peak_bytes < 4 * 2**20


def test_reads_records_from_third_party_writers():
    archive = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: a\r\n b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (row,) = warc_format.read_chunks(io.BytesIO(archive), 10)
    assert row["data"] == b"hi" and row["headers"] == {
        "warc-type": "warcinfo",
        "x-note": "a b",
        "content-length": "2",
    }


# Synthetic archives, deliberately corrupted for this test.
@pytest.mark.parametrize(
    "archive",
    [b"<html>", b"WARC/1.1\r\nA: b\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nx"],
)
def test_corrupt_archive_raises_value_error(archive):
    with pytest.raises(ValueError):
        list(warc_format.read_chunks(io.BytesIO(archive), 10))
