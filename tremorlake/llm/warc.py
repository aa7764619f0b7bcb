"""Distributed reading and writing of WARC archives as a table of chunks keyed by record id and chunk number."""

import io
import math
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    expr,
    format_string,
    isnull,
    lit,
    map_filter,
    md5,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.llm import warc_format
from tremorlake.llm.frames import checkpoint, checkpoint_with_metric
from tremorlake.llm.task_files import BUFFER_BYTES, create_output_folder, whole_file
from tremorlake.sources.files import resolve_uri

CHUNK_BYTES = 64 * 2**10
ARCHIVE_BYTES = 16 * 2**20
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Estimated header size per record, used when sizing archives and batches.
_HEADER_BYTES = 512
_BATCH_BYTES = 4 * 2**20


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` to a new folder.

    Returns each ``archive`` URI and its record count, ``records``.

    Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the smallest id becomes
    a response record and the others become revisit records that refer to it. Payloads are shuffled in chunks,
    and each archive holds about ``archive_bytes`` of them. The output is byte-for-byte deterministic.

    A null html is an empty payload. A null or empty url becomes ``about:blank``, and whitespace and control
    characters in a url are percent-encoded. A null id is omitted from the headers and sorts last among identical
    payloads. Rows equal in all three columns produce one record. Other columns are ignored; empty input writes no files.
    """
    output_uri = create_output_folder(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    records = pages.select(
        _record_id().alias("record_id"), "page_id", _target_uri().alias("uri"), payload
    )
    metadata = records.withColumns(
        {"payload_bytes": octet_length("payload"), "digest": sha2("payload", 256)}
    )
    metadata, total_bytes = checkpoint_with_metric(
        metadata.drop("payload").distinct(), f"sum(payload_bytes + {_HEADER_BYTES}L)"
    )

    exploded = records.selectExpr(
        "*",
        f"explode(sequence(0, (octet_length(payload) - 1) div {chunk_bytes})) chunk_no",
    )
    data_sql = (
        f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes}) AS data"
    )
    chunks = exploded.where("octet_length(payload) > 0").selectExpr(
        "record_id", "chunk_no", data_sql
    )
    num_archives = max(1, math.ceil((total_bytes or 0) / archive_bytes))
    return _write_archives(
        _build_record_headers(metadata, captured_at), chunks, output_uri, num_archives
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files as ``warc_format.CHUNK_SCHEMA`` rows with an ``archive`` column.

    Each task streams its files and buffers one batch of chunks, regardless of record or archive size.
    A truncated or malformed archive fails the job. A folder without archives returns no rows.
    """
    schema = StructType.fromDDL(f"{warc_format.CHUNK_SCHEMA}, archive string")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, path = resolve_uri(uri)
            with io.BufferedReader(
                filesystem.open_input_stream(path), BUFFER_BYTES
            ) as stream:
                for chunk in warc_format.read_chunks(stream, chunk_bytes):
                    rows.append(chunk | {"archive": uri})
                    buffered_bytes += len(chunk["data"]) + _HEADER_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return listing.select("path").mapInArrow(read_partition, schema)


def record_payloads(chunks: DataFrame) -> DataFrame:
    """Return one row per record from :func:`read_archives`, with the computed length and digest of its full payload.

    A revisit inherits both from the response it refers to, and gets that page's id as ``refers_to``; all three
    are null if the response is missing. ``digest_matches`` compares the digest with the declared SHA-256.
    """
    records = chunks.where("is_last").selectExpr(
        "record_id",
        "try_cast(headers['warc-page-id'] AS long) AS page_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS target_uri",
        "coalesce(headers['warc-refers-to'], record_id) AS original_id",
        "headers['warc-payload-digest'] AS declared",
        "struct(bytes_so_far AS bytes, digest_so_far AS digest) AS payload",
    )
    records = checkpoint(records)
    responses = records.where("record_type = 'response'").groupBy(
        col("record_id").alias("original_id")
    )
    originals = checkpoint(
        responses.agg(
            F.min("page_id").alias("original_page"), F.min("payload").alias("original")
        )
    )
    resolved = records.join(originals, "original_id", "left")
    return resolved.withColumn(
        "payload", expr("if(record_type = 'revisit', original, payload)")
    ).selectExpr(
        "page_id",
        "payload.bytes AS payload_bytes",
        "payload.digest AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', original_page, NULL) AS refers_to",
        "record_id",
        "target_uri",
        "declared = concat('sha256:', payload.digest) AS digest_matches",
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries are idempotent."""
    name_hash = md5(
        to_json(struct("page_id", "url", xxhash64("html").alias("content")))
    )
    return regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri() -> Column:
    encoded_chars = (
        "transform(split(url, ''), c -> if(c <= ' ', concat('%', hex(c)), c))"
    )
    encoded_url = expr(
        rf"if(url RLIKE r'[\x00-\x20]', array_join({encoded_chars}, ''), url)"
    )
    return when(col("url") != "", encoded_url).otherwise("about:blank")


def _build_record_headers(records: DataFrame, captured_at: datetime) -> DataFrame:
    """Build each record's ``headers``, ``http_head`` and ``stored_bytes``, the payload length to write."""
    original = F.min(struct(isnull("page_id"), "page_id", "record_id", "uri")).alias(
        "original"
    )
    by_digest = records.where(col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy(
        "digest"
    )
    originals = checkpoint(
        by_digest.agg(original, count("*").alias("copies")).where("copies > 1")
    )

    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Page-ID": col("page_id").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    headers = create_map(
        *(part for name, value in fields.items() for part in (lit(name), value))
    )
    http_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return records.join(originals, "digest", "left").select(
        "record_id",
        map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        format_string(http_head, "payload_bytes").cast("binary").alias("http_head"),
        when(is_revisit, 0).otherwise(col("payload_bytes")).alias("stored_bytes"),
    )


def _write_archives(
    headers: DataFrame, chunks: DataFrame, output_uri: str, num_archives: int
) -> DataFrame:
    """Stream records to archive files. Sorting each header row before its chunks avoids joining the payloads."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for archive_no, archive_rows in groupby(rows, itemgetter("archive")):
            uri = f"{output_uri}/pages-{archive_no:06}.warc.gz"
            num_records = 0
            with whole_file(uri) as stream:
                for _, record_rows in groupby(archive_rows, itemgetter("record_id")):
                    unique_rows = (
                        next(duplicates)
                        for _, duplicates in groupby(
                            record_rows, itemgetter("chunk_no")
                        )
                    )
                    header = next(unique_rows)
                    payload = (
                        chunk["data"] for chunk in unique_rows if header["stored_bytes"]
                    )
                    warc_format.write_record(
                        stream,
                        header["headers"],
                        header["http_head"],
                        header["stored_bytes"],
                        payload,
                    )
                    num_records += 1
            yield pa.record_batch({"archive": [uri], "records": [num_records]})

    combined = headers.withColumn("chunk_no", lit(-1)).unionByName(
        chunks, allowMissingColumns=True
    )
    combined = combined.withColumn(
        "archive", pmod(xxhash64("record_id"), lit(num_archives)).cast("int")
    )
    ordered = combined.repartitionById(num_archives, "archive").sortWithinPartitions(
        "archive", "record_id", "chunk_no"
    )
    return checkpoint(
        ordered.mapInArrow(write_partition, "archive string, records long")
    )
