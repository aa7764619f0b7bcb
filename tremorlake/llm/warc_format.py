"""Streaming reader and writer for WARC 1.1 records. Payloads are processed one chunk at a time to bound memory use."""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

# Schema of the rows yielded by :func:`read_chunks`.
CHUNK_SCHEMA = """record_id string, chunk_no long, is_last boolean, data binary,
    bytes_so_far long, digest_so_far string, headers map<string,string>"""

_GZIP_LEVEL = 3


def write_record(
    stream: BinaryIO,
    headers: Iterable[tuple[str, str]],
    http_head: bytes,
    payload_bytes: int,
    chunks: Iterable[bytes],
) -> None:
    """Write one record as a separate gzip member. The total length of ``chunks`` must equal ``payload_bytes``."""
    fields = [*headers, ("Content-Length", len(http_head) + payload_bytes)]
    warc_header = "".join(
        ["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields), "\r\n"]
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
    stream.write(compressor.compress(warc_header.encode() + http_head))
    for chunk in chunks:
        stream.write(compressor.compress(chunk))
        payload_bytes -= len(chunk)
    if payload_bytes:
        raise ValueError(
            f"the chunks do not add up to the declared length in:\n{warc_header}"
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the payloads of an uncompressed WARC stream as ``CHUNK_SCHEMA`` rows, at least one per record.

    The payload of an HTTP message is its body. Each row has the running length and SHA-256 of the
    payload. The last row of a record also has the record's headers, with lowercased names.
    """
    for line in iter(stream.readline, b""):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = _read_headers(stream)
        payload_bytes = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            while (line := stream.readline(payload_bytes)).strip():
                payload_bytes -= len(line)
            payload_bytes -= len(line)

        digest = hashlib.sha256()
        offsets = range(0, max(payload_bytes, 1), chunk_bytes)
        for chunk_no, start in enumerate(offsets):
            end = min(start + chunk_bytes, payload_bytes)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise ValueError(
                    f"the archive ends within record {headers.get('warc-record-id')}"
                )
            digest.update(data)
            yield {
                "record_id": headers.get("warc-record-id"),
                "chunk_no": chunk_no,
                "is_last": end == payload_bytes,
                "data": data,
                "bytes_so_far": end,
                "digest_so_far": digest.hexdigest(),
                "headers": headers if end == payload_bytes else None,
            }


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"a record has no Content-Length among {headers}")
    return headers
