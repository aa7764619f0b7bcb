"""Helpers for streaming files to and from shared storage inside Spark tasks."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from tremorlake.sources.files import SharedPath, resolve_uri

BUFFER_BYTES = 2**20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its full URI. If it is not empty, raise without modifying it."""
    target = SharedPath(spark, folder)
    if SharedPath(spark, f"{folder}/*").last_match():
        raise FileExistsError(f"{target.uri()} is not empty")
    target.make_folder()
    return target.uri()


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Stream to a hidden temp file and rename it on success, so a failed task leaves no partial file at ``uri``."""
    filesystem, path = resolve_uri(uri)
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
