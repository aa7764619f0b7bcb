"""Shared storage utilities for small metadata files and for writing one file per DataFrame row."""

import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def glob(self) -> list[str]:
        """Expand this path as a glob pattern and return the matches sorted by name."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        )

    def last_match(self) -> str | None:
        """Return the last :meth:`glob` match without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)
        return self._fs.makeQualified(folder).toString()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri())
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri())


def resolve_uri(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path, for use on executors."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), location
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each non-hidden, zero-byte file under a folder. Spark's readers skip these files."""

    def find_empty_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            fs, path = resolve_uri(uri)
            entry = fs.get_file_info(path)
            file_infos = (
                [entry]
                if entry.is_file
                else fs.get_file_info(arrow_fs.FileSelector(path, True, recursive=True))
            )
            names = [
                file.base_name for file in file_infos if file.is_file and file.size == 0
            ]
            yield pa.record_batch({"file_name": pa.array(names, pa.string())})

    entries = pa.table(
        {"uri": pa.array(SharedPath(spark, f"{folder}/*").glob(), pa.string())}
    )
    return (
        spark.createDataFrame(entries)
        .mapInArrow(find_empty_files, "file_name string")
        .where("file_name NOT RLIKE '^[._]'")
    )


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each ``(file_name, content)`` row to its own file under ``folder``, from the executors.

    Each write is atomic and idempotent. An existing file with identical content is skipped, so
    retries are safe; one with different content fails the job and is not overwritten.
    """
    target = SharedPath(files_df.sparkSession, folder)
    target.make_folder()
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                _write_file_idempotently(fs, root, name.as_py(), content.as_py())
            yield batch.select(["file_name"])

    contents_df = files_df.select("file_name", col("content").cast("binary"))
    contents_df.mapInArrow(write_partition, "file_name string").write.format(
        "noop"
    ).mode("append").save()


def _write_file_idempotently(
    fs: arrow_fs.FileSystem, root: str, name: str, content: bytes
) -> None:
    if name.startswith("/") or ".." in name.split("/"):
        raise ValueError(f"file name {name!r} leaves the folder")
    path = f"{root}/{name}"
    if fs.get_file_info(path).is_file:
        with fs.open_input_stream(path, compression=None) as stream:
            if stream.read() != content:
                raise FileExistsError(f"{path} already holds other content")
        return
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
