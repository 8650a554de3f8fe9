"""Datasets that tasks write directly to shared storage, for formats that Spark has no writer for.

    <folder>/data/         the data files
    <folder>/manifest/     a Parquet table listing the data files

Each task attempt writes its own files, and Spark commits only one attempt's rows to the manifest. Readers only
use files listed in the manifest, so failed or speculative attempts cannot duplicate or corrupt data.
"""

from collections.abc import Buffer, Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from velolake.sources.files import Files

_BUFFER_BYTES = 1 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def as_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `folder`, so that Spark and the workers resolve the same filesystem."""
    return Files(spark, folder).absolute(folder)


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to an Arrow URI by mapping the scheme and percent-encoding the rest."""
    scheme, _, rest = uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def task_file_name(file_index: int, suffix: str) -> str:
    """Return a file name unique to this task attempt. Names sort by partition id, then by `file_index`."""
    task_context = TaskContext.get()
    return f"{task_context.partitionId():07d}-{file_index:05d}-{task_context.taskAttemptId()}{suffix}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a new data file for writing, and delete it if the write fails."""
    fs, path = _resolve_filesystem(f"{folder}/data")
    fs.create_dir(path)
    stream = fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(f"{path}/{name}")
        raise


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def read_parquet(uri: str, columns: list[str] | None = None) -> pa.Table | None:
    """Read a Spark-written Parquet directory in a task, or return None if it is missing. It must fit in memory."""
    fs, path = _resolve_filesystem(uri)
    if fs.get_file_info(path).type == FileType.NotFound:
        return None
    return pq.read_table(
        path, columns=columns, filesystem=fs, partitioning=None, use_threads=False
    )


def commit_manifest(manifest: DataFrame, folder: str) -> None:
    """Write the manifest, running the tasks that write the files in its `file` column. Fails if one already exists."""
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add the full `path` of each `file`."""
    path = concat(lit(f"{as_uri(spark, folder)}/data/"), "file")
    return spark.read.parquet(f"{folder}/manifest").withColumn("path", path)


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing to about one file per task, since Spark would size partitions by the tiny rows."""
    return files.repartitionByRange(max(files.count(), 1), "path")


class WorkFiles:
    """Context manager for a task's numbered spill files, kept in a private temporary directory deleted on exit."""

    def __init__(self, parent_uri: str) -> None:
        self._system, self._folder = _resolve_filesystem(f"{parent_uri}/{uuid4().hex}")
        self._written: set[int] = set()

    def __enter__(self) -> "WorkFiles":
        self._system.create_dir(self._folder)
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete_dir(self._folder)

    def put(self, file_index: int, content: Buffer) -> None:
        with self._system.open_output_stream(
            f"{self._folder}/{file_index}", compression=None
        ) as stream:
            stream.write(content)
        self._written.add(file_index)

    def take(self, file_index: int) -> Buffer:
        """Read a whole file sequentially and delete it. Return empty bytes if it was not written."""
        if file_index not in self._written:
            return b""
        with self._system.open_input_file(f"{self._folder}/{file_index}") as stream:
            content = stream.read()
        self._system.delete_file(f"{self._folder}/{file_index}")
        self._written.remove(file_index)
        return content


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(uri))
