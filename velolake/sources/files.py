"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_CONCURRENT_OPERATIONS = 16


def parallel_for_each(
    operation: Callable[..., None], arg_tuples: Iterable[tuple]
) -> None:
    """Run file operations concurrently, since each move is a copy on an object store. Waits for all to finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_OPERATIONS) as pool:
        futures = [pool.submit(operation, *args) for args in arg_tuples]
    for future in futures:
        future.result()


class Files:
    """A wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List a directory's direct children, if it exists. Like Spark's readers, skip names starting with `_` or `.`."""
        statuses = self._system.globStatus(
            self._path(f"{_escape_glob(directory)}/[^_.]*")
        )
        return sorted(status.getPath().getName() for status in statuses or ())

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes = b"") -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        try:
            self.move(temp_path, path)
        except FileExistsError:
            self._system.delete(self._path(temp_path), False)
            raise

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        destination_path = self._path(destination)
        self._system.mkdirs(destination_path.getParent())
        if self._system.exists(destination_path) or not self._system.rename(
            self._path(source), destination_path
        ):
            raise FileExistsError(destination)

    def merge(self, source: str, destination: str) -> None:
        """Move the contents of one directory into another, recursively merging subdirectories with the same name."""
        parallel_for_each(self.move, list(self._moves_to_merge(source, destination)))

    def _moves_to_merge(
        self, source: str, destination: str
    ) -> Iterator[tuple[str, str]]:
        for name in self.names(source):
            path_pair = f"{source}/{name}", f"{destination}/{name}"
            yield from (
                self._moves_to_merge(*path_pair)
                if self.exists(path_pair[1])
                else [path_pair]
            )


class TempFolder(Files):
    """A uniquely named temporary directory under `parent`. No other kind of directory is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent)
        self.location = f"{parent.rstrip('/')}/velolake-{uuid4().hex}"

    def hand_over(self, destination: str) -> None:
        """Move the directory to its final destination, which must not exist."""
        self.move(self.location, destination)

    def remove(self) -> None:
        self._system.delete(self._path(self.location), True)

    def remove_at_exit(self) -> None:
        self.make_folder(self.location)
        self._system.deleteOnExit(self._path(self.location))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
