"""Access shared storage from the driver (via Hadoop) and from executors (via PyArrow)."""

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyarrow import ArrowException, NativeFile
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Location:
    """A path on any file system that the session can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm, self.path = spark._jvm, self._as_path(path)
        self.filesystem = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self.filesystem.makeQualified(self.path).toString()

    def exists(self) -> bool:
        return self.filesystem.exists(self.path)

    def is_file(self) -> bool:
        return self.filesystem.isFile(self.path)

    def touch(self) -> None:
        self.filesystem.create(self.path).close()

    def write(self, content: bytes) -> None:
        stream = self.filesystem.create(self.path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, path: str) -> None:
        if not self.filesystem.rename(self.path, self._as_path(path)):
            raise OSError(f"{self.uri} could not be renamed to {path}.")

    def copy(self, path: str) -> None:
        """Copy a small file or folder to `path`, which may be on another file system."""
        target = self._as_path(path)
        hadoop_conf = self.filesystem.getConf()
        copy_args = (
            self.filesystem,
            self.path,
            target.getFileSystem(hadoop_conf),
            target,
        )
        if not getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            *copy_args, False, hadoop_conf
        ):
            raise OSError(f"{self.uri} could not be copied to {path}.")

    def size(self) -> int:
        """Return the size in bytes of the file, or of everything under the folder."""
        return self.filesystem.getContentSummary(self.path).getLength()

    def file_count(self) -> int:
        return self.filesystem.getContentSummary(self.path).getFileCount()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match `pattern`."""
        if not (matches := self.filesystem.globStatus(self.path.suffix(f"/{pattern}"))):
            return []
        # Fetch all paths as one string to avoid three Py4J round trips per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(joined.split("\0"))


def create_file(uri: str) -> NativeFile:
    """Open a file for writing from an executor."""
    filesystem, path = _resolve_filesystem(uri)
    if filesystem.type_name == "local":
        filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads from an executor."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def write_file(uri: str, content: bytes) -> None:
    """Write a file from an executor. The write is idempotent, so task retries are safe."""
    with create_file(uri) as stream:
        stream.write(content)


def read_files(folder: str) -> Iterator[tuple[str, bytes]]:
    """Yield the name and content of each small file that tasks have written to `folder`."""
    filesystem, path = _resolve_filesystem(folder)

    def read_file(file_info: arrow_fs.FileInfo) -> tuple[str, bytes]:
        with filesystem.open_input_stream(file_info.path, compression=None) as stream:
            return file_info.base_name, stream.read()

    file_infos = filesystem.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True)
    )
    with ThreadPoolExecutor() as pool:
        yield from pool.map(read_file, file_infos)


def list_folder(folder: str) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size (None for subfolders) of each entry in `folder`, from an executor."""
    filesystem, path = _resolve_filesystem(folder)
    for entry in filesystem.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True)
    ):
        yield entry.base_name, entry.size if entry.is_file else None


def is_task_accessible(uri: str) -> bool:
    """Return whether the PyArrow helpers can access `uri`. Spark supports more file systems."""
    try:
        _resolve_filesystem(uri)
    except (OSError, ArrowException):
        return False
    return True


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    if local_match := re.match(r"(?:file:(?://)?)?(/.*)", uri):
        return arrow_fs.LocalFileSystem(), local_match[1]
    return arrow_fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
