"""Utilities for any Hadoop-compatible file system accessible to Spark."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from threading import RLock
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = RLock()


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's Path class and config. Cached, as the lookup takes more JVM calls than most file operations."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve_path(spark: SparkSession, location: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


@contextmanager
def listing_in_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily list files with one task per core instead of per path, unless listing parallelism is already set."""
    with _listing_lock:
        was_unset = spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
        if was_unset:
            spark.conf.set(
                _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
            )
        try:
            yield
        finally:
            if was_unset:
                spark.conf.unset(_LISTING_PARALLELISM_KEY)


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def total_bytes(spark: SparkSession, location: str) -> int:
    filesystem, path = _resolve_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def folder_depth(spark: SparkSession, location: str) -> int:
    """Return the path depth of a directory, or of a file's parent directory."""
    filesystem, path = _resolve_path(spark, location)
    status = filesystem.getFileStatus(path)
    return status.getPath().depth() - (0 if status.isDirectory() else 1)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, path = _resolve_path(spark, directory)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def list_files(spark: SparkSession, location: str) -> dict[str, int]:
    """Recursively list a file or directory, returning file sizes by URI. URIs are formatted as in Spark's scans."""
    filesystem, path = _resolve_path(spark, location)
    sizes, pending = {}, [path]
    while pending:
        for status in filesystem.listStatus(pending.pop()):
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                sizes[status.getPath().toUri().toString().replace(":///", ":/")] = (
                    status.getLen()
                )
    return sizes


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file, given a URI from ``list_files``."""
    filesystem, path = _resolve_path(spark, unquote(uri))
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def create_marker(spark: SparkSession, location: str) -> None:
    """Atomically create an empty marker file. Fails if it already exists."""
    filesystem, path = _resolve_path(spark, location)
    filesystem.create(path, False).close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file. Fails if it already exists."""
    filesystem, path = _resolve_path(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    filesystem, path = _resolve_path(spark, location)
    target_filesystem, target_path = _resolve_path(spark, target)
    if target_filesystem.exists(target_path) or not filesystem.rename(
        path, target_path
    ):
        raise OSError(f"Could not rename {location} to {target}")


def claim_output(spark: SparkSession, location: str) -> None:
    """Ensure that overwriting ``location`` can only delete output previously written by this library.

    A hidden marker file next to the directory records ownership. It is created before any data is
    written, so partial output from an interrupted job is also recognised.
    """
    _, path = _resolve_path(spark, location)
    marker = f"{path.getParent().toString() or '.'}/.{path.getName()}.rillstat"
    if exists(spark, marker):
        return
    if list_names(spark, location):
        raise FileExistsError(
            f"{location} holds files that rillstat did not write; choose another output folder"
        )
    create_marker(spark, marker)


def create_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a directory that is deleted when the application exits. Fails if it already exists."""
    filesystem, path = _resolve_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
