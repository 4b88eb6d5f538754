"""Folder operations for any Hadoop file system that supports atomic folder renames.

Output is written to a hidden staging path and renamed when complete. A folder at its final path
is therefore always complete, even if the job that wrote it failed.
"""

import posixpath
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(posixpath.basename(path) for path in joined.split("\0") if path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def writing(spark: SparkSession, path: str) -> Iterator[Callable[[bytes], None]]:
    """Create a file and yield a function that writes bytes to it. Fail if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        yield stream.write
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if `target` already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def creating(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to `folder` if the block succeeds."""
    with _staging_path(spark, folder) as staging_path:
        yield staging_path
    rename(spark, staging_path, folder)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Like `creating`, but replace any previous output.

    The previous output stays readable until the new one is complete, and is then kept as a hidden
    sibling. A non-empty folder without a success marker is rejected, so a mistyped path cannot
    replace unrelated data.
    """
    names = list_names(spark, finish_swap(spark, folder))
    if names and _SUCCESS_MARKER not in names:
        raise FileExistsError(
            f"{folder} exists and is not the output of an earlier run"
        )
    with _staging_path(spark, folder) as staging_path:
        yield staging_path
    fs, marker_path = _resolve(spark, posixpath.join(staging_path, _SUCCESS_MARKER))
    fs.createNewFile(marker_path)
    rename(spark, staging_path, _hidden_sibling(folder, "ready"))
    finish_swap(spark, folder)


def finish_swap(spark: SparkSession, folder: str) -> str:
    """Swap in any completed pending output, e.g. after an interrupted job, and return `folder`."""
    ready_path = _hidden_sibling(folder, "ready")
    if exists(spark, ready_path):
        if exists(spark, folder):
            rename(spark, folder, _unique_sibling(folder, "replaced"))
        rename(spark, ready_path, folder)
    return folder


@contextmanager
def _staging_path(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique staging path, and delete it if the block fails."""
    staging_path = _unique_sibling(folder, "draft")
    try:
        yield staging_path
    except Exception:
        fs, hadoop_path = _resolve(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise


def _hidden_sibling(folder: str, state: str) -> str:
    parent, name = posixpath.split(folder.rstrip("/"))
    # Spark skips names that start with an underscore, unless they contain an equals sign.
    return posixpath.join(parent, f"_{state}-{name.replace('=', '-')}")


def _unique_sibling(folder: str, state: str) -> str:
    timestamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{_hidden_sibling(folder, state)}-{timestamp}-{uuid.uuid4().hex[:8]}"
