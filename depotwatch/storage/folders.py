"""Path utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"

_HIERARCHICAL_FS_SCHEMES = ("file", "hdfs", "viewfs")


@dataclass(frozen=True)
class Folder:
    """A path accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        fs, path = self._hadoop
        return Folder(self.spark, fs.makeQualified(path).getParent().toString())

    def resolved(self) -> Folder:
        """Resolve mount points and symlinks. The path must exist."""
        fs, path = self._hadoop
        return Folder(self.spark, fs.resolvePath(path).toString())

    def fresh(self, prefix: str) -> Folder:
        """Return a unique child path whose name starts with ``prefix``."""
        return self / f"{prefix}.{uuid.uuid4().hex[:16]}"

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._hadoop
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        fs, path = self._hadoop
        return fs.isFile(path)

    def moves_atomically(self) -> bool:
        """Return whether folder renames are atomic. Object stores move one file at a time."""
        return self._hadoop[0].getUri().getScheme() in _HIERARCHICAL_FS_SCHEMES

    def names(self) -> list[str]:
        """Return the sorted child names, or an empty list if the folder does not exist."""
        fs, path = self._hadoop
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def size(self) -> int:
        """Return the total size of this path in bytes, including subfolders."""
        fs, path = self._hadoop
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._hadoop
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {self.path}")
        return self

    def read_text(self) -> str:
        """Read the file at this path as text. Intended for small files."""
        fs, path = self._hadoop
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically, so a crash leaves no partial file at this path. The path must not exist."""
        temp_file = self.parent.fresh("_draft")
        fs, path = temp_file._hadoop
        with closing(fs.create(path)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    def move_to(self, target: Folder) -> None:
        """Rename the folder. ``target`` must not exist."""
        fs, path = self._hadoop
        if target.exists() or not fs.rename(path, target._hadoop[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @contextmanager
    def scratch(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary child path that is deleted on success and kept for recovery on failure."""
        temp_dir = self.fresh(prefix)
        yield temp_dir
        fs, path = temp_dir._hadoop
        fs.delete(path, True)

    @functools.cached_property
    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    path = (
        spark.conf.get(SHARED_FOLDER_OPTION, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Folder(spark, path)
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_OPTION} to a folder that all executors can reach"
        )
    return Folder(spark, _local_temp_dir())


def resolve_job_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> Folder:
    """Return a job's output folder: ``out_dir`` if set, otherwise a unique shared folder for a one-off run."""
    return (
        Folder(spark, str(out_dir))
        if out_dir
        else get_shared_folder(spark).fresh(job_name)
    )


@functools.cache
def _local_temp_dir() -> str:
    return "file://" + tempfile.mkdtemp(prefix="depotwatch-")
