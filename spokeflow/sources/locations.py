"""Path utilities for any file system Spark supports, and the cluster's shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the Hadoop FileSystem API to support HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path)

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path.rstrip('/')}/{name}")
        child._fs = self._fs
        return child

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        """The parent folder, or this location if it is the root."""
        parent_path = self._fs.makeQualified(self._path).getParent()
        return (
            self
            if parent_path is None
            else Location(self.spark, parent_path.toString())
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def stamp(self) -> list[int]:
        """Return the file's size and modification time, used to detect rewrites."""
        status = self._fs.getFileStatus(self._path)
        return [status.getLen(), status.getModificationTime()]

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def on_same_file_system(self, other: Location) -> bool:
        return self._fs.getUri().equals(other._fs.getUri())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, which must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def replace(self, target: Location) -> None:
        """Atomically replace ``target`` with this file, so readers see either the old or the new content."""
        if target.is_folder():
            raise IsADirectoryError(target.path)
        if not self._fs.rename(self._path, target._path):
            rename_enum = self._class("Options$Rename")
            file_context = self._class("FileContext").getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            file_context.rename(
                self._path,
                target._path,
                self._array(rename_enum, [rename_enum.OVERWRITE]),
            )

    def can_concatenate(self) -> bool:
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concatenate(self, parts: list[Location]) -> None:
        """Create this file by concatenating non-empty files in the same folder. HDFS only relinks their blocks."""
        self.write_text("")
        if parts:
            self._fs.concat(
                self._path,
                self._array(self._class("Path"), [part._path for part in parts]),
            )

    @cached_property
    def _path(self):
        return self._class("Path")(self.path)

    @cached_property
    def _fs(self):
        fs = self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Bypass the local file system's checksum layer, which writes a .crc file next to every file.
        return fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs

    def _class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _array(self, java_class, items: list):
        array = self.spark.sparkContext._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> Location:
    """The folder that all executors reach: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokeflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output location: ``output_dir`` if given, otherwise a unique path in the shared folder."""
    return (
        Location(spark, output_dir)
        if output_dir
        else shared_folder(spark) / unique_name("output")
    )


class ScratchFolder(Location):
    """A new temporary folder owned by this run, deleted by ``discard`` or when the application exits."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, parent / name)
        self._fs = parent._fs
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def keep(self) -> None:
        """Cancel deletion on application exit. The folder can still be deleted with ``discard``."""
        self._fs.cancelDeleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a temporary folder for intermediate results, accessible to all executors."""
    return ScratchFolder(shared_folder(spark), unique_name("scratch"))


@contextmanager
def staging_folder(parent: Location) -> Iterator[Location]:
    """Yield a new hidden staging folder in ``parent`` and delete it when the block exits."""
    folder = ScratchFolder(parent, unique_name("_staging"))
    try:
        yield folder
    finally:
        folder.discard()
