"""Directory and small metadata file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import tempfile
import uuid

from pyspark.sql import SparkSession

from tablewright.session import runs_in_one_process

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_created_in_this_run: set[str] = set()


def unique_name(label: str) -> str:
    """Return ``label`` with a random suffix, usable as a directory name and as a SQL identifier."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tablewright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def work_folder(spark: SparkSession, label: str) -> Location:
    """Create an empty working directory under the shared directory."""
    return (Location(spark, get_shared_folder(spark)) / "tablewright").new_folder(label)


class Location:
    """A file or directory addressed by a Hadoop path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.uri = f"{self.uri.rstrip('/')}/{name}"
        return child

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def folder_names(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        return sorted(
            status.getPath().getName()
            for status in self._entries()
            if status.isDirectory()
        )

    def file_names(self) -> list[str]:
        """Return the sorted names of the files directly under this directory."""
        return sorted(
            status.getPath().getName() for status in self._entries() if status.isFile()
        )

    def entry_count(self) -> int:
        """Count the files and subdirectories directly under this directory."""
        return len(self._files.listStatus(self._path))

    def new_folder(self, label: str) -> Location:
        """Create an empty, uniquely named subdirectory. Only directories created this way can be deleted."""
        directory = self / unique_name(label)
        if not self._files.mkdirs(directory._path):
            raise OSError(f"cannot create {directory.uri}")
        _created_in_this_run.add(directory.uri)
        return directory

    def remove_if_own(self) -> bool:
        """Delete this directory and return True if ``new_folder`` created it in this run; otherwise return False."""
        if self.uri not in _created_in_this_run:
            return False
        self._files.delete(self._path, True)
        _created_in_this_run.discard(self.uri)
        return True

    def remove_at_exit_if_own(self) -> None:
        """Like ``remove_if_own``, but defer the deletion until the application exits."""
        if self.uri in _created_in_this_run:
            self._files.deleteOnExit(self._path)

    def disown(self) -> None:
        """Release ownership of all subdirectories so that, like those of earlier runs, they are never deleted."""
        _created_in_this_run.difference_update(
            [
                uri
                for uri in list(_created_in_this_run)
                if uri.startswith(f"{self.uri}/")
            ]
        )

    def move_once(self, target: Location) -> None:
        """Move this file or directory idempotently: do nothing if it is missing or ``target`` already exists."""
        if self.exists() and not target.exists():
            self._files.mkdirs(target._path.getParent())
            if not (self._files.rename(self._path, target._path) or target.exists()):
                raise OSError(f"cannot move {self.uri} to {target.uri}")

    def publish_as(self, target: Location) -> None:
        """Commit a fully written directory by renaming it to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")
        _created_in_this_run.discard(self.uri)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file to a temporary path and rename it, so readers never see a partial write."""
        temp_path = self._path.suffix(unique_name(".draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._replace_with(temp_path)

    def _replace_with(self, temp_path) -> None:
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._java("org.apache.hadoop.fs.FileContext")
        file_context.getFileContext(self._path.toUri(), self._files.getConf()).rename(
            temp_path, self._path, options
        )

    @property
    def _path(self):
        return self._path_class(self.uri)

    def _entries(self) -> list:
        return list(self._files.listStatus(self._path)) if self.exists() else []

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)
