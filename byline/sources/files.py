"""Path, marker file and move utilities for any file system that Spark supports. No record data is processed here."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the entries that a completed or interrupted Spark write leaves in its output folder.
_SPARK_OUTPUT_PATTERN = r"part-[0-9]{5,}-.+|\w+=.*|_SUCCESS|_temporary"


class FileInfo(NamedTuple):
    """Metadata for a file or folder."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return file_name(self.path)


def file_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def list(self, path: str) -> list[FileInfo]:
        """List a folder's entries, or the file itself, sorted by path. Return an empty list for a missing path."""
        hadoop_path = self._path(path)
        return (
            self._describe(self._fs.listStatus(hadoop_path))
            if self._fs.exists(hadoop_path)
            else []
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str, files_only: bool = False) -> list[FileInfo]:
        """Return the entries that match a glob pattern, sorted by path."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return self._describe(
            match for match in matches if not files_only or match.isFile()
        )

    def only_match(self, pattern: str) -> str | None:
        """Return the matching path if there is exactly one, otherwise ``None``."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return matches[0].getPath().toString() if len(matches) == 1 else None

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path in sort order, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set the modification time, which the streaming file source uses to order files."""
        self._fs.setTimes(self._path(path), epoch_millis, -1)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(f"{target} exists already")
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def remove_own_folder(self, folder: str) -> None:
        """Recursively delete a working folder. Use only on folders that the caller named and created in this run."""
        self._fs.delete(self._path(folder), True)

    @staticmethod
    def _describe(statuses) -> list[FileInfo]:
        return sorted(
            FileInfo(s.getPath().toString(), s.getLen(), s.getModificationTime())
            for s in statuses
        )


def safe_overwrite_writer(
    df: DataFrame, path: str, *extra_patterns: str
) -> DataFrameWriter:
    """Return a writer that overwrites previous output at ``path``, raising if the path contains anything else.

    An entry counts as output if it follows Spark's output naming or matches one of ``extra_patterns``.
    """
    is_output = re.compile("|".join([_SPARK_OUTPUT_PATTERN, *extra_patterns])).fullmatch
    for entry in FileSystem(df.sparkSession, path).list(path):
        if not is_output(entry.name):
            raise FileExistsError(
                f"{entry.path} is not the output of an earlier run; choose another folder"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
