"""Path utilities for any file system available through Spark's Hadoop configuration."""

import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

FILES_PER_BATCH = 200

# A CSV dialect that round-trips all text: null is an empty field, and "" is the empty string.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # If unset, this defaults to NUL, which the reader then drops from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
CSV_READ_OPTIONS = _CSV_DIALECT | {
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    # The reader parses "" as null unless nullValue is a sentinel that never occurs in the data.
    "nullValue": uuid.uuid4().hex,
}
CSV_WRITE_OPTIONS = _CSV_DIALECT | {
    "lineSep": "\n",
    # Multiline CSV is not splittable, so keep each file small enough for a single task.
    "maxRecordsPerFile": "1000000",
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def generate_unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{time.time_ns():016x}{uuid.uuid4().hex[:16]}"


class ListedFile(NamedTuple):
    """A file's full path and its modification time in epoch milliseconds."""

    path: str
    modified: int


class Location:
    """A file or directory path, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    @property
    def uri(self) -> str:
        """The percent-encoded URI of this path, as it appears in Spark's file metadata."""
        return self._to_path(self.path).toUri().toString()

    def child(self, name: str) -> "Location":
        """Return the location of a name or relative path under this directory."""
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._file_system.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match the glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the paths under this directory that match the glob pattern."""
        return len(self._matches(pattern))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last glob match under this directory, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().toString() if len(matches) else None

    def files(self) -> Iterator[ListedFile]:
        """Recursively yield all files, including those that Spark's own listing skips."""
        for status in self._file_system.listStatus(self._path):
            path = status.getPath().toString()
            if status.isDirectory():
                yield from Location(self._spark, path).files()
            else:
                yield ListedFile(path, status.getModificationTime())

    def write_marker(self) -> None:
        """Write a one-byte marker file at this path. Spark's file streams ignore empty files."""
        stream = self._file_system.create(self._path, True)
        stream.write(ord("\n"))
        stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``."""
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def staged(self, superseding: bool = False) -> Iterator[str]:
        """Yield a hidden staging path, and rename it to this location if the block succeeds.

        With ``superseding``, existing data is moved to a hidden sibling path. Directory renames are
        not atomic on object stores, so only a marker written afterwards guarantees completeness.
        """
        parent = Location(self._spark, self._path.getParent().toString())
        staging = parent.child(f"_staging-{generate_unique_name()}")
        try:
            yield staging.path
            if self.exists():
                if not superseding:
                    raise FileExistsError(f"another writer has created {self.path}")
                self.move_to(parent.child(f"_earlier-{generate_unique_name()}"))
        except Exception:
            self._file_system.delete(staging._path, True)
            raise
        staging.move_to(self)

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        statuses = self._file_system.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return [] if statuses is None else statuses
