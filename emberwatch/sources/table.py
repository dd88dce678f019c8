"""Versioned tables stored as directories of Parquet or CSV files, with atomic commits.

Data files are stored in ``<path>/v000001/<commit_id>/``. An append adds a commit directory to the
latest version, and a replace creates a new version. A commit becomes visible once its marker,
written last, exists in ``<path>/_commits/v000001/``, so no atomic rename is needed. Committed data
is never overwritten or deleted: readers see a consistent snapshot, and a failed write adds no rows.
Concurrent writers are not supported.
"""

from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwatch.errors import MissingInputError, ReadOnlyTableError, SchemaMismatchError
from emberwatch.functions.values import any_of
from emberwatch.operators.frames import create_local_df
from emberwatch.sources.feed import StreamSource
from emberwatch.sources.files import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    FILES_PER_BATCH,
    Location,
    escape_glob,
    generate_unique_name,
)

_VERSION_GLOB = "v" + "[0-9]" * 6
_VISIBLE_FILE_GLOB = "[^_.]*"
_COMMIT_MARKER_DIR = "_commits"
# Reserved commit ID for externally written files that were adopted in place.
_ADOPTED = "adopted-files"
# (stored, declared) type pairs that Spark widens losslessly on read.
_TYPE_WIDENINGS = {
    ("tinyint", "bigint"),
    ("smallint", "bigint"),
    ("int", "bigint"),
    ("float", "double"),
}


def new_commit_id() -> str:
    """Generate a unique commit ID."""
    return generate_unique_name()


class Table:
    """A Parquet table, created on first write.

    The table uses ``schema`` if given, and otherwise takes the schema of its first write.
    An externally written Parquet file or directory is read-only until ``adopt`` is called.
    """

    file_format = "parquet"
    read_options: dict[str, str] = {}
    write_options: dict[str, str] = {}

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self._location = Location(spark, path)
        self._schema = schema
        self.path = self._location.path
        self._is_file = self._location.is_file()
        # Writes to an adopted single-file table go to a sibling directory.
        self._home = (
            Location(spark, f"{self.path}.writes") if self._is_file else self._location
        )

    @classmethod
    def write_plain(cls, rows: DataFrame, folder: str) -> int:
        """Write to a new, unversioned directory in this class's format and return the row count."""
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.options(**cls.write_options).save(folder, cls.file_format)
        return observation.get["rows"]

    @classmethod
    def of(cls, rows: DataFrame, path: str) -> "Table":
        """Create or replace the table at ``path`` with ``rows`` and return it."""
        table = cls(rows.sparkSession, path, rows.schema)
        table.replace(rows)
        return table

    @property
    def schema(self) -> StructType | None:
        """The declared or stored schema, or None if neither exists."""
        if self._schema is None and self.exists():
            return self.read().schema
        return self._schema

    def with_default_schema(self, schema: StructType) -> "Table":
        """Return a new handle to this table, using ``schema`` if it does not already have one."""
        return type(self)(self.spark, self.path, self.schema or schema)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._version() > 0 or self._has_plain_files()

    def has_commit(self, commit_id: str) -> bool:
        """Return whether ``commit_id`` has been committed in any version."""
        return self.last_commit(escape_glob(commit_id)) is not None

    def last_commit(self, pattern: str) -> str | None:
        """Return the greatest matching commit ID from the latest version with a match, or None."""
        marker = self._marker(pattern)
        return marker and marker.rpartition("/")[2]

    def commits(self) -> list[str]:
        """List the commit IDs in the current version."""
        return self._home.names(f"{_COMMIT_MARKER_DIR}/v{self._version():06d}/*")

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return not self.exists() or self.read().isEmpty()

    def read(self, *metadata: str) -> DataFrame:
        """Read the current snapshot, which is empty if the table is declared but not yet written.

        ``metadata`` lists file metadata columns to include, such as ``file_path``.
        """
        if version := self._version():
            return self._load(
                [f"v{version:06d}/{commit_id}" for commit_id in self.commits()],
                metadata,
            )
        if self._has_plain_files():
            return self._scan([self.path], metadata)
        if self._schema is None:
            raise MissingInputError(f"there is no table at {self.path}")
        return create_local_df(self.spark, [], self._schema)

    def read_as_stored(self) -> DataFrame:
        """Like ``read``, but use the schema of the stored files instead of the declared one."""
        return (type(self)(self.spark, self.path) if self.exists() else self).read()

    def read_commits(self, *commit_ids: str) -> DataFrame:
        """Read the rows written by the given commits."""
        commit_dirs = [self._marker(escape_glob(commit_id)) for commit_id in commit_ids]
        if None in commit_dirs:
            raise MissingInputError(
                f"{self.path} lacks one of the commits {commit_ids}"
            )
        return self._load(commit_dirs)

    def stream(
        self,
        batch_size: int | None = None,
        whole: bool = False,
        metadata: Sequence[str] = (),
    ) -> StreamSource:
        """Stream existing rows and later appends in order, up to ``batch_size`` commits per batch.

        A batch with many files is split into chunks unless ``whole`` is set. For an external table,
        each file counts as a commit; the files are unordered, so ``whole`` reads them in one batch.
        Replacing or adopting a table causes streams to reprocess its rows, so only do so while it
        has no streaming consumers.
        """
        if not self.exists():
            raise MissingInputError(f"there is no table at {self.path}")
        limit = batch_size or FILES_PER_BATCH
        version = self._version()
        if version == 0:
            return StreamSource(self._plain_stream(None if whole else limit, metadata))

        def read_chunks(markers_df: DataFrame) -> Iterator[DataFrame]:
            commit_ids = sorted(
                unquote(marker.file_name) for marker in markers_df.collect()
            )
            if not commit_ids:
                return
            df = self._load(
                [f"v{version:06d}/{commit_id}" for commit_id in commit_ids], metadata
            )
            if (
                whole
                or _ADOPTED in commit_ids
                or len(df.inputFiles()) <= FILES_PER_BATCH
            ):
                yield df
                return
            folders = (
                self._home.child(f"v{version:06d}/{commit_id}")
                for commit_id in commit_ids
            )
            files = [
                f"{folder.path}/{name}"
                for folder in folders
                for name in folder.names(_VISIBLE_FILE_GLOB)
            ]
            yield from (
                self._scan(chunk, metadata) for chunk in batched(files, FILES_PER_BATCH)
            )

        reader = self.spark.readStream.option("maxFilesPerTrigger", limit)
        marker_dir = (
            f"{escape_glob(self._home.path)}/{_COMMIT_MARKER_DIR}/v{version:06d}"
        )
        return StreamSource(
            reader.text(marker_dir).select("_metadata.file_name"), read_chunks
        )

    def adopt(self, keys: Sequence[str] = ()) -> int:
        """Make an external table writable, leaving its files in place, and return its row count.

        Raises ``SchemaMismatchError`` if a column or type is incompatible with the declared schema,
        or if ``keys`` has nulls or duplicates. Returns 0 for a missing or already writable table.
        """
        if self._version() or not self._has_plain_files():
            return 0
        stored_df = self.read_as_stored()
        declared_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        for name, dtype in stored_df.dtypes:
            if (
                dtype != declared_types.get(name)
                and (dtype, declared_types.get(name)) not in _TYPE_WIDENINGS
            ):
                raise SchemaMismatchError(
                    f"{self.path} cannot keep its {dtype} column {name!r}"
                )
        if keys:
            has_null_key = any_of(F.col(key).isNull() for key in keys)
            invalid_keys_df = (
                self.read()
                .groupBy(*keys)
                .count()
                .filter(has_null_key | (F.col("count") > 1))
            )
            if invalid_key := invalid_keys_df.first():
                raise SchemaMismatchError(
                    f"{self.path} has a null or repeated key: {invalid_key}"
                )
        self._home.child(f"{_COMMIT_MARKER_DIR}/v000001/{_ADOPTED}").write_marker()
        return stored_df.count()

    def append(self, rows: DataFrame, commit_id: str | None = None) -> int:
        """Append rows atomically, matching columns by name, and return the number written.

        Missing columns are filled with nulls, and unknown columns are rejected. The write is
        skipped if ``commit_id`` has already been committed, which makes retries idempotent.
        """
        if commit_id is not None and self.has_commit(commit_id):
            return 0
        return self._commit(rows, max(self._writable_version(), 1), commit_id)

    def insert_absent(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        commit_id: str | None = None,
        key_range: DataFrame | None = None,
    ) -> int:
        """Insert rows with new keys. ``rows`` must be unique by key; a null key fails the write.

        If the first key increases over time, pass a DataFrame that is cheap to read and spans the
        same key values as ``key_range``. Stored row groups outside that range are then skipped.
        """
        if self.exists():
            existing_keys_df = self.read().select(*keys)
            if key_range is not None:
                min_key, max_key = key_range.agg(F.min(keys[0]), F.max(keys[0])).first()
                existing_keys_df = existing_keys_df.filter(
                    F.col(keys[0]).between(min_key, max_key)
                )
            rows = rows.join(existing_keys_df, list(keys), "left_anti")
        # Check for null keys after the join so that it can reuse an existing partitioning by key.
        return self.append(
            rows.withColumns({key: self._required(key) for key in keys}), commit_id
        )

    def replace(self, rows: DataFrame, commit_id: str | None = None) -> int:
        """Replace the table's contents with ``rows`` and return the number written.

        ``rows`` may be read from this table, which compacts it. The previous version stays on disk
        for active readers until the storage retention policy removes it.
        """
        return self._commit(rows, self._writable_version() + 1, commit_id)

    def _marker(self, pattern: str) -> str | None:
        """Return ``<version>/<commit_id>`` for the last commit matching ``pattern``, or None."""
        path = self._home.last_match(f"{_COMMIT_MARKER_DIR}/{_VERSION_GLOB}/{pattern}")
        return path and path.rpartition(f"/{_COMMIT_MARKER_DIR}/")[2]

    def _version(self) -> int:
        latest_dir = self._home.last_match(f"{_COMMIT_MARKER_DIR}/{_VERSION_GLOB}")
        if latest_dir is None:
            return 0
        # An interrupted write may have left the latest version directory without a marker.
        has_markers = Location(self.spark, latest_dir).count("*") > 0
        return int(latest_dir.rpartition("/v")[2]) - (0 if has_markers else 1)

    def _writable_version(self) -> int:
        version = self._version()
        if version == 0 and self._has_plain_files():
            raise ReadOnlyTableError(
                f"{self.path} was written by another tool; adopt it first"
            )
        return version

    def _has_plain_files(self) -> bool:
        return self._is_file or self._home.count(_VISIBLE_FILE_GLOB) > self._home.count(
            _VERSION_GLOB
        )

    def _commit(self, rows: DataFrame, version: int, commit_id: str | None) -> int:
        commit_dir = f"v{version:06d}/{commit_id or new_commit_id()}"
        # An existing commit directory without a marker is left over from an interrupted attempt.
        with self._home.child(commit_dir).staged(superseding=True) as staging_dir:
            row_count = self.write_plain(self._aligned(rows), staging_dir)
        self._home.child(f"{_COMMIT_MARKER_DIR}/{commit_dir}").write_marker()
        return row_count

    def _load(
        self, commit_dirs: Sequence[str], metadata: Sequence[str] = ()
    ) -> DataFrame:
        managed_paths = [
            f"{self._home.path}/{name}"
            for name in commit_dirs
            if not name.endswith(f"/{_ADOPTED}")
        ]
        if len(managed_paths) == len(commit_dirs):
            return self._scan(managed_paths, metadata)
        if self._is_file:
            adopted_df = self._scan([self.path], metadata)
        else:
            names = self._home.names(_VISIBLE_FILE_GLOB)
            paths = [
                f"{self.path}/{name}"
                for name in names
                if not fnmatchcase(name, _VERSION_GLOB)
            ]
            adopted_df = self._scan(paths, metadata, basePath=self.path)
        return (
            adopted_df.unionByName(self._scan(managed_paths, metadata))
            if managed_paths
            else adopted_df
        )

    def _scan(
        self, paths: Sequence[str], metadata: Sequence[str], **options: str
    ) -> DataFrame:
        reader = self.spark.read.options(**self.read_options, **options)
        df = reader.load([*map(escape_glob, paths)], self.file_format, self._schema)
        self._schema = self._schema or df.schema
        return _with_metadata(df, metadata)

    def _plain_stream(
        self, files_per_batch: int | None, metadata: Sequence[str]
    ) -> DataFrame:
        reader = self.spark.readStream.options(**self.read_options)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Spark's file stream source only accepts a single file as a glob pattern.
        parent, _, name = escape_glob(self.path).rpartition("/")
        pattern = f"{parent}/{{{name}}}" if self._is_file else f"{parent}/{name}"
        return _with_metadata(
            reader.load(pattern, self.file_format, self.schema), metadata
        )

    def _required(self, key: str) -> Column:
        return F.coalesce(
            key, F.raise_error(f"{self.path} takes no rows with a null {key}")
        )

    def _aligned(self, rows: DataFrame) -> DataFrame:
        schema = self.schema
        if schema is None:
            return rows
        unknown_columns = [name for name in rows.columns if name not in schema.names]
        if unknown_columns:
            raise SchemaMismatchError(f"{self.path} has no columns {unknown_columns}")
        return rows.to(schema)


class CsvTable(Table):
    """A table of UTF-8 CSV files with headers, for external tools. Columns default to strings."""

    file_format = "csv"
    read_options = CSV_READ_OPTIONS
    write_options = CSV_WRITE_OPTIONS


class TextTable(Table):
    """A table of UTF-8 text files, read recursively into a ``value`` column, one row per line."""

    file_format = "text"
    read_options = {"recursiveFileLookup": "true"}


def _with_metadata(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return df.select("*", *(f"_metadata.{field}" for field in fields)) if fields else df
