"""Helpers for folders on any Hadoop file system, and scratch tables that survive executor loss.

This module never overwrites data, and only deletes folders that this process named and created.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull
from pyspark.sql.types import BooleanType, DatetimeType, NumericType, StructType

from tallymark.session import is_local_mode

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# By default, Spark's file source skips files over a week older than the newest file it has seen.
NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "3650000d"}

# Per-field size in Spark's in-memory row format, excluding string, binary and nested content.
BYTES_PER_FIELD = 8

_active_scratch_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(columns).limit(0)


@dataclass(frozen=True)
class Folder:
    """A path that Spark can read and write. For reads, it may also point to a single file."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def local_path(self) -> str:
        """Return the absolute path on the local file system, without the URI scheme."""
        uri = self._files.makeQualified(self._location).toUri()
        if uri.getScheme() != "file":
            raise ValueError(f"{self.path} is not on the local file system")
        return uri.getPath()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def make(self) -> None:
        self._files.mkdirs(self._location)

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._location).getLength()

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._location) or []

    def count_entries(self, pattern: str = "[^_.]*") -> int:
        """Count the entries that match a glob; by default, those not hidden from Spark."""
        return len(self._matches(pattern))

    def is_segmented(self) -> bool:
        """Return whether this is a folder whose visible entries, if any, are all ``segment=...``."""
        return not self.is_file() and self.count_entries() == self.count_entries(
            "segment=*"
        )

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def numbers(self, key: str) -> list[int]:
        """Return the values of N in subfolders named ``key=N``, in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self.names(f"{key}=*"))

    def next_numbered(self, key: str) -> Folder:
        """Return the next ``key=N`` subfolder in sequence, starting at 1."""
        return self / f"{key}={max(self.numbers(key), default=0) + 1}"

    @property
    def number(self) -> int:
        """The value of N for a folder named ``key=N``."""
        return int(self.path.rpartition("=")[2])

    def read(self, schema: str | StructType) -> DataFrame:
        """Read Parquet with an explicit schema."""
        return self.spark.read.schema(schema).parquet(self.path)

    def measured(self, schema: str | StructType) -> MaterializedTable:
        """Read Parquet along with its size on disk, for use as the lookup table in a join."""
        return MaterializedTable(self.read(schema), self.size_in_bytes())

    def stream(self, schema: str | StructType, **options) -> DataFrame:
        """Stream Parquet with an explicit schema, picking up files as they appear."""
        path = self.path
        if self.is_file():
            # The file source only accepts a single file if its path is a glob.
            path = (self.parent / f"{{{self._location.getName()}}}").path
        reader = self.spark.readStream.schema(schema).options(
            **NO_FILE_EXPIRY_OPTIONS | options
        )
        return reader.parquet(path, recursiveFileLookup=self.is_segmented())

    def write(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``df`` to this folder, failing if the folder already exists."""
        df.write.format(file_format).partitionBy(*partition_by).save(self.path)

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        self.write(df)
        return self.read(df.schema)

    def commit(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` atomically, so readers never see partial output."""
        with self.parent.staging() as staging:
            staging.write(df, partition_by=partition_by)
            staging.move_to(self)

    def add_files(self, df: DataFrame, prefix: str = "") -> None:
        """Append ``df`` to a flat Parquet folder one file at a time, prefixing each file name.

        In Spark's append mode, concurrent writers share one temporary folder and can delete each
        other's output. Here each writer has its own staging folder, so concurrent appends are safe.
        """
        with self.staging() as staging:
            staging.write(df)
            for name in staging.names("*.parquet"):
                (staging / name).move_to(self / f"{prefix}{name}")

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique staging subfolder that is hidden from readers, and delete it on exit."""
        folder = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            folder._remove()

    def move_to(self, target: Folder) -> None:
        """Rename atomically, as streaming checkpoints do. The target must not exist."""
        target.parent.make()
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot create {target.path}; is another writer using it?")

    def _remove(self) -> None:
        self._files.delete(self._location, True)


class FolderTracker:
    """Commits folders and tracks them, so that a job only cleans up its own output."""

    def __init__(self) -> None:
        self._made: set[Folder] = set()

    def commit(
        self, folder: Folder, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        folder.commit(df, partition_by)
        self._made.add(folder)

    def retire_all_but(self, retained: Sequence[Folder]) -> None:
        for folder in self._made.difference(retained):
            folder._remove()
        self._made.intersection_update(retained)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder under the cluster's shared checkpoint directory.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = Folder(spark, _get_shared_root(spark)) / f"tallymark-{uuid.uuid4().hex}"
    folder.make()
    scope = _active_scratch_folders.get()
    if scope is None:
        folder._files.deleteOnExit(folder._location)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so long-running jobs don't leak them."""
    scratch_folders: list[Folder] = []
    token = _active_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _active_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder._remove()


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a new scratch folder if no path is given."""
    return Folder(spark, path) if path else create_scratch_folder(spark)


@dataclass(frozen=True)
class MaterializedTable:
    """A file-backed DataFrame with truncated lineage and a measured, not estimated, size."""

    rows: DataFrame
    size_in_bytes: int

    def derived(self, df: DataFrame) -> MaterializedTable:
        """Wrap a derived DataFrame with at most one row per input row, reusing this table's size."""
        return MaterializedTable(df, self.size_in_bytes)

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast. Skips the scan if the files are too big."""
        is_small = self.size_in_bytes <= _get_broadcast_threshold(self.rows)
        return is_small and fits_broadcast(self.rows.coalesce(1))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the decoded rows are within ``spark.sql.autoBroadcastJoinThreshold``.

    This scans them. File sizes cannot tell, since Parquet may pack a row into a fraction of a byte.
    """
    fixed_width_types = (NumericType, BooleanType, DatetimeType)
    variable_sizes = [
        zeroifnull(octet_length(df[i].cast("string")))
        for i, field in enumerate(df.schema)
        if not isinstance(field.dataType, fixed_width_types)
    ]
    row_size = sum(
        variable_sizes, lit(BYTES_PER_FIELD * (len(df.columns) + 1)).cast("bigint")
    )
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= _get_broadcast_threshold(df)


def numeric_rows_fit_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Like :func:`fits_broadcast` but without a scan, for at most ``max_rows`` all-numeric rows."""
    return max_rows * BYTES_PER_FIELD * (
        len(df.columns) + 1
    ) <= _get_broadcast_threshold(df)


def materialize(df: DataFrame) -> MaterializedTable:
    """Compute ``df`` once and store the result in shared scratch space."""
    folder = create_scratch_folder(df.sparkSession) / "rows"
    folder.write(df)
    return folder.measured(df.schema)
