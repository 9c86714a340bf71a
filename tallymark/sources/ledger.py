"""Offset ledger: an append-only table of the offset ranges each consumer group read per batch."""

from __future__ import annotations

import heapq
import itertools
import re
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallymark.schemas import LEDGER_COLUMNS
from tallymark.session import is_local_mode
from tallymark.storage import Folder, create_empty_df

# Existing ledgers name the partition column "prtition". New ledgers keep that name, and reads
# accept any of these aliases.
PARTITION_COLUMN_ALIASES = ("prtition", "partition", "partition_id")
STORED_SCHEMA = "group_id string, topic string, prtition bigint, from_offset bigint, end_offset bigint"
_ALL_ALIASES_SCHEMA = f"{STORED_SCHEMA}, partition bigint, partition_id bigint"

# Without explicit types, some databases get text columns that cannot be compared or indexed.
NAME_COLUMN_TYPES = "group_id VARCHAR(255), topic VARCHAR(255)"

# SQL expressions that distinguish names the database's collation treats as equal, keyed by JDBC
# dialect. Unlisted dialects only ignore trailing spaces, so comparing lengths is enough.
EXACT_MATCH_SQL_BY_DIALECT = {
    "mysql": "HEX({})",
    "mariadb": "HEX({})",
    "sqlserver": "CAST({} AS VARBINARY(510))",
}
DEFAULT_EXACT_MATCH_SQL = "LENGTH({})"

# Files appended by a run are prefixed with the run ID and the append's sequence number.
_RUN_FILE_PATTERN = r"run-([0-9a-f]{32})-([0-9]+)-[^/]*$"


def _from_stored_schema(df: DataFrame) -> DataFrame:
    partition_cols = [
        name for name in df.columns if name.lower() in PARTITION_COLUMN_ALIASES
    ]
    numeric_cols = [
        coalesce(*partition_cols),
        F.col("from_offset"),
        F.col("end_offset"),
    ]
    typed_df = df.select(
        "group_id", "topic", *(col.cast("bigint") for col in numeric_cols)
    )
    return typed_df.toDF(*LEDGER_COLUMNS)


def _to_stored_schema(
    df: DataFrame, partition_col: str = PARTITION_COLUMN_ALIASES[0]
) -> DataFrame:
    return _from_stored_schema(df).withColumnRenamed("partition_id", partition_col)


class Ledger(ABC):
    """A table of group, topic, partition, ``from_offset`` and exclusive ``end_offset``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all current rows, with the partition column normalized to ``partition_id``."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing ones. Failures are raised, never swallowed."""

    def read_group(self, group_id: str) -> DataFrame:
        """Return the rows that match ``group_id`` exactly, pushing the filter down to the store."""
        return self.read().where(F.col("group_id") == group_id)

    def append_at_once(self, df: DataFrame) -> None:
        """Atomically append a small DataFrame, such as one row per partition."""
        self.append(df.repartition(1))

    def leading_rows(self, group_id: str) -> DataFrame:
        """Return as few rows as the store allows while preserving the group's highest offsets."""
        return self.read_group(group_id)

    def for_run(self) -> Ledger:
        """Return a ledger scoped to one run.

        Every append must include all of the run's partitions, and offsets must never decrease.
        """
        return self


@dataclass(frozen=True)
class ParquetLedger(Ledger):
    """A ledger stored in a Parquet file or folder."""

    folder: Folder
    _file_prefixes: Iterator[str] = field(
        default=itertools.repeat(""), repr=False, compare=False
    )

    @classmethod
    def create(cls, folder: Folder) -> ParquetLedger:
        """Open a ledger for appending, creating its folder if needed."""
        folder.make()
        return cls(folder)

    @classmethod
    def written(cls, folder: Folder, df: DataFrame) -> ParquetLedger:
        """Write ``df`` as a new ledger. The folder must not exist."""
        folder.write(_to_stored_schema(df))
        return cls(folder)

    def read(self) -> DataFrame:
        return _from_stored_schema(self.folder.read(_ALL_ALIASES_SCHEMA))

    def stream(self, **options) -> DataFrame:
        """Stream existing rows and later appends. Options are passed to Spark's file source."""
        return _from_stored_schema(self.folder.stream(_ALL_ALIASES_SCHEMA, **options))

    def append(self, df: DataFrame) -> None:
        self.folder.add_files(_to_stored_schema(df), next(self._file_prefixes))

    def for_run(self) -> ParquetLedger:
        run_id = uuid.uuid4().hex
        return replace(
            self, _file_prefixes=(f"run-{run_id}-{n}-" for n in itertools.count())
        )

    def leading_rows(self, group_id: str) -> DataFrame:
        """Return the group's rows, skipping all but the last two appends of each run.

        Two are read because the last append may be incomplete.
        """
        df = self.folder.read(_ALL_ALIASES_SCHEMA)
        files_by_run = defaultdict(lambda: defaultdict(list))
        for path in df.inputFiles():
            if match := re.search(_RUN_FILE_PATTERN, path):
                files_by_run[match[1]][int(match[2])].append(match[0])
        latest_files = [
            name
            for run in files_by_run.values()
            for n in heapq.nlargest(2, run)
            for name in run[n]
        ]
        file_name = F.col("_metadata.file_name")
        df = df.where(
            file_name.isin(latest_files) | ~file_name.rlike(_RUN_FILE_PATTERN)
        )
        return _from_stored_schema(df).where(F.col("group_id") == group_id)


@dataclass(frozen=True)
class JdbcLedger(Ledger):
    """A ledger stored in a JDBC table, using at most ``connections`` concurrent connections."""

    spark: SparkSession
    url: str
    table: str = "kafka_offsets"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 1

    def create(self, exist_ok: bool = True) -> JdbcLedger:
        """Create the ledger table. If it exists, do nothing, or raise if ``exist_ok`` is false."""
        writer = create_empty_df(self.spark, STORED_SCHEMA).write
        writer.option("createTableColumnTypes", NAME_COLUMN_TYPES).jdbc(
            self.url,
            self.table,
            "ignore" if exist_ok else "error",
            dict(self.properties),
        )
        return self

    def _scan(
        self, predicates: list[str] | None = None, query: str | None = None
    ) -> DataFrame:
        properties = {"fetchsize": "10000", **self.properties}
        table = f"({query}) answer" if query else self.table
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    @property
    def _kind(self) -> str:
        return self.url.split(":")[1]

    @cached_property
    def _columns(self) -> list[str]:
        return self._scan().columns

    def _column(self, *aliases: str) -> str:
        """Return the database's name for the column that matches an alias, ignoring case."""
        return next(name for name in self._columns if name.lower() in aliases)

    def _quoted(self, *aliases: str) -> str:
        quote = "`" if self._kind in ("mysql", "mariadb") else '"'
        return f"{quote}{self._column(*aliases)}{quote}"

    def read(self) -> DataFrame:
        if self.connections == 1:
            return _from_stored_schema(self._scan())
        # Split the read by offset for an even load; partition ranges would skew on a hot partition.
        bucket = (
            f"ABS(MOD(COALESCE({self._quoted('from_offset')}, 0), {self.connections}))"
        )
        return _from_stored_schema(
            self._scan([f"{bucket} = {n}" for n in range(self.connections)])
        )

    def read_group(self, group_id: str) -> DataFrame:
        return _filter_exact_group(self.read(), group_id)

    def highest_offsets(self) -> DataFrame:
        """Return the highest offsets per group and partition, aggregated in the database."""
        name_cols = [self._quoted("group_id"), self._quoted("topic")]
        keys = ", ".join([*name_cols, self._quoted(*PARTITION_COLUMN_ALIASES)])
        exact_keys = ", ".join(
            map(
                EXACT_MATCH_SQL_BY_DIALECT.get(
                    self._kind, DEFAULT_EXACT_MATCH_SQL
                ).format,
                name_cols,
            )
        )
        offset_cols = (self._quoted(name) for name in ("from_offset", "end_offset"))
        aggregates = ", ".join(f"MAX({col}) AS {col}" for col in offset_cols)
        query = f"SELECT {keys}, {aggregates} FROM {self.table} GROUP BY {keys}, {exact_keys}"
        return _from_stored_schema(self._scan(query=query))

    def leading_rows(self, group_id: str) -> DataFrame:
        return _filter_exact_group(self.highest_offsets(), group_id)

    def append_at_once(self, df: DataFrame) -> None:
        replace(self, connections=1).append(df)

    def append(self, df: DataFrame) -> None:
        stored_df = _to_stored_schema(df, self._column(*PARTITION_COLUMN_ALIASES))
        splits = [stored_df]
        if self._kind == "derby":
            # Spark binds a null string as a CLOB, which Derby rejects for a VARCHAR column.
            is_null_group = F.col("group_id").isNull()
            splits = [
                stored_df.where(~is_null_group),
                stored_df.where(is_null_group).drop("group_id"),
            ]
        properties = {"batchsize": "10000", **self.properties}
        for split_df in splits:
            writer = split_df.repartition(self.connections).write
            writer.jdbc(self.url, self.table, "append", properties)


def _filter_exact_group(df: DataFrame, group_id: str) -> DataFrame:
    """Filter to the rows whose group ID matches byte for byte.

    A database may ignore case or trailing spaces, so Spark rechecks the bytes. The pushed-down
    filter is a range because an equality would let Spark optimize that check away.
    """
    group_col = F.col("group_id")
    return df.where(
        group_col.between(group_id, group_id)
        & (F.hex(group_col) == F.hex(lit(group_id)))
    )


def get_embedded_database_url(folder: Folder) -> str:
    """Return the JDBC URL of an embedded Derby database in a local folder.

    The database runs inside Spark's JVM and does not open a port.
    """
    spark = folder.spark
    if not is_local_mode(spark):
        raise ValueError(
            "executors cannot reach an embedded database; give a shared JDBC URL"
        )
    path = folder.local_path()
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent("derby.stream.error.file", f"{path}.log")
    return f"jdbc:derby:{path};create=true"
