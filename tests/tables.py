"""Helpers for building small input tables and collecting results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymark import schemas
from tallymark.sources.ledger import STORED_SCHEMA
from tallymark.sources.log_table import LogTable
from tallymark.storage import Folder

BASE_TIME = datetime(2025, 3, 14, 23, tzinfo=timezone.utc)
FIRST_BATCH_ID = int(BASE_TIME.timestamp()) // 5

TABLE_SCHEMAS = {
    "topic_records": schemas.RECORD_SCHEMA,
    "offset_ledger": STORED_SCHEMA,
    "group_commits": schemas.COMMIT_SCHEMA,
    "seek_requests": schemas.SEEK_REQUEST_SCHEMA,
    "outbox_messages": schemas.MESSAGE_SCHEMA,
    "job_settings": schemas.JOB_SETTINGS_SCHEMA,
    "topic_settings": schemas.TOPIC_SETTINGS_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def record(
    offset, value=b"a", second=0.0, partition=0, topic="t", key=None, made=None
) -> tuple:
    """Build a record with arrival time ``second`` and optional producer time ``made``.

    Both are in seconds after ``BASE_TIME``.
    """
    record_ts, ts_type = (None, -1) if made is None else (at(made), 0)
    return topic, partition, offset, key, value, record_ts, ts_type, at(second)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema, filling omitted trailing columns with nulls."""
    fields = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_dataset(path: Path, **tables: Iterable[tuple]) -> str:
    """Write every table of a dataset as Parquet; omitted tables are written empty."""
    path.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), path / f"{name}.parquet"
        )
    return str(path)


def add_file(folder: Folder, schema: str, rows: Iterable[tuple]) -> None:
    """Add a Parquet file with a later modification time than the files added before it."""
    path = Path(folder.path)
    path.mkdir(parents=True, exist_ok=True)
    file_index = len(list(path.glob("*.parquet")))
    file = path / f"{file_index:04}.parquet"
    pq.write_table(make_arrow_table(schema, rows), file)
    os.utime(file, (at(file_index).timestamp(),) * 2)


def append_to_log(folder: Folder, *micro_batches: Iterable[tuple]) -> LogTable:
    """Append to the folder's log so that a stream reads each list of records as one micro-batch."""
    for records in micro_batches:
        add_file(folder / "log", schemas.RECORD_SCHEMA, records)
    return LogTable.create(folder / "log", files_per_delivery=1)


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    )


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def delete_last_commit(checkpoint: Folder) -> None:
    """Simulate a crash between the last micro-batch's writes and its commit, forcing a replay."""
    last_commit = max(
        Path(checkpoint.path, "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
