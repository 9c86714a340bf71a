"""Jobs that export records from a log and track their progress in a Spark checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from tallymark.functions.clock import DAY, HOUR, interval_index
from tallymark.functions.text import format_record
from tallymark.schemas import RECORD_ID_COLUMNS, RECORD_SCHEMA, START_SCHEMA
from tallymark.sources.stream_tables import append_micro_batch, read_micro_batches
from tallymark.storage import Folder, MaterializedTable
from tallymark.streaming.runner import (
    Echo,
    start_foreach_batch,
    echo_rows,
    start_file_sink,
)

_LINE_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, run_no int, line string"
)
ARCHIVE_PARTITION_COLUMNS = ["topic", "arrival_date", "arrival_hour"]


def drain_stream(stream: DataFrame, output: Folder) -> DataFrame:
    """Write a stream's available data to ``records`` under ``output`` and return that table."""
    table_dir = output / "records"
    start_file_sink(stream, table_dir, output / "checkpoint").awaitTermination()
    return table_dir.read(stream.schema)


@dataclass(frozen=True)
class LineExport:
    """Exports records as human-readable lines, exactly once across a consumer group's runs."""

    output: Folder
    group_id: str
    echo: Echo | None = None

    @property
    def _home(self) -> Folder:
        return self.output / f"group-{quote(self.group_id, safe='')}"

    def first_offsets(self, get_offsets: Callable[[], DataFrame]) -> MaterializedTable:
        """Return the start offsets of the group's first run, computed once and then persisted."""
        offsets_dir = self._home / "start"
        if not offsets_dir.exists():
            offsets_dir.commit(get_offsets())
        return offsets_dir.measured(START_SCHEMA)

    def start(
        self, records: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the group's next run, resuming from its checkpoint."""
        run_dir = (self._home / "runs").next_numbered("run_no")
        run_dir.make()
        run_no = lit(run_dir.number).alias("run_no")
        lines = records.select(*RECORD_ID_COLUMNS, run_no, format_record())
        return start_foreach_batch(
            lines, self._write, self._home / "checkpoint", trigger_seconds
        )

    def _write(self, lines: DataFrame, micro_batch_id: int) -> None:
        written = append_micro_batch(self._home / "lines", micro_batch_id, lines)
        if self.echo:
            echo_rows(written.orderBy(RECORD_ID_COLUMNS).select("line"), self.echo)

    def read(self) -> DataFrame:
        """Read the exported lines, stored as Parquet because values may contain line breaks."""
        return read_micro_batches(self._home / "lines", _LINE_SCHEMA)


@dataclass(frozen=True)
class Archive:
    """A byte-for-byte copy of a record stream, partitioned by topic and UTC date and hour."""

    output: Folder

    def start(
        self, records: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        with_partition_cols = records.select(
            "*",
            date_from_unix_date(interval_index(DAY).cast("int")).alias("arrival_date"),
            pmod(interval_index(HOUR), lit(24)).cast("int").alias("arrival_hour"),
        )
        table_dir = self.output / "records"
        checkpoint = self.output / "checkpoint"
        return start_file_sink(
            with_partition_cols,
            table_dir,
            checkpoint,
            trigger_seconds,
            ARCHIVE_PARTITION_COLUMNS,
        )

    def read(self) -> DataFrame:
        schema = f"{RECORD_SCHEMA}, arrival_date date, arrival_hour int"
        # Spark reads an empty partition value back as null.
        return (self.output / "records").read(schema).fillna({"topic": ""})
