"""Ingest a topic of JSON messages into a typed table, resuming from offsets in a ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, inline, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallymark.functions.text import key_text
from tallymark.functions.typed_json import parse_json_fields
from tallymark.operators.positions import get_start_offsets
from tallymark.operators.records import get_partition_bounds
from tallymark.schemas import PARTITION, RECORD_ID_COLUMNS
from tallymark.sources.ledger import Ledger
from tallymark.sources.log import Log, Start
from tallymark.sources.stream_tables import read_micro_batches
from tallymark.storage import Folder, create_scratch_folder, materialize
from tallymark.streaming.runner import start_foreach_batch

_SHARED_COLUMNS = ["partition_id", "record_offset", "key_text", "status"]
_RAW_COLUMNS = ["record_key", "record_value"]


@dataclass(frozen=True)
class TypedIngest:
    """Writes each record once, either parsed with the ``members`` schema or quarantined as is.

    Each micro-batch is written to both tables atomically, and its offset ranges are committed
    afterwards. If a run fails in between, the next run first commits the missing ranges.
    """

    ledger: Ledger
    output: Folder
    group_id: str
    topic: str
    members: StructType

    def start(self, log: Log, trigger_seconds: int | None = None) -> StreamingQuery:
        """Resume from the group's committed offsets, or the earliest if a partition has none."""
        ledger = self.ledger.for_run()
        for last_id in self._deliveries.numbers("delivery")[-1:]:
            self._record(ledger, self._deliveries / f"delivery={last_id}")
        records = log.stream(Start((self.topic,), materialize(self._positions())))

        def process_micro_batch(df: DataFrame, _: int) -> None:
            micro_batch_dir = self._deliveries.next_numbered("delivery")
            micro_batch_dir.commit(self._sorted_out(df), partition_by=["destination"])
            self._record(ledger, micro_batch_dir)

        checkpoint = create_scratch_folder(self.output.spark)
        projected = records.select(*RECORD_ID_COLUMNS, *_RAW_COLUMNS)
        return start_foreach_batch(
            projected, process_micro_batch, checkpoint, trigger_seconds
        )

    def table(self) -> DataFrame:
        """Return the records with status ``ok`` or ``deleted``, with one column per JSON field."""
        return self._read("table").select(*_SHARED_COLUMNS, "members.*")

    def quarantine(self) -> DataFrame:
        """Return the invalid records with their raw key and value."""
        return self._read("quarantine").select(*_SHARED_COLUMNS, *_RAW_COLUMNS)

    @property
    def _deliveries(self) -> Folder:
        return self.output / "records"

    @property
    def _schema(self) -> str:
        return (
            "topic string, partition_id bigint, record_offset bigint, key_text string, "
            f"status string, members struct<{self.members.toDDL()}>, record_key binary, "
            "record_value binary, destination string"
        )

    def _read(self, destination: str) -> DataFrame:
        df = read_micro_batches(self._deliveries, self._schema)
        return df.where(col("destination") == destination)

    def _positions(self) -> DataFrame:
        ledger_rows = self.ledger.leading_rows(self.group_id).where(
            col("topic") == self.topic
        )
        return get_start_offsets(ledger_rows, "next").drop("group_id")

    def _sorted_out(self, records: DataFrame) -> DataFrame:
        parse_result = parse_json_fields(col("record_value"), self.members)
        parsed = records.select("*", inline(array(parse_result)))
        is_invalid = ~col("status").isin("ok", "deleted")
        raw_cols = [when(is_invalid, col(name)).alias(name) for name in _RAW_COLUMNS]
        destination = (
            when(is_invalid, "quarantine").otherwise("table").alias("destination")
        )
        return parsed.select(
            *RECORD_ID_COLUMNS, key_text(), "status", "members", *raw_cols, destination
        )

    def _record(self, ledger: Ledger, micro_batch_dir: Folder) -> None:
        """Commit a stored micro-batch's offsets, unless the ledger already covers them."""
        bounds = get_partition_bounds(micro_batch_dir.read(self._schema))
        offset_ranges = bounds.join(self._positions(), PARTITION, "full").select(
            lit(self.group_id).alias("group_id"),
            *PARTITION,
            coalesce("start_offset", "log_start").alias("from_offset"),
            greatest("start_offset", "log_end").alias("end_offset"),
        )
        if not offset_ranges.where("from_offset < end_offset").isEmpty():
            ledger.append_at_once(offset_ranges)
