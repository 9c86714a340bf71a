"""Access to a folder containing a log, its ledger and related tables, each as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark import schemas
from tallymark.sources.ledger import ParquetLedger
from tallymark.sources.log_table import LogTable
from tallymark.storage import Folder, MaterializedTable


class Dataset:
    """Reads the tables in a data folder with their declared schemas. Jobs treat it as read-only."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._root = Folder(spark, str(data_dir))

    def table(self, name: str) -> Folder:
        return self._root / f"{name}.parquet"

    @property
    def log(self) -> LogTable:
        return LogTable(self.table("topic_records"))

    @property
    def records(self) -> DataFrame:
        return self.log.read()

    @property
    def ledger(self) -> ParquetLedger:
        return ParquetLedger(self.table("offset_ledger"))

    @property
    def ledger_rows(self) -> DataFrame:
        return self.ledger.read()

    @property
    def commits(self) -> DataFrame:
        return self.table("group_commits").read(schemas.COMMIT_SCHEMA)

    @property
    def seek_requests(self) -> DataFrame:
        return self.table("seek_requests").read(schemas.SEEK_REQUEST_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        return self.table("outbox_messages").read(schemas.MESSAGE_SCHEMA)

    def message_stream(self, **options) -> DataFrame:
        return self.table("outbox_messages").stream(schemas.MESSAGE_SCHEMA, **options)

    @property
    def job_settings(self) -> DataFrame:
        return self.table("job_settings").read(schemas.JOB_SETTINGS_SCHEMA)

    @property
    def topic_settings(self) -> MaterializedTable:
        return self.table("topic_settings").measured(schemas.TOPIC_SETTINGS_SCHEMA)
