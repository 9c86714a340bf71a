"""Jobs that read and append to the offset ledger and derive start offsets from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallymark.operators import ledger_repair, positions
from tallymark.operators.reports import start_line
from tallymark.schemas import LEDGER_COLUMNS, PARTITION
from tallymark.sources.dataset import Dataset
from tallymark.sources.ledger import (
    JdbcLedger,
    ParquetLedger,
    get_embedded_database_url,
)
from tallymark.storage import resolve_output_folder, materialize
from tallymark.streaming import drills
from tallymark.streaming.runner import echo_rows, to_standard_error
from tallymark.streaming.summaries import SummaryJob, reader_positions

LEDGER_URL_CONFIG_KEY = "spark.tallymark.ledgerUrl"


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full ledger with its declared schema, normalizing the partition column name."""
    return Dataset(spark, data_dir).ledger_rows


def ledger_for_group(
    spark: SparkSession, data_dir: str, group_id: str = "counter-main"
) -> DataFrame:
    """Read the ledger rows that exactly match ``group_id``, pushing the filter to the source."""
    return Dataset(spark, data_dir).ledger.read_group(group_id)


def ledger_positions(
    spark: SparkSession, data_dir: str, group_id: str = "archive-all"
) -> DataFrame:
    """Read the start offsets of every batch recorded by one consumer group."""
    return ledger_for_group(spark, data_dir, group_id).select(*PARTITION, "from_offset")


def ledger_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the ledger and append the catch-up batch each group would record after a restart."""
    dataset = Dataset(spark, data_dir)
    ledger = ParquetLedger.written(
        resolve_output_folder(spark, output) / "ledger", dataset.ledger_rows
    )
    ledger.append(ledger_repair.catch_up_ranges(ledger.read(), dataset.records))
    return ledger.read()


def ledger_database_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    url: str | None = None,
    table: str = JdbcLedger.table,
    connections: int = 8,
) -> DataFrame:
    """Load the ledger into a new JDBC table and summarize the table's contents.

    The JDBC ``url`` defaults to ``spark.tallymark.ledgerUrl``. If neither is set, local mode
    falls back to an embedded Derby database in the output folder.
    """
    ledger = _load_jdbc_ledger(spark, data_dir, output, url, table, connections)
    return ledger_repair.summarise(ledger.read())


def database_start_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    url: str | None = None,
    table: str = JdbcLedger.table,
    connections: int = 8,
) -> DataFrame:
    """Query the database for each job's offsets, and print its start mode and start offsets.

    The ledger is first loaded into the database, as in :func:`ledger_database_scan`.
    """
    ledger = _load_jdbc_ledger(spark, data_dir, output, url, table, connections)
    job_settings = Dataset(spark, data_dir).job_settings
    job_starts = materialize(
        positions.summarize_job_starts(job_settings, ledger.highest_offsets())
    ).rows
    report_line = start_line(col("group_id"), col("start_mode"), col("positions"))
    echo_rows(job_starts.orderBy("group_id").select(report_line), to_standard_error)
    return job_starts


def _load_jdbc_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    url: str | None,
    table: str,
    connections: int,
) -> JdbcLedger:
    url = url or spark.conf.get(LEDGER_URL_CONFIG_KEY, None)
    if not url:
        # Use one connection, since concurrent writers to an embedded table only add contention.
        url = get_embedded_database_url(
            resolve_output_folder(spark, output) / "database"
        )
        connections = 1
    ledger = JdbcLedger(spark, url, table, connections=connections).create(
        exist_ok=False
    )
    ledger.append(Dataset(spark, data_dir).ledger_rows)
    return ledger


def partition_max_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum batch start offset per partition across all groups."""
    return positions.get_partition_max_offsets(Dataset(spark, data_dir).ledger_rows)


def ledger_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows whose start offset equals the maximum start offset of any partition."""
    return positions.find_rows_at_any_max_offset(Dataset(spark, data_dir).ledger_rows)


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumers whose resume offset is wrong or missing if matched on any partition's max."""
    return positions.audit_shared_lookup(Dataset(spark, data_dir).ledger_rows)


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resume offset for each group and partition from the ledger."""
    return positions.get_resume_offsets(Dataset(spark, data_dir).ledger_rows)


def offset_map(spark: SparkSession, data_dir: str, resume: str = "replay") -> DataFrame:
    """Build each group's partition assignment and start offsets as JSON Kafka reader options."""
    start_offsets = positions.get_start_offsets(
        Dataset(spark, data_dir).ledger_rows, resume
    )
    return positions.build_reader_options(start_offsets, "group_id")


def resume_or_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each configured job resumes from ledger offsets or subscribes to topics."""
    dataset = Dataset(spark, data_dir)
    return positions.build_start_plan(
        dataset.job_settings, dataset.ledger_rows, dataset.records
    )


def unassigned_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions that a resumed job would skip because they are missing from its ledger."""
    dataset = Dataset(spark, data_dir)
    return positions.find_unassigned_partitions(
        dataset.job_settings, dataset.ledger_rows, dataset.records
    )


def position_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the ledger and upsert it into a table of current offsets, across one restart.

    Rows are split between the two runs by hash, so many arrive out of order.
    """
    ledger = Dataset(spark, data_dir).ledger
    output_folder = resolve_output_folder(spark, output)
    for ledger_stream in drills.RestartSplit.where(
        xxhash64(*LEDGER_COLUMNS) < 0
    ).stages(ledger.stream):
        current_offsets = SummaryJob(
            ledger_stream, reader_positions(), output_folder
        ).run()
    return current_offsets
