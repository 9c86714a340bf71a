"""Maintenance jobs that write a cleaned, repartitioned or archived log and plan migrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tallymark.functions.clock import timestamp_literal
from tallymark.functions.text import payload_bytes, value_text
from tallymark.operators import log_rewrites, migration
from tallymark.operators.positions import build_idle_ledger_rows, get_start_offsets
from tallymark.schemas import RECORD_ID_COLUMNS
from tallymark.sources.dataset import Dataset
from tallymark.sources.ledger import ParquetLedger
from tallymark.sources.log_table import LogTable
from tallymark.storage import resolve_output_folder, materialize
from tallymark.streaming.drills import (
    RestartSplit,
    simulate_growing_log,
    compute_arrival_midpoint,
)
from tallymark.streaming.exports import ARCHIVE_PARTITION_COLUMNS, Archive
from tallymark.streaming.matching import RetryDeduplicator


def log_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the log by topic, date and hour across one restart, and summarize the archive."""
    archive = Archive(resolve_output_folder(spark, output))
    for records in simulate_growing_log(Dataset(spark, data_dir).log):
        archive.start(records).awaitTermination()
    return (
        archive.read()
        .groupBy(ARCHIVE_PARTITION_COLUMNS)
        .agg(
            count("*").alias("n_records"),
            count_distinct("partition_id").alias("n_partitions"),
            count_if(col("record_value").isNull()).alias("n_null_values"),
            F.sum(payload_bytes()).alias("n_bytes"),
        )
    )


def stream_drop_retries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    within_seconds: int = 600,
) -> DataFrame:
    """Stream the log to a new log, deduplicating producer retries across one restart."""
    log = Dataset(spark, data_dir).log
    deduplicator = RetryDeduplicator(
        resolve_output_folder(spark, output), within_seconds
    )
    for records in RestartSplit.in_offset_order(
        log.read(), compute_arrival_midpoint(log.read())
    ).stages(log.stream):
        deduplicator.start(records).awaitTermination()
    return deduplicator.kept.read().select(*RECORD_ID_COLUMNS, value_text())


def topic_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a compacted copy of the log, and return the latest record per key in compacted topics."""
    dataset = Dataset(spark, data_dir)
    latest_records = materialize(
        log_rewrites.get_latest_records_by_key(dataset.records, dataset.topic_settings)
    ).rows
    compacted_df = log_rewrites.compact_log(
        dataset.records, dataset.topic_settings, latest_records
    )
    LogTable.written(resolve_output_folder(spark, output) / "log", compacted_df)
    return latest_records.select(
        *RECORD_ID_COLUMNS,
        F.hex("record_key").alias("key_hex"),
        F.hex("record_value").alias("value_hex"),
        "n_replaced",
    )


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: str = "2025-03-15 01:00:00",
) -> DataFrame:
    """Write the log without expired records, and count the groups that would lose unread data."""
    dataset = Dataset(spark, data_dir)
    output_folder = resolve_output_folder(spark, output)
    cutoffs = materialize(
        log_rewrites.compute_retention_cutoffs(
            dataset.records, dataset.topic_settings, timestamp_literal(now)
        )
    )
    LogTable.written(
        output_folder / "log", log_rewrites.apply_retention(dataset.records, cutoffs)
    )
    return log_rewrites.build_retention_report(
        dataset.records, cutoffs, get_start_offsets(dataset.ledger_rows)
    )


def keyed_repartition(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_partitions: int = 64,
) -> DataFrame:
    """Repartition every topic by key, and return each record's old and new partition and offset."""
    repartitioned_df = log_rewrites.repartition_by_key(
        Dataset(spark, data_dir).records, n_partitions
    )
    log = LogTable.written(
        resolve_output_folder(spark, output) / "log", repartitioned_df
    )
    return log.folder.read(repartitioned_df.schema).select(
        "topic",
        col("source_partition").alias("partition_id"),
        col("source_offset").alias("record_offset"),
        col("partition_id").alias("new_partition"),
        col("record_offset").alias("new_offset"),
    )


def mirror_offset_translation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a mirror log with renumbered offsets, and a ledger of translated resume offsets."""
    dataset = Dataset(spark, data_dir)
    output_folder = resolve_output_folder(spark, output)
    LogTable.written(
        output_folder / "log", log_rewrites.renumber_offsets(dataset.records)
    )
    translated_offsets = materialize(
        log_rewrites.translate_offsets_to_mirror(
            get_start_offsets(dataset.ledger_rows), dataset.records
        )
    ).rows
    mirror_ledger_rows = build_idle_ledger_rows(
        translated_offsets.dropna(subset="mirror_offset"), "mirror_offset"
    )
    ParquetLedger.written(output_folder / "ledger", mirror_ledger_rows)
    return translated_offsets


def migration_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of topics and consumer groups that must migrate together."""
    dataset = Dataset(spark, data_dir)
    subscriptions = dataset.ledger_rows.unionByName(
        dataset.commits, allowMissingColumns=True
    )
    return migration.assign_migration_units(subscriptions)
