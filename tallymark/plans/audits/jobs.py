"""Jobs that audit the ledger against the log or write a repaired ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymark.functions.clock import timestamp_literal
from tallymark.operators import coverage, ledger_repair
from tallymark.operators.chains import find_longest_chains
from tallymark.operators.commits import get_committed_start_offsets
from tallymark.operators.positions import build_idle_ledger_rows
from tallymark.operators.records import count_records_in_ranges
from tallymark.operators.seeks import get_offsets_at_arrival
from tallymark.sources.dataset import Dataset
from tallymark.sources.ledger import ParquetLedger
from tallymark.storage import resolve_output_folder, materialize


def ledger_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the ledger into valid and quarantined rows, and count rows by group and status."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    rows = ledger_repair.with_status(dataset.ledger_rows, dataset.records)
    is_valid = col("status") == "ok"
    ParquetLedger.written(output_dir / "ledger", rows.where(is_valid).distinct())
    (output_dir / "quarantine").write(rows.where(~is_valid))
    return (
        rows.groupBy(rows.columns)
        .count()
        .groupBy("group_id", "status")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_distinct_rows"))
    )


def ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from each group's ledger and count the records in them."""
    dataset = Dataset(spark, data_dir)
    gaps = coverage.find_gaps(dataset.ledger_rows).withColumnsRenamed(
        {"from_offset": "gap_from", "end_offset": "gap_end"}
    )
    return count_records_in_ranges(gaps, dataset.records, "gap_from", "gap_end")


def ledger_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that a group processed more than once."""
    return coverage.find_overlaps(
        Dataset(spark, data_dir).ledger_rows
    ).withColumnsRenamed({"from_offset": "overlap_from", "end_offset": "overlap_end"})


def ledger_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ledger offset range against the actual records in the log."""
    dataset = Dataset(spark, data_dir)
    return coverage.summarize_ranges(dataset.ledger_rows, dataset.records)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each reader's records that were processed once, reprocessed, skipped or are pending."""
    dataset = Dataset(spark, data_dir)
    return coverage.delivery_audit(dataset.ledger_rows, dataset.records)


def replay_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much replayed batches inflated each group's value counts."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_overcounted_values(dataset.ledger_rows, dataset.records)


def ledger_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each reader's longest chain of contiguous batches, whose totals can safely be summed."""
    return find_longest_chains(
        coverage.filter_non_empty_ranges(Dataset(spark, data_dir).ledger_rows)
    )


def backfill_ledger_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the records that groups skipped, then mark the gaps as processed in a ledger copy.

    A gap always precedes one of the reader's ranges, so restart offsets are unaffected.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    ledger = ParquetLedger.written(output_dir / "ledger", dataset.ledger_rows)
    gaps = materialize(coverage.find_gaps(ledger.read())).rows
    counts = (output_dir / "counts").save(
        coverage.count_values_in_ranges(gaps, dataset.records)
    )
    ledger.append(gaps)
    return counts


def ledger_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the ledger to a few rows per reader, preserving coverage and restart offsets."""
    rows = Dataset(spark, data_dir).ledger_rows
    output_dir = resolve_output_folder(spark, output)
    compacted = materialize(ledger_repair.compact(rows)).rows
    ParquetLedger.written(output_dir / "ledger", compacted)
    ParquetLedger.written(output_dir / "unsound", rows.where(~ledger_repair.is_sound()))
    return compacted


def merge_commit_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge committed offsets into a copy of the ledger wherever they are ahead of it."""
    dataset = Dataset(spark, data_dir)
    ledger = ParquetLedger.written(
        resolve_output_folder(spark, output) / "ledger", dataset.ledger_rows
    )
    committed = get_committed_start_offsets(dataset.commits)
    merged = materialize(ledger_repair.merge_positions(ledger.read(), committed)).rows
    ledger.append(
        build_idle_ledger_rows(merged.where(col("outcome") != "kept"), "merged_offset")
    )
    return merged


def rewind_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    to: str = "2025-03-14 23:45:00",
) -> DataFrame:
    """Write a rewound ledger so that every group restarts at or before the UTC timestamp ``to``."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    targets = get_offsets_at_arrival(dataset.records, timestamp_literal(to), "target")
    rewound = ParquetLedger.written(
        output_dir / "ledger", ledger_repair.rewind(dataset.ledger_rows, targets)
    )
    return ledger_repair.rewind_effect(dataset.ledger_rows, rewound.read())
