"""Backfill and reporting jobs over the micro-batches of a stored log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.clock import batch_id
from tallymark.functions.text import format_record
from tallymark.operators import batches, reports
from tallymark.operators.records import decode
from tallymark.schemas import RECORD_ID_COLUMNS
from tallymark.sources.count_tables import BackfilledCounts
from tallymark.sources.dataset import Dataset
from tallymark.storage import resolve_output_folder, materialize


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every key and value to text, repairing malformed bytes instead of failing."""
    return decode(Dataset(spark, data_dir).records)


def project_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record to its value and a weight of 1, as input for counting."""
    return batches.weighted_values(Dataset(spark, data_dir).records)


def record_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every record's offset, key and value as text files partitioned by topic."""
    lines = Dataset(spark, data_dir).records.select(*RECORD_ID_COLUMNS, format_record())
    (resolve_output_folder(spark, output) / "lines").write(
        lines.select("topic", "line"), "text", ["topic"]
    )
    return lines


def micro_batch(
    spark: SparkSession, data_dir: str, batch_seconds: int = 5
) -> DataFrame:
    """Assign each record to the micro-batch in which a streaming job would have read it."""
    return Dataset(spark, data_dir).records.select(
        *RECORD_ID_COLUMNS, batch_id(batch_seconds)
    )


def batch_value_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    intervals: Sequence[int] = (5, 15),
) -> DataFrame:
    """Backfill per-batch value counts into a table. A rerun overwrites the batches it covers."""
    table = BackfilledCounts(resolve_output_folder(spark, output) / "counts")
    table.replace(
        batches.value_counts_by_interval(Dataset(spark, data_dir).records, intervals)
    )
    return table.read()


def batch_record_counts(
    spark: SparkSession, data_dir: str, batch_seconds: int = 5
) -> DataFrame:
    """Count the records in each batch, reporting 0 for empty batches."""
    return batches.count_records_per_batch(
        Dataset(spark, data_dir).records, batch_seconds
    )


def _load_partition_activity(
    spark: SparkSession, data_dir: str, batch_seconds: int
) -> DataFrame:
    return materialize(
        batches.partition_activity(Dataset(spark, data_dir).records, batch_seconds)
    ).rows


def batch_offset_ranges(
    spark: SparkSession, data_dir: str, batch_seconds: int = 5
) -> DataFrame:
    """Return the offset range for each partition and batch, including empty ranges."""
    activity = _load_partition_activity(spark, data_dir, batch_seconds)
    return batches.compute_offset_ranges(activity, batches.get_column_range(activity))


def progress_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_seconds: int = 5,
) -> DataFrame:
    """Write a text report of each batch's record count and per-partition offset ranges."""
    activity = _load_partition_activity(spark, data_dir, batch_seconds)
    ranges = batches.compute_offset_ranges(activity, batches.get_column_range(activity))
    lines = reports.progress_lines(reports.with_batch_totals(ranges, activity))
    (resolve_output_folder(spark, output) / "report").write(
        reports.progress_text(lines), "text"
    )
    return lines


def batch_preview(
    spark: SparkSession,
    data_dir: str,
    batch_seconds: int = 15,
    size: int = reports.PREVIEW_SIZE,
) -> DataFrame:
    """Return each batch's most frequent values and flag whether the list was truncated."""
    counts = batches.value_counts(Dataset(spark, data_dir).records, batch_seconds)
    return reports.preview(counts, size)


def batch_console(
    spark: SparkSession, data_dir: str, topic: str = "signals", batch_seconds: int = 15
) -> DataFrame:
    """Render the plain counting job's console output for each batch of a topic."""
    counts = batches.value_counts(
        Dataset(spark, data_dir).log.read((topic,)), batch_seconds
    )
    return reports.console_reports(counts, batch_seconds)
