"""Jobs that resolve seek requests and report consumer lag and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymark.operators import backlog, commits, seeks
from tallymark.operators.positions import get_start_offsets
from tallymark.operators.records import count_records_in_ranges
from tallymark.sources.dataset import Dataset
from tallymark.storage import resolve_output_folder, materialize


def seek_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate requested start offsets against the log, and quarantine invalid requests."""
    dataset = Dataset(spark, data_dir)
    validated_df = materialize(
        seeks.validate_seek_requests(dataset.seek_requests, dataset.records)
    ).rows
    invalid_df = validated_df.where(~col("status").isin(*seeks.VALID_STATUSES))
    (resolve_output_folder(spark, output) / "quarantine").write(invalid_df)
    return validated_df.select("request_id", "status", "next_offset")


def offsets_for_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve requested start timestamps to start offsets."""
    dataset = Dataset(spark, data_dir)
    return seeks.get_offsets_for_times(dataset.seek_requests, dataset.records)


def bounded_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of records and bytes that each requested replay would read."""
    dataset = Dataset(spark, data_dir)
    return seeks.compute_replay_sizes(dataset.seek_requests, dataset.records)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag for each group in the ledger."""
    dataset = Dataset(spark, data_dir)
    return backlog.consumer_lag(dataset.ledger_rows, dataset.records)


def rate_limited_catchup(
    spark: SparkSession, data_dir: str, batch_records: int = 100
) -> DataFrame:
    """Split each group's backlog into bounded batches to rate-limit catch-up after a restart."""
    dataset = Dataset(spark, data_dir)
    return backlog.plan_catch_up_batches(
        get_start_offsets(dataset.ledger_rows), dataset.records, batch_records
    )


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct consumer lag per group, topic and minute from offset commits."""
    dataset = Dataset(spark, data_dir)
    return commits.lag_history(dataset.commits, dataset.records)


def lag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each consumer's lag and predict when it will catch up."""
    dataset = Dataset(spark, data_dir)
    return commits.fit_lag_trends(dataset.commits, dataset.records)


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer's offset, and count the records it reprocesses."""
    dataset = Dataset(spark, data_dir)
    rewinds = commits.find_offset_rewinds(dataset.commits)
    return count_records_in_ranges(
        rewinds, dataset.records, "committed_offset", "previous_offset", "n_reread"
    )


def commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from record arrival to offset commit for each group."""
    dataset = Dataset(spark, data_dir)
    return commits.compute_commit_delays(dataset.commits, dataset.records)


def stalled_readers(
    spark: SparkSession, data_dir: str, min_seconds: int = 600
) -> DataFrame:
    """Find consumers that repeatedly commit the same offset despite having a backlog."""
    dataset = Dataset(spark, data_dir)
    return commits.find_consumer_stalls(dataset.commits, dataset.records, min_seconds)
