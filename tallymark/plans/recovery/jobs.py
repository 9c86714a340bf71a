"""Recovery drills that simulate restarts and failures on a stored log and report each run's reads.

Timestamps are ISO 8601 strings in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    timestamp_seconds,
    when,
)

from tallymark.functions.clock import timestamp_literal
from tallymark.operators.commits import get_committed_start_offsets
from tallymark.operators.seeks import get_latest_start_offsets
from tallymark.schemas import PARTITION
from tallymark.sources.dataset import Dataset
from tallymark.sources.log import Start
from tallymark.sources.log_table import LogTable, filter_from_start
from tallymark.storage import resolve_output_folder
from tallymark.streaming import drills
from tallymark.streaming.exports import LineExport
from tallymark.streaming.summaries import SummaryJob, partition_totals
from tallymark.streaming.tracked import TrackedCounter

DRILL_GROUP_ID = "drill"


def start_from_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_at: str = "2025-03-14 23:20:00",
    stop_at: str = "2025-03-14 23:50:00",
    restart_at: str = "2025-03-15 00:10:00",
) -> DataFrame:
    """Count the records that a job without stored offsets reads and misses across downtime."""
    log = Dataset(spark, data_dir).log
    output_folder = resolve_output_folder(spark, output)

    def run_summary(visible_log: LogTable) -> DataFrame:
        """Summarize a log filtered by arrival time, since offsets may not increase with time."""
        return SummaryJob(
            visible_log.stream(),
            partition_totals(),
            output_folder.next_numbered("run_no"),
        ).run()

    first_run_totals = run_summary(
        log.since(timestamp_literal(start_at)).as_of(timestamp_literal(stop_at))
    )
    second_run_totals = run_summary(log.since(timestamp_literal(restart_at)))
    run_totals = first_run_totals.unionByName(
        second_run_totals.withColumn("restart_offset", col("first_offset")),
        allowMissingColumns=True,
    )
    read_counts = run_totals.groupBy(PARTITION).agg(
        F.sum("n_records").alias("n_read"),
        F.min("restart_offset").alias("restart_offset"),
    )
    log_counts = (
        log.read()
        .groupBy(PARTITION)
        .agg(
            count("*").alias("n_records"),
            count_if(col("arrived_at") < timestamp_literal(start_at)).alias(
                "n_skipped"
            ),
        )
    )
    n_missed = col("n_records") - col("n_skipped") - col("n_read")
    return (
        log_counts.join(read_counts, PARTITION, "left")
        .fillna(0, ["n_read"])
        .select(
            *PARTITION,
            "n_skipped",
            "n_read",
            n_missed.alias("n_missed"),
            "restart_offset",
        )
    )


def tracked_cold_start(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: str = "signals, page_views,scratch_tmp,telemetry,signals",
    start_at: str = "2025-03-14 23:30:00",
) -> DataFrame:
    """Start a new group from the latest offsets as of ``start_at``, and summarize its ledger."""
    log = Dataset(spark, data_dir).log
    job = TrackedCounter.in_folder(
        resolve_output_folder(spark, output), DRILL_GROUP_ID, topics=topics
    )
    job.open_run(log.as_of(timestamp_literal(start_at))).start(log).awaitTermination()

    offset_ranges = (
        job.ledger.read()
        .groupBy(PARTITION)
        .agg(
            F.min("from_offset").alias("from_offset"),
            F.max("end_offset").alias("end_offset"),
        )
    )
    batch_stats = (
        job.results.progress()
        .where(col("n_records") > 0)
        .groupBy(PARTITION)
        .agg(
            F.sum("n_records").alias("n_records"),
            count_distinct("batch_id").alias("n_busy_batches"),
        )
    )
    return offset_ranges.join(batch_stats, PARTITION, "left").fillna(0)


def replay_after_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: str = "2025-03-15 00:00:00",
) -> DataFrame:
    """Stop the resumable job between batches, restart it, and count the replayed records."""
    log = Dataset(spark, data_dir).log
    output_folder = resolve_output_folder(spark, output)
    job = TrackedCounter.in_folder(
        output_folder, DRILL_GROUP_ID, offset_reset="earliest"
    )
    job.start(log.as_of(timestamp_literal(stop_at))).awaitTermination()
    job.restarted().start(log).awaitTermination()

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_records")).otherwise(0))

    is_first_run = col("run_no") == 1
    is_before_stop = timestamp_seconds(
        col("batch_id") * job.batch_seconds
    ) < timestamp_literal(stop_at)
    read_counts = (
        job.results.progress()
        .groupBy(PARTITION)
        .agg(
            count_records_where(is_first_run).alias("n_first"),
            count_records_where(~is_first_run).alias("n_second"),
            count_records_where(~is_first_run & is_before_stop).alias("n_replayed"),
        )
    )
    resume_offset = col("start_offset").alias("resume_offset")
    resume_offsets_df = (
        job.results.starts().where(~is_first_run).select(*PARTITION, resume_offset)
    )
    return resume_offsets_df.join(read_counts, PARTITION)


def restart_without_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stops: Sequence[str] = ("2025-03-14 23:40:00", "2025-03-15 00:20:00"),
) -> DataFrame:
    """Restart the resumable job from its last batch's end offsets, and count values per run."""
    log = Dataset(spark, data_dir).log
    output_folder = resolve_output_folder(spark, output)
    job = TrackedCounter.in_folder(
        output_folder, DRILL_GROUP_ID, offset_reset="earliest", resume="next"
    )
    for visible_log in [
        *(log.as_of(timestamp_literal(stop_at)) for stop_at in stops),
        log,
    ]:
        job.start(visible_log).awaitTermination()
        job = job.restarted()
    counts = job.results.as_counted()
    return counts.groupBy("run_no", "value_text").agg(F.sum("n_records").alias("n"))


def recover_failed_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fail_at: str = "2025-03-15 00:00:00",
) -> DataFrame:
    """Fail between writing counts and committing offsets, restart, and return the stored counts.

    The run is opened on the full log so that it discovers every partition. It runs normally up to
    ``fail_at``, and a ledger outage is simulated when it reaches the remaining records.
    """
    log = Dataset(spark, data_dir).log
    output_folder = resolve_output_folder(spark, output)
    job = TrackedCounter.in_folder(
        output_folder, DRILL_GROUP_ID, offset_reset="earliest", resume="next"
    )
    pre_failure_log = log.only(
        drills.RestartSplit.in_offset_order(
            log.read(), timestamp_literal(fail_at)
        ).early
    )
    job.open_run(log).start(pre_failure_log).awaitTermination()
    drills.simulate_ledger_outage(job.restarted(), log)
    job.restarted().start(log).awaitTermination()
    return job.results.value_counts()


def reprocess_from_offsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group_id: str = DRILL_GROUP_ID,
) -> DataFrame:
    """Count the log, then reprocess it from the requested offsets, superseding earlier counts.

    ``n_recounted`` is the portion of each final count that comes from the second run.
    """
    dataset = Dataset(spark, data_dir)
    job = TrackedCounter.in_folder(
        resolve_output_folder(spark, output), group_id, offset_reset="earliest"
    )
    job.start(dataset.log).awaitTermination()
    reprocess_run = job.open_run_at(
        dataset.log, get_latest_start_offsets(dataset.seek_requests)
    )
    reprocess_run.start(dataset.log).awaitTermination()

    n_recounted = when(
        col("run_no") == reprocess_run.run_no, col("n_records")
    ).otherwise(0)
    grouped_counts = job.results.in_force().groupBy("batch_id", "value_text")
    return grouped_counts.agg(
        F.sum("n_records").alias("n"), F.sum(n_recounted).alias("n_recounted")
    )


def auto_commit_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group_id: str = "console-tail",
    pause_at: str = "2025-03-15 00:30:00",
) -> DataFrame:
    """Export from a group's last committed offsets in three runs; the second has no new data."""
    dataset = Dataset(spark, data_dir)
    commits = dataset.commits.where(col("group_id") == group_id)
    export = LineExport(resolve_output_folder(spark, output), group_id)
    start_position = Start.assign(
        export.first_offsets(lambda: get_committed_start_offsets(commits))
    )

    split = drills.RestartSplit.where(col("arrived_at") < timestamp_literal(pause_at))
    pre_pause_stream, post_pause_stream = split.stages(dataset.log.stream)
    for records in (pre_pause_stream, pre_pause_stream, post_pause_stream):
        export.start(
            filter_from_start(records, start_position, dataset.records)
        ).awaitTermination()
    return export.read()
