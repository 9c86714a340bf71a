"""Streaming jobs that incrementally maintain totals, windowed aggregates, sessions and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymark.sources.dataset import Dataset
from tallymark.sources.log import Start
from tallymark.storage import resolve_output_folder
from tallymark.streaming import summaries
from tallymark.streaming.counting import EventTimeCounter
from tallymark.streaming.drills import simulate_growing_log
from tallymark.streaming.enrichment import StateEnricher
from tallymark.streaming.matching import ReplyMatcher
from tallymark.streaming.summaries import Summary, SummaryJob


def _update_summary(
    spark: SparkSession, data_dir: str, output: str | None, spec: Summary
) -> DataFrame:
    """Incrementally update a log summary. Reruns with the same output read only new files."""
    records = Dataset(spark, data_dir).log.stream()
    return SummaryJob(records, spec, resolve_output_folder(spark, output)).run()


def _update_summary_with_restart(
    spark: SparkSession, data_dir: str, output: str | None, spec: Summary
) -> DataFrame:
    """Build a log summary in two runs, with the second resuming from the first run's state."""
    output_folder = resolve_output_folder(spark, output)
    for records in simulate_growing_log(Dataset(spark, data_dir).log):
        summary_df = SummaryJob(records, spec, output_folder).run()
    return summary_df


def running_value_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_seconds: int = 5,
) -> DataFrame:
    """Maintain a table of running totals per topic and value across one restart."""
    return _update_summary_with_restart(
        spark, data_dir, output, summaries.value_totals(batch_seconds)
    )


def stream_latest_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the latest value per key, handling late records and a restart."""
    return _update_summary_with_restart(
        spark, data_dir, output, summaries.latest_values()
    )


def sliding_value_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_seconds: int = 60,
    slide_seconds: int = 15,
) -> DataFrame:
    """Count each value in sliding windows over arrival time."""
    return _update_summary(
        spark, data_dir, output, summaries.sliding_counts(window_seconds, slide_seconds)
    )


def event_time_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance_seconds: int = 60,
) -> DataFrame:
    """Count values per event-time minute, separating out late records and invalid timestamps."""
    records = Dataset(spark, data_dir).log.stream()
    counter = EventTimeCounter(
        records, resolve_output_folder(spark, output), tolerance_seconds
    )
    counter.start().awaitTermination()
    return counter.table.read()


def key_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None, gap_seconds: int = 60
) -> DataFrame:
    """Sessionize records by key, using an inactivity gap of ``gap_seconds``."""
    return _update_summary(spark, data_dir, output, summaries.sessions(gap_seconds))


def silent_partitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_seconds: int = 300,
) -> DataFrame:
    """List the long idle periods of each partition, including ongoing ones."""
    return _update_summary(spark, data_dir, output, summaries.silences(min_seconds))


def trending_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag values whose per-minute count is three times their preceding five-minute average."""
    return _update_summary(spark, data_dir, output, summaries.trends())


def stream_state_enrichment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = "telemetry",
    state_topic: str = "device_state",
) -> DataFrame:
    """Enrich each record with its key's as-of state from ``state_topic``, across one restart."""
    enricher = StateEnricher(resolve_output_folder(spark, output), topic, state_topic)
    for records in simulate_growing_log(Dataset(spark, data_dir).log):
        enricher.start(records).awaitTermination()
    return enricher.read()


def request_reply_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    request_topic: str = "job_requests",
    reply_topic: str = "job_replies",
    early_seconds: int = 5,
    late_seconds: int = 30,
) -> DataFrame:
    """Join requests to replies by key to measure reply latency and find unanswered requests."""
    log = Dataset(spark, data_dir).log
    requests, replies = (
        log.stream(Start((topic,))) for topic in (request_topic, reply_topic)
    )
    matcher = ReplyMatcher(
        resolve_output_folder(spark, output), early_seconds, late_seconds
    )
    matcher.start(requests, replies).awaitTermination()
    return matcher.table.read()


def approx_distinct_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct value count per topic and minute without storing the values."""
    return _update_summary(spark, data_dir, output, summaries.distinct_values())


def heavy_hitter_values(
    spark: SparkSession, data_dir: str, output: str | None = None, share: float = 0.01
) -> DataFrame:
    """Find each topic's most frequent values using a fixed number of counters per topic."""
    return _update_summary(spark, data_dir, output, summaries.frequent_values(share))
