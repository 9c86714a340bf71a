"""Log profiling and forecasting jobs for reader and storage capacity planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hll_sketch_estimate

from tallymark.functions.clock import timestamp_literal
from tallymark.operators import clustering, profiles, sketches, traffic
from tallymark.operators.balancing import assign_readers
from tallymark.sources.dataset import Dataset
from tallymark.storage import resolve_output_folder


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each partition's offset gaps caused by compaction, aborted transactions or data loss."""
    return profiles.offset_gaps(Dataset(spark, data_dir).records)


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's partition skew and identify the hot key that causes it."""
    return profiles.compute_partition_skew(Dataset(spark, data_dir).records)


def split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions and therefore have no ordering guarantee."""
    return profiles.find_split_keys(Dataset(spark, data_dir).records)


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's payloads: null, empty and malformed values, cardinality and size."""
    return profiles.profile_payloads(Dataset(spark, data_dir).records)


def lateness_profile(
    spark: SparkSession, data_dir: str, late_seconds: int = 60
) -> DataFrame:
    """Measure late, early and out-of-order event times per partition."""
    return profiles.lateness_profile(Dataset(spark, data_dir).records, late_seconds)


def throughput_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records, bytes and distinct keys per topic and minute, with subtotals."""
    return profiles.roll_up_throughput(Dataset(spark, data_dir).records)


def approx_distinct_keys_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save HLL key sketches per topic and minute, and roll them up into distinct key estimates."""
    hashed_keys = sketches.hash_items(
        Dataset(spark, data_dir).records, col("record_key")
    )
    key_sketches = (resolve_output_folder(spark, output) / "sketches").save(
        sketches.minute_sketches(hashed_keys)
    )
    return sketches.roll_up_sketches(key_sketches).select(
        "grain",
        "topic",
        "hour_start",
        col("n_items").alias("n_keyed"),
        hll_sketch_estimate("sketch").alias("n_keys"),
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate each topic's median and tail latency from record creation to arrival."""
    return sketches.estimate_delay_quantiles(Dataset(spark, data_dir).records, percents)


def record_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a small, uniform, deterministic sample of each topic for inspection."""
    return sketches.sample_topics(Dataset(spark, data_dir).records, size, seed)


def balanced_reader_assignment(
    spark: SparkSession, data_dir: str, n_readers: int = 8
) -> DataFrame:
    """Assign all partitions to a job's instances so that load is approximately balanced."""
    return assign_readers(Dataset(spark, data_dir).records, n_readers)


def partition_clusters(
    spark: SparkSession, data_dir: str, n_classes: int = 4
) -> DataFrame:
    """Cluster partitions with k-means by volume, payload size and traffic variability."""
    features = clustering.compute_traffic_features(Dataset(spark, data_dir).records)
    return clustering.k_means(features, clustering.FEATURES, n_classes)


def throughput_forecast(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-15 00:30:00",
    training_minutes: int = 90,
    forecast_minutes: int = 30,
) -> DataFrame:
    """Fit each topic's trend and seasonality up to ``start`` (UTC) and forecast records per minute."""
    records = Dataset(spark, data_dir).records
    return traffic.forecast_throughput(
        records, timestamp_literal(start), training_minutes, forecast_minutes
    )


def volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    history_end: str = "2025-03-15 00:00:00",
    batch_seconds: int = 15,
    limit: float = 4.0,
) -> DataFrame:
    """Compute each topic's baseline batch size up to ``history_end`` (UTC) and flag later outliers."""
    records = Dataset(spark, data_dir).records
    return traffic.volume_anomalies(
        records, batch_seconds, timestamp_literal(history_end), limit
    )
