"""Per-topic throughput forecasting and batch volume anomaly detection."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    median,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from tallymark.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    batch_id,
    floor_div,
    micros_between,
)
from tallymark.operators.batches import explode_range, get_column_range
from tallymark.storage import materialize

# A seasonal period is considered only if the training window covers this many full cycles.
MIN_CYCLES = 3
IRLS_ITERATIONS = 12
RECENT_MINUTES = 10


def _generate_design_matrices(n_training: int, n_minutes: int) -> Iterator[np.ndarray]:
    """Yield candidate design matrices: level, trend, and Fourier or dummy seasonality per period.

    The trend is held at its last training value, which backtests better than extrapolating it.
    """
    minute = np.arange(n_minutes)
    level = np.ones(n_minutes)
    trend = np.minimum(minute, n_training - 1) / n_training
    yield level[:, None]
    yield np.column_stack([level, trend])
    for half_minutes in range(4, 2 * n_training // MIN_CYCLES + 1):
        period = half_minutes / 2
        fourier_terms = [
            np.sin(2 * np.pi * minute / period),
            np.cos(2 * np.pi * minute / period),
        ]
        yield np.column_stack([level, *fourier_terms])
        yield np.column_stack([level, trend, *fourier_terms])
        yield np.column_stack(
            [level, trend, *fourier_terms, *(trend * term for term in fourier_terms)]
        )
        if period.is_integer():
            yield np.column_stack([trend, np.eye(int(period))[minute % int(period)]])


def _fit_lad_regression(
    design: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit by least absolute deviations (robust to outages and bursts); return BIC and predictions."""
    n, n_terms = len(counts), design.shape[1]
    x_train, abs_residuals = design[:n], np.ones(n)
    for _ in range(IRLS_ITERATIONS):
        weighted = x_train.T / np.maximum(abs_residuals, 0.5)
        coeffs = np.linalg.solve(
            weighted @ x_train + 1e-12 * np.eye(n_terms), weighted @ counts
        )
        abs_residuals = np.abs(counts - x_train @ coeffs)
    return (
        2 * n * np.log(abs_residuals.mean() + 1e-6) + n_terms * np.log(n),
        design @ coeffs,
    )


def _estimate_level_shift(counts: np.ndarray, fitted: np.ndarray) -> float:
    """Return the median recent actual-to-fitted ratio, or 1 unless all deviate in one direction."""
    ratios = counts[-RECENT_MINUTES:] / np.maximum(fitted[-RECENT_MINUTES:], 1.0)
    return float(np.median(ratios)) if (ratios > 1).all() or (ratios < 1).all() else 1.0


def forecast_counts(counts: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a count series with the lowest-BIC model, adjusted for any recent level shift."""
    n = len(counts)
    fits = (
        _fit_lad_regression(design, counts)
        for design in _generate_design_matrices(n, n + horizon)
    )
    predictions = np.maximum(min(fits, key=lambda fit: fit[0])[1], 0.0)
    return predictions[n:] * _estimate_level_shift(counts, predictions[:n])


def forecast_throughput(
    records: DataFrame, start: Column, training_minutes: int, forecast_minutes: int
) -> DataFrame:
    """Forecast each topic's records per minute from ``start``, with actuals and a mean baseline.

    Spark aggregates the log to one count per topic and minute, then each topic is fit separately.
    """

    def forecast_topic(topic_pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(training_minutes + forecast_minutes, dtype=np.int64)
        counts[topic_pdf["minute"] + training_minutes] = topic_pdf["count"]
        training = counts[:training_minutes]
        actual = counts[training_minutes:]
        return pd.DataFrame(
            {
                "topic": topic_pdf["topic"].iloc[0],
                "minute": np.arange(forecast_minutes),
                "actual": actual,
                "baseline": training.mean(),
                "predicted": forecast_counts(training, forecast_minutes),
            }
        )

    micros_per_minute = MINUTE * MICROS_PER_SECOND

    def minute_to_timestamp(minute: Column | int) -> Column:
        return timestamp_micros(unix_micros(start) + minute * micros_per_minute)

    arrived_at = col("arrived_at")
    return (
        records.where(arrived_at >= minute_to_timestamp(-training_minutes))
        .where(arrived_at < minute_to_timestamp(forecast_minutes))
        .groupBy(
            "topic",
            floor_div(micros_between(start, arrived_at), micros_per_minute).alias(
                "minute"
            ),
        )
        .count()
        .groupBy("topic")
        .applyInPandas(
            forecast_topic,
            "topic string, minute bigint, actual bigint, baseline double, predicted double",
        )
        .where(col("baseline") > 0)
        .withColumn("minute", minute_to_timestamp(col("minute")))
        .withColumnRenamed("minute", "minute_start")
    )


def volume_anomalies(
    records: DataFrame, batch_seconds: int, history_end: Column, threshold: float
) -> DataFrame:
    """Score batches from ``history_end`` onward against their topic's historical median and MAD."""
    batch_counts = materialize(
        records.groupBy("topic", batch_id(batch_seconds)).agg(
            count("*").alias("n_records")
        )
    ).rows
    batch_range = get_column_range(batch_counts)
    topics = batch_counts.select("topic").distinct()
    batches = (
        explode_range(
            topics, "batch_id", lit(batch_range.start), lit(batch_range.stop - 1)
        )
        .join(batch_counts, ["topic", "batch_id"], "left")
        .fillna(0)
    )
    is_history = timestamp_seconds(col("batch_id") * batch_seconds) < history_end

    def history_median(value: Column) -> Column:
        return median(when(is_history, value)).over(Window.partitionBy("topic"))

    deviation = col("n_records") - col("usual")
    return (
        batches.withColumn("usual", history_median(col("n_records")))
        .withColumn("spread", greatest(history_median(F.abs(deviation)), lit(1.0)))
        .where(~is_history & col("usual").isNotNull())
        .withColumn("score", deviation / col("spread"))
        .withColumn("anomalous", F.abs("score") > threshold)
    )


# Pickle the fitting helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
