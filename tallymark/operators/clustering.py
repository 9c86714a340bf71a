"""K-means clustering of partitions by traffic profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    log1p,
    stddev_pop,
    transform,
    zip_with,
)

from tallymark.functions.clock import minute_start
from tallymark.functions.text import byte_length
from tallymark.schemas import PARTITION
from tallymark.storage import materialize

FEATURES = ("log_records", "log_bytes", "busy_share")
# Statistics are rounded to this many decimals so that summation order cannot change the result.
DECIMALS = 10

Point = list[float]


def compute_traffic_features(records: DataFrame) -> DataFrame:
    """Compute each partition's volume, mean payload size and share of the log's active minutes."""
    per_minute = materialize(
        records.groupBy(*PARTITION, minute_start()).agg(
            count("*").alias("n"), F.sum(byte_length("record_value")).alias("n_bytes")
        )
    ).rows
    total_minutes = per_minute.agg(count_distinct("minute_start")).scalar()
    return per_minute.groupBy(PARTITION).agg(
        log(F.sum("n")).alias("log_records"),
        log1p(F.sum("n_bytes") / F.sum("n")).alias("log_bytes"),
        (count("*") / total_minutes).alias("busy_share"),
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    distances = transform(lit(list(centroids)), squared_distance)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_cluster_stats(points: DataFrame, centroids: Sequence[Point]) -> list[Row]:
    """Return the size, mean and per-axis standard deviation of each non-empty cluster."""
    coordinates = [col("point")[axis] for axis in range(len(centroids[0]))]
    clusters = points.groupBy(_nearest_centroid(centroids).alias("cluster_no")).agg(
        count("*").alias("n"),
        array(*(F.round(avg(coord), DECIMALS) for coord in coordinates)).alias("mean"),
        array(*(F.round(stddev_pop(coord), DECIMALS) for coord in coordinates)).alias(
            "spread"
        ),
    )
    return sorted(clusters.collect())


def _next_centres(clusters: Sequence[Row], k: int) -> list[Point]:
    """Return the cluster means as the next centroids.

    If there are fewer than ``k``, the cluster with the largest sum of squared errors (SSE) is
    split along its highest-variance axis.
    """
    centroids = [cluster.mean for cluster in clusters]
    max_sse_cluster = max(
        clusters, key=lambda cluster: cluster.n * sum(s * s for s in cluster.spread)
    )
    max_stddev = max(max_sse_cluster.spread)
    if len(centroids) < k and max_stddev > 0:
        axis = max_sse_cluster.spread.index(max_stddev)
        centroids.remove(max_sse_cluster.mean)
        for shift in (-max_stddev, max_stddev):
            centroids.append(
                [x + shift * (i == axis) for i, x in enumerate(max_sse_cluster.mean)]
            )
    return sorted(centroids)


def k_means(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add ``cluster_no`` by running Lloyd's algorithm on the standardised features.

    Clusters are numbered in ascending order of the first feature. They are created by splitting
    rather than random initialisation, so the result is independent of row order and partitioning,
    and k distinct points always give k clusters. Iteration continues until no centroid moves.
    Raises ``ArithmeticError`` if rounding makes the centroids cycle instead of converging.
    """
    df = materialize(df).rows
    feature_stats = df.agg(
        *(array(avg(name), stddev_pop(name)) for name in features)
    ).first()
    scaled = [
        (col(name) - mean) / stddev if (stddev or 0) > 10 ** -DECIMALS else lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats)
    ]
    points = df.withColumn("point", array(*scaled))

    centroids, history = [[0.0] * len(features)], []
    while centroids not in history:
        history.append(centroids)
        clusters = _compute_cluster_stats(points, centroids)
        centroids = _next_centres(clusters, k) if clusters else centroids
    if centroids != history[-1]:
        raise ArithmeticError(f"k-means goes in a circle after {len(history)} steps")
    return points.withColumn("cluster_no", _nearest_centroid(centroids)).drop("point")
