"""Find the topics and consumer groups that must migrate to another cluster together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from tallymark.storage import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return edges.join(min_neighbours, col("low") == col("node"), "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges.join(min_neighbours, "high").select(
        new_high.alias("high"), col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return nodes.where((col("is_high") == 1) & (col("n") > 1)).isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges with ``high > low`` to one edge from each node to its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Long paths shrink geometrically and the edge count never grows.
    """
    while True:
        edges = materialize(edges.distinct()).rows
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def assign_migration_units(group_topics: DataFrame) -> DataFrame:
    """Label each consumer group and topic with the minimum topic in its connected component."""
    edges = materialize(
        group_topics.select("group_id", "topic").dropna().distinct()
    ).rows
    min_topics = edges.groupBy("group_id").agg(F.min("topic").alias("anchor"))
    components = find_connected_components(
        edges.join(min_topics, "group_id")
        .where(col("topic") != col("anchor"))
        .select(col("topic").alias("high"), col("anchor").alias("low"))
    )
    endpoints = array(
        struct(lit("topic").alias("kind"), col("topic").alias("member")),
        struct(lit("group").alias("kind"), col("group_id").alias("member")),
    )
    members = (
        edges.join(components, col("topic") == col("high"), "left")
        .select(inline(endpoints), coalesce("low", "topic").alias("unit_topic"))
        .distinct()
    )
    unit_sizes = members.groupBy("unit_topic").agg(
        count_if(col("kind") == "topic").alias("n_topics"),
        count_if(col("kind") == "group").alias("n_groups"),
    )
    return members.join(unit_sizes, "unit_topic").select(
        *members.columns, "n_topics", "n_groups"
    )
