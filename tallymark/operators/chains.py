"""Furthest-reaching chains of contiguous offset ranges, using the fewest ranges.

This is a shortest-path search per consumer group and partition, in a DAG whose nodes are offsets
and whose edges are ranges. A path may have millions of edges, so it is not traversed edge by edge.
Instead, the edges in each block of offsets are contracted into shortcuts from the block's entry
nodes to its exit nodes. Contraction repeats with wider blocks until each graph fits in one task.
Joins prune the edges that no optimal path can use, and search any graph too large for one task.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

from tallymark.operators import scans
from tallymark.operators.joins import join_side_table
from tallymark.schemas import GROUP_PARTITION_COLUMNS
from tallymark.storage import MaterializedTable, materialize

# Block widths, as powers of two, for the passes before the final pass over a whole graph.
BLOCK_BITS = range(16, 64, 8)
# Blocks and graphs with more edges than this are not searched in Python.
MAX_GROUP_LINKS = 2**18

EDGE_COLUMNS = ["from_offset", "end_offset", "n_links"]
Edge = tuple[int, int, int]
AdjacencyList = dict[int, list[tuple[int, int]]]


def _find_shortcut_edges(
    source: int, adjacency: AdjacencyList, boundary_nodes: set[int]
) -> Iterator[Edge]:
    """Yield shortest paths from ``source`` to each boundary node reached and its furthest node."""
    distances, heap = {source: 0}, [source]
    while heap:
        offset = heapq.heappop(heap)
        if offset != source and offset in boundary_nodes:
            yield source, offset, distances[offset]
            continue
        for end, n_links in adjacency.get(offset, ()):
            if end not in distances:
                heapq.heappush(heap, end)
            distances[end] = min(
                distances.get(end, sys.maxsize), distances[offset] + n_links
            )
    if offset not in boundary_nodes:
        yield source, offset, distances[offset]


def _merge_linear_paths(edges: pa.Table, entries: np.ndarray) -> list[Edge]:
    """Merge each non-branching run of edges into one edge. Most of a ledger is such runs."""
    edges = edges.sort_by("from_offset")
    starts, ends, weights = (edges[name].to_numpy() for name in EDGE_COLUMNS)
    offsets, degrees = np.unique(
        np.concatenate([starts, ends, entries]), return_counts=True
    )
    extends_previous = (starts == np.roll(ends, 1)) & (
        degrees[np.searchsorted(offsets, starts)] == 2
    )
    run_starts = np.flatnonzero(~extends_previous)
    run_ends = np.flatnonzero(~np.roll(extends_previous, -1))
    merged = starts[run_starts], ends[run_ends], np.add.reduceat(weights, run_starts)
    return list(zip(*(column.tolist() for column in merged)))


def _shorten_block(block: pa.Table) -> pa.Table:
    """Replace the edges that start in a block with shortcuts, unless that would add edges."""
    entry_offsets = (
        block["from_offset"].filter(block["end_offset"].is_null()).to_numpy()
    )
    exits = set(block["end_offset"].filter(block["leaves"]).to_pylist())
    edges = _merge_linear_paths(block.select(EDGE_COLUMNS).drop_null(), entry_offsets)
    adjacency: AdjacencyList = defaultdict(list)
    for start, end, n_links in edges:
        adjacency[start].append((end, n_links))
    # The block's lowest offset may be the start of the whole graph, so treat it as an entry too.
    entries = {*entry_offsets.tolist(), *(start for start, _, _ in edges[:1])}

    shortcuts: list[Edge] = []
    boundary_nodes = entries | exits
    for entry in entries:
        shortcuts.extend(_find_shortcut_edges(entry, adjacency, boundary_nodes))
        if len(shortcuts) > len(edges):
            shortcuts = edges
            break
    result = {
        name: pa.repeat(block[name][0], len(shortcuts))
        for name in GROUP_PARTITION_COLUMNS
    }
    for index, name in enumerate(EDGE_COLUMNS):
        result[name] = pa.array([edge[index] for edge in shortcuts], pa.int64())
    return pa.table(result)


def _contract_edges(
    edges: DataFrame,
    start_block: Column,
    end_block: Column,
    chosen: Column | None = None,
) -> DataFrame:
    """Run one contraction pass over the edges matching the ``chosen`` predicate.

    Every cross-block edge, matching or not, marks an entry node in its destination block.
    """
    crosses_block = start_block != end_block
    block_edges = edges.withColumns({"block": start_block, "leaves": crosses_block})
    block_edges = block_edges if chosen is None else block_edges.where(chosen)
    entries = (
        edges.where(crosses_block)
        .select(
            *GROUP_PARTITION_COLUMNS,
            end_block.alias("block"),
            col("end_offset").alias("from_offset"),
        )
        .distinct()
    )
    return (
        block_edges.unionByName(entries, allowMissingColumns=True)
        .groupBy(*GROUP_PARTITION_COLUMNS, "block")
        .applyInArrow(
            _shorten_block,
            edges.select(*GROUP_PARTITION_COLUMNS, *EDGE_COLUMNS).schema.toNullable(),
        )
    )


def _block(offset_column: str) -> Column:
    return call_function("shiftright", col(offset_column), col("bits"))


def _choose_block_widths(edges: DataFrame, min_bits: int) -> DataFrame:
    """Choose each graph's largest block width at which every block fits in one task.

    This keeps sparse offsets from producing tiny blocks. Falls back to ``min_bits`` if none fits.
    """
    candidate_bits = [bits for bits in BLOCK_BITS if bits >= min_bits]
    is_eligible = (col("largest") <= scans.MAX_WINDOW_ROWS) | (col("bits") == min_bits)
    return (
        edges.groupBy(*GROUP_PARTITION_COLUMNS, shiftright("from_offset", min_bits))
        .agg(F.min("from_offset").alias("from_offset"), count("*").alias("n"))
        .withColumn("bits", explode(lit(candidate_bits)))
        .groupBy(*GROUP_PARTITION_COLUMNS, "bits", _block("from_offset"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*GROUP_PARTITION_COLUMNS, "bits")
        .agg(F.max("n").alias("largest"))
        .where(is_eligible)
        .groupBy(GROUP_PARTITION_COLUMNS)
        .agg(F.max("bits").alias("bits"))
    )


def _find_oversized_groups(edges: DataFrame, keys: list[str]) -> MaterializedTable:
    oversized = edges.groupBy(keys).count().where(col("count") > MAX_GROUP_LINKS)
    return materialize(oversized.select(*keys, lit(True).alias("crowded")))


def _contract_blocks(edges: DataFrame, min_bits: int) -> DataFrame:
    """Contract each block that fits in one task, and pass oversized blocks through unchanged."""
    widths = materialize(_choose_block_widths(edges, min_bits))
    block_edges = join_side_table(
        edges, widths, GROUP_PARTITION_COLUMNS, spread_by="from_offset"
    )
    block_keys = [*GROUP_PARTITION_COLUMNS, "block"]
    is_oversized = col("crowded").isNotNull()
    block_edges = block_edges.withColumn("block", _block("from_offset"))
    flagged = join_side_table(
        block_edges,
        _find_oversized_groups(block_edges, block_keys),
        block_keys,
        "left",
        spread_by="end_offset",
    )
    contracted = _contract_edges(
        flagged, col("block"), _block("end_offset"), chosen=~is_oversized
    )
    return contracted.unionByName(
        flagged.where(is_oversized).select(contracted.columns)
    )


def _get_start_offsets(edges: DataFrame) -> DataFrame:
    return edges.groupBy(GROUP_PARTITION_COLUMNS).agg(
        F.min("from_offset").alias("from_offset")
    )


def _prune_edges(edges: DataFrame) -> DataFrame:
    """Drop non-initial edges with no predecessor, and all but each node's furthest dead end."""
    start_keys = [*GROUP_PARTITION_COLUMNS, "from_offset"]
    end_keys = [*GROUP_PARTITION_COLUMNS, "end_offset"]
    valid_starts = materialize(
        _get_start_offsets(edges).union(edges.select(end_keys)).distinct()
    )
    non_terminal_nodes = materialize(
        edges.select(start_keys)
        .distinct()
        .toDF(*end_keys)
        .withColumn("goes_on", lit(True))
    )
    connected = join_side_table(
        edges, valid_starts, start_keys, "left_semi", "end_offset"
    )
    flagged = join_side_table(
        connected, non_terminal_nodes, end_keys, "left", "from_offset", like=edges
    )
    return _select_best_edges(
        flagged.groupBy(*start_keys, when(col("goes_on"), col("end_offset")))
    )


def _select_best_edges(grouped_edges: GroupedData) -> DataFrame:
    """Select the furthest edge in each group with a common start; ties go to the fewest links."""
    sort_key = struct("end_offset", (-col("n_links")).alias("merit"))
    best = grouped_edges.agg(F.max(sort_key).alias("best"))
    n_links = (-col("best.merit")).alias("n_links")
    return best.select(
        *GROUP_PARTITION_COLUMNS, "from_offset", "best.end_offset", n_links
    )


def _search_by_joins(edges: DataFrame) -> DataFrame:
    """Find each graph's best path by extending every newly improved path one edge per iteration."""
    start_keys = [*GROUP_PARTITION_COLUMNS, "from_offset"]
    end_keys = [*GROUP_PARTITION_COLUMNS, "end_offset"]
    initial_edges = join_side_table(
        edges,
        materialize(_get_start_offsets(edges)),
        start_keys,
        spread_by="end_offset",
    )
    paths = frontier = materialize(initial_edges)
    while not frontier.rows.isEmpty():
        path_ends = frontier.rows.select(*end_keys, "from_offset", "n_links").toDF(
            *start_keys, "origin", "so_far"
        )
        extended = join_side_table(
            edges, frontier.derived(path_ends), start_keys, spread_by="end_offset"
        ).select(
            *end_keys,
            col("origin").alias("from_offset"),
            expr("so_far + n_links AS n_links"),
        )
        previous_paths = paths.rows.withColumn("before", col("n_links"))
        paths = materialize(
            extended.unionByName(previous_paths, allowMissingColumns=True)
            .groupBy(*end_keys, "from_offset")
            .agg(F.min("n_links").alias("n_links"), F.min("before").alias("before"))
        )
        frontier = paths.derived(paths.rows.where("NOT n_links <=> before"))
    return _select_best_edges(paths.rows.groupBy(start_keys))


def _find_best_chains(edges: MaterializedTable) -> DataFrame:
    for min_bits in BLOCK_BITS:
        if not scans.has_skewed_key(edges, GROUP_PARTITION_COLUMNS):
            return _contract_edges(edges.rows, lit(0), lit(0))
        edges = materialize(
            _prune_edges(materialize(_contract_blocks(edges.rows, min_bits)).rows)
        )
    oversized = _find_oversized_groups(edges.rows, GROUP_PARTITION_COLUMNS)
    large_graphs, small_graphs = (
        materialize(
            join_side_table(
                edges.rows, oversized, GROUP_PARTITION_COLUMNS, how, "end_offset"
            )
        ).rows
        for how in ("left_semi", "left_anti")
    )
    return _contract_edges(small_graphs, lit(0), lit(0)).unionByName(
        _search_by_joins(large_graphs)
    )


def find_longest_chains(ranges: DataFrame) -> DataFrame:
    """Find the furthest offset reachable through contiguous ranges, per group and partition.

    Chains start at the lowest ``from_offset``, and each range must begin exactly where the
    previous one ends.
    """
    chains = _find_best_chains(
        materialize(ranges.distinct().withColumn("n_links", lit(1).cast("bigint")))
    )
    max_offsets = ranges.groupBy(GROUP_PARTITION_COLUMNS).agg(
        F.max("end_offset").alias("furthest")
    )
    return chains.join(max_offsets, GROUP_PARTITION_COLUMNS).select(
        *GROUP_PARTITION_COLUMNS,
        col("from_offset").alias("start_offset"),
        col("end_offset").alias("reach_offset"),
        "n_links",
        (col("end_offset") == col("furthest")).alias("complete"),
    )


# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
