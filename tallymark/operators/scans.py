"""Skew-resistant running aggregates over keys that are too large for one task.

A window partitioned by topic and partition sends a hot partition to a single task. To avoid this,
each key is split into blocks of adjacent positions. Each block gets its own window and a seed row
that aggregates the other blocks. Seeds are computed by applying the same scan to the block totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    col,
    desc_nulls_first,
    explode,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from tallymark.operators.folds import (
    Aggregators,
    aggregator_inputs,
    max_of,
    merge_by,
    row_count,
)
from tallymark.storage import MaterializedTable, fits_broadcast, materialize

# A block spans 2**11 offsets, small enough to fit in a window's in-memory buffer.
OFFSET_BLOCK_BITS = 11
# A block spans 2**24 microseconds, about 17 seconds.
TIME_BLOCK_BITS = 24
# If a key has too many blocks, every 2**16 of them are grouped into a next-level block.
UPPER_BLOCK_BITS = 16
# A materialized table is split into blocks only if some key exceeds this row count.
MAX_WINDOW_ROWS = 2**17


@dataclass(frozen=True)
class ScanOrder:
    """Sort order for a scan: the ``leading`` columns, then a non-null integer ``position``.

    Positions that differ only in their lowest ``block_bits`` bits share a block. If positions are
    unique within a key, block size is therefore bounded regardless of skew.
    """

    position: str
    block_bits: int
    leading: tuple[str, ...] = ()
    position_bits: int = 64

    @property
    def block(self) -> str:
        return f"_{self.position}_block"

    def with_block(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.block, shiftright(self.position, self.block_bits))

    def of_blocks(self) -> ScanOrder:
        """Return the scan order for the next level, with block IDs as positions."""
        remaining_bits = self.position_bits - self.block_bits
        return ScanOrder(self.block, UPPER_BLOCK_BITS, self.leading, remaining_bits)


def offset_order(position: str = "record_offset") -> ScanOrder:
    """Return a scan order for offsets, message numbers or other counters."""
    return ScanOrder(position, OFFSET_BLOCK_BITS)


def time_order(position: str) -> ScanOrder:
    """Return a scan order for a column of epoch microseconds."""
    return ScanOrder(position, TIME_BLOCK_BITS)


def _scan_groups(
    df: DataFrame,
    group: Sequence[str],
    order_cols: Sequence[str],
    before: Aggregators,
    after: Aggregators,
) -> DataFrame:
    """Aggregate preceding and following rows. Seeds (null position) sort first in both windows."""
    # A leading hash lets the sort distinguish most groups by its fast 8-byte prefix comparison.
    window = Window.partitionBy(xxhash64(*group), *group)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    asc_window = window.orderBy(*map(asc_nulls_first, order_cols))
    desc_window = window.orderBy(*map(desc_nulls_first, order_cols))
    agg_exprs = {name: agg.merge(name).over(asc_window) for name, agg in before.items()}
    agg_exprs |= {
        name: agg.merge(name).over(desc_window) for name, agg in after.items()
    }
    return df.withColumns(agg_exprs).where(col(order_cols[0]).isNotNull())


def _scan_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: ScanOrder,
    before: Aggregators,
    after: Aggregators,
) -> DataFrame:
    df = order.with_block(df)
    block_keys = [order.block, *keys, *order.leading]
    block_totals = materialize(merge_by(df, block_keys, {**before, **after}))
    seeds = _scan_materialized(block_totals, keys, order.of_blocks(), before, after)
    seeded = df.unionByName(seeds, allowMissingColumns=True)
    return _scan_groups(seeded, block_keys, [order.position], before, after).drop(
        order.block
    )


def has_skewed_key(table: MaterializedTable, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task. Tiny tables skip the count."""
    if table.size_in_bytes <= MAX_WINDOW_ROWS:
        return False
    return (
        not table.rows.groupBy(*keys)
        .count()
        .where(col("count") > MAX_WINDOW_ROWS)
        .isEmpty()
    )


def _scan_materialized(
    table: MaterializedTable,
    keys: Sequence[str],
    order: ScanOrder,
    before: Aggregators,
    after: Aggregators,
) -> DataFrame:
    if order.position_bits > 0 and has_skewed_key(table, keys):
        return _scan_blocks(table.rows, keys, order, before, after)
    return _scan_groups(
        table.rows, keys, [*order.leading, order.position], before, after
    )


def add_running_aggregates(
    table: DataFrame | MaterializedTable,
    keys: Sequence[str],
    order: ScanOrder,
    before: Aggregators | None = None,
    after: Aggregators | None = None,
) -> DataFrame:
    """Add per-key aggregates over the rows strictly before and strictly after each row.

    An aggregate over no rows is null. Positions must be unique within a key. A DataFrame is read
    twice and always split into blocks. Materialize inputs that are expensive to compute: they are
    then checked for skew and split only if some key is too large.
    """
    before, after = before or {}, after or {}
    agg_inputs = aggregator_inputs({**before, **after})
    if isinstance(table, MaterializedTable):
        table = table.derived(table.rows.select("*", *agg_inputs))
        return _scan_materialized(table, keys, order, before, after)
    return _scan_blocks(table.select("*", *agg_inputs), keys, order, before, after)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: ScanOrder, output_col: str
) -> DataFrame:
    """Add consecutive, zero-based row numbers per key that are deterministic across retries."""
    numbered = add_running_aggregates(df, keys, order, before={output_col: row_count()})
    return numbered.fillna(0, [output_col])


def aggregate_as_of(
    probes: DataFrame,
    at: Mapping[str, Column],
    facts: DataFrame,
    keys: Sequence[str],
    order: ScanOrder,
    below: Aggregators | None = None,
    onward: Aggregators | None = None,
) -> DataFrame:
    """Aggregate facts on either side of each probe position: an as-of join without row pairs.

    For each name in ``at``, a struct column of that name is added to ``probes``. It holds the
    ``below`` aggregates over the key's facts before that position and the ``onward`` aggregates
    over those at or after it. An aggregate over no facts is null. Any number of facts and probes
    may share a position.

    Only blocks that contain a probe need row-level facts. If those block keys are small enough to
    broadcast, all other blocks are reduced to totals and their rows are never shuffled.
    """
    below, onward = below or {}, onward or {}
    aggregators = {**below, **onward}
    position = order.position
    block_keys = [order.block, *keys]

    probe_table = materialize(
        probes.withColumns({f"_{name}": expr for name, expr in at.items()})
    )
    probe_positions = explode(array(*(f"_{name}" for name in at))).alias(position)
    probe_points = probe_table.rows.select(
        *keys, probe_positions, lit(True).alias("_asked")
    )
    probe_points = order.with_block(probe_points.dropna())
    facts = order.with_block(
        facts.select(*keys, position, *aggregator_inputs(aggregators))
    )

    combined = facts.withColumn("_n_facts", lit(1)).unionByName(
        probe_points, allowMissingColumns=True
    )
    block_stats = {"_asked": max_of("_asked"), "_n_facts": row_count()}
    block_totals = materialize(
        merge_by(combined, block_keys, {**aggregators, **block_stats})
    )
    seeds = _scan_materialized(
        block_totals, keys, order.of_blocks(), below, onward
    ).where("_asked")

    probed_blocks = block_totals.rows.where("_asked")
    if fits_broadcast(probed_blocks.select(block_keys)):
        facts = facts.join(
            broadcast(probed_blocks.select(block_keys)), block_keys, "left_semi"
        )
    if not probed_blocks.where(col("_n_facts") > MAX_WINDOW_ROWS).isEmpty():
        facts = merge_by(facts, [*block_keys, position], aggregators)
    # Probes sort before facts at the same position, so those facts count toward `onward`.
    timeline = (
        facts.unionByName(probe_points.distinct(), allowMissingColumns=True)
        .unionByName(seeds, allowMissingColumns=True)
        .withColumn("_is_fact", col("_asked").isNull())
    )
    aggregates = (
        _scan_groups(timeline, block_keys, [position, "_is_fact"], below, onward)
        .where(~col("_is_fact"))
        .select(*keys, position, *aggregators)
    )
    if len(at) > 1:
        aggregates = materialize(aggregates).rows

    result = probe_table.rows
    for name in at:
        position_key = col(position).alias(f"_{name}")
        lookup = aggregates.select(
            *keys, position_key, struct(*aggregators).alias(name)
        )
        result = result.join(lookup, [f"_{name}", *keys], "left")
    return result.select(*probes.columns, *at)
