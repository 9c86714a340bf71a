"""Summary tables maintained incrementally from a stream.

Each micro-batch is aggregated and merged into a stored table. All merges are associative and
commutative, so the table does not depend on micro-batch boundaries or order. No watermark is
needed: late records are never dropped, open windows are never delayed, and executors keep no state.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, hll_sketch_estimate, struct
from pyspark.sql.streaming import StreamingQuery

from tallymark.functions.clock import (
    batch_id,
    interval_index,
    interval_start,
    minute_start,
)
from tallymark.functions.text import decode_text, key_text, value_text
from tallymark.operators import Transform, activity, sketches
from tallymark.operators.folds import (
    Aggregators,
    aggregator_inputs,
    max_of,
    lowest,
    merge_by,
    row_count,
)
from tallymark.schemas import PARTITION, GROUP_PARTITION_COLUMNS
from tallymark.sources.stream_tables import MergedTable, append_micro_batch
from tallymark.storage import Folder, create_empty_df
from tallymark.streaming.runner import start_foreach_batch


def _unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Summary:
    """Defines how a summary is computed from a stream.

    ``project`` runs on the stream, ``reduce`` converts a projected micro-batch to the stored
    table's schema, ``merge`` combines such rows, and ``report`` derives the result from the table.
    """

    project: Transform
    merge: Transform
    reduce: Transform = _unchanged
    report: Transform = _unchanged
    partition_by: Sequence[str] = ()

    def reporting(self, report: Transform) -> Summary:
        return replace(self, report=report)


class SummaryJob:
    """Maintains a summary of a stream in ``output``, resuming from its checkpoint on restart.

    If ``on_change`` is set, all result rows that a micro-batch inserts or updates are appended to
    the ``changes`` table and then passed to the callback.
    """

    def __init__(
        self,
        stream: DataFrame,
        summary: Summary,
        output: Folder,
        on_change: Callable[[DataFrame], None] | None = None,
    ) -> None:
        self._rows = summary.project(stream)
        self._summary = summary
        self._on_change = on_change
        self._checkpoint = output / "checkpoint"
        self._changes = output / "changes"
        schema = summary.reduce(create_empty_df(output.spark, self._rows.schema)).schema
        self.table = MergedTable(
            output / "table", schema, summary.merge, summary.partition_by
        )

    def _update(self, rows: DataFrame, micro_batch_id: int) -> None:
        self.table.upsert(micro_batch_id, self._summary.reduce(rows))
        if self._on_change:
            previous_result = self._summary.report(
                self.table.read(before=micro_batch_id)
            )
            changed_rows = self.result().subtract(previous_result)
            self._on_change(
                append_micro_batch(self._changes, micro_batch_id, changed_rows)
            )

    def start(self, trigger_seconds: int | None = None) -> StreamingQuery:
        return start_foreach_batch(
            self._rows, self._update, self._checkpoint, trigger_seconds
        )

    def result(self) -> DataFrame:
        """Return the result over all data processed so far."""
        return self._summary.report(self.table.read())

    def run(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()


def folded(
    keys: Sequence[Column | str], folds: Aggregators, prepare: Transform = _unchanged
) -> Summary:
    """Build a summary with one row per key and one column per aggregator in ``folds``."""

    def merge(rows: DataFrame) -> DataFrame:
        return merge_by(
            rows, [name for name in rows.columns if name not in folds], folds
        )

    return Summary(
        lambda rows: prepare(rows).select(*keys, *aggregator_inputs(folds)), merge
    )


def _not_null_filter(column: str) -> Transform:
    return lambda rows: rows.where(col(column).isNotNull())


def _arrival_range_aggregates() -> Aggregators:
    return {"first_arrival": lowest("arrived_at"), "last_arrival": max_of("arrived_at")}


def partition_totals() -> Summary:
    """Track each partition's record count and its first and last processed offset."""
    offset_aggs = {
        "first_offset": lowest("record_offset"),
        "last_offset": max_of("record_offset"),
    }
    return folded(PARTITION, {"n_records": row_count(), **offset_aggs})


def reader_positions() -> Summary:
    """Track each consumer group's resume offsets from streamed ledger rows; they never decrease."""
    offset_aggs = {
        "replay_offset": max_of("from_offset"),
        "next_offset": max_of("end_offset"),
    }
    return folded(
        GROUP_PARTITION_COLUMNS,
        {**offset_aggs, "n_rows": row_count()},
        _not_null_filter("group_id"),
    )


def value_totals(batch_seconds: int = 5) -> Summary:
    """Track all-time counts per topic and value, with the first and last batch containing it."""
    batch_id_col = batch_id(batch_seconds)
    aggregators = {
        "n": row_count(),
        "first_batch": lowest(batch_id_col),
        "last_batch": max_of(batch_id_col),
    }
    return folded(["topic", value_text()], aggregators)


def sliding_counts(window_seconds: int = 60, slide_seconds: int = 15) -> Summary:
    """Count values in sliding windows. The table stores counts for the panes they share."""
    pane_start = interval_start(math.gcd(window_seconds, slide_seconds)).alias(
        "pane_start"
    )
    return folded([pane_start, value_text()], {"n": row_count()}).reporting(
        lambda pane_counts: activity.sliding_window_counts(
            pane_counts, window_seconds, slide_seconds
        )
    )


def trends(history_minutes: int = 5, min_count: int = 5, factor: int = 3) -> Summary:
    """Detect spikes in per-minute counts. The table stores counts per topic, minute and value."""
    return folded(
        ["topic", minute_start(), value_text()], {"n": row_count()}
    ).reporting(
        lambda minute_counts: activity.find_trending_values(
            minute_counts, history_minutes, min_count, factor
        )
    )


def sessions(gap_seconds: int = 60) -> Summary:
    """Sessionize records by key. The table stores activity per key and ``gap_seconds`` interval."""
    keys = ["topic", key_text(), interval_index(gap_seconds).alias("interval")]
    spec = folded(
        keys,
        {**_arrival_range_aggregates(), "n_records": row_count()},
        _not_null_filter("record_key"),
    )
    return spec.reporting(lambda table: activity.sessionize(table, gap_seconds))


def silences(min_seconds: int = 300) -> Summary:
    """Find each partition's idle periods. The table stores activity per ``min_seconds`` interval."""
    keys = [*PARTITION, interval_index(min_seconds).alias("interval")]
    spec = folded(
        keys, {**_arrival_range_aggregates(), "last_offset": max_of("record_offset")}
    )
    return spec.reporting(lambda table: activity.find_idle_periods(table, min_seconds))


def latest_values() -> Summary:
    """Track each key's latest value. Tombstones are kept so late records cannot undo a delete."""
    version = struct(
        coalesce("record_ts", "arrived_at").alias("updated_at"),
        "arrived_at",
        "partition_id",
        "record_offset",
        value_text(),
    )

    def drop_tombstones(table: DataFrame) -> DataFrame:
        values = table.select(
            "topic", "key_text", "newest.value_text", "newest.updated_at"
        )
        return values.where(col("value_text").isNotNull())

    spec = folded(
        ["topic", key_text()],
        {"newest": max_of(version)},
        _not_null_filter("record_key"),
    )
    return spec.reporting(drop_tombstones)


def distinct_values() -> Summary:
    """Estimate distinct values per topic and minute. The table stores HyperLogLog sketches."""
    estimate = hll_sketch_estimate("sketch").alias("n_values")
    return Summary(
        project=lambda records: sketches.hash_items(
            records, decode_text("record_value")
        ),
        reduce=sketches.minute_sketches,
        merge=sketches.merge_minute_sketches,
        report=lambda table: table.select(
            *sketches.TOPIC_MINUTE_COLUMNS, "n_records", estimate
        ),
    )


def frequent_values(share: float = 0.01) -> Summary:
    """Find heavy hitters by their ``share`` of a topic, storing a fixed number of counters."""
    return Summary(
        project=lambda records: records.select("topic", value_text()),
        reduce=partial(sketches.frequent_value_summary, share=share),
        merge=partial(sketches.merge_frequent_values, share=share),
        report=partial(sketches.frequent_values, share=share),
    )


# Registry of summary factories for record streams, keyed by function name.
MONITORS: dict[str, Callable[..., Summary]] = {
    monitor.__name__: monitor
    for monitor in (
        partition_totals,
        value_totals,
        sliding_counts,
        trends,
        sessions,
        silences,
        latest_values,
        distinct_values,
        frequent_values,
    )
}
