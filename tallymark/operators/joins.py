"""Skew-resistant joins for logs where one partition may hold most of the records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tallymark.schemas import PARTITION
from tallymark.storage import MaterializedTable, materialize

# Keys with at least HOT_KEY_FRACTION of the rows are salted across NUM_SALTS tasks.
HOT_KEY_FRACTION = 0.002
NUM_SALTS = 128

# Range joins use bins of 2**6 offsets. Bins at each coarser scale are 2**5 times wider.
BIN_BITS = 6
SCALE_BITS = 5


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching all hot keys and at most ``1 / HOT_KEY_FRACTION`` key hashes."""
    if df.isStreaming:
        return lit(True)
    # Equal numbers of different types hash differently, so cast both sides to the same types.
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    return key_hash.isin(
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_FRACTION).first()[0]
    )


def join_side_table(
    df: DataFrame,
    side_table: MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a large table or a stream to a side table; ``how`` is inner, left, semi or anti.

    The side table is broadcast only if its measured size allows. Otherwise both sides are shuffled,
    with hot keys salted by the ``spread_by`` column and their side table rows replicated per salt.
    A stream cannot be scanned in advance, so its hot keys are estimated from ``like``, a
    representative static DataFrame. Without ``like``, all of a stream's keys are treated as hot.
    """
    if side_table.fits_broadcast:
        return df.join(broadcast(side_table.rows), list(keys), how)
    # Force a sort-merge join: Spark estimates from the compressed size and might still broadcast.
    if spread_by is None:
        return df.join(side_table.rows.hint("merge"), list(keys), how)
    n_salts = when(
        _is_hot_key(df if like is None else like, keys), NUM_SALTS
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated = side_table.rows.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_on_partition(
    records: DataFrame,
    side_table: MaterializedTable,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join records to a table that is keyed by topic and partition."""
    return join_side_table(
        records, side_table, PARTITION, how, spread_by="record_offset", like=like
    )


def _scaled_bin(bin_col: str) -> Column:
    return call_function("shiftright", col(bin_col), col("_scale"))


def _explode_occupied_bins(ranges: DataFrame, occupied_bins: DataFrame) -> DataFrame:
    """Explode each range into one row per overlapping bin that contains records.

    A range may span billions of unused offsets, so it is indexed at the scale where it covers at
    most a few dozen coarse bins. Each occupied bin probes that index once per scale in use.
    """
    width_bits = length(F.bin(col("_last") - col("_first")))
    ranges = materialize(
        ranges.select(
            "*",
            shiftright("from_offset", BIN_BITS).alias("_first"),
            shiftright(col("end_offset") - 1, BIN_BITS).alias("_last"),
        ).withColumn("_scale", width_bits - 1 - (width_bits - 1) % SCALE_BITS)
    ).rows
    # Safe to collect: 64-bit offsets allow at most twelve scales.
    scales = ranges.agg(collect_set("_scale")).first()[0] or [0]
    indexed_ranges = ranges.withColumn(
        "_slot", explode(sequence(_scaled_bin("_first"), _scaled_bin("_last")))
    )
    probes = occupied_bins.withColumn("_scale", explode(lit(scales))).withColumn(
        "_slot", _scaled_bin("_cell")
    )
    return (
        probes.join(indexed_ranges.hint("merge"), [*PARTITION, "_scale", "_slot"])
        .where(col("_cell").between(col("_first"), col("_last")))
        .drop("_scale", "_slot", "_first", "_last")
    )


def join_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each record to its partition's ``[from_offset, end_offset)`` ranges that contain it.

    The join key is a narrow offset bin, which avoids skew and means a record is compared only
    with the ranges that overlap its bin.
    """
    records = records.withColumn("_cell", shiftright("record_offset", BIN_BITS))
    join_keys = [*PARTITION, "_cell"]
    ranges = ranges.where(col("from_offset") < col("end_offset"))
    binned_ranges = materialize(
        _explode_occupied_bins(ranges, records.select(join_keys).distinct())
    )
    offset = col("record_offset")
    return (
        join_side_table(records, binned_ranges, join_keys)
        .where((offset >= col("from_offset")) & (offset < col("end_offset")))
        .drop("_cell")
    )
