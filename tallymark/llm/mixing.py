"""Mix sources to target weights on a low-discrepancy schedule, using only built-in expressions.

1. Each source's documents are shuffled and concatenated, for as many epochs as its target needs.
   That stream is split into blocks with a fixed word count.
2. Slot ``i`` of the mix maps to the ``i``-th van der Corput point, and is assigned to the source
   whose cumulative weight interval contains that point.
3. The slots of each source are ranked, and the slot of rank ``r`` is joined to its block ``r``.

Every prefix of the mix approximates the target proportions, and the full mix matches them to the
word. Only ids and sizes are shuffled. The only single-partition table has one row per source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallymark.llm.expressions import positions, words
from tallymark.llm.selection import row_key, replicate_documents
from tallymark.llm.skew import skew_aware_lookup, with_prefix_sum
from tallymark.storage import materialize

WeightFunction = Callable[[Column], Column]
"""Maps a source name to its weight. Evaluated on a table with one row per source."""

MIN_SLOTS = 1 << 12
CELL_BITS = 12


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Look up weights by source name. The key ``None`` matches documents with a null source."""

    def get_weight(source: Column) -> Column:
        cases = [when(source.eqNullSafe(name), float(w)) for name, w in weights.items()]
        return coalesce(*cases, lit(default))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def get_weight(source: Column) -> Column:
        index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(w) for w in cycle])[index % len(cycle)]

    return get_weight


@dataclass(frozen=True)
class Mixture:
    """A planned mix of ``docs``.

    ``sources`` has the columns ``source``, ``source_size``, ``weight`` and ``target``. ``pieces``
    is the mix itself, to be read in ``slot`` and ``slot_offset`` order: each row selects
    ``n_words`` words of document ``key.id``, starting at ``first_word``, in pass ``epoch`` over its
    source. Slot numbers are not contiguous, and only the last block of a source may be partial.
    """

    docs: DataFrame
    key: Column
    sources: DataFrame
    laid_out: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words taken from each input row.

        The columns are ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.
        """
        taken_df = self.pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
        usage_df = self.laid_out.join(taken_df, "row_id", "left").fillna(0, "taken")
        return usage_df.select(
            "key", "source", "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each replicated as many times as it appears in the mix.

        Documents are never truncated. The one that crosses a source's target is included if at
        least half of it is taken.
        """
        copies = F.round(try_divide("taken", "size")).cast("long")
        return replicate_documents(
            self.docs, self.key, self.usage().select("key", copies.alias("copies"))
        )


def plan_mixture(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Plan a mix with a word budget of ``budget_share`` times the corpus word count.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources. Sources without a positive
    weight and documents without words are excluded. Null is treated as a regular source, and
    duplicate rows as separate documents. The block size is reduced if the mix would have fewer
    than ``MIN_SLOTS`` slots. The result is deterministic for the same rows and ``seed``, regardless
    of partitioning.
    """
    if budget_share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the budget must not be negative, and epochs and blocks must be positive"
        )
    key = row_key(id_col, source_col, text_col)
    doc_sizes = materialize(
        docs.select(
            key.alias("key"),
            struct(col(source_col).alias("name")).alias("origin"),
            size(words(col(text_col))).cast("long").alias("size"),
        )
    ).rows
    sources = materialize(
        _allocate_budget(doc_sizes, weights, budget_share, max_epochs)
    ).rows
    shuffled = with_prefix_sum(
        doc_sizes,
        "start",
        col("size"),
        col("origin"),
        xxhash64(lit(seed), "key"),
        ties=[col("key")],
    )
    with_row_ids = materialize(
        shuffled.withColumn("row_id", monotonically_increasing_id())
    ).rows
    doc_offsets = skew_aware_lookup(with_row_ids, sources, ["origin"], "n_documents")

    budget = sources.agg(F.sum("quota")).first()[0] or 0
    block = max(1, min(block_words, budget // MIN_SLOTS))
    pieces = _split_into_blocks(doc_offsets, block).join(
        _schedule_blocks(sources, block), ["origin", "block"]
    )
    summary = sources.select("source", "source_size", "weight", "target")
    return Mixture(docs, key, summary, doc_offsets, pieces.drop("origin", "block"))


def _allocate_budget(
    doc_sizes: DataFrame, weights: WeightFunction, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget across sources by water-filling.

    Sources saturate in order of their cap-to-weight ratio. Each source gives a candidate level
    (words per unit of weight), assuming all preceding sources are saturated. The actual level is
    the maximum of these candidates.
    """
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_documents"))
        .withColumn("source", col("origin.name"))
        .withColumn("weight", greatest(weights(col("source")).cast("double"), lit(0.0)))
    )
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    saturation_order = Window.orderBy(try_divide(cap, weight), "source")
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(all_rows) * budget_share - _window_sum(
        cap, preceding_rows
    )
    remaining_weight = F.sum(weight).over(all_rows) - _window_sum(
        weight, preceding_rows
    )
    levels = sources.withColumn("level", try_divide(remaining_words, remaining_weight))
    target = least(cap.cast("double"), F.max("level").over(all_rows) * weight)
    with_target = levels.withColumn("target", target).drop("level")
    return with_target.withColumn("quota", F.round("target").cast("long"))


def _split_into_blocks(doc_offsets: DataFrame, block: int) -> DataFrame:
    """Split each source's document stream into blocks of ``block`` words, up to its quota."""
    within_quota = doc_offsets.where((col("size") > 0) & (col("start") < col("quota")))
    n_epochs = _ceil_div(col("quota") - col("start"), col("source_size"))
    doc_epochs = within_quota.withColumn(
        "epoch", explode(positions(n_epochs.cast("int")))
    )
    start = col("start") + col("epoch") * col("source_size")
    end = least(start + col("size"), col("quota"))
    block_ids = sequence(_int_div(start, lit(block)), _int_div(end - 1, lit(block)))
    block_start = col("block") * block
    piece_start = greatest(start, block_start)
    return doc_epochs.withColumn("block", explode(block_ids)).select(
        "origin",
        "block",
        "source",
        "row_id",
        "key",
        "epoch",
        (piece_start - start).alias("first_word"),
        (least(end, block_start + block) - piece_start).alias("n_words"),
        (piece_start - block_start).alias("slot_offset"),
    )


def _schedule_blocks(sources: DataFrame, block: int) -> DataFrame:
    """Assign one slot to each block, returning ``origin``, ``slot`` and the slot's rank ``block``.

    Scaled by 2^n, the first 2^n van der Corput points are a permutation of the integers below 2^n.
    With weights measured in blocks, an interval of length k therefore contains exactly k points.
    """
    source_blocks = _ceil_div(col("quota"), lit(block))
    high = F.sum(source_blocks).over(Window.orderBy("source"))
    intervals = sources.where(col("quota") > 0).select(
        "origin", (high - source_blocks).alias("low"), high.alias("high")
    )
    n_blocks = sources.agg(F.sum(source_blocks)).first()[0] or 0
    bits = max(n_blocks - 1, 1).bit_length()

    # Bin the unit interval into equal-width cells to turn the range join into an equi-join.
    shift = max(bits - CELL_BITS, 0)
    cells = sequence(shiftright("low", shift), shiftright(col("high") - 1, shift))
    point = _van_der_corput(col("id"), bits)
    points = sources.sparkSession.range(1 << bits).select(
        col("id").alias("slot"),
        point.alias("point"),
        shiftright(point, shift).alias("cell"),
    )
    slots = (
        points.join(intervals.withColumn("cell", explode(cells)), "cell")
        .where((col("point") >= col("low")) & (col("point") < col("high")))
        .select("origin", "slot")
    )
    sort_key = shiftleft("slot", 63 - bits)
    return with_prefix_sum(slots, "block", lit(1), col("origin"), sort_key)


def _van_der_corput(index: Column, bits: int) -> Column:
    """Return the base-2 van der Corput point times ``2 ** bits``, i.e. the bit-reversed index."""
    return sum(
        shiftleft(shiftright(index, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )


def _window_sum(value: Column, window) -> Column:
    return coalesce(F.sum(value).over(window), lit(0))


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _int_div(dividend + divisor - 1, divisor)
