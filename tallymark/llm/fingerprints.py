"""Document fingerprints using b-bit one-permutation MinHash, with built-in expressions only.

Each shingle is hashed once. The hash's leading bits select a bin, which keeps its minimum hash
(Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017), and
only the low-order bits of each bin are stored (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_min,
    array_position,
    bit_count,
    coalesce,
    concat,
    conv,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymark.llm.expressions import let, shingle_hashes, words

DIRECT_PROBES = 12
PACK_BITS = 32
PACK_DIGITS = PACK_BITS // 4


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Computes and compares fingerprints of ``bins * bits / 4`` hex digits without a shuffle.

    Case and whitespace are normalised. A text with fewer than ``shingle_words`` words is treated
    as a single shingle. Null, empty and blank texts all get the all-zero fingerprint, so they match
    each other exactly and are dissimilar to other texts.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins < PACK_BITS or self.bins.bit_count() != 1:
            raise ValueError(f"bins must be a power of two, at least {PACK_BITS}")
        if self.bits < 1 or PACK_BITS % self.bits:
            raise ValueError(f"bits must divide {PACK_BITS}")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as a lowercase hex string."""
        zero_fingerprint = "0" * (self.bins * self.bits // 4)
        return let(
            shingle_hashes(words(lower(text)), self.shingle_words),
            lambda hashes: when(size(hashes) == 0, zero_fingerprint).otherwise(
                let(let(self._minima(hashes), self._densified), self._packed)
            ),
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        The stored bits of different minima collide with probability ``2 ** -bits``, so the fraction
        of matching bins is corrected for that bias. Returns null if either fingerprint is null.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, PACK_BITS, self.bits))

        def count_mismatches(xor_block: Column) -> Column:
            folded = xor_block
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftright(xor_block, shift))
            return bit_count(folded.bitwiseAND(low_bit_mask))

        xor_blocks = zip_with(
            self._unpacked(left), self._unpacked(right), lambda a, b: a.bitwiseXOR(b)
        )
        n_mismatches = aggregate(
            xor_blocks, lit(0), lambda acc, x: acc + count_mismatches(x)
        )
        collision_prob = 2.0**-self.bits
        estimate = (1 - n_mismatches / self.bins - collision_prob) / (
            1 - collision_prob
        )
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    @property
    def _value_bits(self) -> int:
        return 64 - (self.bins.bit_length() - 1)

    @property
    def _packs(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // PACK_BITS - 1))

    def _bin_of(self, value: Column) -> Column:
        return shiftright(value, self._value_bits)

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        Each bin's largest possible value is added as a sentinel, so a single sort covers all
        bins, and a bin is empty if its first value is the sentinel.
        """
        max_value = (1 << self._value_bits) - 1
        bin_ids = sequence(lit(-self.bins // 2).cast("long"), lit(self.bins // 2 - 1))
        sentinels = transform(
            bin_ids, lambda n: shiftleft(n, self._value_bits).bitwiseOR(max_value)
        )
        minima = let(
            sort_array(concat(hashes, sentinels)),
            lambda ordered: F.filter(
                ordered,
                lambda value, i: (i == 0)
                | (self._bin_of(value) != self._bin_of(ordered[i - 1])),
            ),
        )
        return transform(
            minima, lambda value: when(value.bitwiseAND(max_value) != max_value, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its pseudorandom probe sequence.

        A sequence is ``DIRECT_PROBES`` hashed bin indices followed by all bins in hash order, so
        probing always terminates. The copied value is rehashed with the target bin's index;
        otherwise a single low-bit collision would be repeated in every bin that copies it.
        """

        def fill_bin(bin_index: Column, non_empty: Column) -> Column:
            probes = [
                minima[F.hash(bin_index, lit(attempt)).bitwiseAND(self.bins - 1)]
                for attempt in range(DIRECT_PROBES)
            ]
            sort_keys = transform(
                non_empty, lambda value: xxhash64(bin_index, self._bin_of(value))
            )
            fallback = let(
                sort_keys,
                lambda keys: non_empty[array_position(keys, array_min(keys)) - 1],
            )
            return xxhash64(coalesce(*probes, fallback), bin_index)

        return let(
            array_compact(minima),
            lambda non_empty: transform(
                minima,
                lambda value, bin_index: coalesce(
                    value, fill_bin(bin_index, non_empty)
                ),
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_block = PACK_BITS // self.bits
        mask = (1 << self.bits) - 1

        def encode_block(block_index: Column) -> Column:
            block = aggregate(
                F.slice(values, block_index * bins_per_block + 1, bins_per_block),
                lit(0).cast("long"),
                lambda acc, value: shiftleft(acc, self.bits) + value.bitwiseAND(mask),
            )
            return lpad(F.hex(block), PACK_DIGITS, "0")

        return lower(array_join(transform(self._packs, encode_block), ""))

    def _unpacked(self, fingerprint: Column) -> Column:
        def decode_block(hex_string: Column, block_index: Column) -> Column:
            block_hex = substring(
                hex_string, block_index * PACK_DIGITS + 1, PACK_DIGITS
            )
            return conv(block_hex, 16, 10).cast("long")

        return let(
            fingerprint,
            lambda fp: transform(self._packs, lambda i: decode_block(fp, i)),
        )
