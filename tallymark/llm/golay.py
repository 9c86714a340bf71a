"""Fuzzy matching keys based on the perfect binary Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Its keys are
the indices of all codewords within distance 4, of which there are either one or six. Two words
within distance 2 always share a key: the codeword nearest to a word midway between them is within
distance 4 of both.
"""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, shiftright, transform

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
KEY_RADIUS = 4

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101


def nearby_codeword_indices(word: Column) -> Column:
    """Find the indices of codewords within ``KEY_RADIUS`` of a 23-bit word by syndrome decoding."""
    parity_table = [_syndrome(index << CHECK_BITS) for index in range(1 << INDEX_BITS)]
    corrections: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(KEY_RADIUS + 1):
        for error_bits in combinations(range(WORD_BITS), weight):
            error_pattern = sum(1 << bit for bit in error_bits)
            corrections[_syndrome(error_pattern)].append(error_pattern >> CHECK_BITS)

    index = shiftright(word, CHECK_BITS).cast("int")
    received_parity = word.bitwiseAND((1 << CHECK_BITS) - 1).cast("int")
    syndrome = _array_literal(parity_table, "int")[index].bitwiseXOR(received_parity)
    return transform(
        _array_literal(corrections, "array<int>")[syndrome],
        lambda c: index.bitwiseXOR(c),
    )


def _syndrome(word: int) -> int:
    while word.bit_length() > CHECK_BITS:
        word ^= GENERATOR << (word.bit_length() - GENERATOR.bit_length())
    return word


def _array_literal(values: list, element_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of thousands of literals."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
