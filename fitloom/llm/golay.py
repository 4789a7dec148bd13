"""Fuzzy hashing of 23-bit words with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

This is a perfect code: every word is within Hamming distance 3 of exactly one of the 4,096 codewords. A word's hash
keys are the indices of the codewords that it and its 23 one-bit neighbors decode to, giving one or six distinct keys.
Two words within Hamming distance 2 share a neighbor, and therefore a key.
"""

import json
from functools import cache, reduce
from itertools import combinations
from operator import xor

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, from_json, get, lit, shiftright, transform

from fitloom.functions.arrays import bind

LENGTH, CHECK_BITS, CORRECTED_BITS = 23, 11, 3
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def _syndrome(word: int) -> int:
    for bit in reversed(range(CHECK_BITS, LENGTH)):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _index_corrections() -> str:
    """Build a JSON lookup table from syndrome to the XOR masks that map 12 message bits to nearby codeword indices."""
    bit_masks = [1 << bit for bit in range(LENGTH)]
    error_patterns = (
        reduce(xor, subset, 0)
        for n in range(CORRECTED_BITS + 1)
        for subset in combinations(bit_masks, n)
    )
    syndrome_table = {_syndrome(pattern): pattern for pattern in error_patterns}
    flips = [(flip, _syndrome(flip)) for flip in [0, *bit_masks]]
    return json.dumps(
        [
            sorted(
                {
                    (flip ^ syndrome_table[syndrome ^ flip_syndrome]) >> CHECK_BITS
                    for flip, flip_syndrome in flips
                }
            )
            for syndrome in range(1 << CHECK_BITS)
        ]
    )


def nearby_codewords(word: Column) -> Column:
    """Return the 12-bit indices of the codewords within Hamming distance 4 of ``word`` (at most 23 bits)."""
    masks = [
        sum((_syndrome(1 << bit) >> check & 1) << bit for bit in range(LENGTH))
        for check in range(CHECK_BITS)
    ]
    corrections = from_json(lit(_index_corrections()), "array<array<int>>")

    def decode(bits: Column) -> Column:
        syndrome = sum(
            bit_count(bits.bitwiseAND(mask)) % 2 * (1 << check)
            for check, mask in enumerate(masks)
        )
        return transform(
            get(corrections, syndrome),
            lambda flips: shiftright(bits, CHECK_BITS).bitwiseXOR(flips),
        )

    return bind(word, decode)
