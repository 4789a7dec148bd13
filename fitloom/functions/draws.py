"""Deterministic random values derived from row keys.

Each value comes from a hash of the seed, stream name and row key. Unlike ``rand(seed)``, it is reproducible
regardless of row order, partitioning or task retries. Different stream names produce independent samples.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    decode,
    encode,
    exp,
    floor,
    lit,
    log1p,
    lpad,
    md5,
    pmod,
    reverse,
    shiftrightunsigned,
    sqrt,
    substring,
    unhex,
    xxhash64,
)

from fitloom.runtime.frames import ColumnOrName, column

DEFAULT_SEED = 42

Key = ColumnOrName | Sequence[ColumnOrName]


def random_bits(key: Key, stream: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudorandom 64-bit integer. Sort by it to randomise row order."""
    key_cols = [key] if isinstance(key, Column | str) else key
    return xxhash64(lit(f"{seed}/{stream}"), *map(column, key_cols))


def uniform(
    key: Key, stream: str, seed: int = DEFAULT_SEED, low: float = 0.0, high: float = 1.0
) -> Column:
    """Sample uniformly from ``[low, high)``."""
    scaled = shiftrightunsigned(random_bits(key, stream, seed), 11) * (
        (high - low) * 2.0**-53
    )
    return scaled + low if low else scaled


def integer(key: Key, stream: str, low, high, seed: int = DEFAULT_SEED) -> Column:
    """Sample an integer uniformly from ``[low, high)``. Either bound may be a column."""
    return pmod(random_bits(key, stream, seed), column(high) - column(low)) + column(
        low
    )


def exponential(
    key: Key, stream: str, seed: int = DEFAULT_SEED, mean: float = 1.0
) -> Column:
    """Sample from an exponential distribution with the given mean."""
    return log1p(-uniform(key, stream, seed)) * -mean


def normal(key: Key, stream: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(exponential(key, f"{stream}/radius", seed, mean=2.0))
    return radius * cos(uniform(key, f"{stream}/angle", seed, high=2 * math.pi))


def geometric(
    key: Key, stream: str, success_probability: float, seed: int = DEFAULT_SEED
) -> Column:
    """Sample the number of Bernoulli trials up to and including the first success."""
    return (
        floor(
            exponential(key, stream, seed, mean=-1 / math.log1p(-success_probability))
        )
        + 1
    )


def log_uniform(
    key: Key, stream: str, low: float, high: float, seed: int = DEFAULT_SEED
) -> Column:
    """Sample from a log-uniform distribution between ``low`` and ``high``."""
    return exp(uniform(key, stream, seed, high=math.log(high / low))) * low


def id_bucket(identifier: ColumnOrName) -> Column:
    """Return the ID's hash bucket (0-255): the last byte of the MD5 digest of its 8-byte little-endian encoding."""
    big_endian = unhex(lpad(F.hex(column(identifier).cast("long")), 16, "0"))
    # Latin-1 maps each byte to one character, which lets a string function reverse the bytes.
    little_endian = encode(reverse(decode(big_endian, "ISO-8859-1")), "ISO-8859-1")
    return F.ascii(decode(unhex(substring(md5(little_endian), 31, 2)), "ISO-8859-1"))


def is_test_id(identifier: ColumnOrName, test_ratio: float = 0.2) -> Column:
    """Check whether the ID belongs to the test set. The train/test assignment is stable as the table grows."""
    return id_bucket(identifier) < 256 * test_ratio
