"""Deterministic hash-based sampling. Values depend only on the keys and seed, so task retries reproduce them."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

_MANTISSA_BITS = 53

# The Poisson(1) tail probability beyond this value is below the resolution of a uniform sample.
_MAX_POISSON_VALUE = 18


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed value in [0, 1)."""
    bits = shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), *keys), 64 - _MANTISSA_BITS
    )
    return bits / float(2**_MANTISSA_BITS)


def uniform_to_poisson(sample: Column) -> Column:
    """Convert a ``hash_uniform`` sample to a Poisson(1) sample using the inverse CDF."""
    zero_probability, *cdf_thresholds = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_VALUE)
    )
    result = when(sample < zero_probability, 0)
    for k, threshold in enumerate(cdf_thresholds, start=1):
        result = result.when(sample < threshold, k)
    return result.otherwise(_MAX_POISSON_VALUE)
