"""Deterministic pseudo-random draws keyed by row identity.

A draw depends only on the seed, a purpose label and the identity columns, so the
same rows get the same draws however the data is partitioned or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def uniform(seed: int, purpose: str, *identity: Column | str) -> Column:
    """A double uniform on [0, 1) from xxhash64 of (seed, purpose, identity...)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in identity]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))


def choice_index(seed: int, purpose: str, n: int, *identity: Column | str) -> Column:
    """An integer uniform on 0..n-1."""
    return F.least(F.floor(uniform(seed, purpose, *identity) * F.lit(n)), F.lit(n - 1)).cast("int")
