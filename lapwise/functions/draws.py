"""Reproducible random draws from keyed hashes.

``rand(seed)`` depends on how rows are partitioned, so a re-run after a lost
executor or a different cluster size would draw differently. Hashing the
draw's identity (seed, purpose and the row's key) gives the same value
wherever and whenever the row is computed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform draw in (0, 1) fixed by the seed, the purpose and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)
    return (F.pmod(h, F.lit(4294967296)).cast("double") + F.lit(0.5)) / F.lit(_TWO_32)


def standard_normal(seed: int, purpose: str, *keys: Column) -> Column:
    """A standard normal draw by Box-Muller over two independent keyed uniforms."""
    u1 = uniform(seed, purpose + ":u1", *keys)
    u2 = uniform(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
