"""Reproducible pseudo-random numbers from a key.

``unit_hash(key, salt)`` maps a key to [0, 1) from the first eight hex digits
of ``md5(salt || key)``. It depends only on the key and the salt, never on
partitioning or row order, so samples and splits built on it are the same
however the input is laid out, and every copy of a key falls the same way.
Each use takes its own salt so that, for example, the training sample is
independent of the train/test split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = 4294967296.0
_TWO_TO_53 = 9007199254740992.0


def unit_hash(key: Column | str, salt: str) -> Column:
    """A number in [0, 1) fixed by ``key`` and ``salt``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head / F.lit(_TWO_TO_32)


def row_uniform(salt: str, *columns: Column | str) -> Column:
    """A number in [0, 1) fixed by the row's values and ``salt`` (64-bit hash)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    bits = F.xxhash64(F.lit(salt), *cols)
    return F.pmod(bits, F.lit(9007199254740992)).cast("double") / F.lit(_TWO_TO_53)
