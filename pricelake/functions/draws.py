"""Repeatable pseudo-random draws.

A draw that depends only on a row's identity, and not on partitioning or
task order, gives the same value when a task is retried after an executor
is lost, and lets an independent engine recompute it with plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0
_TWO_POW_53 = 9007199254740992.0


def _as_column(key: str | Column) -> Column:
    return F.col(key) if isinstance(key, str) else key


def keyed_uniform(salt: str, *keys: str | Column) -> Column:
    """Uniform draw in [0, 1) from a salt and key columns.

    The first 8 hex digits of ``md5(salt|key1|key2...)`` divided by 2^32.
    Keys are rendered as text and null keys as the empty string (``concat_ws``
    would otherwise skip them and shift the remaining keys).
    """
    parts = [F.lit(salt)] + [F.coalesce(_as_column(k).cast("string"), F.lit("")) for k in keys]
    head = F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(_TWO_POW_32)


def hashed_uniform(seed: int, *columns: str | Column) -> Column:
    """Uniform draw in [0, 1) from a seeded 64-bit hash of column values.

    Used where rows carry no key: equal rows get equal draws, every other
    row an independent-looking one, whatever the partitioning or order.
    """
    digest = F.xxhash64(F.lit(seed), *[_as_column(c) for c in columns])
    return F.shiftrightunsigned(digest, 11).cast("double") / F.lit(_TWO_POW_53)
