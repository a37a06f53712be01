"""Portable, partition-independent pseudo-random numbers.

``uniform(purpose, *keys)`` is the first 8 hex digits of
``md5('<seed>|<purpose>|<key1>|...')`` read as an unsigned 32-bit integer and divided
by 2**32.  It depends only on the row's keys, so splits and samples do not change
with partitioning, retries or engine, and the same number can be computed in SQL
(``('0x' || substr(md5(...), 1, 8))::BIGINT / 4294967296`` in DuckDB).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 99
TWO_POW_32 = 4294967296.0


def _as_col(k) -> Column:
    return k if isinstance(k, Column) else F.col(k)


def uniform(purpose: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """Uniform number in [0, 1) derived from ``seed``, ``purpose`` and key columns.

    Keys may be column names, Columns or literals wrapped in ``F.lit``.  Keys must be
    non-null; ``concat_ws`` would silently skip a null and shift the text.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[_as_col(k).cast("string") for k in keys])
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def uniform_sql(purpose: str, *key_sql: str, seed: int = DEFAULT_SEED) -> str:
    """The same number as a DuckDB SQL expression, for oracle queries."""
    parts = " || '|' || ".join([f"'{seed}'", f"'{purpose}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql])
    return f"(('0x' || substr(md5({parts}), 1, 8))::BIGINT / 4294967296.0)"
