"""An orderable single-value key for "latest delivery wins, larger count on a tie".

``max(struct(loaded_at, plays))`` expresses the rule directly, but Spark cannot keep
a struct in a hash-aggregation buffer and falls back to a sort-based aggregate, which
sorts every row.  Packing both into one DECIMAL(38,0) keeps the rule exact and lets
the aggregate run as a hash aggregate with map-side partial results:

    key = unix_micros(loaded_at) * 2^31 + plays        (0 < plays < 2^31)

Microseconds since 1970 need at most 17 digits, so the key fits in 38 digits for any
timestamp Spark can hold; the order of keys is the order of (loaded_at, plays).  A
missing timestamp ranks below every other one and comes back as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 2**31
_NO_TIME = -(2**62)
KEY_TYPE = "decimal(38,0)"


def latest_key(ts: Column, plays: Column) -> Column:
    """Packed (timestamp, plays) key; plays must be positive."""
    return F.coalesce(F.unix_micros(ts), F.lit(_NO_TIME)).cast(KEY_TYPE) * F.lit(_SHIFT).cast(KEY_TYPE) + plays.cast(KEY_TYPE)


def key_plays(key: Column) -> Column:
    return F.pmod(key, F.lit(_SHIFT).cast(KEY_TYPE)).cast("int")


def key_timestamp(key: Column) -> Column:
    shift = F.lit(_SHIFT).cast(KEY_TYPE)
    micros = ((key - F.pmod(key, shift)) / shift).cast("long")  # exact: the quotient has no fraction
    return F.timestamp_micros(F.nullif(micros, F.lit(_NO_TIME)))
