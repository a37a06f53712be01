"""Ids in fewer bytes while rows are shuffled and stored.

Listener ids are usually digests written as hexadecimal text, which takes two bytes for each of
the digest.  ``compact_id`` packs such text and leaves any other as it is, behind a first byte
that tells which; equal ids stay equal and distinct ones distinct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PACKED, _PLAIN = bytearray(b"\0"), bytearray(b"\1")


def compact_id(text: Column) -> Column:
    """The id as binary; null for null."""
    return F.when(text.rlike(r"\A([0-9a-f]{2})+\z"), F.concat(F.lit(_PACKED), F.unhex(text))).otherwise(F.concat(F.lit(_PLAIN), text.cast("binary")))


def original_id(compact: Column) -> Column:
    """The text that ``compact_id`` was given."""
    rest = F.substr(compact, F.lit(2))
    return F.when(F.substring(compact, 1, 1) == F.lit(_PACKED), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
