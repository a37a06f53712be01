"""Column expressions that parse song/track mismatch log lines.

An entry reads::

    ERROR: <SONG_ID TRACK_ID> song artist  -  song title  !=  track artist  -  track title

Both ids have 18 characters; the separators carry two spaces on each side, so a lone
`` - `` inside a title stays in the title.  The accepted-matches diff prefixes entries
with ``'< '``.  Everything here is a native Spark expression (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY_PREFIX = "ERROR: <"
DIFF_PREFIX = "< "
SIDE_SEPARATOR = "  !=  "
FIELD_SEPARATOR = "  -  "
ID_LENGTH = 18
# 1-based positions within an entry: song id at 9, track id at 28, text from 48.
SONG_POS = len(ENTRY_PREFIX) + 1
TRACK_POS = SONG_POS + ID_LENGTH + 1
TEXT_POS = TRACK_POS + ID_LENGTH + 2
HEADER_PATTERN = r"(?s)^ERROR: <.{18} .{18}> "

FIELDS = ["song_id", "song_artist", "song_title", "track_id", "track_artist", "track_title"]


def occurrences(text: Column, literal: str) -> Column:
    """Non-overlapping occurrences of ``literal`` in ``text``."""
    removed = F.length(text) - F.length(F.replace(text, F.lit(literal), F.lit("")))
    return (removed / F.lit(len(literal))).cast("int")


def entry_text(entry: Column) -> Column:
    return entry.substr(F.lit(TEXT_POS), F.length(entry) + F.lit(1))


def is_well_formed(entry: Column) -> Column:
    """True when ``entry`` has the id header and exactly one field separator per side."""
    text = entry_text(entry)
    left = F.substring_index(text, SIDE_SEPARATOR, 1)
    right = F.substring_index(text, SIDE_SEPARATOR, -1)
    return (
        entry.rlike(HEADER_PATTERN)
        & (occurrences(text, SIDE_SEPARATOR) == 1)
        & (occurrences(left, FIELD_SEPARATOR) == 1)
        & (occurrences(right, FIELD_SEPARATOR) == 1)
    )


def entry_fields(entry: Column) -> list[Column]:
    """The six text fields of a well-formed entry, named as in ``FIELDS``."""
    text = entry_text(entry)
    left = F.substring_index(text, SIDE_SEPARATOR, 1)
    right = F.substring_index(text, SIDE_SEPARATOR, -1)
    return [
        entry.substr(SONG_POS, ID_LENGTH).alias("song_id"),
        F.substring_index(left, FIELD_SEPARATOR, 1).alias("song_artist"),
        F.substring_index(left, FIELD_SEPARATOR, -1).alias("song_title"),
        entry.substr(TRACK_POS, ID_LENGTH).alias("track_id"),
        F.substring_index(right, FIELD_SEPARATOR, 1).alias("track_artist"),
        F.substring_index(right, FIELD_SEPARATOR, -1).alias("track_title"),
    ]


def strip_diff_prefix(line: Column) -> Column:
    """The entry part of a ``'< '`` diff line, or null for any other line."""
    return F.when(line.startswith(DIFF_PREFIX), line.substr(F.lit(len(DIFF_PREFIX) + 1), F.length(line)))
