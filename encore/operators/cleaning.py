"""Validation, de-duplication and blocklist cleaning of listening interactions.

Pipeline: raw triplets -> valid rows (invalid ones quarantined with a reason) ->
current interactions (one row per listener and song, latest delivery wins) ->
clean interactions (songs with an unresolved song/track mismatch removed).

Scale notes
* The latest-row pick is a single hash ``groupBy`` taking the max of a packed
  (loaded_at, plays) key (see ``encore.functions.latest``); Spark pre-aggregates it
  map-side, so exact re-deliveries and a hot listener cost no more than their
  distinct pairs in the shuffle.
* The blocklist is small relative to interactions (one entry per ~20 catalogue songs)
  but it still grows with the catalogue, so no broadcast is forced: adaptive execution
  broadcasts it when its measured size is under the threshold and otherwise runs a
  shuffle anti-join with skew splitting on hot songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import logparse
from encore.functions.compact import compact_id, original_id
from encore.functions.latest import key_plays, key_timestamp, latest_key

INVALID_REASONS = ("null_user", "null_song", "null_plays", "non_positive_plays")


def invalid_reason(df: DataFrame) -> F.Column:
    """The first failed check for a triplet row, or null when the row is valid."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("song_id").isNull(), F.lit("null_song"))
        .when(F.col("plays").isNull(), F.lit("null_plays"))
        .when(F.col("plays") <= 0, F.lit("non_positive_plays"))
    )


def is_valid() -> F.Column:
    return F.col("user_id").isNotNull() & F.col("song_id").isNotNull() & (F.col("plays") > 0)


def valid_triplets(triplets: DataFrame) -> DataFrame:
    """Rows with a listener, a song and a positive play count."""
    return triplets.where(is_valid())


def quarantined_triplets(triplets: DataFrame) -> DataFrame:
    """Invalid rows with the first failing check, repeats kept."""
    return triplets.withColumn("reason", invalid_reason(triplets)).where(F.col("reason").isNotNull())


def with_compact_users(df: DataFrame) -> DataFrame:
    """``user_id`` in a binary form of fewer bytes (see ``encore.functions.compact``)."""
    return df.withColumn("user_id", compact_id(F.col("user_id")))


def with_original_users(df: DataFrame) -> DataFrame:
    return df.withColumn("user_id", original_id(F.col("user_id")))


def current_interactions(valid: DataFrame) -> DataFrame:
    """One row per (user_id, song_id): the latest delivery, larger plays on a tie.

    ``versions`` counts the valid rows delivered for the pair, repeats included.
    """
    return with_original_users(latest_deliveries(with_compact_users(valid)))


def latest_deliveries(valid: DataFrame) -> DataFrame:
    """``current_interactions`` for listener ids of any type."""
    latest = valid.groupBy("user_id", "song_id").agg(
        F.max(latest_key(F.col("loaded_at"), F.col("plays"))).alias("_latest"), F.count(F.lit(1)).alias("versions")
    )
    return latest.select(
        "user_id",
        "song_id",
        key_plays(F.col("_latest")).alias("plays"),
        key_timestamp(F.col("_latest")).alias("loaded_at"),
        "versions",
    )


def parse_mismatch_lines(lines: DataFrame) -> DataFrame:
    """Distinct well-formed entries of the mismatch log as six text fields."""
    line = F.col("line")
    return lines.where(logparse.is_well_formed(line)).select(*logparse.entry_fields(line)).distinct()


def parse_accepted_lines(lines: DataFrame) -> DataFrame:
    """Distinct well-formed ``'< '`` entries of the accepted-matches diff."""
    entry = logparse.strip_diff_prefix(F.col("line"))
    return (
        lines.select(entry.alias("entry"))
        .where(F.col("entry").isNotNull() & logparse.is_well_formed(F.col("entry")))
        .select(*logparse.entry_fields(F.col("entry")))
        .distinct()
    )


def malformed_lines(mismatch_lines: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Lines that start like entries but do not parse, tagged with their source."""
    m_line = F.col("line")
    bad_mismatch = mismatch_lines.where(
        m_line.startswith(logparse.ENTRY_PREFIX) & ~logparse.is_well_formed(m_line)
    ).select(F.lit("mismatch").alias("source"), "line_no", "line")
    entry = logparse.strip_diff_prefix(F.col("line"))
    bad_accepted = accepted_lines.where(
        F.col("line").startswith(logparse.DIFF_PREFIX + logparse.ENTRY_PREFIX) & ~logparse.is_well_formed(entry)
    ).select(F.lit("accepted").alias("source"), "line_no", "line")
    return bad_mismatch.unionByName(bad_accepted)


def unresolved_mismatches(mismatches: DataFrame, accepted: DataFrame, on: str = "song_id") -> DataFrame:
    """Mismatch entries whose key was not accepted by hand (exact match on ``on``)."""
    return mismatches.join(accepted.select(on).distinct(), on, "left_anti").select(*mismatches.columns)


def song_blocklist(unresolved: DataFrame) -> DataFrame:
    """One row per blocked song with its sorted distinct tracks and entry count."""
    return unresolved.groupBy("song_id").agg(
        F.sort_array(F.collect_set("track_id")).alias("track_ids"),
        F.count(F.lit(1)).alias("entries"),
    )


def remove_blocked(df: DataFrame, blocked: DataFrame, key: str = "song_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``blocked``."""
    return df.join(blocked.select(key).distinct(), key, "left_anti").select(*df.columns)


def clean_interactions(current: DataFrame, blocked_songs: DataFrame) -> DataFrame:
    """Current interactions without blocked songs."""
    return remove_blocked(current, blocked_songs, "song_id")


def clean_genre_labels(genres: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Distinct (track_id, genre) labels with a genre, minus tracks of unresolved mismatches."""
    labels = genres.where(F.col("genre").isNotNull()).select("track_id", "genre").distinct()
    return remove_blocked(labels, unresolved.select("track_id"), "track_id")
