"""Shared stages of the listening jobs: parse the logs, build the blocklist, clean."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from encore.operators import cleaning, profiling
from encore.runtime import write_table
from encore.sources import tables


@dataclass
class Blocklist:
    mismatches: DataFrame
    accepted: DataFrame
    unresolved: DataFrame
    blocked_songs: DataFrame


def load_blocklist(spark: SparkSession, data_dir: str) -> Blocklist:
    """Parse both logs and derive the unresolved mismatches and blocked songs."""
    mismatches = cleaning.parse_mismatch_lines(tables.read_mismatch_log(spark, data_dir))
    accepted = cleaning.parse_accepted_lines(tables.read_accepted_log(spark, data_dir))
    unresolved = cleaning.unresolved_mismatches(mismatches, accepted, on="song_id")
    return Blocklist(mismatches, accepted, unresolved, cleaning.song_blocklist(unresolved))


def load_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current interactions: valid triplets, latest delivery per (user, song)."""
    return cleaning.current_interactions(cleaning.valid_triplets(tables.read_triplets(spark, data_dir)))


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean interactions (user_id, song_id, plays, loaded_at)."""
    current = load_current(spark, data_dir).drop("versions")
    return cleaning.clean_interactions(current, load_blocklist(spark, data_dir).blocked_songs)


def clean_by_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean interactions (user_id, song_id, plays) with compact ``user_id``, each listener's rows in one task.

    Triplets are dealt by listener before anything else, so choosing the latest delivery and
    counting a listener's songs need no further shuffle.  A listener has no more rows than there
    are deliveries of songs to them.  The blocked songs are stored first: Spark then knows how few
    they are and doesn't shuffle the interactions to meet them.
    """
    blocked = write_table(load_blocklist(spark, data_dir).blocked_songs.select("song_id"), "blocked_songs")
    valid = cleaning.with_compact_users(cleaning.valid_triplets(tables.read_triplets(spark, data_dir)))
    current = cleaning.latest_deliveries(valid.repartition("user_id")).select("user_id", "song_id", "plays")
    return cleaning.clean_interactions(current, blocked)


def store_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """``clean_by_listener``, written once for jobs that read it several times.

    Rows lie listener by listener, which keeps files and shuffles small.
    """
    return write_table(clean_by_listener(spark, data_dir).sortWithinPartitions("user_id", "song_id"), "clean_pairs")


def song_totals(current: DataFrame, blocked_songs: DataFrame) -> DataFrame:
    """Listeners and plays per unblocked song.

    Songs are summed up before the blocked ones are removed, so no join meets the rows of a
    popular song.
    """
    return cleaning.remove_blocked(profiling.song_popularity(current), blocked_songs)


def load_song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners and total plays of every song in the clean interactions."""
    return song_totals(load_current(spark, data_dir), load_blocklist(spark, data_dir).blocked_songs)


def load_clean_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean genre labels: distinct (track_id, genre) minus tracks of unresolved mismatches."""
    return cleaning.clean_genre_labels(tables.read_genre_assignments(spark, data_dir), load_blocklist(spark, data_dir).unresolved)
