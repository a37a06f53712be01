"""Listening-log jobs: ingest, quarantine, log parsing, cleaning and activity profiles.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the delivered tables as
``<name>.parquet``.  Jobs that produce a table of record write it (see
``encore.runtime``) and return it read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.compact import original_id
from encore.functions.ranking import top_k_per_group
from encore.operators import cleaning, profiling, sampling
from encore.plans.common import clean_by_listener, load_blocklist, load_clean, load_current, load_song_popularity, store_clean
from encore.runtime import write_table
from encore.sources import rawfiles, tables

ACTIVE_USER_MIN_ROWS = 50
POPULAR_SONG_MIN_ROWS = 25


def ingest_triplets(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate raw triplets, quarantine invalid rows and write the current interactions.

    Current interactions hold one row per (user_id, song_id): the latest delivery, the
    larger count on a tie, with ``versions`` = valid rows delivered for the pair.
    """
    raw = tables.read_triplets(spark, data_dir)
    write_table(cleaning.quarantined_triplets(raw), "triplet_quarantine")
    current = cleaning.current_interactions(cleaning.valid_triplets(raw))
    return write_table(current, "current_interactions", output)


def triplet_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Raw triplet rows failing validation, with the first failing check as ``reason``."""
    raw = tables.read_triplets(spark, data_dir)
    return write_table(cleaning.quarantined_triplets(raw), "triplet_quarantine", output)


def parse_mismatch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct well-formed mismatch entries as six text fields."""
    return cleaning.parse_mismatch_lines(tables.read_mismatch_log(spark, data_dir))


def parse_accepted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct well-formed entries of the hand-accepted diff."""
    return cleaning.parse_accepted_lines(tables.read_accepted_log(spark, data_dir))


def malformed_log_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Entry-like lines of both logs that do not parse, written to a quarantine table."""
    bad = cleaning.malformed_lines(tables.read_mismatch_log(spark, data_dir), tables.read_accepted_log(spark, data_dir))
    return write_table(bad, "malformed_log_lines", output)


def unresolved_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed mismatch entries whose song was not accepted by hand."""
    return load_blocklist(spark, data_dir).unresolved


def song_blocklist(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Blocked songs with their sorted mismatch tracks and entry counts (written)."""
    blocklist = load_blocklist(spark, data_dir)
    write_table(
        cleaning.malformed_lines(tables.read_mismatch_log(spark, data_dir), tables.read_accepted_log(spark, data_dir)),
        "malformed_log_lines",
    )
    return write_table(blocklist.blocked_songs, "song_blocklist", output)


def clean_interactions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Current interactions without blocked songs (written)."""
    return write_table(load_clean(spark, data_dir), "clean_interactions", output)


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten listeners with the most plays once mismatched songs are removed."""
    activity = profiling.user_activity(load_clean(spark, data_dir))
    return profiling.top_n(activity, "total_plays", "user_id", 10).select(
        F.col("rank").cast("int"), "user_id", "total_plays", "songs"
    )


def top_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten songs with the most plays in the clean interactions."""
    popularity = load_song_popularity(spark, data_dir)
    return profiling.top_n(popularity, "total_plays", "song_id", 10).select(
        F.col("rank").cast("int"), "song_id", "total_plays", "listeners"
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs and total plays for every listener in the clean interactions."""
    return profiling.user_activity(load_clean(spark, data_dir)).select("user_id", "songs", "total_plays")


def user_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener over valid raw rows: rows, distinct songs, plays (nothing deduplicated)."""
    return profiling.user_log_counts(cleaning.valid_triplets(tables.read_triplets(spark, data_dir)))


def song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners and total plays for every song in the clean interactions."""
    return load_song_popularity(spark, data_dir)


def top_user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all clean songs that the most active listener has played."""
    clean = load_clean(spark, data_dir)
    activity = profiling.user_activity(clean)
    # Highest total, then smallest user_id: the minimum of (-total, user_id).
    top = activity.agg(F.min(F.struct((-F.col("total_plays")).alias("neg"), "user_id", "total_plays", "songs")).alias("t"))
    top = top.where(F.col("t").isNotNull()).select("t.user_id", "t.total_plays", "t.songs", F.lit(1).alias("_k"))
    all_songs = clean.agg(F.count_distinct("song_id").alias("all_songs")).withColumn("_k", F.lit(1))
    return top.join(all_songs, "_k").select(
        "user_id",
        "total_plays",
        "songs",
        "all_songs",
        (F.lit(100.0) * F.col("songs") / F.col("all_songs")).alias("coverage_pct"),
    )


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null and exact distinct counts of the key columns of the raw tables."""
    return (
        profiling.key_cardinality(tables.read_triplets(spark, data_dir), "triplets", ["user_id", "song_id"])
        .unionByName(
            profiling.key_cardinality(tables.read_song_metadata(spark, data_dir), "song_metadata", ["song_id", "track_id"])
        )
        .unionByName(
            profiling.key_cardinality(tables.read_genre_assignments(spark, data_dir), "genre_assignments", ["track_id"])
        )
    )


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners and songs of the raw triplets, a missing id counting as one value."""
    raw = tables.read_triplets(spark, data_dir)
    return raw.agg(
        profiling.distinct_with_null(raw, "user_id").cast("long").alias("users"),
        profiling.distinct_with_null(raw, "song_id").cast("long").alias("songs"),
    )


def _activity_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = store_clean(spark, data_dir)
    return profiling.activity_measures(profiling.user_activity(clean), profiling.song_popularity(clean))


def describe_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of listener activity and song popularity."""
    return profiling.describe_measures(_activity_measures(spark, data_dir))


def activity_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five-number summaries of the activity measures."""
    return profiling.exact_quantiles(_activity_measures(spark, data_dir))


def activity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summaries within a five percent rank error."""
    return profiling.approx_quantiles(_activity_measures(spark, data_dir), rel_error=0.05)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners per 50-play bucket of total plays, 0 to 1050."""
    activity = profiling.user_activity(load_clean(spark, data_dir))
    return profiling.histogram(activity, "total_plays", count_col="users")


def song_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs per 50-listener bucket, 0 to 1050."""
    popularity = load_song_popularity(spark, data_dir)
    return profiling.histogram(popularity, "listeners", count_col="songs")


def filter_active_users_df(clean: DataFrame, min_rows: int = ACTIVE_USER_MIN_ROWS) -> DataFrame:
    """Rows of users with at least ``min_rows`` rows, counted where each user's rows meet."""
    counted = clean.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    return counted.where((F.col("_n") >= min_rows) & F.col("user_id").isNotNull()).drop("_n")


def filter_popular_songs_df(active: DataFrame, min_rows: int = POPULAR_SONG_MIN_ROWS) -> DataFrame:
    """Rows of songs with at least ``min_rows`` rows, counted on ``active``.

    The songs to keep are stored first: Spark then knows their size, and as long as they are few it
    doesn't shuffle the interactions to meet them.
    """
    keep = active.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    return active.join(write_table(keep.select("song_id"), "popular_songs"), "song_id", "left_semi").select(*active.columns)


def filter_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean interactions of listeners with at least 50 clean rows."""
    return cleaning.with_original_users(filter_active_users_df(clean_by_listener(spark, data_dir)))


def load_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of active users, then of songs popular among them."""
    active = write_table(filter_active_users_df(clean_by_listener(spark, data_dir)), "active_pairs")
    return cleaning.with_original_users(filter_popular_songs_df(active))


def filter_popular_songs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Active-user rows of songs with at least 25 such rows (written)."""
    return write_table(load_filtered(spark, data_dir), "filtered_interactions", output)


STAGES = ("raw", "valid", "current", "clean", "active_users", "popular_songs")


def stage_masks(raw: DataFrame, blocked_songs: DataFrame) -> DataFrame:
    """One row per delivered (user_id, song_id): ``mask`` has bit i set if the pair reaches stage i of ``STAGES``.

    ``raw_rows`` and ``valid_rows`` count the pair's deliveries; from the current interactions on, a pair is one row.
    """
    pairs = raw.repartition("user_id").groupBy("user_id", "song_id").agg(F.count("*").alias("raw_rows"), F.count_if(cleaning.is_valid()).alias("valid_rows"))
    marked = pairs.join(blocked_songs.select("song_id", F.lit(True).alias("blocked")), "song_id", "left")
    valid = F.col("valid_rows") > 0
    clean = valid & F.col("blocked").isNull()
    clean_songs = F.count_if(clean).over(Window.partitionBy("user_id"))  # a listener's rows are together already
    mask = F.when(clean & (clean_songs >= ACTIVE_USER_MIN_ROWS), 0b11111).when(clean, 0b1111).when(valid, 0b111).otherwise(0b1)
    pairs = write_table(marked.select("user_id", "song_id", "raw_rows", "valid_rows", mask.alias("mask")), "marked_pairs")

    reached = F.col("mask") == 0b11111
    popular = pairs.where(reached).groupBy("song_id").count().where(F.col("count") >= POPULAR_SONG_MIN_ROWS)
    popular = write_table(popular.select("song_id", F.lit(True).alias("popular")), "popular_songs")
    return pairs.join(popular, "song_id", "left").withColumn("mask", F.when(reached & F.col("popular"), 0b111111).otherwise(F.col("mask"))).drop("popular")


def cleaning_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, listeners and songs after each stage, with ratios to the raw input.

    Every delivered pair of listener and song carries the stages that it reaches as bits.  The bits of a
    listener's or a song's pairs, combined by OR, tell in which stages it occurs, so counting them
    takes one hash aggregate each and no distinct count.
    """
    blocked = write_table(load_blocklist(spark, data_dir).blocked_songs.select("song_id"), "blocked_songs")
    pairs = write_table(stage_masks(cleaning.with_compact_users(tables.read_triplets(spark, data_dir)), blocked), "staged_pairs")
    in_stage = lambda i: F.col("mask").bitwiseAND(1 << i) != 0

    def counts(rows: DataFrame, name: str, number) -> DataFrame:
        one = rows.agg(*[F.coalesce(number(i), F.lit(0)).cast("long").alias(stage) for i, stage in enumerate(STAGES)])
        return one.select(F.posexplode(F.array(*STAGES)).alias("place", name))

    row_columns = ("raw_rows", "valid_rows")
    rows = counts(pairs, "rows", lambda i: F.sum(row_columns[i]) if i < len(row_columns) else F.count_if(in_stage(i)))
    distinct = lambda key, name: counts(pairs.where(F.col(key).isNotNull()).groupBy(key).agg(F.bit_or("mask").alias("mask")), name, lambda i: F.count_if(in_stage(i)))
    report = rows.join(distinct("user_id", "users"), "place").join(distinct("song_id", "songs"), "place")  # six rows each
    raw = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ratio = lambda name: F.try_divide(F.col(name), F.first(name).over(raw)).cast("double")
    return report.select(
        F.array(*map(F.lit, STAGES))[F.col("place")].alias("stage"),
        (F.col("place") + 1).alias("stage_order"),
        "rows",
        "users",
        "songs",
        ratio("rows").alias("row_ratio"),
        ratio("users").alias("user_ratio"),
        ratio("songs").alias("song_ratio"),
    )


def top_k_user_songs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per listener, the k songs with the most plays (ties by song_id)."""
    clean = load_clean(spark, data_dir)
    ranked = top_k_per_group(
        clean, ["user_id"], [F.col("plays").desc(), F.col("song_id").asc()], k, salt_cols=["song_id"]
    )
    # At most k entries per listener are collected.
    return ranked.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "song_id"))), lambda s: s["song_id"]).alias("top_songs")
    )


def sample_per_user(spark: SparkSession, data_dir: str, fraction: float = 0.75) -> DataFrame:
    """A reproducible 75 percent sample of each listener's clean interactions.

    Rows are ranked per listener by u('sample', user_id, song_id), ties by song_id, and
    kept while rank < fraction * the listener's rows.  Large listeners are ranked in
    slices of u, so no listener's rows have to fit in one task.
    """
    keys = [original_id(F.col("user_id")), "song_id"]
    kept = sampling.sample_per_group(store_clean(spark, data_dir), "user_id", keys, ["song_id"], fraction, "sample")
    return cleaning.with_original_users(kept.select("user_id", "song_id", "plays", "rank"))


def blocked_song_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blocked song: current interactions, listeners' rows and plays the cleaning removes."""
    blocked = load_blocklist(spark, data_dir).blocked_songs.select("song_id")
    current = load_current(spark, data_dir)
    hit = current.join(blocked, "song_id", "left_semi").groupBy("song_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("plays").cast("long").alias("plays")
    )
    return blocked.join(hit, "song_id", "left").select(
        "song_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.coalesce("plays", F.lit(0)).cast("long").alias("plays")
    )


def preview_triplets(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n raw rows by (loaded_at, user_id, song_id, plays), nulls first."""
    raw = tables.read_triplets(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in ("loaded_at", "user_id", "song_id", "plays")]
    top = raw.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_number"), *raw.columns)


def raw_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered per raw table, headers, blanks and malformed lines included."""
    out = None
    for name in tables.RAW_TABLES:
        one = tables.read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        out = one if out is None else out.unionByName(one)
    return out


def dataset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes of every delivered dataset under ``data_dir``."""
    return rawfiles.dataset_inventory(spark, data_dir)


def listener_song_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load month (UTC), listeners who were delivered songs that they already had in an earlier month.

    A listener's song is new in the month of its first delivery and returning in later
    months with a delivery of it.  Blocked songs and rows without a load time don't count.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    valid = cleaning.valid_triplets(tables.read_triplets(spark, data_dir)).where("loaded_at is not null")
    pairs = valid.groupBy("user_id", "song_id").agg(F.sort_array(F.collect_set(F.trunc(day, "month"))).alias("months"))
    pairs = pairs.join(load_blocklist(spark, data_dir).blocked_songs.select("song_id"), "song_id", "left_anti")
    per_user = pairs.select("user_id", F.posexplode("months").alias("place", "month")).groupBy("month", "user_id").agg(
        F.count_if(F.col("place") == 0).alias("new"), F.count_if(F.col("place") > 0).alias("returning")
    )
    months = per_user.groupBy("month").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count_if(F.col("returning") > 0).alias("returning_listeners"),
        F.sum("new").alias("new_songs"),
        F.sum("returning").alias("returning_songs"),
    )
    so_far = F.sum("new_songs").over(Window.orderBy("month"))  # one row per month
    return months.select(
        "month", "listeners", "returning_listeners", (F.col("returning_listeners") / F.col("listeners")).alias("retention"), "new_songs", "returning_songs", so_far.alias("history")
    )
