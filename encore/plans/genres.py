"""Audio-feature and genre-label jobs: sidecar schemas, typed features, correlation,
pruning, clean labels, the labelled feature table and song metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators import features as feat
from encore.operators import profiling
from encore.plans.common import load_clean, load_clean_genres
from encore.runtime import new_table_path, write_table
from encore.sources import tables

FAMILY = "moments_v1"
POSITIVE_GENRE = "Rap"
CORRELATION_THRESHOLD = 0.95


def attribute_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional column names and Spark types for every feature family's sidecar."""
    return feat.attribute_schemas(tables.read_feature_attributes(spark, data_dir))


def attribute_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct type tokens across sidecars, with line and family counts."""
    return feat.attribute_types(tables.read_feature_attributes(spark, data_dir))


def family_schema(spark: SparkSession, data_dir: str, family: str = FAMILY) -> list[tuple[str, str]]:
    """(column_name, spark_type) of one family in position order (sidecar metadata only)."""
    rows = (
        attribute_schemas(spark, data_dir)
        .where(F.col("family") == family)
        .orderBy("position")
        .select("column_name", "spark_type")
        .collect()
    )
    if not rows:
        raise ValueError(f"no sidecar for feature family {family}")
    return [(r[0], r[1]) for r in rows]


def feature_columns(schema_rows: list[tuple[str, str]]) -> list[str]:
    return [n for n, _ in schema_rows if n != "track_id"]


def load_features(spark: SparkSession, data_dir: str, family: str = FAMILY) -> DataFrame:
    """Distinct typed rows of ``family`` with the sidecar's length."""
    schema_rows = family_schema(spark, data_dir, family)
    return feat.typed_features(tables.read_audio_features(spark, data_dir), family, schema_rows)


def load_audio_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed moments_v1 feature table (written); wrong-length rows go to quarantine."""
    write_table(feature_length_violations_df(spark, data_dir), "feature_length_violations")
    return write_table(load_features(spark, data_dir), "audio_features_moments_v1", output)


def feature_length_violations_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.length_violations(tables.read_audio_features(spark, data_dir), tables.read_feature_attributes(spark, data_dir))


def feature_length_violations(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Feature rows whose length differs from their family's sidecar (written)."""
    return write_table(feature_length_violations_df(spark, data_dir), "feature_length_violations", output)


STATISTICS_SCHEMA = "feature string, count bigint, mean double, stddev double, min double, max double"


def feature_statistics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per-column count, mean, sample stddev, min and max, written as a CSV report."""
    df = load_features(spark, data_dir)
    stats = profiling.describe_columns(df, [c for c in df.columns if c != "track_id"], name_col="feature")
    target = output or new_table_path(spark, "feature_statistics_csv")
    # The report has one row per feature column; one file is convenient for readers.
    stats.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"').csv(target)
    return spark.read.schema(STATISTICS_SCHEMA).option("header", True).option("escape", '"').csv(target)


def _matrix(spark: SparkSession, data_dir: str):
    df = load_features(spark, data_dir)
    cols = [c for c in df.columns if c != "track_id"]
    return cols, feat.correlation_matrix(df, cols)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of feature columns over complete rows (long form)."""
    cols, m = _matrix(spark, data_dir)
    return feat.correlation_long(spark, cols, m)


def correlated_feature_pairs(spark: SparkSession, data_dir: str, threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """Pairs (a before b) whose signed correlation exceeds the threshold."""
    cols, m = _matrix(spark, data_dir)
    rows = [(cols[i], cols[j], m[i][j]) for i in range(len(cols)) for j in range(i + 1, len(cols))
            if m[i][j] is not None and m[i][j] > threshold]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def kept_features(spark: SparkSession, data_dir: str, threshold: float = CORRELATION_THRESHOLD) -> list[str]:
    """Feature columns kept by greedy correlation pruning, in position order."""
    cols, m = _matrix(spark, data_dir)
    return [cols[i] for i in feat.prune_correlated(cols, m, threshold)]


def prune_correlated_features(spark: SparkSession, data_dir: str, threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """Feature columns kept by greedy pruning, with their original positions."""
    cols, m = _matrix(spark, data_dir)
    keep = feat.prune_correlated(cols, m, threshold)
    return spark.createDataFrame([(cols[i], i) for i in keep], "feature string, position int")


def pruned_feature_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every feature row as (track_id, features) with the columns that pruning keeps (written).

    Rows with a null or NaN among these are left out; the dropped columns don't matter.
    """
    df = load_features(spark, data_dir)
    cols = [c for c in df.columns if c != "track_id"]
    positions = feat.prune_correlated(cols, feat.correlation_matrix(df, cols), CORRELATION_THRESHOLD)
    kept = feat.select_features(df, indexes=positions, keep=["track_id"])
    values = [c for c in kept.columns if c != "track_id"]
    complete = feat.complete_rows(kept, values).select("track_id", F.array(*[F.col(c).cast("double") for c in values]).alias("features"))
    return write_table(complete, "pruned_features", output)


def clean_genre_labels(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Distinct genre labels without tracks of unresolved mismatches (written)."""
    return write_table(load_clean_genres(spark, data_dir), "clean_genre_labels", output)


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks and share per clean genre label, ranked largest first."""
    counts = profiling.class_balance(load_clean_genres(spark, data_dir), "genre", count_col="tracks")
    # One row per genre label: the ranking window covers the small label table.
    rank = F.row_number().over(Window.orderBy(F.col("tracks").desc(), F.col("genre").asc()))
    return counts.select("genre", "tracks", "share", rank.cast("int").alias("rank"))


def complete_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feature rows of the tracks with exactly one distinct complete row."""
    df = load_features(spark, data_dir)
    complete = feat.complete_rows(df, [c for c in df.columns if c != "track_id"])
    single = complete.groupBy("track_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
    return complete.join(single.select("track_id"), "track_id", "left_semi")


def labelled_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, unambiguous feature rows joined to clean genre labels, with is_rap."""
    tracks = complete_tracks(spark, data_dir)
    return tracks.join(load_clean_genres(spark, data_dir), "track_id").select(
        "track_id", "genre", feat.binary_label(F.col("genre"), POSITIVE_GENRE).alias("is_rap"), *[c for c in tracks.columns if c != "track_id"]
    )


def labelled_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The labelled feature table (written)."""
    return write_table(labelled_df(spark, data_dir), "labelled_features", output)


def rap_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of Rap and non-Rap rows in the labelled feature table."""
    return profiling.class_balance(labelled_df(spark, data_dir), "is_rap")


METADATA_TEXT = ["song_id", "track_id", "artist_id", "artist_name", "title", "release", "artist_location", "artist_mbid"]
METADATA_DOUBLE = ["artist_familiarity", "artist_hotness", "song_hotness", "artist_latitude", "artist_longitude"]
METADATA_BIGINT = ["artist_digital_id", "artist_playme_id", "release_digital_id", "track_digital_id"]
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_double(c: F.Column) -> F.Column:
    """Decimal or exponent text (surrounding white space ignored) as DOUBLE, else null."""
    s = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_bigint(c: F.Column) -> F.Column:
    """Integer text as BIGINT; decimal or exponent text only when it is a whole number."""
    s = F.regexp_replace(c, r"^\s+|\s+$", "")
    as_double = s.try_cast("double")
    return (
        F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))
        .when(s.rlike(NUMBER_PATTERN) & (as_double == F.floor(as_double)), as_double.try_cast("bigint"))
    )


def song_metadata_typed_df(metadata: DataFrame) -> DataFrame:
    return metadata.select(
        *METADATA_TEXT,
        *[parse_double(F.col(c)).alias(c) for c in METADATA_DOUBLE],
        *[parse_bigint(F.col(c)).alias(c) for c in METADATA_BIGINT],
    )


def song_metadata_typed(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Song metadata with numeric columns parsed and unused columns dropped (written)."""
    return write_table(song_metadata_typed_df(tables.read_song_metadata(spark, data_dir)), "song_metadata_typed", output)


def duplicate_song_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with more than one metadata row, with their distinct tracks and releases."""
    md = tables.read_song_metadata(spark, data_dir)
    return (
        md.groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_set("track_id")).alias("tracks"),
            F.sort_array(F.collect_set("release")).alias("releases"),
        )
        .where(F.col("rows") > 1)
    )


def single_value(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value) for keys with exactly one distinct value, using hash aggregates only."""
    distinct_pairs = pairs.select(key, value).where(F.col(value).isNotNull()).distinct()
    single = distinct_pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
    return distinct_pairs.join(single.select(key), key, "left_semi")


def song_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """(song_id, genre) for songs with one track whose track has exactly one clean genre."""
    one_track = single_value(tables.read_song_metadata(spark, data_dir), "song_id", "track_id")
    one_genre = single_value(load_clean_genres(spark, data_dir), "track_id", "genre")
    return one_track.join(one_genre, "track_id").select("song_id", "genre")


def _clean_with_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = load_clean(spark, data_dir)
    return clean.join(song_genres(spark, data_dir), "song_id", "left").withColumn(
        "genre", F.coalesce(F.col("genre"), F.lit("unknown"))
    )


def genre_listening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners, songs, plays and play share per genre ('unknown' when unresolved)."""
    per_genre = _clean_with_genre(spark, data_dir).groupBy("genre").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
        F.sum("plays").cast("long").alias("plays"),
    )
    # One row per genre: the total is a window over the small per-genre table.
    return per_genre.withColumn("play_share", F.col("plays") / F.sum("plays").over(Window.partitionBy()))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's favourite known genre and its share of the listener's known plays."""
    known = _clean_with_genre(spark, data_dir).where(F.col("genre") != "unknown")
    per_pair = known.groupBy("user_id", "genre").agg(F.sum("plays").cast("long").alias("plays"))
    per_user = per_pair.groupBy("user_id").agg(
        F.min(F.struct((-F.col("plays")).alias("neg"), F.col("genre"), F.col("plays"))).alias("top"),
        F.sum("plays").cast("long").alias("known_plays"),
        F.count(F.lit(1)).alias("genres"),
    )
    return per_user.select(
        "user_id",
        F.col("top.genre").alias("top_genre"),
        F.col("top.plays").alias("top_plays"),
        "known_plays",
        (F.col("top.plays") / F.col("known_plays")).alias("top_share"),
        "genres",
    )


def song_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """(song_id, artist_id) of songs whose metadata rows name exactly one distinct artist."""
    md = tables.read_song_metadata(spark, data_dir)
    named = md.where(F.col("artist_id").isNotNull()).groupBy("song_id").agg(F.min("artist_id").alias("artist_id"), F.max("artist_id").alias("_other"))
    return named.where(F.col("artist_id") == F.col("_other")).select("song_id", "artist_id")


def artist_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, the songs, plays and play shares by genre, to check how consistently artists are labelled.

    Songs without a single artist are left out.  ``labelled_share`` is the share among
    plays of a known genre, and null for 'unknown'.
    """
    # Plays are summed per song first, so neither join meets a popular song's listeners.
    songs = _clean_with_genre(spark, data_dir).groupBy("song_id", "genre").agg(F.sum("plays").cast("long").alias("plays"))
    mix = songs.join(song_artists(spark, data_dir), "song_id").groupBy("artist_id", "genre").agg(
        F.count(F.lit(1)).alias("songs"), F.sum("plays").alias("plays")
    )
    artist = Window.partitionBy("artist_id")  # at most one row per genre
    known = F.col("genre") != "unknown"
    return mix.select(
        "artist_id",
        "genre",
        "songs",
        "plays",
        (F.col("plays") / F.sum("plays").over(artist)).alias("play_share"),
        F.when(known, F.col("plays") / F.sum(F.when(known, F.col("plays"))).over(artist)).alias("labelled_share"),
    )


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners, songs and plays per artist in the clean interactions.

    A song's artist comes from song_metadata and counts only when the song's rows name
    exactly one distinct artist_id; other songs are left out.
    """
    joined = load_clean(spark, data_dir).join(song_artists(spark, data_dir), "song_id")
    return joined.groupBy("artist_id").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
        F.sum("plays").cast("long").alias("plays"),
    )


def genre_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre label and kept audio feature: rows, mean and sample stddev.

    Uses the labelled feature table and the columns kept by correlation pruning, in
    long form (genre, feature, rows, mean, stddev), to show which features separate
    genres.
    """
    cols = kept_features(spark, data_dir)
    labelled = labelled_df(spark, data_dir)
    stats = [
        F.struct(
            F.lit(c).alias("feature"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("stddev"),
        )
        for c in cols
    ]
    per_genre = labelled.groupBy("genre").agg(F.count(F.lit(1)).alias("rows"), F.array(*stats).alias("_s"))
    return per_genre.select("genre", "rows", F.inline("_s")).select("genre", "feature", "rows", "mean", "stddev")
