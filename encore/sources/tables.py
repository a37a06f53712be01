"""Readers for the delivered raw tables, with their declared schemas.

Every table is stored as ``<data_dir>/<name>.parquet``.  Reading with an explicit
schema keeps column types fixed even if upstream files drift, and lets the Parquet
scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIPLETS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("plays", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LOG_LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])

METADATA_COLUMNS = [
    "track_id", "artist_digital_id", "artist_familiarity", "artist_hotness", "artist_id",
    "artist_latitude", "artist_location", "artist_longitude", "artist_mbid", "artist_name",
    "artist_playme_id", "genre", "idx_artist_terms", "idx_similar_artists", "release",
    "release_digital_id", "song_hotness", "song_id", "title", "track_digital_id",
]
SONG_METADATA = T.StructType([T.StructField(c, T.StringType()) for c in METADATA_COLUMNS])

GENRE_ASSIGNMENTS = T.StructType([T.StructField("track_id", T.StringType()), T.StructField("genre", T.StringType())])

FEATURE_ATTRIBUTES = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

AUDIO_FEATURES = T.StructType(
    [
        T.StructField("track_ref", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("feature_values", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "triplets": TRIPLETS,
    "mismatch_log": LOG_LINES,
    "accepted_log": LOG_LINES,
    "song_metadata": SONG_METADATA,
    "genre_assignments": GENRE_ASSIGNMENTS,
    "feature_attributes": FEATURE_ATTRIBUTES,
    "audio_features": AUDIO_FEATURES,
}

RAW_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triplets")


def read_mismatch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mismatch_log")


def read_accepted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accepted_log")


def read_song_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_metadata")


def read_genre_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genre_assignments")


def read_feature_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_attributes")


def read_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audio_features")


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one delivered table as a stream of arriving files.

    A table delivered as many parts is a folder ``<name>.parquet``, which is streamed as it
    is.  A single file lies beside other tables in ``data_dir``, so a filter on its name
    keeps the stream to it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return stream_folder(spark, path.toString(), name, max_files_per_trigger)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet parts of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
