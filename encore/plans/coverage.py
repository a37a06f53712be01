"""How well the delivered datasets link up by their ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.features import unquote
from encore.sources import tables

#: Id columns that refer to each other, linked both ways.
LINKS = (
    ("triplets.song_id", "song_metadata.song_id"),
    ("song_metadata.track_id", "genre_assignments.track_id"),
    ("song_metadata.track_id", "audio_features.track_ref"),
    ("genre_assignments.track_id", "audio_features.track_ref"),
)


def link_coverage(id_columns: dict[str, DataFrame], links=LINKS) -> DataFrame:
    """Rows and distinct ids of each column, and how many of them occur in the linked column.

    ``id_columns`` maps a name to a table of one column.  All ids are counted in one
    aggregate, which holds one row per distinct id with its rows in every column; each link
    then needs only sums over that table.  Null ids don't count.
    """
    names = list(id_columns)
    ids = reduce(DataFrame.unionAll, [df.toDF("id").select("id", F.lit(i).alias("source")) for i, df in enumerate(id_columns.values())])
    per_id = ids.where("id is not null").groupBy("id").agg(*[F.count_if(F.col("source") == i).alias(f"n{i}") for i in range(len(names))])
    directed = [pair for a, b in links for pair in ((a, b), (b, a))]
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    def measures(source: str, target: str) -> F.Column:
        n, other = F.col(f"n{names.index(source)}"), F.col(f"n{names.index(target)}")
        return F.struct(
            F.lit(source).alias("from_column"),
            F.lit(target).alias("to_column"),
            total(n).alias("rows"),
            total(F.when(other > 0, n)).alias("matched_rows"),
            F.count_if(n > 0).alias("ids"),
            F.count_if((n > 0) & (other > 0)).alias("matched_ids"),
        )

    return per_id.agg(F.array(*[measures(a, b) for a, b in directed]).alias("links")).select(F.inline("links"))


def dataset_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each delivered dataset that finds a match in the others, to explain rows lost in joins."""
    metadata = tables.read_song_metadata(spark, data_dir)
    return link_coverage(
        {
            "triplets.song_id": tables.read_triplets(spark, data_dir).select("song_id"),
            "song_metadata.song_id": metadata.select("song_id"),
            "song_metadata.track_id": metadata.select("track_id"),
            "genre_assignments.track_id": tables.read_genre_assignments(spark, data_dir).select("track_id"),
            "audio_features.track_ref": tables.read_audio_features(spark, data_dir).select(unquote(F.col("track_ref"))),
        }
    )
