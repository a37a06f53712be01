"""Listening logs straight from their text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.runtime import new_table_path
from encore.sources import rawfiles

LOADED = "user_id string, song_id string, plays int, line string, reason string, part string"

def parsed_triplets(lines: DataFrame) -> DataFrame:
    """Every line of ``value`` either as user_id, song_id and plays, or as ``line`` with the ``reason`` why not.

    A triplet has three tab-separated fields, of which the first two aren't empty and the third is a
    whole number within INT.  Nothing is trimmed.  The other side's columns are null.
    """
    fields = F.split("value", "\t", -1)
    user, song, plays = (F.get(fields, F.lit(i)) for i in range(3))
    number = F.when(plays.rlike(r"\A-?[0-9]+\z"), plays.try_cast("int"))
    reason = F.when(F.size(fields) != 3, "fields").when((user == "") | (song == ""), "empty_id").when(number.isNull(), "bad_plays")
    if_loaded = lambda value, name: F.when(F.col("reason").isNull(), value).alias(name)
    return lines.withColumn("reason", reason).select(
        if_loaded(user, "user_id"), if_loaded(song, "song_id"), if_loaded(number, "plays"), F.when(F.col("reason").isNotNull(), F.col("value")).alias("line"), "reason", F.when(F.col("reason").isNull(), "triplets").otherwise("quarantine").alias("part")
    )


def load_text_triplets(spark: SparkSession, files: str, output: str | None = None) -> DataFrame:
    """Load a folder of text logs in one pass and return the quarantined lines (line, reason).

    Both parts are written: triplets under ``part=triplets`` and the other lines under ``part=quarantine``.
    """
    target = output or new_table_path(spark, "text_triplets")
    parsed_triplets(rawfiles.read_lines(spark, files)).write.mode("overwrite").partitionBy("part").parquet(target)
    return spark.read.schema(LOADED).parquet(target).where("part = 'quarantine'").select("line", "reason")
