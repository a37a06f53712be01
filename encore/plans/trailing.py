"""Activity of the last 28 days for every load day, from one stored summary per day.

A summary holds sketches that can be merged: of listeners, of songs and of play counts.  A new
day's deliveries are read once, to summarise them, and every window is then put together from
summaries alone.  Counts of listeners and songs are off by about one percent, as are the ranks of quantiles.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import cleaning
from encore.runtime import new_table_path
from encore.sources import tables

WINDOW_DAYS = 28
#: Registers (as a power of two) of distinct counts, and size of quantile sketches.
DISTINCT_BITS, QUANTILE_SIZE = 14, 800

SUMMARIES = "rows bigint, listeners binary, songs binary, plays binary, day date"


def utc_day(time: str) -> F.Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86400).cast("int"))


def summarise_days(triplets: DataFrame) -> DataFrame:
    """One row of mergeable sketches per load day with valid rows."""
    valid = cleaning.valid_triplets(triplets).where("loaded_at is not null")
    return valid.groupBy(utc_day("loaded_at").alias("day")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("user_id", DISTINCT_BITS).alias("listeners"),
        F.hll_sketch_agg("song_id", DISTINCT_BITS).alias("songs"),
        F.kll_sketch_agg_bigint(F.col("plays").cast("bigint"), QUANTILE_SIZE).alias("plays"),
    ).select("rows", "listeners", "songs", "plays", "day")


def add_days(spark: SparkSession, triplets: DataFrame, store: str) -> DataFrame:
    """Bring the summaries in ``store`` up to date and return them.

    Only deliveries from the last stored day on are read.  That day's summary is replaced, since more of
    it may have arrived, so running this again changes nothing.
    """
    try:
        last = spark.read.schema(SUMMARIES).parquet(store).agg(F.max("day").cast("string")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last:
        triplets = triplets.where(F.col("loaded_at") >= F.to_timestamp(F.lit(f"{last} 00:00:00+00:00")))
    summarise_days(triplets).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)
    return spark.read.schema(SUMMARIES).parquet(store)


def trailing_windows(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per summarised day: rows, listeners, songs and quartiles of plays over it and the days before it."""
    spread = summaries.withColumn("on", F.explode(F.sequence("day", F.date_add("day", days - 1)))).drop("day")
    merged = spread.join(summaries.select(F.col("day").alias("on")), "on").groupBy(F.col("on").alias("day")).agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("listeners").alias("listeners"), F.hll_union_agg("songs").alias("songs"), F.kll_merge_agg_bigint("plays").alias("plays")
    )
    quartile = lambda p: F.kll_sketch_get_quantile_bigint("plays", F.lit(p / 100)).cast("int").alias(f"plays_p{p}")
    return merged.select("day", "rows", F.hll_sketch_estimate("listeners").alias("listeners"), F.hll_sketch_estimate("songs").alias("songs"), *map(quartile, (25, 50, 75)))


def trailing_activity(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Listeners, songs and play counts of the last 28 days for every load day.

    With the ``store`` of an earlier run, only newer deliveries are read.
    """
    return trailing_windows(add_days(spark, tables.read_triplets(spark, data_dir), store or new_table_path(spark, "day_summaries")))
