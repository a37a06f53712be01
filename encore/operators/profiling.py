"""Profiles of interactions and tables: activity, popularity, summaries, histograms.

All aggregates are single ``groupBy``/``agg`` passes that Spark pre-aggregates
map-side, so a hot listener or a hugely popular song adds no shuffle skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
ACTIVITY_EDGES = tuple(range(0, 1100, 50))


def user_activity(interactions: DataFrame) -> DataFrame:
    """Per listener: songs and total plays, for a table with one row per (user, song)."""
    return interactions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("songs"), F.sum("plays").cast("long").alias("total_plays")
    )


def user_log_counts(valid: DataFrame) -> DataFrame:
    """Per listener over raw valid rows: rows, distinct songs and summed plays."""
    return valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("song_id").alias("songs"),
        F.sum("plays").cast("long").alias("total_plays"),
    )


def song_popularity(interactions: DataFrame) -> DataFrame:
    """Per song: listeners (rows, one per user) and total plays."""
    return interactions.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("plays").cast("long").alias("total_plays")
    )


def top_n(df: DataFrame, by: str, tie_break: str, n: int = 10, rank_col: str = "rank") -> DataFrame:
    """The n rows with the largest ``by``, ties by ``tie_break`` ascending, ranked 1..n."""
    order = [F.col(by).desc(), F.col(tie_break).asc()]
    top = df.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def activity_measures(users: DataFrame, songs: DataFrame) -> DataFrame:
    """Long table (measure, value) of the totals of ``user_activity`` and ``song_popularity``."""
    return (
        users.select(F.lit("user_total_plays").alias("measure"), F.col("total_plays").alias("value"))
        .unionByName(users.select(F.lit("user_songs").alias("measure"), F.col("songs").alias("value")))
        .unionByName(songs.select(F.lit("song_listeners").alias("measure"), F.col("listeners").alias("value")))
        .unionByName(songs.select(F.lit("song_total_plays").alias("measure"), F.col("total_plays").alias("value")))
    )


def describe_measures(measures: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max per measure of a (measure, value) table."""
    return measures.groupBy("measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").cast("long").alias("min"),
        F.max("value").cast("long").alias("max"),
    )


def describe_columns(df: DataFrame, cols: Sequence[str], name_col: str = "feature") -> DataFrame:
    """Count, mean, sample stddev, min and max per numeric column, skipping nulls and NaN.

    One aggregate pass computes every column; the result is reshaped with ``inline``.
    """
    aggs = []
    for c in cols:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs.append(
            F.struct(
                F.lit(c).alias(name_col),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            )
        )
    return df.agg(F.array(*aggs).alias("_s")).select(F.inline("_s"))


def exact_quantiles(measures: DataFrame, probs: Sequence[float] = PROBS) -> DataFrame:
    """Per measure and p: the smallest value v with at least p*n values <= v.

    Works on the (measure, value, count) histogram, whose size is the number of
    distinct values per measure (at most sqrt(2 * total) for counts summing to total),
    not the number of rows.
    """
    hist = measures.where(F.col("value").isNotNull()).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("measure").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("measure"))
    )
    # Target rank: ceil(p * n), at least 1.  Computed in decimal to avoid float edges.
    target = F.greatest(F.lit(1), F.ceil(F.col("p").cast("decimal(10,6)") * F.col("n").cast("decimal(20,0)")))
    return (
        cum.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .where(F.col("cum") >= target)
        .groupBy("measure", "p")
        .agg(F.min("value").cast("long").alias("value"))
    )


def approx_quantiles(measures: DataFrame, probs: Sequence[float] = PROBS, rel_error: float = 0.05) -> DataFrame:
    """Per measure and p: a value within ``rel_error`` rank error (mergeable sketches).

    The sketch accuracy is set ten times finer than required so the returned value
    comfortably meets the rank-error bound.
    """
    accuracy = int(math.ceil(10.0 / rel_error)) if rel_error > 0 else 1_000_000
    qs = measures.groupBy("measure").agg(
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("qs")
    )
    return qs.select(
        "measure",
        F.posexplode("qs").alias("i", "value"),
    ).select(
        "measure",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("long").alias("value"),
    )


def histogram(df: DataFrame, col: str, edges: Sequence[int] = ACTIVITY_EDGES, count_col: str = "count") -> DataFrame:
    """Counts per bucket [edges[i], edges[i+1]), the last bucket closed on the right.

    Null, NaN and out-of-range values are dropped; empty buckets report 0.  Edges must
    be evenly spaced integers.
    """
    lo, hi = edges[0], edges[-1]
    width = edges[1] - edges[0]
    n_buckets = len(edges) - 1
    v = F.col(col)
    bucket = F.when(v == hi, F.lit(n_buckets - 1)).otherwise(F.floor((v - F.lit(lo)) / F.lit(width))).cast("int")
    counts = (
        df.where(v.isNotNull() & (v >= lo) & (v <= hi))
        .select(bucket.alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    spark = df.sparkSession
    buckets = spark.range(n_buckets).select(
        F.col("id").cast("int").alias("bucket"),
        (F.lit(lo) + F.col("id") * F.lit(width)).cast("long").alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).cast("long").alias("upper"),
    )
    return buckets.join(counts, "bucket", "left").select(
        "bucket", "lower", "upper", F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)
    )


def key_cardinality(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Rows, non-null and exact distinct counts per key column of one table."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.count(c).alias(f"nn_{c}"), F.count_distinct(c).alias(f"d_{c}")]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("rows"),
            F.col(f"nn_{c}").alias("non_null"),
            F.col(f"d_{c}").alias("distinct_values"),
        )
        for c in cols
    ]
    return one.select(F.inline(F.array(*rows)))


def distinct_with_null(df: DataFrame, col: str) -> F.Column:
    """Aggregate: distinct values of ``col`` with null counted as one value when present."""
    return F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def class_balance(df: DataFrame, label: str, count_col: str = "rows") -> DataFrame:
    """Rows and share per value of ``label``; the share uses a window over the small result."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias(count_col))
    # One row per class: the unpartitioned window is bounded by the number of classes.
    return counts.withColumn("share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def weights_by_class(df: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Sorted distinct weights within each class (one per class when weights are per class)."""
    return df.groupBy(label).agg(F.sort_array(F.collect_set(weight)).alias("weights"))
