"""Ranking helpers that never put a whole group (or a whole table) into one task.

* ``top_k_per_group`` – per-group top-k in two stages: first inside (group, salt)
  sub-groups, then over at most ``salt_buckets * k`` survivors per group.  A listener
  holding a third of all rows is spread over ``salt_buckets`` tasks.
* ``rank_within_groups`` – exact 1-based ranks inside each group when the leading
  sort key is a uniform number ``u`` in [0, 1).  Every group is cut into a fixed number
  of slices by ``floor(u * slices)``, which is monotone in the sort order, so the rank
  is the rows in earlier slices plus the rank inside the slice.  Rows only ever meet by
  (group, slice); the slice counts alone are windowed per group.
* ``global_index`` – a dense 0-based position in a total order over the whole table,
  via a range-partitioned sort and per-partition offsets (``numPartitions`` rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.runtime import reliable_checkpoint

DEFAULT_SALT_BUCKETS = 64
DEFAULT_SLICES = 4096


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    salt_cols: list[str],
    rank_col: str = "rank",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (a total order)."""
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets))
    staged = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    u_col: str,
    tie_cols: list[str],
    rank_col: str = "rank",
    size_col: str = "group_rows",
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Add the exact 1-based rank by (u, *tie_cols) within each group and the group size.

    ``u_col`` must lie in [0, 1).  A group of n rows is ranked in parts of about
    ``n / slices`` rows, so the largest group is spread over all tasks.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(u_col) * slices).cast("int"))
    counts = sliced.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_slice_rows"))
    group = Window.partitionBy(*group_cols)  # at most ``slices`` rows
    before = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_slice", F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_offset"), F.sum("_slice_rows").over(group).alias(size_col)
    )
    inside = Window.partitionBy(*group_cols, "_slice").orderBy(F.col(u_col), *[F.col(c) for c in tie_cols])
    return (
        sliced.join(offsets, [*group_cols, "_slice"])
        .withColumn(rank_col, (F.col("_offset") + F.row_number().over(inside)).cast("int"))
        .drop("_slice", "_offset")
    )


def global_index(df: DataFrame, order_cols: list[Column], index_col: str = "index", partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based position of each row in the total order ``order_cols``.

    The table is range-partitioned and sorted, checkpointed (so positions are stable
    under retries), and each row's position is its partition's offset plus its
    position inside the partition.  The offset table has one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    totals = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a window without partitioning is bounded by n rows.
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_rows")
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, F.col("_offset") + local)
        .drop("_pid", "_mid", "_offset")
    )


def running_sum_by_order(df: DataFrame, order_col: str, value_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``<value>_before``: the sum of each value over rows strictly earlier in ``order_col``.

    ``order_col`` must be unique.  Uses range partitions, per-partition totals (one row
    per partition) and a window inside each partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(df.repartitionByRange(n, order_col).withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_o_{c}") for c in value_cols]
    )
    inside = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(offsets), "_pid")
    for c in value_cols:
        out = out.withColumn(f"{c}_before", F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0)))
    return out.drop("_pid", *[f"_o_{c}" for c in value_cols])
