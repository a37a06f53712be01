"""Incremental and streaming maintenance of interaction tables.

* ``upsert_triplet_batches`` – daily batches merged in date order into a current
  interactions table, with a commit log so re-runs are no-ops and a stopped run
  resumes at the first unmerged date.
* ``stream_clean_interactions`` / ``stream_user_activity`` / ``stream_daily_loads`` –
  Structured Streaming over the delivered triplet files.  Each micro-batch is merged
  by ``foreachBatch`` into a ``VersionedTable`` keyed by the batch id, so a replayed
  batch after a failure is skipped and a restarted query (same output folder, same
  stream checkpoint) never double counts.

Merges are order-insensitive (latest ``loaded_at`` wins, larger plays on a tie), so
late corrections and out-of-order arrival give the same final table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.latest import key_plays, key_timestamp, latest_key
from encore.operators import cleaning
from encore.plans.common import load_blocklist
from encore.runtime import new_table_path, write_table
from encore.sources import tables
from encore.streaming.versioned import VersionedTable

PAIR = ["user_id", "song_id"]
UPSERT_SCHEMA = (
    "user_id string, song_id string, plays int, first_loaded_at timestamp, last_loaded_at timestamp, batches bigint"
)
CLEAN_SCHEMA = "user_id string, song_id string, plays int, loaded_at timestamp"
TOTALS_SCHEMA = "user_id string, songs bigint, total_plays bigint, last_loaded_at timestamp"
DAY_COUNTS_SCHEMA = "day date, rows bigint, valid_rows bigint, plays bigint"
DAY_USERS_SCHEMA = "day date, user_id string"


def utc_day(ts: F.Column) -> F.Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def latest_per_pair(rows: DataFrame, ts: str = "loaded_at") -> DataFrame:
    """(user_id, song_id, plays, loaded_at) keeping the latest row, larger plays on a tie."""
    return rows.groupBy(*PAIR).agg(F.max(latest_key(F.col(ts), F.col("plays"))).alias("_k")).select(
        *PAIR, key_plays(F.col("_k")).alias("plays"), key_timestamp(F.col("_k")).alias("loaded_at")
    )


# ------------------------------------------------------------------ daily batches


def load_days(triplets: DataFrame) -> list[dt.date | None]:
    """Distinct UTC load days (one row per calendar day reaches the driver); None, for undated rows, comes first."""
    days = [r[0] for r in triplets.select(utc_day(F.col("loaded_at")).alias("d")).distinct().collect()]
    return sorted(days, key=_day_key)


def _day_key(day: dt.date | None) -> str:
    return day.isoformat() if day else "0000-00-00"


def day_changes(day_rows: DataFrame) -> DataFrame:
    """One day's valid rows as rows of the upsert target."""
    seen = F.min("loaded_at").alias("first_loaded_at")
    return _upserted(cleaning.valid_triplets(day_rows), "loaded_at", seen, F.lit(1).cast("bigint").alias("batches"))


def merge_days(changes: DataFrame) -> DataFrame:
    """The upsert target's rows from those of several days: the latest count wins, the larger one on a tie."""
    return _upserted(changes, "last_loaded_at", F.min("first_loaded_at").alias("first_loaded_at"), F.sum("batches").alias("batches"))


def _upserted(rows: DataFrame, ts: str, first: F.Column, batches: F.Column) -> DataFrame:
    merged = rows.groupBy(*PAIR).agg(F.max(latest_key(F.col(ts), F.col("plays"))).alias("_k"), first, batches)
    return merged.select(*PAIR, key_plays(F.col("_k")).alias("plays"), "first_loaded_at", key_timestamp(F.col("_k")).alias("last_loaded_at"), "batches")


def upsert_triplet_batches(spark: SparkSession, data_dir: str, output: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Merge each UTC load day of triplets, in date order, into a current interactions table.

    ``output`` names the table folder; passing the same folder again resumes at the
    first unmerged day and skips merged ones.  ``stop_after`` applies at most that many
    new days (to stop a run part way).  The triplets are first staged once,
    partitioned by load day, so each day's merge reads only its own partition instead
    of scanning the whole delivery again.  The table stores what each day changes, with
    compact listener ids, and merges it when it is read.
    """
    raw = tables.read_triplets(spark, data_dir)
    table = VersionedTable(spark, output or new_table_path(spark, "interactions_upserted"), merge_days)
    pending = [d for d in load_days(raw) if not table.is_committed(_day_key(d))]
    if stop_after is not None:
        pending = pending[:stop_after]
    if pending:
        staged = write_table(
            cleaning.with_compact_users(raw).withColumn("load_day", utc_day(F.col("loaded_at"))), "triplets_by_load_day", partition_by=["load_day"]
        )
        for day in pending:
            day_rows = staged.where(F.col("load_day").eqNullSafe(F.lit(day).cast("date"))).drop("load_day")
            table.append(_day_key(day), day_changes(day_rows))
    current = table.current()
    return cleaning.with_original_users(current) if current is not None else spark.createDataFrame([], UPSERT_SCHEMA)


# ------------------------------------------------------------------ streaming


def _key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _run(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
    return query


def stream_clean_interactions(
    spark: SparkSession, data_dir: str, output: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the clean interactions table current from triplets read as a stream.

    The blocklist is computed once from the logs and written, then anti-joined to the
    stream (a stream-static join).  ``source`` may name a folder of triplet files to
    stream instead of the delivered table in ``data_dir``.
    """
    root = output or new_table_path(spark, "clean_interactions_stream")
    blocked = write_table(load_blocklist(spark, data_dir).blocked_songs.select("song_id"), "stream_blocklist", root + "/_blocklist")
    raw = (
        tables.stream_folder(spark, source, "triplets", max_files_per_trigger)
        if source
        else tables.stream_table(spark, data_dir, "triplets", max_files_per_trigger)
    )
    updates = cleaning.valid_triplets(raw).join(blocked, "song_id", "left_anti").select(*PAIR, "plays", "loaded_at")
    table = VersionedTable(spark, root + "/table", latest_per_pair)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(_key(batch_id)):
            return
        table.append(_key(batch_id), latest_per_pair(batch))

    _run(updates, handle, root + "/_stream_checkpoint")
    current = table.current(CLEAN_SCHEMA)
    return current if current is not None else spark.createDataFrame([], CLEAN_SCHEMA)


def stream_user_activity(
    spark: SparkSession, data_dir: str, output: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-listener totals maintained from triplets read as a stream.

    Pair state (latest count per listener and song) and the totals table are both
    versioned; each micro-batch rewrites totals only for the listeners it touched.
    """
    root = output or new_table_path(spark, "user_activity_stream")
    raw = (
        tables.stream_folder(spark, source, "triplets", max_files_per_trigger)
        if source
        else tables.stream_table(spark, data_dir, "triplets", max_files_per_trigger)
    )
    updates = cleaning.valid_triplets(raw).select(*PAIR, "plays", "loaded_at")
    pairs = VersionedTable(spark, root + "/pairs", latest_per_pair)
    totals = VersionedTable(spark, root + "/totals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _key(batch_id)
        if totals.is_committed(key):
            return
        if not pairs.is_committed(key):
            pairs.append(key, latest_per_pair(batch))
        touched = batch.select("user_id").distinct()
        fresh = pairs.current(CLEAN_SCHEMA).join(touched, "user_id", "left_semi").groupBy("user_id").agg(
            F.count(F.lit(1)).alias("songs"),
            F.sum("plays").cast("long").alias("total_plays"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        old = totals.current(TOTALS_SCHEMA)
        kept = None if old is None else old.join(touched, "user_id", "left_anti")
        totals.commit(key, fresh if kept is None else kept.unionByName(fresh))

    _run(updates, handle, root + "/_stream_checkpoint")
    current = totals.current(TOTALS_SCHEMA)
    return current if current is not None else spark.createDataFrame([], TOTALS_SCHEMA)


def stream_daily_loads(
    spark: SparkSession, data_dir: str, output: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delivered, valid and rejected rows, plays and listeners per UTC load day, from a stream.

    Late rows count toward their own day; nothing is dropped as late.  Per-day counts
    merge by addition and per-day listeners by set union, one committed version per
    micro-batch.
    """
    root = output or new_table_path(spark, "daily_loads_stream")
    raw = (
        tables.stream_folder(spark, source, "triplets", max_files_per_trigger)
        if source
        else tables.stream_table(spark, data_dir, "triplets", max_files_per_trigger)
    )
    counts = VersionedTable(spark, root + "/counts")
    users = VersionedTable(spark, root + "/users", DataFrame.distinct)

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _key(batch_id)
        if counts.is_committed(key):
            return
        rows = batch.withColumn("day", utc_day(F.col("loaded_at"))).withColumn("_valid", cleaning.is_valid())
        part = rows.groupBy("day").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_valid")).alias("valid_rows"),
            F.sum(F.when(F.col("_valid"), F.col("plays"))).cast("long").alias("plays"),
        )
        day_users = rows.where("_valid").select("day", "user_id").distinct()
        if not users.is_committed(key):
            users.append(key, day_users)
        old = counts.current(DAY_COUNTS_SCHEMA)
        both = part if old is None else old.unionByName(part)
        counts.commit(
            key,
            both.groupBy("day").agg(
                F.sum("rows").cast("long").alias("rows"),
                F.sum("valid_rows").cast("long").alias("valid_rows"),
                F.sum("plays").cast("long").alias("plays"),
            ),
        )

    _run(raw, handle, root + "/_stream_checkpoint")
    c = counts.current(DAY_COUNTS_SCHEMA)
    if c is None:
        return spark.createDataFrame([], "day date, rows bigint, valid_rows bigint, rejected_rows bigint, plays bigint, listeners bigint")
    listeners = users.current(DAY_USERS_SCHEMA).groupBy("day").agg(F.count(F.lit(1)).alias("listeners"))
    return c.join(listeners, "day", "left").select(
        "day",
        "rows",
        "valid_rows",
        (F.col("rows") - F.col("valid_rows")).alias("rejected_rows"),
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"),
    )
