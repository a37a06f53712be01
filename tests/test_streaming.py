"""Streaming and incremental jobs: final tables equal the batch definitions, and stops,
restarts, replays and out-of-order arrival change nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.plans.common import load_clean
from encore.sources.tables import read_triplets
from encore.streaming import interactions as S
from encore.streaming import interactions_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark

CASES = [
    (S.stream_clean_interactions, sql.STREAM_CLEAN_INTERACTIONS_SQL),
    (S.stream_user_activity, sql.STREAM_USER_ACTIVITY_SQL),
    (S.stream_daily_loads, sql.STREAM_DAILY_LOADS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, job, query):
    d = data_dir("odd")
    assert_same_rows(job(spark, d), duck(d), query)


def _parts(spark, d, pieces: int, reverse: bool) -> list:
    """Split the triplets into pieces by load time (optionally latest first)."""
    # A small test table: one global window is fine here.
    w = Window.orderBy("loaded_at", "user_id", "song_id", "plays")
    raw = read_triplets(spark, d).withColumn("_b", F.ntile(pieces).over(w))
    order = range(pieces, 0, -1) if reverse else range(1, pieces + 1)
    return [raw.where(F.col("_b") == b).drop("_b") for b in order]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_restart_and_late_arrival(spark, job, query):
    d = data_dir("odd")
    src = tempfile.mkdtemp(prefix="encore-src-")
    out = tempfile.mkdtemp(prefix="encore-out-") + "/table"
    parts = _parts(spark, d, 4, reverse=True)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{src}/part{i}")
    first = job(spark, d, output=out, source=src + "/*", max_files_per_trigger=1)
    first.count()
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{src}/part{i}")
    again = job(spark, d, output=out, source=src + "/*", max_files_per_trigger=1)
    assert_same_rows(again, duck(d), query)
    # A restart with nothing new leaves the table as it is.
    assert rows_of_spark(job(spark, d, output=out, source=src + "/*")) == rows_of_spark(again)


def test_upsert_batches_resume_and_rerun(spark):
    d = data_dir("odd")
    out = tempfile.mkdtemp(prefix="encore-upsert-") + "/table"
    partial = S.upsert_triplet_batches(spark, d, output=out, stop_after=5)
    assert partial.count() > 0
    full = S.upsert_triplet_batches(spark, d, output=out)
    assert_same_rows(full, duck(d), sql.UPSERT_TRIPLET_BATCHES_SQL)
    assert rows_of_spark(S.upsert_triplet_batches(spark, d, output=out)) == rows_of_spark(full)


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    source = spark.read.parquet(data_dir("sf0.001") + "/triplets.parquet")
    for name in ("mismatch_log", "accepted_log"):
        spark.read.parquet(data_dir("sf0.001") + f"/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    source.repartition(3).write.parquet(str(tmp_path / "triplets.parquet"))
    columns = ["user_id", "song_id", "plays", "loaded_at"]
    want = rows_of_spark(load_clean(spark, str(tmp_path)).select(*columns))
    assert want and rows_of_spark(S.stream_clean_interactions(spark, str(tmp_path)).select(*columns)) == want


def test_interrupted_commit_keeps_the_table(spark, tmp_path):
    from encore.streaming.versioned import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "t"))
    table.commit("001", spark.range(3))
    (tmp_path / "t/_commits/.002-abc").write_text("")  # what a crash before the rename leaves
    assert table.committed_keys() == ["001"] and table.current().count() == 3
    (tmp_path / "t/_commits/002").write_text("")
    with pytest.raises(RuntimeError, match="empty"):
        table.current()


def test_batches_store_only_their_changes(spark, tmp_path):
    from encore.streaming.versioned import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "t"), lambda rows: rows.groupBy("id").agg(F.sum("n").alias("n")), fan_out=3)
    for day in range(11):
        table.append(f"{day:03d}", spark.createDataFrame([(0, 1), (day + 1, 1)], "id int, n bigint"))
        assert len(table.latest_paths()) <= 2 * 3
        assert sorted(map(tuple, table.current().collect())) == [(0, day + 1), *((i + 1, 1) for i in range(day + 1))]
    assert spark.read.parquet(str(tmp_path / "t/changes/0/*")).count() == 11 * 2


def test_upserted_days_do_not_copy_the_table(spark, tmp_path):
    S.upsert_triplet_batches(spark, data_dir("odd"), output=str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t/*/*/*"))
    assert stored.count() == stored.agg(F.sum("batches")).first()[0]  # one row per pair and day
