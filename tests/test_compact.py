"""Compact ids, and clean interactions that are stored once."""

from pyspark.sql import functions as F

from encore.functions.compact import compact_id, original_id
from encore.plans import listening
from encore.sources import tables


def test_ids_come_back_as_they_were(spark):
    ids = ["00ff", "00FF", "0f0", "", "a\n", "ab\n", "ü", "\x00", "\x01ab", "b80344d063b5ccb3212f76538f3d9e43d87dca9e", None]
    rows = spark.createDataFrame([(x,) for x in ids], "id string").select("id", compact_id(F.col("id")).alias("compact")).select("*", original_id(F.col("compact")).alias("back")).collect()
    assert [r.back for r in rows] == ids
    assert len({bytes(r.compact) for r in rows if r.compact is not None}) == len(ids) - 1
    assert len(rows[-2].compact) == 21


def test_filters_read_stored_interactions(spark, tmp_path, capsys):
    rows = [(f"{user:02x}", f"s{song}", 1 + song, None) for user in (1, 2) for song in range(49 + user)]
    spark.createDataFrame(rows + rows, tables.TRIPLETS).withColumn("loaded_at", F.lit("2020-01-01").cast("timestamp")).write.parquet(f"{tmp_path}/triplets.parquet")
    for name in ("mismatch_log", "accepted_log"):
        spark.createDataFrame([], tables.LOG_LINES).write.parquet(f"{tmp_path}/{name}.parquet")
    active = listening.filter_active_users(spark, str(tmp_path))
    assert sorted(map(tuple, active.collect())) == sorted(r[:3] for r in rows if r[0] != "00")
    active.explain()
    assert "triplets.parquet" not in capsys.readouterr().out  # deliveries are deduplicated once, not for the count as well
