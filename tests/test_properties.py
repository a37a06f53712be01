"""Properties that must hold for any input: repeats, partitioning and splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.operators import cleaning, sampling
from encore.sources.tables import read_triplets
from tests.conftest import data_dir, rows_of_spark


def test_repeated_rows_do_not_change_current_counts(spark):
    raw = read_triplets(spark, data_dir("odd"))
    once = cleaning.current_interactions(cleaning.valid_triplets(raw))
    twice = cleaning.current_interactions(cleaning.valid_triplets(raw.unionByName(raw)))
    a = {(r.user_id, r.song_id): (r.plays, r.loaded_at, r.versions) for r in once.collect()}
    b = {(r.user_id, r.song_id): (r.plays, r.loaded_at, r.versions) for r in twice.collect()}
    assert a.keys() == b.keys()
    assert all(a[k][:2] == b[k][:2] and 2 * a[k][2] == b[k][2] for k in a)


def test_splits_and_samples_ignore_partitioning(spark):
    raw = cleaning.current_interactions(cleaning.valid_triplets(read_triplets(spark, data_dir("odd"))))
    few = raw.coalesce(1)
    many = raw.repartition(13, "song_id")
    keys = ["user_id", "song_id"]
    s_a = sampling.sample_per_group(few, "user_id", keys, ["song_id"], 0.75).select(*keys, "rank")
    s_b = sampling.sample_per_group(many, "user_id", keys, ["song_id"], 0.75).select(*keys, "rank")
    assert rows_of_spark(s_a) == rows_of_spark(s_b)
    label = (F.col("plays") > 1).cast("int")
    t_a = sampling.stratified_split(few.withColumn("cls", label), "cls", keys, 0.8).select(*keys, "split")
    t_b = sampling.stratified_split(many.withColumn("cls", label), "cls", keys, 0.8).select(*keys, "split")
    assert rows_of_spark(t_a) == rows_of_spark(t_b)


def test_clean_plus_removed_equals_current(spark):
    d = data_dir("odd")
    from encore.plans.common import load_blocklist, load_current

    current = load_current(spark, d)
    blocked = load_blocklist(spark, d).blocked_songs
    clean = cleaning.clean_interactions(current, blocked)
    removed = current.join(blocked.select("song_id"), "song_id", "left_semi")
    assert clean.count() + removed.count() == current.count()
    assert clean.join(blocked.select("song_id"), "song_id", "left_semi").count() == 0
