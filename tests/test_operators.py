"""Small hand-checked cases for individual operators, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.functions.hashing import uniform
from encore.functions.ranking import global_index, rank_within_groups, top_k_per_group
from encore.operators import cleaning, features, profiling, sampling


def test_uniform_matches_documented_value(spark):
    value = spark.range(1).select(uniform("split", F.lit(7))).head()[0]
    assert value == pytest.approx(1611918285 / 2**32)


def test_log_parsing_rules(spark):
    # Made-up log lines for the test: one good entry with a lone hyphen in a title,
    # one with single-spaced separators, one with a short id, a comment and a blank.
    lines = [
        (0, "ERROR: <SO0000000000000001 TR0000000000000001> North Choir  -  Tide - Live  !=  Öster Band  -  Harbour"),
        (1, "ERROR: <SO0000000000000002 TR0000000000000002> A  -  B != C  -  D"),
        (2, "ERROR: <SO00000000001 TR0000000000000003> A  -  B  !=  C  -  D"),
        (3, "# comment"),
        (4, ""),
        (5, "ERROR: <SO0000000000000001 TR0000000000000001> North Choir  -  Tide - Live  !=  Öster Band  -  Harbour"),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    parsed = cleaning.parse_mismatch_lines(df).collect()
    assert [tuple(r) for r in parsed] == [
        ("SO0000000000000001", "North Choir", "Tide - Live", "TR0000000000000001", "Öster Band", "Harbour")
    ]
    accepted = spark.createDataFrame(
        [(0, "2d1"), (1, "< " + lines[0][1]), (2, "\\ No newline at end of file")], "line_no long, line string"
    )
    assert cleaning.parse_accepted_lines(accepted).count() == 1
    bad = cleaning.malformed_lines(df, accepted).collect()
    assert sorted(r.line_no for r in bad) == [1, 2]


def test_invalid_reasons_in_order(spark):
    rows = [(None, None, None), ("u", None, 1), ("u", "s", None), ("u", "s", 0), ("u", "s", -2), ("u", "s", 3)]
    df = spark.createDataFrame(rows, "user_id string, song_id string, plays int").withColumn(
        "loaded_at", F.current_timestamp()
    )
    got = [r.reason for r in cleaning.quarantined_triplets(df).collect()]
    assert sorted(got) == sorted(["null_user", "null_song", "null_plays", "non_positive_plays", "non_positive_plays"])


def test_latest_row_wins_then_larger_plays(spark):
    rows = [
        ("u", "s", 3, "2026-01-01 00:00:00"),
        ("u", "s", 5, "2026-01-02 00:00:00"),
        ("u", "s", 2, "2026-01-02 00:00:00"),
        ("u", "s", 5, "2026-01-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "user_id string, song_id string, plays int, t string").select(
        "user_id", "song_id", "plays", F.to_timestamp("t").alias("loaded_at")
    )
    r = cleaning.current_interactions(df).collect()
    assert len(r) == 1 and r[0].plays == 5 and r[0].versions == 4 and str(r[0].loaded_at).startswith("2026-01-02")


def test_histogram_edges(spark):
    values = [(-1.0,), (0.0,), (49.0,), (50.0,), (1049.0,), (1050.0,), (1051.0,), (None,), (float("nan"),)]
    df = spark.createDataFrame(values, "v double")
    got = {r.bucket: r["count"] for r in profiling.histogram(df, "v").collect()}
    assert len(got) == 21 and got[0] == 2 and got[1] == 1 and got[20] == 2
    assert sum(got.values()) == 5


def test_exact_quantiles_one_to_ten(spark):
    df = spark.createDataFrame([("m", v) for v in range(1, 11)], "measure string, value long")
    got = {r.p: r.value for r in profiling.exact_quantiles(df).collect()}
    assert [got[p] for p in (0.0, 0.25, 0.5, 0.75, 1.0)] == [1, 3, 5, 8, 10]


def test_approx_quantiles_meet_rank_bound(spark):
    values = [v * v % 1013 for v in range(5000)]
    df = spark.createDataFrame([("m", v) for v in values], "measure string, value long")
    n = len(values)
    for r in profiling.approx_quantiles(df, rel_error=0.05).collect():
        below = sum(1 for v in values if v < r.value)
        at_most = sum(1 for v in values if v <= r.value)
        assert below <= (r.p + 0.05) * n and at_most >= (r.p - 0.05) * n


def test_top_k_per_group_ties(spark):
    df = spark.createDataFrame([("u", "7", 2), ("u", "3", 2), ("u", "9", 5)], "user_id string, song_id string, plays int")
    ranked = top_k_per_group(df, ["user_id"], [F.col("plays").desc(), F.col("song_id").asc()], 2, ["song_id"], salt_buckets=4)
    assert [r.song_id for r in ranked.orderBy("rank").collect()] == ["9", "3"]


def test_rank_within_groups_with_slices(spark):
    rows = [("big", f"k{i:04d}") for i in range(500)] + [("small", "a"), ("small", "b")]
    df = spark.createDataFrame(rows, "g string, k string").withColumn("u", uniform("t", "k"))
    sliced = rank_within_groups(df, ["g"], "u", ["k"], slices=64)
    whole = rank_within_groups(df, ["g"], "u", ["k"], slices=1)
    a = sorted((r.g, r.k, r["rank"], r.group_rows) for r in sliced.collect())
    b = sorted((r.g, r.k, r["rank"], r.group_rows) for r in whole.collect())
    assert a == b
    assert sorted(r["rank"] for r in sliced.where("g = 'big'").collect()) == list(range(1, 501))


def test_global_index_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(str(i), i % 7) for i in range(300)], "id string, rows long")
    out = global_index(df, [F.col("rows").desc(), F.col("id").asc()], "idx", partitions=5).collect()
    want = sorted(((-r.rows, r.id) for r in out))
    got = sorted(out, key=lambda r: r.idx)
    assert [r.idx for r in got] == list(range(300))
    assert [(-r.rows, r.id) for r in got] == want


def test_stratified_split_sizes(spark):
    rows = [(c, f"{c}-{i}") for c, n in ((0, 10), (1, 11), (2, 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "label int, key string")
    out = sampling.stratified_split(df, "label", ["key"], 0.8)
    got = {r.label: r["count"] for r in out.where("split = 'train'").groupBy("label").count().collect()}
    assert got.get(0) == 7 and got.get(1) == 8 and got.get(2, 0) == 0


def test_upsample_mean_copies_near_two(spark):
    df = spark.range(4000).select(F.col("id").cast("string").alias("key"), F.lit(1).alias("label"))
    out = sampling.upsample(df, "label", ["key"], 20, 0.1)
    assert 1.85 < out.count() / 4000 < 2.15
    assert out.where("copy < 1").count() == 0


def test_prune_rules():
    cols = ["a", "b", "c", "d"]
    m = [[1.0, 0.99, 0.0, 0.0], [0.99, 1.0, 0.99, 0.0], [0.0, 0.99, 1.0, 0.0], [0.0, 0.0, 0.0, 1.0]]
    assert features.prune_correlated(cols, m) == [0, 2, 3]
    m2 = [[1.0, 0.99, 0.0, 0.0], [0.99, 1.0, 0.0, 0.0], [0.0, 0.0, 1.0, -0.99], [0.0, 0.0, -0.99, 1.0]]
    assert features.prune_correlated(cols, m2) == [1, 2, 3]


def test_unknown_type_token_fails(spark):
    df = spark.createDataFrame([("fam", 1, "x,real"), ("fam", 2, "y,integer"), ("fam", 3, "id,STRING")], "family string, line_no int, line string")
    with pytest.raises(Exception, match="fam"):
        features.attribute_schemas(df).collect()


def test_binary_label_exact(spark):
    df = spark.createDataFrame([("Rap",), ("Rap ",), (None,), ("rap",)], "genre string")
    assert [r.y for r in df.select(features.binary_label(F.col("genre"), "Rap").alias("y")).collect()] == [1, 0, 0, 0]


def test_select_and_assemble_features(spark):
    df = spark.createDataFrame([("t1", 1.0, 5.0), ("t2", None, 5.0), ("t3", float("nan"), 1.0)], "track_id string, feature_0000 double, feature_0001 double")
    picked = features.select_features(df, indexes=[1], keep=["track_id"])
    assert picked.columns == ["track_id", "feature_0001"]
    kept = features.assemble_features(df, ["feature_0000", "feature_0001"], skip_invalid=True)
    assert [r.track_id for r in kept.collect()] == ["t1"]


def test_weights_by_class(spark):
    df = sampling.class_weights(spark.createDataFrame([(0,), (1,), (1,)], "is_rap int"), "is_rap")
    got = {r.is_rap: r.weights for r in profiling.weights_by_class(df, "is_rap").collect()}
    assert got == {0: [1.0], 1: [20.0]}


def test_latest_key_is_exact_for_the_largest_count_and_missing_times(spark):
    import datetime as dt

    from encore.functions.latest import key_plays, key_timestamp, latest_key

    rows = [(dt.datetime(2026, 1, 5, 1, 2, 3, 456789), 2**31 - 1), (dt.datetime(1969, 12, 31, 23, 59, 59, 999999), 1), (None, 7)]
    key = latest_key(F.col("at"), F.col("plays"))
    df = spark.createDataFrame(rows, "at timestamp, plays int")
    again = latest_key(key_timestamp(key), key_plays(key))  # as repeated merges do
    assert [tuple(r) for r in df.select(key_timestamp(again), key_plays(again)).collect()] == rows
    assert df.select(F.max(key).alias("k")).select(key_plays(F.col("k"))).first()[0] == 2**31 - 1


def test_correlation_of_constant_and_tiny_columns(spark):
    from encore.operators.features import correlation_matrix

    rows = [(float(i), 0.1, i * 1e-9 + 1e-8, -2.0 * i) for i in range(20)]
    m = correlation_matrix(spark.createDataFrame(rows, "a double, flat double, tiny double, minus double"), ["a", "flat", "tiny", "minus"])
    assert [x is None for x in m[1]] == [True] * 4 and m[0][1] is None
    assert abs(m[0][2] - 1) < 1e-9 and abs(m[0][3] + 1) < 1e-9


def test_null_feature_arrays_are_quarantined(spark):
    from encore.operators.features import length_violations

    attributes = spark.createDataFrame([("f", 1, "x,real"), ("f", 2, "id,STRING")], "family string, line_no int, line string")
    features = spark.createDataFrame([("'A'", "f", [1.0]), ("'B'", "f", None), ("'C'", "f", [1.0, 2.0])], "track_ref string, family string, feature_values array<double>")
    assert sorted(r["track_ref"] for r in length_violations(features, attributes).collect()) == ["'B'", "'C'"]
