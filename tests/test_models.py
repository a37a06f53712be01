"""Model operators on planted signal, and the laws of the classification jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.functions.hashing import uniform
from encore.operators import models
from encore.plans import classify
from tests.conftest import data_dir

COLS = ["x0", "x1", "x2"]


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows: x0 carries the label, x1 and x2 are noise.
    base = spark.range(3000).select(F.col("id").cast("string").alias("track_id"))
    u = [uniform(f"n{i}", "track_id") for i in range(4)]
    label = (u[0] < 0.2).cast("int")
    return base.select(
        "track_id",
        label.alias("is_rap"),
        (label * 1.5 + u[1]).alias("x0"),
        (u[2] * 100).alias("x1"),
        (u[3] - 0.5).alias("x2"),
    ).withColumn("split", F.when(uniform("s", "track_id") < 0.8, "train").otherwise("test"))


def test_forests_do_not_depend_on_how_rows_are_divided(planted):
    train, test = planted.where("split = 'train'"), planted.where("split = 'test'")
    divided = (train, train.repartition(7), train.orderBy(F.desc("x1")).coalesce(1))
    scores = [sorted(models.binary_scores(models.fit(rows, COLS, "is_rap", models.random_forest(5, 4)), test, ["track_id"]).collect()) for rows in divided]
    assert scores[0] == scores[1] == scores[2]


def test_threshold_sweep_laws(spark):
    out = sorted(classify.threshold_sweep(spark, data_dir("odd")).collect(), key=lambda r: r.threshold)
    assert [r.threshold for r in out] == [0.2, 0.5, 0.7]
    totals = {r.tp + r.fp + r.fn + r.tn for r in out}
    assert len(totals) == 1
    assert out[0].tp + out[0].fp >= out[1].tp + out[1].fp >= out[2].tp + out[2].fp
    assert len({r.auroc for r in out}) == 1


def test_multiclass_job_outputs_valid_indexes(spark):
    out = classify.multinomial_genre(spark, data_dir("odd"))
    rows = out.collect()
    n_genres = classify.genre_index(spark, data_dir("odd")).count()
    assert rows and all(0 <= r.prediction < n_genres and 0.0 <= r.probability <= 1.0 for r in rows)


def test_scale_features_unit_train_stddev(spark):
    d = data_dir("odd")
    out = classify.scale_features(spark, d)
    kept = classify.kept_features(spark, d)
    rows = out.where("split = 'train'").select("scaled").collect()
    assert rows and all(len(r.scaled) == len(kept) for r in rows)
    for i in range(len(kept)):
        values = [r.scaled[i] for r in rows]
        n = len(values)
        mean = sum(values) / n
        std = (sum((v - mean) ** 2 for v in values) / (n - 1)) ** 0.5
        assert std == pytest.approx(1.0, abs=1e-9)
    # Signs are kept: values are divided, never centred.
    raw = {(r.track_id, r.genre): r for r in classify.stratified_split_df(spark, d).collect()}
    for r in out.limit(20).collect():
        src = raw[(r.track_id, r.genre)]
        assert all((a >= 0) == (getattr(src, c) >= 0) for a, c in zip(r.scaled, kept))


def test_small_training_sets_are_boosted_in_one_task(spark, monkeypatch):
    rows = models.place_rows(spark.range(100).toDF("x"))
    assert rows.rdd.getNumPartitions() > 1 == models.gather_rows(rows).rdd.getNumPartitions()
    assert sorted(r.x for r in models.gather_rows(rows).collect()) == list(range(100))
    monkeypatch.setattr(models, "TASK_ROWS", 40)
    assert models.gather_rows(rows).rdd.getNumPartitions() == 3
