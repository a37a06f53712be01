"""Plan shape checks: native expressions only, hash aggregation for de-duplication,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from encore.plans import  listening
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_is_hash_aggregate_and_scan_is_pruned(spark):
    df = listening.top_active_users(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "SortAggregate" not in plan
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "GreaterThan(plays,0)" in formatted
    assert "ReadSchema: struct<line:string>" in formatted


@pytest.fixture()
def deliveries(spark, tmp_path):
    """A few listeners with 60 songs each, all of them popular, and one with a single song."""
    triplets = spark.range(30 * 60).selectExpr("concat('u', id div 60) AS user_id", "concat('s', id % 60) AS song_id", "1 AS plays", "timestamp'2026-01-01' AS loaded_at")
    triplets.union(spark.sql("SELECT 'light', 's1', 1, timestamp'2026-01-01'")).write.parquet(f"{tmp_path}/triplets.parquet")
    for name in ("mismatch_log", "accepted_log"):
        spark.sql("SELECT 0L AS line_no, 'no entry' AS line").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_active_listeners_are_found_in_one_shuffle(spark, deliveries):
    active = listening.filter_active_users(spark, deliveries)
    assert active.count() == 30 * 60 and _plan(active).count("Exchange hashpartitioning(user_id") == 1


def test_interactions_are_not_shuffled_to_meet_few_popular_songs(spark, deliveries):
    popular = listening.load_filtered(spark, deliveries)
    assert popular.count() == 30 * 60 and "Exchange hashpartitioning" not in _plan(popular)
