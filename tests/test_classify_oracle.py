"""Splits, resampling and stand-in metrics compared with expected-result SQL run by DuckDB."""

from __future__ import annotations

import pytest

from encore.plans import classify
from encore.plans import classify_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (classify.random_split, sql.RANDOM_SPLIT_SQL),
    (classify.stratified_split, sql.STRATIFIED_SPLIT_SQL),
    (classify.downsample_majority, sql.DOWNSAMPLE_MAJORITY_SQL),
    (classify.upsample_minority, sql.UPSAMPLE_MINORITY_SQL),
    (classify.hybrid_resample, sql.HYBRID_RESAMPLE_SQL),
    (classify.class_weights, sql.CLASS_WEIGHTS_SQL),
    (classify.weights_by_class, sql.WEIGHTS_BY_CLASS_SQL),
    (classify.genre_index, sql.GENRE_INDEX_SQL),
    (classify.binary_metrics, sql.BINARY_METRICS_SQL),
    (classify.area_under_roc, sql.AREA_UNDER_ROC_SQL),
    (classify.multiclass_metrics, sql.MULTICLASS_METRICS_SQL),
    (classify.per_class_metrics, sql.PER_CLASS_METRICS_SQL),
    (classify.prediction_distribution, sql.PREDICTION_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, which, job, query):
    d = data_dir(which)
    assert_same_rows(job(spark, d), duck(d), query)
