"""Link coverage of the delivered datasets, compared with SQL run by DuckDB."""

from __future__ import annotations

import pytest

from encore.plans import coverage
from encore.plans.coverage_sql import DATASET_LINK_COVERAGE_SQL
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_sql(spark, which):
    assert_same_rows(coverage.dataset_link_coverage(spark, data_dir(which)), duck(data_dir(which)), DATASET_LINK_COVERAGE_SQL)


def test_empty_tables_have_zero_rows(spark):
    none = spark.createDataFrame([], "id string")
    (row, back) = coverage.link_coverage({"a": none, "b": none}, [("a", "b")]).collect()
    assert tuple(row) == ("a", "b", 0, 0, 0, 0) and tuple(back) == ("b", "a", 0, 0, 0, 0)
