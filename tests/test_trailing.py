"""Windows from stored day summaries against exact counts, and runs that continue a store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.operators import cleaning
from encore.plans import trailing
from encore.sources import tables
from tests.conftest import data_dir


def _exact(triplets):
    """(day, user, song, plays) of all valid rows."""
    valid = cleaning.valid_triplets(triplets).where("loaded_at is not null")
    return [tuple(r) for r in valid.select(trailing.utc_day("loaded_at"), "user_id", "song_id", "plays").collect()]


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_windows_are_close_to_exact_counts(spark, which):
    d = data_dir(which)
    rows = _exact(tables.read_triplets(spark, d))
    out = trailing.trailing_activity(spark, d).collect()
    assert sorted(r.day for r in out) == sorted({r[0] for r in rows})
    for r in out:
        window = [x for x in rows if r.day - dt.timedelta(27) <= x[0] <= r.day]
        assert r.rows == len(window)
        for got, place in ((r.listeners, 1), (r.songs, 2)):
            want = len({x[place] for x in window})
            assert abs(got - want) <= max(1, 0.05 * want)
        plays = [x[3] for x in window]
        for p, v in ((0.25, r.plays_p25), (0.5, r.plays_p50), (0.75, r.plays_p75)):
            assert v in plays
            assert sum(x < v for x in plays) <= (p + 0.05) * len(plays) and sum(x <= v for x in plays) >= (p - 0.05) * len(plays)


def test_new_days_are_added_to_a_store(spark, tmp_path):
    triplets = tables.read_triplets(spark, data_dir("odd"))
    store, until = str(tmp_path / "days"), F.lit("2026-03-01 12:00:00+00:00").cast("timestamp")
    earlier = {r.day: r for r in trailing.trailing_windows(trailing.add_days(spark, triplets.where(F.col("loaded_at") < until), store)).collect()}
    late = triplets.where(F.col("loaded_at") >= F.lit("2026-03-01 00:00:00+00:00").cast("timestamp"))
    continued = {r.day: r for r in trailing.trailing_windows(trailing.add_days(spark, late, store)).collect()}  # older deliveries are gone by now
    whole = {r.day: r.rows for r in trailing.trailing_activity(spark, data_dir("odd")).collect()}
    assert {day: r.rows for day, r in continued.items()} == whole
    cut = max(earlier)
    assert all(continued[day] == r for day, r in earlier.items() if day < cut) and len(continued) > len(earlier)
    again = trailing.trailing_windows(trailing.add_days(spark, triplets, store)).collect()
    assert {r.day: r.rows for r in again} == whole
