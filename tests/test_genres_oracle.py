"""Feature and genre jobs compared with expected-result SQL run by DuckDB."""

from __future__ import annotations

import numpy as np
import pytest

from encore.plans import genres
from encore.plans import genres_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (genres.attribute_schemas, sql.ATTRIBUTE_SCHEMAS_SQL),
    (genres.attribute_types, sql.ATTRIBUTE_TYPES_SQL),
    (genres.load_audio_features, sql.LOAD_AUDIO_FEATURES_SQL),
    (genres.feature_length_violations, sql.FEATURE_LENGTH_VIOLATIONS_SQL),
    (genres.clean_genre_labels, sql.CLEAN_GENRE_LABELS_SQL),
    (genres.genre_distribution, sql.GENRE_DISTRIBUTION_SQL),
    (genres.labelled_features, sql.LABELLED_FEATURES_SQL),
    (genres.rap_class_balance, sql.RAP_CLASS_BALANCE_SQL),
    (genres.song_metadata_typed, sql.SONG_METADATA_TYPED_SQL),
    (genres.duplicate_song_metadata, sql.DUPLICATE_SONG_METADATA_SQL),
    (genres.genre_listening_share, sql.GENRE_LISTENING_SHARE_SQL),
    (genres.user_genre_profile, sql.USER_GENRE_PROFILE_SQL),
    (genres.artist_popularity, sql.ARTIST_POPULARITY_SQL),
    (genres.artist_genre_mix, sql.ARTIST_GENRE_MIX_SQL),
]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, which, job, query):
    d = data_dir(which)
    assert_same_rows(job(spark, d), duck(d), query)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_correlation_matches_numpy(spark, which):
    d = data_dir(which)
    con = duck(d)
    cols = sql.FEATURES
    complete = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols)
    x = np.array(con.execute(f"WITH {sql.FEATURES_CTE} SELECT {', '.join(cols)} FROM feats WHERE {complete}").fetchall())
    want = np.corrcoef(x, rowvar=False)
    got = {(r.feature_a, r.feature_b): r.corr for r in genres.feature_correlation_matrix(spark, d).collect()}
    assert len(got) == 100
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            assert got[(a, b)] == pytest.approx(want[i, j], abs=1e-9)
    pairs = {(r.feature_a, r.feature_b) for r in genres.correlated_feature_pairs(spark, d).collect()}
    assert pairs == {(a, b) for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j and want[i, j] > 0.95}
    kept = [r.feature for r in genres.prune_correlated_features(spark, d).orderBy("position").collect()]
    assert not any(want[cols.index(a), cols.index(b)] > 0.95 for a in kept for b in kept if a < b)


def test_genre_feature_profile_matches_pruned_columns(spark):
    d = data_dir("odd")
    kept = genres.kept_features(spark, d)
    con = duck(d)
    prof = genres.genre_feature_profile(spark, d)
    got = {(r.genre, r.feature): (r.rows, r.mean) for r in prof.collect()}
    want_rows = dict(con.execute(f"WITH {sql.LABELLED_CTE} SELECT genre, count(*) FROM labelled GROUP BY genre").fetchall())
    assert {f for _, f in got} == set(kept)
    for (genre, feature), (rows, mean) in got.items():
        assert rows == want_rows[genre]
        want = con.execute(f"WITH {sql.LABELLED_CTE} SELECT avg({feature}) FROM labelled WHERE genre = ?", [genre]).fetchone()[0]
        assert mean == pytest.approx(want, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_feature_statistics_within_float_tolerance(spark, which):
    # Values reach 1e15, so sums differ in their last bits with summation order; the
    # report is compared with a relative tolerance instead of exact rounding.
    d = data_dir(which)
    got = {r.feature: r for r in genres.feature_statistics(spark, d).collect()}
    want = {r[0]: r for r in duck(d).execute(sql.FEATURE_STATISTICS_SQL).fetchall()}
    assert set(got) == set(want)
    for name, w in want.items():
        g = got[name]
        assert g["count"] == w[1]
        for a, b in ((g["mean"], w[2]), (g["stddev"], w[3]), (g["min"], w[4]), (g["max"], w[5])):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_pruned_feature_table_keeps_rows_complete_in_kept_columns(spark):
    d = data_dir("odd")
    kept = [r.feature for r in sorted(genres.prune_correlated_features(spark, d).collect(), key=lambda r: r.position)]
    whole = [(r.track_id, [r[c] for c in kept]) for r in genres.load_features(spark, d).collect()]
    want = [(t, v) for t, v in whole if all(x is not None and x == x for x in v)]
    assert want and sorted(want) == sorted((r.track_id, r.features) for r in genres.pruned_feature_table(spark, d).collect())
