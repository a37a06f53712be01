"""Listening jobs compared with expected-result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from encore.plans import listening
from encore.plans import listening_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (listening.ingest_triplets, sql.INGESTED_TRIPLETS_SQL),
    (listening.triplet_quarantine, sql.QUARANTINED_TRIPLETS_SQL),
    (listening.parse_mismatch_log, sql.PARSED_MISMATCHES_SQL),
    (listening.parse_accepted_log, sql.PARSED_ACCEPTED_SQL),
    (listening.malformed_log_lines, sql.MALFORMED_LINES_SQL),
    (listening.unresolved_mismatches, sql.UNRESOLVED_MISMATCHES_SQL),
    (listening.song_blocklist, sql.SONG_BLOCKLIST_SQL),
    (listening.clean_interactions, sql.CLEAN_INTERACTIONS_SQL),
    (listening.top_active_users, sql.TOP_ACTIVE_USERS_SQL),
    (listening.top_played_songs, sql.TOP_PLAYED_SONGS_SQL),
    (listening.user_activity, sql.USER_ACTIVITY_SQL),
    (listening.user_log_counts, sql.USER_LOG_COUNTS_SQL),
    (listening.song_popularity, sql.SONG_POPULARITY_SQL),
    (listening.top_user_coverage, sql.TOP_USER_COVERAGE_SQL),
    (listening.key_cardinality, sql.KEY_CARDINALITY_SQL),
    (listening.distinct_entities, sql.DISTINCT_ENTITIES_SQL),
    (listening.describe_activity, sql.DESCRIBE_ACTIVITY_SQL),
    (listening.activity_quantiles_exact, sql.ACTIVITY_QUANTILES_EXACT_SQL),
    (listening.user_activity_histogram, sql.USER_ACTIVITY_HISTOGRAM_SQL),
    (listening.song_popularity_histogram, sql.SONG_POPULARITY_HISTOGRAM_SQL),
    (listening.filter_active_users, sql.FILTERED_ACTIVE_USERS_SQL),
    (listening.filter_popular_songs, sql.FILTERED_POPULAR_SONGS_SQL),
    (listening.cleaning_retention_report, sql.CLEANING_RETENTION_REPORT_SQL),
    (listening.top_k_user_songs, sql.TOP_K_USER_SONGS_SQL),
    (listening.blocked_song_impact, sql.BLOCKED_SONG_IMPACT_SQL),
    (listening.preview_triplets, sql.PREVIEW_TRIPLETS_SQL),
    (listening.raw_line_counts, sql.RAW_LINE_COUNTS_SQL),
    (listening.sample_per_user, sql.SAMPLE_PER_USER_SQL),
    (listening.listener_song_retention, sql.LISTENER_SONG_RETENTION_SQL),
]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, which, job, query):
    d = data_dir(which)
    assert_same_rows(job(spark, d), duck(d), query)
