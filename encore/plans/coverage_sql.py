"""Expected-result SQL (DuckDB dialect) for the coverage jobs, used in tests."""

from encore.plans.coverage import LINKS

_IDS = {
    "triplets.song_id": "SELECT song_id AS id FROM triplets",
    "song_metadata.song_id": "SELECT song_id AS id FROM song_metadata",
    "song_metadata.track_id": "SELECT track_id AS id FROM song_metadata",
    "genre_assignments.track_id": "SELECT track_id AS id FROM genre_assignments",
    "audio_features.track_ref": "SELECT regexp_replace(regexp_replace(track_ref, '^''', ''), '''$', '') AS id FROM audio_features",
}


def _link(source: str, target: str) -> str:
    found = f"id IN (SELECT id FROM ({_IDS[target]}) WHERE id IS NOT NULL)"
    return f"""
SELECT '{source}' AS from_column, '{target}' AS to_column, count(id) AS "rows", count(id) FILTER ({found}) AS matched_rows,
       count(DISTINCT id) AS ids, count(DISTINCT id) FILTER ({found}) AS matched_ids
FROM ({_IDS[source]})"""


DATASET_LINK_COVERAGE_SQL = " UNION ALL ".join(_link(*pair) for a, b in LINKS for pair in ((a, b), (b, a)))
