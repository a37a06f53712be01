"""Expected-result SQL (DuckDB dialect) for the incremental and streaming jobs' final tables."""

from encore.plans.listening_sql import CLEAN_CTES

STREAM_CLEAN_INTERACTIONS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean"

STREAM_USER_ACTIVITY_SQL = f"""WITH {CLEAN_CTES}
SELECT user_id, count(*) AS songs, CAST(sum(plays) AS BIGINT) AS total_plays, max(loaded_at) AS last_loaded_at
FROM cur GROUP BY user_id"""

STREAM_DAILY_LOADS_SQL = """
SELECT CAST(loaded_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND plays > 0) AS valid_rows,
       count(*) - count(*) FILTER (WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND plays > 0) AS rejected_rows,
       CAST(coalesce(sum(plays) FILTER (WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND plays > 0), 0) AS BIGINT) AS plays,
       count(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND plays > 0) AS listeners
FROM triplets GROUP BY 1"""

UPSERT_TRIPLET_BATCHES_SQL = f"""WITH {CLEAN_CTES},
agg AS (SELECT user_id, song_id, min(loaded_at) AS first_loaded_at, count(DISTINCT CAST(loaded_at AS DATE)) AS batches
        FROM valid GROUP BY user_id, song_id)
SELECT c.user_id, c.song_id, c.plays, a.first_loaded_at, c.loaded_at AS last_loaded_at, a.batches
FROM cur c JOIN agg a ON c.user_id = a.user_id AND c.song_id = a.song_id"""
