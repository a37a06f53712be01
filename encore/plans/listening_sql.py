"""Expected-result SQL (DuckDB dialect) for the listening jobs, used to check them in tests.

Each constant is a complete query over views named like the delivered tables
(``triplets``, ``mismatch_log``, ``accepted_log``, ``song_metadata``,
``genre_assignments``, ...).
"""

from encore.functions.hashing import uniform_sql


def _well_formed(e: str) -> str:
    text = f"substr({e}, 48)"
    left = f"split_part({text}, '  !=  ', 1)"
    right = f"split_part({text}, '  !=  ', 2)"

    def count(s: str, sep: str) -> str:
        return f"((length({s}) - length(replace({s}, '{sep}', ''))) // {len(sep)})"

    return (
        f"(regexp_matches({e}, '(?s)^ERROR: <.{{18}} .{{18}}> ') AND {count(text, '  !=  ')} = 1 "
        f"AND {count(left, '  -  ')} = 1 AND {count(right, '  -  ')} = 1)"
    )


def _fields(e: str) -> str:
    text = f"substr({e}, 48)"
    left = f"split_part({text}, '  !=  ', 1)"
    right = f"split_part({text}, '  !=  ', 2)"
    return (
        f"substr({e}, 9, 18) AS song_id, split_part({left}, '  -  ', 1) AS song_artist, "
        f"split_part({left}, '  -  ', 2) AS song_title, substr({e}, 28, 18) AS track_id, "
        f"split_part({right}, '  -  ', 1) AS track_artist, split_part({right}, '  -  ', 2) AS track_title"
    )


PARSED_MISMATCHES_SQL = f"SELECT DISTINCT {_fields('line')} FROM mismatch_log WHERE {_well_formed('line')}"

PARSED_ACCEPTED_SQL = (
    f"SELECT DISTINCT {_fields('e')} FROM (SELECT substr(line, 3) AS e FROM accepted_log "
    f"WHERE starts_with(line, '< ')) WHERE {_well_formed('e')}"
)

MALFORMED_LINES_SQL = (
    f"SELECT 'mismatch' AS source, line_no, line FROM mismatch_log "
    f"WHERE starts_with(line, 'ERROR: <') AND NOT {_well_formed('line')} "
    f"UNION ALL SELECT 'accepted' AS source, line_no, line FROM accepted_log "
    f"WHERE starts_with(line, '< ERROR: <') AND NOT {_well_formed('substr(line, 3)')}"
)

# Common table expressions: valid rows, current interactions, blocklist and clean rows.
CLEAN_CTES = f"""
valid AS (SELECT * FROM triplets WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND plays > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, song_id ORDER BY loaded_at DESC, plays DESC) AS rn,
                  count(*) OVER (PARTITION BY user_id, song_id) AS versions FROM valid),
cur AS (SELECT user_id, song_id, plays, loaded_at, versions FROM ranked WHERE rn = 1),
mm AS ({PARSED_MISMATCHES_SQL}),
acc AS ({PARSED_ACCEPTED_SQL}),
unresolved AS (SELECT * FROM mm WHERE NOT EXISTS (SELECT 1 FROM acc WHERE acc.song_id = mm.song_id)),
blocked AS (SELECT DISTINCT song_id FROM unresolved),
clean AS (SELECT user_id, song_id, plays, loaded_at FROM cur
          WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.song_id = cur.song_id))
"""

INGESTED_TRIPLETS_SQL = f"WITH {CLEAN_CTES} SELECT user_id, song_id, plays, loaded_at, versions FROM cur"

QUARANTINED_TRIPLETS_SQL = """
SELECT user_id, song_id, plays, loaded_at,
       CASE WHEN user_id IS NULL THEN 'null_user' WHEN song_id IS NULL THEN 'null_song'
            WHEN plays IS NULL THEN 'null_plays' ELSE 'non_positive_plays' END AS reason
FROM triplets WHERE user_id IS NULL OR song_id IS NULL OR plays IS NULL OR plays <= 0
"""

UNRESOLVED_MISMATCHES_SQL = f"WITH {CLEAN_CTES} SELECT * FROM unresolved"

SONG_BLOCKLIST_SQL = f"""WITH {CLEAN_CTES}
SELECT song_id, list_sort(list(DISTINCT track_id)) AS track_ids, count(*) AS entries FROM unresolved GROUP BY song_id"""

CLEAN_INTERACTIONS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean"

TOP_ACTIVE_USERS_SQL = f"""WITH {CLEAN_CTES},
act AS (SELECT user_id, sum(plays) AS total_plays, count(DISTINCT song_id) AS songs FROM clean GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY total_plays DESC, user_id) AS INTEGER) AS rank, user_id, total_plays, songs
FROM act ORDER BY total_plays DESC, user_id LIMIT 10"""

TOP_PLAYED_SONGS_SQL = f"""WITH {CLEAN_CTES},
pop AS (SELECT song_id, sum(plays) AS total_plays, count(*) AS listeners FROM clean GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY total_plays DESC, song_id) AS INTEGER) AS rank, song_id, total_plays, listeners
FROM pop ORDER BY total_plays DESC, song_id LIMIT 10"""

USER_ACTIVITY_SQL = f"""WITH {CLEAN_CTES}
SELECT user_id, count(DISTINCT song_id) AS songs, sum(plays) AS total_plays FROM clean GROUP BY user_id"""

USER_LOG_COUNTS_SQL = f"""WITH {CLEAN_CTES}
SELECT user_id, count(*) AS rows, count(DISTINCT song_id) AS songs, sum(plays) AS total_plays FROM valid GROUP BY user_id"""

SONG_POPULARITY_SQL = f"""WITH {CLEAN_CTES}
SELECT song_id, count(*) AS listeners, sum(plays) AS total_plays FROM clean GROUP BY song_id"""

TOP_USER_COVERAGE_SQL = f"""WITH {CLEAN_CTES},
act AS (SELECT user_id, sum(plays) AS total_plays, count(*) AS songs FROM clean GROUP BY user_id),
top AS (SELECT * FROM act ORDER BY total_plays DESC, user_id LIMIT 1),
al AS (SELECT count(DISTINCT song_id) AS all_songs FROM clean)
SELECT user_id, total_plays, songs, all_songs, 100.0 * songs / all_songs AS coverage_pct FROM top, al"""

KEY_CARDINALITY_SQL = """
SELECT 'triplets' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(user_id) AS non_null, count(DISTINCT user_id) AS distinct_values FROM triplets
UNION ALL SELECT 'triplets', 'song_id', count(*), count(song_id), count(DISTINCT song_id) FROM triplets
UNION ALL SELECT 'song_metadata', 'song_id', count(*), count(song_id), count(DISTINCT song_id) FROM song_metadata
UNION ALL SELECT 'song_metadata', 'track_id', count(*), count(track_id), count(DISTINCT track_id) FROM song_metadata
UNION ALL SELECT 'genre_assignments', 'track_id', count(*), count(track_id), count(DISTINCT track_id) FROM genre_assignments
"""

DISTINCT_ENTITIES_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id FROM triplets)) AS users,
       (SELECT count(*) FROM (SELECT DISTINCT song_id FROM triplets)) AS songs
"""

_MEASURES = f"""WITH {CLEAN_CTES},
act AS (SELECT user_id, sum(plays) AS total_plays, count(*) AS songs FROM clean GROUP BY user_id),
pop AS (SELECT song_id, count(*) AS listeners, sum(plays) AS total_plays FROM clean GROUP BY song_id),
m AS (SELECT 'user_total_plays' AS measure, total_plays AS value FROM act
      UNION ALL SELECT 'user_songs', songs FROM act
      UNION ALL SELECT 'song_listeners', listeners FROM pop
      UNION ALL SELECT 'song_total_plays', total_plays FROM pop)"""

DESCRIBE_ACTIVITY_SQL = f"""{_MEASURES}
SELECT measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       CAST(min(value) AS BIGINT) AS min, CAST(max(value) AS BIGINT) AS max FROM m GROUP BY measure"""

ACTIVITY_QUANTILES_EXACT_SQL = f"""{_MEASURES},
h AS (SELECT measure, value, count(*) AS c FROM m GROUP BY measure, value),
cum AS (SELECT measure, value, sum(c) OVER (PARTITION BY measure ORDER BY value) AS cum,
               sum(c) OVER (PARTITION BY measure) AS n FROM h),
ps AS (SELECT CAST(unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS DOUBLE) AS p)
SELECT measure, p, CAST(min(value) AS BIGINT) AS value FROM cum, ps
WHERE cum >= greatest(1, ceil(p * n)) GROUP BY measure, p"""

USER_ACTIVITY_HISTOGRAM_SQL = f"""WITH {CLEAN_CTES},
act AS (SELECT user_id, sum(plays) AS total_plays FROM clean GROUP BY user_id),
b AS (SELECT CAST(CASE WHEN total_plays = 1050 THEN 20 ELSE floor(total_plays / 50) END AS INTEGER) AS bucket
      FROM act WHERE total_plays BETWEEN 0 AND 1050),
all_b AS (SELECT CAST(i AS INTEGER) AS bucket FROM range(21) t(i))
SELECT all_b.bucket, CAST(50 * all_b.bucket AS BIGINT) AS lower, CAST(50 * all_b.bucket + 50 AS BIGINT) AS upper,
       count(b.bucket) AS users FROM all_b LEFT JOIN b ON all_b.bucket = b.bucket GROUP BY all_b.bucket"""

SONG_POPULARITY_HISTOGRAM_SQL = f"""WITH {CLEAN_CTES},
pop AS (SELECT song_id, count(*) AS listeners FROM clean GROUP BY song_id),
b AS (SELECT CAST(CASE WHEN listeners = 1050 THEN 20 ELSE floor(listeners / 50) END AS INTEGER) AS bucket
      FROM pop WHERE listeners BETWEEN 0 AND 1050),
all_b AS (SELECT CAST(i AS INTEGER) AS bucket FROM range(21) t(i))
SELECT all_b.bucket, CAST(50 * all_b.bucket AS BIGINT) AS lower, CAST(50 * all_b.bucket + 50 AS BIGINT) AS upper,
       count(b.bucket) AS songs FROM all_b LEFT JOIN b ON all_b.bucket = b.bucket GROUP BY all_b.bucket"""

FILTERED_ACTIVE_USERS_SQL = f"""WITH {CLEAN_CTES},
au AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 50)
SELECT user_id, song_id, plays FROM clean WHERE user_id IN (SELECT user_id FROM au)"""

FILTERED_POPULAR_SONGS_SQL = f"""WITH {CLEAN_CTES},
au AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 50),
a AS (SELECT user_id, song_id, plays FROM clean WHERE user_id IN (SELECT user_id FROM au)),
ps AS (SELECT song_id FROM a GROUP BY song_id HAVING count(*) >= 25)
SELECT * FROM a WHERE song_id IN (SELECT song_id FROM ps)"""

CLEANING_RETENTION_REPORT_SQL = f"""WITH {CLEAN_CTES},
au AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 50),
a AS (SELECT user_id, song_id, plays FROM clean WHERE user_id IN (SELECT user_id FROM au)),
ps AS (SELECT song_id FROM a GROUP BY song_id HAVING count(*) >= 25),
p AS (SELECT * FROM a WHERE song_id IN (SELECT song_id FROM ps)),
s AS (
  SELECT 'raw' AS stage, 1 AS stage_order, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs FROM triplets
  UNION ALL SELECT 'valid', 2, count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM valid
  UNION ALL SELECT 'current', 3, count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM cur
  UNION ALL SELECT 'clean', 4, count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM clean
  UNION ALL SELECT 'active_users', 5, count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM a
  UNION ALL SELECT 'popular_songs', 6, count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM p)
SELECT s.stage, CAST(s.stage_order AS INTEGER) AS stage_order, s.rows, s.users, s.songs,
       s.rows / r.rows AS row_ratio, s.users / r.users AS user_ratio, s.songs / r.songs AS song_ratio
FROM s, (SELECT * FROM s WHERE stage = 'raw') r"""

TOP_K_USER_SONGS_SQL = f"""WITH {CLEAN_CTES},
r AS (SELECT user_id, song_id, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, song_id) AS rk FROM clean)
SELECT user_id, list(song_id ORDER BY rk) AS top_songs FROM r WHERE rk <= 5 GROUP BY user_id"""

BLOCKED_SONG_IMPACT_SQL = f"""WITH {CLEAN_CTES}
SELECT b.song_id, count(c.song_id) AS rows, CAST(coalesce(sum(c.plays), 0) AS BIGINT) AS plays
FROM blocked b LEFT JOIN cur c ON b.song_id = c.song_id GROUP BY b.song_id"""

PREVIEW_TRIPLETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY loaded_at NULLS FIRST, user_id NULLS FIRST, song_id NULLS FIRST, plays NULLS FIRST) AS INTEGER) AS row_number,
       user_id, song_id, plays, loaded_at
FROM triplets ORDER BY loaded_at NULLS FIRST, user_id NULLS FIRST, song_id NULLS FIRST, plays NULLS FIRST LIMIT 10"""

RAW_LINE_COUNTS_SQL = """
SELECT 'triplets' AS table_name, count(*) AS rows FROM triplets
UNION ALL SELECT 'mismatch_log', count(*) FROM mismatch_log
UNION ALL SELECT 'accepted_log', count(*) FROM accepted_log
UNION ALL SELECT 'song_metadata', count(*) FROM song_metadata
UNION ALL SELECT 'genre_assignments', count(*) FROM genre_assignments
UNION ALL SELECT 'feature_attributes', count(*) FROM feature_attributes
UNION ALL SELECT 'audio_features', count(*) FROM audio_features"""

SAMPLE_PER_USER_SQL = f"""WITH {CLEAN_CTES},
r AS (SELECT user_id, song_id, plays,
             row_number() OVER (PARTITION BY user_id ORDER BY {uniform_sql("sample", "user_id", "song_id")}, song_id) AS rk,
             count(*) OVER (PARTITION BY user_id) AS n FROM clean)
SELECT user_id, song_id, plays, CAST(rk AS INTEGER) AS rank FROM r
WHERE CAST(rk AS DECIMAL(20, 0)) < 0.75 * CAST(n AS DECIMAL(20, 0))"""

LISTENER_SONG_RETENTION_SQL = f"""WITH {CLEAN_CTES},
del AS (SELECT DISTINCT user_id, song_id, CAST(date_trunc('month', loaded_at) AS DATE) AS month FROM valid
        WHERE song_id NOT IN (SELECT song_id FROM blocked)),
dated AS (SELECT *, month > min(month) OVER (PARTITION BY user_id, song_id) AS back FROM del)
SELECT month, count(DISTINCT user_id) AS listeners, count(DISTINCT user_id) FILTER (back) AS returning_listeners,
       count(DISTINCT user_id) FILTER (back) / count(DISTINCT user_id) AS retention,
       count(*) FILTER (NOT back) AS new_songs, count(*) FILTER (back) AS returning_songs,
       CAST(sum(count(*) FILTER (NOT back)) OVER (ORDER BY month) AS BIGINT) AS history
FROM dated GROUP BY month"""
