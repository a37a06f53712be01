"""Expected-result SQL (DuckDB dialect) for the feature and genre jobs, used in tests."""

from encore.plans.listening_sql import CLEAN_CTES

FAMILY = "moments_v1"
D = 10
FEATURES = [f"feature_{k:04d}" for k in range(D)]
_WS = r"'^[ \t\r\n]+|[ \t\r\n]+$'"

ATTRIBUTE_LINES_CTE = f"""
al AS (SELECT DISTINCT family, line_no, regexp_replace(line, {_WS}, '', 'g') AS s FROM feature_attributes),
ap AS (SELECT family, line_no, split_part(s, ',', 1) AS source_name,
              regexp_replace(regexp_extract(s, '^[^,]*,(.*)$', 1), {_WS}, '', 'g') AS tok,
              row_number() OVER (PARTITION BY family ORDER BY line_no) - 1 AS position,
              max(line_no) OVER (PARTITION BY family) AS last FROM al)"""

ATTRIBUTE_SCHEMAS_SQL = f"""WITH {ATTRIBUTE_LINES_CTE}
SELECT family, CAST(position AS INTEGER) AS position, source_name,
       CASE WHEN line_no = last THEN 'track_id' ELSE 'feature_' || lpad(CAST(position AS VARCHAR), 4, '0') END AS column_name,
       CASE WHEN tok IN ('real', 'NUMERIC') THEN 'DOUBLE' WHEN tok IN ('string', 'STRING') THEN 'STRING' END AS spark_type
FROM ap"""

ATTRIBUTE_TYPES_SQL = f"""
SELECT regexp_replace(regexp_extract(regexp_replace(line, {_WS}, '', 'g'), '^[^,]*,(.*)$', 1), {_WS}, '', 'g') AS type_token,
       count(*) AS lines, count(DISTINCT family) AS families
FROM feature_attributes GROUP BY 1"""

_UNQUOTE = "regexp_replace(regexp_replace(track_ref, '^''', ''), '''$', '')"
_VALUES = ", ".join(f"feature_values[{k + 1}] AS {c}" for k, c in enumerate(FEATURES))

FEATURES_CTE = f"""
feats AS (SELECT DISTINCT {_UNQUOTE} AS track_id, {_VALUES} FROM audio_features
          WHERE family = '{FAMILY}' AND len(feature_values) =
                (SELECT count(*) - 1 FROM (SELECT DISTINCT family, line_no FROM feature_attributes WHERE family = '{FAMILY}')))"""

LOAD_AUDIO_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM feats"

FEATURE_LENGTH_VIOLATIONS_SQL = """
WITH lens AS (SELECT family, CAST(count(*) - 1 AS INTEGER) AS expected
              FROM (SELECT DISTINCT family, line_no FROM feature_attributes) GROUP BY family)
SELECT a.track_ref, a.family, CAST(len(a.feature_values) AS INTEGER) AS n_values, l.expected
FROM audio_features a LEFT JOIN lens l ON a.family = l.family
WHERE l.expected IS NULL OR len(a.feature_values) IS DISTINCT FROM l.expected"""

FEATURE_STATISTICS_SQL = f"WITH {FEATURES_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max "
    f"FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM feats)"
    for c in FEATURES
)

_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)

LABELS_CTE = f"""{CLEAN_CTES},
labels AS (SELECT DISTINCT track_id, genre FROM genre_assignments g
           WHERE genre IS NOT NULL AND NOT EXISTS (SELECT 1 FROM unresolved u WHERE u.track_id = g.track_id))"""

CLEAN_GENRE_LABELS_SQL = f"WITH {LABELS_CTE} SELECT * FROM labels"

GENRE_DISTRIBUTION_SQL = f"""WITH {LABELS_CTE},
c AS (SELECT genre, count(*) AS tracks FROM labels GROUP BY genre)
SELECT genre, tracks, tracks / sum(tracks) OVER () AS share,
       CAST(row_number() OVER (ORDER BY tracks DESC, genre) AS INTEGER) AS rank FROM c"""

LABELLED_CTE = f"""{LABELS_CTE}, {FEATURES_CTE},
complete AS (SELECT * FROM feats WHERE {_COMPLETE}),
single AS (SELECT track_id FROM complete GROUP BY track_id HAVING count(*) = 1),
labelled AS (SELECT c.track_id, l.genre, CAST(CASE WHEN l.genre = 'Rap' THEN 1 ELSE 0 END AS INTEGER) AS is_rap,
                    {", ".join("c." + f for f in FEATURES)}
             FROM complete c JOIN labels l ON c.track_id = l.track_id
             WHERE c.track_id IN (SELECT track_id FROM single))"""

LABELLED_FEATURES_SQL = f"WITH {LABELLED_CTE} SELECT * FROM labelled"

RAP_CLASS_BALANCE_SQL = f"""WITH {LABELLED_CTE}
SELECT is_rap, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM labelled GROUP BY is_rap"""

_NUM = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _dbl(c: str) -> str:
    s = f"trim({c}, ' \t\r\n')"
    return f"CASE WHEN regexp_full_match({s}, {_NUM}) THEN TRY_CAST({s} AS DOUBLE) END AS {c}"


def _big(c: str) -> str:
    s = f"trim({c}, ' \t\r\n')"
    return (
        f"CASE WHEN regexp_full_match({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN regexp_full_match({s}, {_NUM}) AND TRY_CAST({s} AS DOUBLE) = floor(TRY_CAST({s} AS DOUBLE)) "
        f"THEN TRY_CAST(TRY_CAST({s} AS DOUBLE) AS BIGINT) END AS {c}"
    )


SONG_METADATA_TYPED_SQL = (
    "SELECT song_id, track_id, artist_id, artist_name, title, release, artist_location, artist_mbid, "
    + ", ".join(_dbl(c) for c in ["artist_familiarity", "artist_hotness", "song_hotness", "artist_latitude", "artist_longitude"])
    + ", "
    + ", ".join(_big(c) for c in ["artist_digital_id", "artist_playme_id", "release_digital_id", "track_digital_id"])
    + " FROM song_metadata"
)

DUPLICATE_SONG_METADATA_SQL = """
SELECT song_id, count(*) AS rows, list_sort(list(DISTINCT track_id) FILTER (WHERE track_id IS NOT NULL)) AS tracks,
       coalesce(list_sort(list(DISTINCT release) FILTER (WHERE release IS NOT NULL)), []) AS releases
FROM song_metadata GROUP BY song_id HAVING count(*) > 1"""

SONG_GENRE_CTE = f"""{LABELS_CTE},
one_track AS (SELECT song_id, min(track_id) AS track_id FROM song_metadata GROUP BY song_id HAVING count(DISTINCT track_id) = 1),
one_genre AS (SELECT track_id, min(genre) AS genre FROM labels GROUP BY track_id HAVING count(*) = 1),
sg AS (SELECT o.song_id, g.genre FROM one_track o JOIN one_genre g ON o.track_id = g.track_id),
cg AS (SELECT c.*, coalesce(sg.genre, 'unknown') AS genre FROM clean c LEFT JOIN sg ON c.song_id = sg.song_id)"""

GENRE_LISTENING_SHARE_SQL = f"""WITH {SONG_GENRE_CTE}
SELECT genre, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs, CAST(sum(plays) AS BIGINT) AS plays,
       sum(plays) / sum(sum(plays)) OVER () AS play_share FROM cg GROUP BY genre"""

USER_GENRE_PROFILE_SQL = f"""WITH {SONG_GENRE_CTE},
up AS (SELECT user_id, genre, CAST(sum(plays) AS BIGINT) AS plays FROM cg WHERE genre <> 'unknown' GROUP BY user_id, genre),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, genre) AS rk,
             sum(plays) OVER (PARTITION BY user_id) AS known_plays, count(*) OVER (PARTITION BY user_id) AS genres FROM up)
SELECT user_id, genre AS top_genre, plays AS top_plays, CAST(known_plays AS BIGINT) AS known_plays,
       plays / known_plays AS top_share, genres FROM r WHERE rk = 1"""

ARTIST_POPULARITY_SQL = f"""WITH {CLEAN_CTES},
sa AS (SELECT song_id, min(artist_id) AS artist_id FROM song_metadata WHERE artist_id IS NOT NULL
       GROUP BY song_id HAVING count(DISTINCT artist_id) = 1)
SELECT sa.artist_id, count(DISTINCT c.user_id) AS listeners, count(DISTINCT c.song_id) AS songs,
       CAST(sum(c.plays) AS BIGINT) AS plays
FROM clean c JOIN sa ON c.song_id = sa.song_id GROUP BY sa.artist_id"""

ARTIST_GENRE_MIX_SQL = f"""WITH {SONG_GENRE_CTE},
sa AS (SELECT song_id, min(artist_id) AS artist_id FROM song_metadata WHERE artist_id IS NOT NULL
       GROUP BY song_id HAVING count(DISTINCT artist_id) = 1),
mix AS (SELECT artist_id, genre, count(DISTINCT cg.song_id) AS songs, CAST(sum(plays) AS BIGINT) AS plays
        FROM cg JOIN sa ON cg.song_id = sa.song_id GROUP BY ALL)
SELECT *, plays / sum(plays) OVER (PARTITION BY artist_id) AS play_share,
       CASE WHEN genre <> 'unknown'
            THEN plays / sum(plays) FILTER (genre <> 'unknown') OVER (PARTITION BY artist_id) END AS labelled_share
FROM mix"""
