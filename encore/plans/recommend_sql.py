"""Expected-result SQL (DuckDB dialect) for the recommender data preparation and baseline."""

from encore.functions.hashing import uniform_sql
from encore.plans.listening_sql import CLEAN_CTES

SPLIT_CTE = f"""{CLEAN_CTES},
au AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 50),
a AS (SELECT user_id, song_id, plays FROM clean WHERE user_id IN (SELECT user_id FROM au)),
ps AS (SELECT song_id FROM a GROUP BY song_id HAVING count(*) >= 25),
f AS (SELECT * FROM a WHERE song_id IN (SELECT song_id FROM ps)),
sp AS (SELECT *, CASE WHEN {uniform_sql("als_split", "user_id", "song_id")} < 0.75 THEN 'train' ELSE 'test' END AS split FROM f),
tu AS (SELECT DISTINCT user_id FROM sp WHERE split = 'train'),
cold AS (SELECT * FROM sp WHERE split = 'test' AND user_id NOT IN (SELECT user_id FROM tu)),
warm AS (SELECT * FROM sp WHERE split = 'train' OR user_id IN (SELECT user_id FROM tu))"""

INTERACTION_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT user_id, song_id, plays, split FROM warm"

COLD_START_ROWS_SQL = f"WITH {SPLIT_CTE} SELECT user_id, song_id, plays FROM cold"

RELEVANT_ITEMS_SQL = f"""WITH {SPLIT_CTE}
SELECT user_id, list(song_id ORDER BY plays DESC, song_id) AS songs, list(plays ORDER BY plays DESC, song_id) AS plays,
       count(*) AS n FROM warm WHERE split = 'test' GROUP BY user_id"""

ENCODE_IDS_SQL = f"""WITH {SPLIT_CTE}
SELECT 'user' AS kind, user_id AS id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS idx, count(*) AS rows
FROM f GROUP BY user_id
UNION ALL
SELECT 'song', song_id, CAST(row_number() OVER (ORDER BY count(*) DESC, song_id) - 1 AS INTEGER), count(*) FROM f GROUP BY song_id"""

POPULARITY_RANKING_EVAL_SQL = f"""WITH {SPLIT_CTE},
top AS (SELECT song_id, row_number() OVER (ORDER BY sum(plays) DESC, song_id) AS rk
        FROM warm WHERE split = 'train' GROUP BY song_id ORDER BY sum(plays) DESC, song_id LIMIT 10),
rel AS (SELECT DISTINCT user_id, song_id FROM warm WHERE split = 'test'),
sizes AS (SELECT user_id, count(*) AS r FROM rel GROUP BY user_id),
hits AS (SELECT rel.user_id, top.rk FROM rel JOIN top ON rel.song_id = top.song_id),
hc AS (SELECT h1.user_id, h1.rk, (SELECT count(*) FROM hits h2 WHERE h2.user_id = h1.user_id AND h2.rk <= h1.rk) AS upto FROM hits h1),
ks AS (SELECT unnest([5, 10]) AS k),
pu AS (SELECT ks.k, s.user_id, s.r,
              (SELECT count(*) FROM hc WHERE hc.user_id = s.user_id AND hc.rk <= ks.k) AS h,
              (SELECT coalesce(sum(1.0 / log2(hc.rk + 1)), 0) FROM hc WHERE hc.user_id = s.user_id AND hc.rk <= ks.k) AS dcg,
              (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(ks.k, s.r) + 1) t(i)) AS idcg,
              (SELECT coalesce(sum(hc.upto / hc.rk), 0) FROM hc WHERE hc.user_id = s.user_id AND hc.rk <= 10) AS ap
       FROM sizes s, ks)
SELECT CAST(k AS INTEGER) AS k, count(*) AS users, avg(h / k) AS precision_at_k, avg(dcg / idcg) AS ndcg_at_k, avg(ap / r) AS map
FROM pu GROUP BY k"""
