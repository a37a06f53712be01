"""Expected-result SQL (DuckDB dialect) for splits, resampling and stand-in metrics."""

from encore.functions.hashing import uniform_sql
from encore.plans.genres_sql import LABELLED_CTE

U_SPLIT = uniform_sql("split", "track_id", "genre")

SPLITS_CTE = f"""{LABELLED_CTE},
rs AS (SELECT *, CASE WHEN {U_SPLIT} < 0.8 THEN 'train' ELSE 'test' END AS split FROM labelled),
class_ranked AS (SELECT *, row_number() OVER (PARTITION BY is_rap ORDER BY {U_SPLIT}, track_id, genre) AS rk,
                  count(*) OVER (PARTITION BY is_rap) AS n FROM labelled),
ss AS (SELECT * EXCLUDE (rk, n), CASE WHEN CAST(rk AS DECIMAL(20, 0)) < 0.8 * CAST(n AS DECIMAL(20, 0)) THEN 'train' ELSE 'test' END AS split
       FROM class_ranked),
tr AS (SELECT * FROM ss WHERE split = 'train'),
cnt AS (SELECT count(*) FILTER (WHERE is_rap = 1) AS n1, count(*) FILTER (WHERE is_rap = 0) AS n0 FROM tr),
ds AS (SELECT tr.* FROM tr, cnt WHERE is_rap <> 0 OR {uniform_sql("downsample", "track_id", "genre")} < (2.0 * n1) / n0),
copies AS (SELECT t FROM range(1, 21) r(t))"""

RANDOM_SPLIT_SQL = f"WITH {SPLITS_CTE} SELECT track_id, genre, is_rap, split FROM rs"
STRATIFIED_SPLIT_SQL = f"WITH {SPLITS_CTE} SELECT track_id, genre, is_rap, split FROM ss"
DOWNSAMPLE_MAJORITY_SQL = f"WITH {SPLITS_CTE} SELECT track_id, genre, is_rap FROM ds"


def _upsampled(source: str) -> str:
    hits = (
        f"(SELECT count(*) FROM copies WHERE {uniform_sql('upsample', 's.track_id', 's.genre', 'copies.t')} < 0.1)"
    )
    return f"""up AS (SELECT s.track_id, s.genre, s.is_rap,
                  CASE WHEN s.is_rap = 0 THEN 1 WHEN s.is_rap = 1 THEN {hits} ELSE 0 END AS c FROM {source} s)
SELECT up.track_id, up.genre, up.is_rap, CAST(r.copy AS INTEGER) AS copy
FROM up JOIN (SELECT t AS copy FROM copies) r ON r.copy <= up.c"""


UPSAMPLE_MINORITY_SQL = f"WITH {SPLITS_CTE}, {_upsampled('tr')}"
HYBRID_RESAMPLE_SQL = f"WITH {SPLITS_CTE}, {_upsampled('ds')}"

CLASS_WEIGHTS_SQL = f"""WITH {LABELLED_CTE}
SELECT track_id, genre, is_rap, CASE WHEN is_rap = 1 THEN 20.0 ELSE 1.0 END::DOUBLE AS weight FROM labelled"""

WEIGHTS_BY_CLASS_SQL = f"""SELECT is_rap, list_sort(list(DISTINCT weight)) AS weights FROM ({CLASS_WEIGHTS_SQL}) GROUP BY is_rap"""

GENRE_INDEX_SQL = f"""WITH {LABELLED_CTE}
SELECT genre, CAST(row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS INTEGER) AS genre_index, count(*) AS rows
FROM labelled GROUP BY genre"""

_STANDIN = f"""{SPLITS_CTE},
bp AS (SELECT is_rap AS label, feature_0000 AS score, CASE WHEN feature_0000 > 1.5 THEN 1 ELSE 0 END AS prediction
       FROM ss WHERE split = 'test')"""

BINARY_METRICS_SQL = f"""WITH {_STANDIN},
c AS (SELECT count(*) AS total, count(*) FILTER (WHERE label = 1) AS actual_pos, count(*) FILTER (WHERE label = 0) AS actual_neg,
             count(*) FILTER (WHERE prediction = 1) AS pred_pos, count(*) FILTER (WHERE prediction = 0) AS pred_neg,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM bp)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN total > 0 THEN (tp + tn) / total END AS accuracy FROM c"""

AREA_UNDER_ROC_SQL = f"""WITH {_STANDIN},
p AS (SELECT score FROM bp WHERE label = 1 AND score IS NOT NULL),
n AS (SELECT score FROM bp WHERE label <> 1 AND score IS NOT NULL),
pairs AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS s FROM p, n)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,
       CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0
            THEN (SELECT s FROM pairs) / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auroc"""

_MC = f"""{SPLITS_CTE},
gi AS (SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS gidx FROM labelled GROUP BY genre),
mp AS (SELECT CAST(gi.gidx AS INTEGER) AS label,
              CAST(CASE WHEN {uniform_sql("predict", "rs.track_id", "rs.genre")} < 0.6 THEN gi.gidx ELSE 0 END AS INTEGER) AS prediction
       FROM rs JOIN gi ON rs.genre = gi.genre WHERE rs.split = 'test'),
classes AS (SELECT label AS c FROM mp UNION SELECT prediction FROM mp),
pc AS (SELECT c, (SELECT count(*) FROM mp WHERE label = c) AS actual, (SELECT count(*) FROM mp WHERE prediction = c) AS predicted,
              (SELECT count(*) FROM mp WHERE label = c AND prediction = c) AS tp FROM classes),
pm AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
              CASE WHEN actual > 0 THEN tp / actual END AS recall FROM pc),
pf AS (SELECT *, CASE WHEN recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
                      ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pm)"""

MULTICLASS_METRICS_SQL = f"""WITH {_MC}
SELECT sum(actual) AS total, sum(tp) / sum(actual) AS accuracy, sum(precision * actual) / sum(actual) AS weighted_precision,
       sum(recall * actual) / sum(actual) AS weighted_recall, sum(f1 * actual) / sum(actual) AS weighted_f1
FROM pf WHERE actual > 0"""

PER_CLASS_METRICS_SQL = f"""WITH {_MC}
SELECT CAST(pf.c AS INTEGER) AS class_index, gi.genre, pf.actual, pf.predicted, pf.tp, pf.precision, pf.recall, pf.f1
FROM pf LEFT JOIN gi ON pf.c = gi.gidx"""

PREDICTION_DISTRIBUTION_SQL = f"""WITH {_MC}
SELECT CAST(mp.prediction AS INTEGER) AS prediction, gi.genre, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM mp LEFT JOIN gi ON mp.prediction = gi.gidx GROUP BY mp.prediction, gi.genre"""
