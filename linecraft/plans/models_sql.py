"""Reference SQL (DuckDB dialect) for the model-table jobs in ``models.py``."""

from linecraft.plans.features_sql import MATCHUP_FEATURES_CTES

MODEL_ROWS_CTES = MATCHUP_FEATURES_CTES + """,
model_rows AS (SELECT game_id, season, 0.0 - spread_line AS y FROM matchup_features)"""

SEASON_SPLIT_SQL = "WITH" + MODEL_ROWS_CTES + """
SELECT game_id, season, 'train' AS split, y AS label FROM model_rows
WHERE season IN (2017, 2018, 2019, 2020) AND y IS NOT NULL
UNION ALL
SELECT game_id, season, 'test', y FROM model_rows WHERE season > 2020
"""

ASSIGN_FOLDS_SQL = "WITH" + MODEL_ROWS_CTES + """
SELECT game_id,
       CAST(1 + (CAST(('0x' || substr(md5('234:' || game_id), 1, 8)) AS UBIGINT) % 10) AS INTEGER) AS fold
FROM model_rows WHERE season IN (2017, 2018, 2019, 2020) AND y IS NOT NULL
"""

LINE_SUMMARY_SQL = "WITH" + MODEL_ROWS_CTES + """
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(y) = count(*) THEN avg(y) END AS mean,
       CASE WHEN count(y) = count(*) THEN min(y) END AS min,
       CASE WHEN count(y) = count(*) THEN max(y) END AS max
FROM model_rows
"""

LINE_MEDIAN_SQL = "WITH" + MODEL_ROWS_CTES + """
SELECT CASE WHEN count(y) = count(*) THEN quantile_cont(y, 0.5) END AS median FROM model_rows
"""

LINE_HISTOGRAM_SQL = "WITH" + MODEL_ROWS_CTES + """,
vals AS (SELECT y FROM model_rows WHERE y IS NOT NULL),
rng AS (SELECT min(y) AS lo, max(y) AS hi, count(*) AS total, (max(y) - min(y)) / 30.0 AS w FROM vals),
bins AS (SELECT range AS bin FROM range(1, 31)),
edges AS (
    SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS lower,
           CASE WHEN bin = 30 THEN hi ELSE lo + bin * w END AS upper
    FROM bins, rng WHERE hi > lo
)
SELECT e.bin, e.lower, e.upper,
       CAST((SELECT count(*) FROM vals
             WHERE vals.y >= e.lower AND (vals.y < e.upper OR (e.bin = 30 AND vals.y <= e.upper))) AS BIGINT) AS count
FROM edges e
UNION ALL
SELECT 1, lo, hi, CAST(total AS BIGINT) FROM rng WHERE hi = lo
"""
