"""Reference SQL (DuckDB) for the drives of each game."""

from linecraft.plans.ingest_sql import PLAYS_INGEST_SQL

DRIVE_SUMMARY_SQL = f"""
WITH held AS (
    SELECT *, CASE WHEN qtr <= 2 THEN 2 WHEN qtr <= 4 THEN 4 ELSE qtr END AS half
    FROM ({PLAYS_INGEST_SQL}) WHERE posteam IS NOT NULL
), marked AS (
    SELECT *, lag((posteam, half)) OVER (PARTITION BY game_id ORDER BY play_id) IS DISTINCT FROM (posteam, half) AS starts
    FROM held
), numbered AS (
    SELECT *, CAST(sum(CAST(starts AS INT)) OVER (PARTITION BY game_id ORDER BY play_id) AS INT) AS drive
    FROM marked
)
SELECT game_id, drive, any_value(g.season) AS season, any_value(g.week) AS week, min(posteam) AS team,
    list(yardline_100 ORDER BY play_id)[1] AS start_yardline_100,
    count(*) FILTER (rush = 1 OR pass = 1) AS plays,
    CAST(coalesce(sum(yards_gained) FILTER (rush = 1 OR pass = 1), 0) AS BIGINT) AS yards,
    coalesce(sum(epa) FILTER (rush = 1 OR pass = 1), 0) AS epa,
    list(play_type ORDER BY play_id)[-1] AS last_play_type
FROM numbered JOIN games g USING (game_id)
GROUP BY game_id, drive
"""
