"""Reference SQL (DuckDB dialect) for the ingest jobs in ``ingest.py``."""

from linecraft.plans.features_sql import ALIAS_MAP_CTE, CANONICAL_GAMES_CTE, canon, canon_join

CHECKED_PLAYS_CTES = ALIAS_MAP_CTE + CANONICAL_GAMES_CTE + f""",
checked AS (
    SELECT p.*,
           {canon('p.posteam', 'ap')} AS pos,
           {canon('p.defteam', 'ad')} AS def,
           g.away_team AS g_away, g.home_team AS g_home, g.game_id IS NOT NULL AS known
    FROM plays p
    LEFT JOIN canonical_games g ON g.game_id = p.game_id
    {canon_join('p.posteam', 'ap')}
    {canon_join('p.defteam', 'ad')}
),
reasoned AS (
    SELECT *,
        CASE
            WHEN NOT known THEN 'unknown_game'
            WHEN rush NOT IN (0, 1) OR pass NOT IN (0, 1) OR (rush = 1 AND pass = 1) THEN 'bad_flag'
            WHEN (pos IS NOT NULL AND pos <> g_away AND pos <> g_home)
              OR (def IS NOT NULL AND def <> g_away AND def <> g_home)
              OR (pos IS NOT NULL AND def IS NOT NULL AND pos = def) THEN 'team_mismatch'
        END AS reason
    FROM checked
),
clean_plays AS (
    SELECT game_id, play_id, season, week, season_type, posteam, defteam, qtr, down, ydstogo,
           yardline_100, play_type, rush, pass, yards_gained, epa, "desc", ingested_at
    FROM (
        SELECT r.* REPLACE (pos AS posteam, def AS defteam, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa),
               row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) AS rn
        FROM reasoned r WHERE reason IS NULL
    ) WHERE rn = 1
)"""

PLAYS_INGEST_SQL = "WITH" + CHECKED_PLAYS_CTES + "\nSELECT * FROM clean_plays"

QUARANTINED_PLAYS_SQL = "WITH" + CHECKED_PLAYS_CTES + """
SELECT game_id, play_id, ingested_at, reason FROM reasoned WHERE reason IS NOT NULL
"""

REGULAR_SEASON_PLAYS_SQL = "WITH" + CHECKED_PLAYS_CTES + """
SELECT game_id, play_id, season, week, posteam, defteam, rush, pass, epa
FROM clean_plays WHERE season_type = 'REG'
"""

GAMES_UPSERT_SQL = "WITH" + ALIAS_MAP_CTE + CANONICAL_GAMES_CTE + """
SELECT game_id, season, game_type, week, gameday, weekday, gametime, away_team, away_score, home_team,
       home_score, result, spread_line, total_line, div_game, roof, surface,
       regexp_replace(away_coach, '^\\s+|\\s+$', '', 'g') AS away_coach,
       regexp_replace(home_coach, '^\\s+|\\s+$', '', 'g') AS home_coach,
       regexp_replace(stadium, '^\\s+|\\s+$', '', 'g') AS stadium
FROM canonical_games
"""
