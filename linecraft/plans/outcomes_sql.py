"""Reference SQL (DuckDB dialect) for the schedule jobs in ``outcomes.py``."""

from linecraft.plans.features_sql import ALIAS_MAP_CTE, CANONICAL_GAMES_CTE, canon, canon_join

TEAM_GAME_RESULTS_CTES = ALIAS_MAP_CTE + CANONICAL_GAMES_CTE + """,
team_game_results AS (
    SELECT game_id, season, home_team AS team, away_team AS opponent, home_score AS team_score,
           away_score AS opponent_score, result, spread_line,
           CASE WHEN result > spread_line THEN 1 ELSE 0 END AS team_cover
    FROM canonical_games
    UNION ALL
    SELECT game_id, season, away_team, home_team, away_score, home_score, 0 - result, 0.0 - spread_line,
           CASE WHEN 0 - result > 0.0 - spread_line THEN 1 ELSE 0 END
    FROM canonical_games
)"""

TEAM_GAME_RESULTS_SQL = "WITH" + TEAM_GAME_RESULTS_CTES + """
SELECT game_id, team, opponent, team_score, opponent_score, result, spread_line, team_cover
FROM team_game_results
"""

COVER_OUTCOMES_SQL = "WITH" + TEAM_GAME_RESULTS_CTES + """
SELECT game_id, team AS actual_cover_team FROM team_game_results WHERE team_cover = 1
"""

PUSHED_GAMES_SQL = "WITH" + TEAM_GAME_RESULTS_CTES + """
SELECT g.game_id, g.result, g.spread_line
FROM (SELECT game_id FROM team_game_results GROUP BY game_id HAVING sum(team_cover) = 0) p
JOIN games g USING (game_id)
"""

COUNT_DISTINCT_GAMES_SQL = "SELECT CAST(count(DISTINCT game_id) AS BIGINT) AS games FROM games"

COUNT_COVERS_SQL = "WITH" + TEAM_GAME_RESULTS_CTES + """
SELECT CAST(coalesce(sum(team_cover), 0) AS BIGINT) AS covers FROM team_game_results
"""

ATS_RECORDS_SQL = "WITH" + TEAM_GAME_RESULTS_CTES + """
SELECT season, team,
       CAST(count(*) AS BIGINT) AS games,
       CAST(sum(CASE WHEN result > spread_line THEN 1 ELSE 0 END) AS BIGINT) AS covers,
       CAST(sum(CASE WHEN result = spread_line THEN 1 ELSE 0 END) AS BIGINT) AS pushes,
       CAST(sum(CASE WHEN result < spread_line THEN 1 ELSE 0 END) AS BIGINT) AS losses,
       CAST(sum(CASE WHEN result IS NULL OR spread_line IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unsettled
FROM team_game_results GROUP BY season, team
"""

SEASON_LINE_SUMMARY_SQL = """
SELECT season, game_type,
       CAST(count(*) AS BIGINT) AS games,
       avg(spread_line) AS mean_spread_line,
       avg(result) AS mean_result,
       CAST(count_if(result > spread_line) AS BIGINT) AS home_covers,
       CAST(count_if(result < spread_line) AS BIGINT) AS away_covers,
       CAST(count_if(result = spread_line) AS BIGINT) AS pushes
FROM games WHERE spread_line IS NOT NULL AND result IS NOT NULL
GROUP BY season, game_type
"""

WRITTEN_CODES_CTE = """
written_codes AS (
    SELECT 'games.away_team' AS source_column, away_team AS code FROM games
    UNION ALL SELECT 'games.home_team', home_team FROM games
    UNION ALL SELECT 'plays.posteam', posteam FROM plays
    UNION ALL SELECT 'plays.defteam', defteam FROM plays
)"""

CANONICAL_TEAM_CODES_SQL = "WITH" + ALIAS_MAP_CTE + "," + WRITTEN_CODES_CTE + f"""
SELECT DISTINCT w.code, {canon('w.code', 'a')} AS canonical
FROM written_codes w
{canon_join('w.code', 'a')}
WHERE w.code IS NOT NULL
"""

TEAM_CODE_USAGE_SQL = "WITH" + ALIAS_MAP_CTE + f""",
listed AS (
    SELECT game_id, season, away_team AS code FROM games
    UNION
    SELECT game_id, season, home_team AS code FROM games
)
SELECT {canon('l.code', 'a')} AS team, l.season, l.code, CAST(count(*) AS BIGINT) AS games
FROM listed l
{canon_join('l.code', 'a')}
GROUP BY ALL
"""

UNKNOWN_TEAM_CODES_SQL = "WITH" + WRITTEN_CODES_CTE + """,
known AS (
    SELECT upper(regexp_replace(team_abbr, '^\\s+|\\s+$', '', 'g')) AS code FROM teams
    UNION
    SELECT upper(regexp_replace(alias, '^\\s+|\\s+$', '', 'g')) FROM team_aliases
)
SELECT source_column, code, CAST(count(*) AS BIGINT) AS rows
FROM written_codes
WHERE code IS NOT NULL
  AND upper(regexp_replace(code, '^\\s+|\\s+$', '', 'g')) NOT IN (SELECT code FROM known)
GROUP BY source_column, code
"""

ATS_STREAKS_SQL = "WITH" + TEAM_GAME_RESULTS_CTES + """,
outcomes AS (
    SELECT t.season, t.team, g.week, t.game_id,
           CASE WHEN t.result > t.spread_line THEN 'cover'
                WHEN t.result < t.spread_line THEN 'fail'
                WHEN t.result = t.spread_line THEN 'push'
                ELSE 'unsettled' END AS outcome
    FROM team_game_results t JOIN games g USING (game_id)
),
islands AS (
    SELECT season, team, outcome,
           row_number() OVER (PARTITION BY season, team ORDER BY week, game_id, outcome)
           - row_number() OVER (PARTITION BY season, team, outcome ORDER BY week, game_id, outcome) AS island
    FROM outcomes
),
runs AS (
    SELECT season, team, outcome, count(*) AS run_length FROM islands GROUP BY season, team, outcome, island
)
SELECT season, team,
       CAST(sum(run_length) AS BIGINT) AS games,
       CAST(coalesce(max(CASE WHEN outcome = 'cover' THEN run_length END), 0) AS BIGINT) AS longest_cover_streak,
       CAST(coalesce(max(CASE WHEN outcome = 'fail' THEN run_length END), 0) AS BIGINT) AS longest_fail_streak
FROM runs GROUP BY season, team
"""

COVER_RATES_BY_LINE_SQL = """
WITH banded AS (
    SELECT floor(spread_line / 3.0) AS band, result, spread_line
    FROM games WHERE spread_line IS NOT NULL AND result IS NOT NULL
),
counted AS (
    SELECT band,
           CAST(count(*) AS BIGINT) AS games,
           CAST(count_if(result > spread_line) AS BIGINT) AS home_covers,
           CAST(count_if(result < spread_line) AS BIGINT) AS away_covers,
           CAST(count_if(result = spread_line) AS BIGINT) AS pushes,
           avg(result - spread_line) AS mean_margin_vs_line
    FROM banded GROUP BY band
)
SELECT CAST(band * 3.0 AS DOUBLE) AS line_low, CAST((band + 1) * 3.0 AS DOUBLE) AS line_high,
       games, home_covers, away_covers, pushes,
       CASE WHEN home_covers + away_covers > 0
            THEN home_covers / (home_covers + away_covers) END AS home_cover_rate,
       mean_margin_vs_line
FROM counted
"""
