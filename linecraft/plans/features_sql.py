"""Reference SQL (DuckDB dialect) for the feature jobs in ``features.py``.

Each constant is a self-contained query over the input tables ``games``,
``plays``, ``teams`` and ``team_aliases``. They are written in the plain,
unfused form (separate aggregations joined together, sum-then-lag windows,
rank plus tie counts) so that they check the fused Spark plans independently.
"""

# Canonical form of a code column: trimmed, upper-cased, mapped through aliases.
ALIAS_MAP_CTE = """
alias_map AS (
    SELECT upper(regexp_replace(alias, '^\\s+|\\s+$', '', 'g')) AS code,
           upper(regexp_replace(canonical, '^\\s+|\\s+$', '', 'g')) AS canonical
    FROM team_aliases
)"""


def canon(col: str, alias: str) -> str:
    """SQL for the canonical code of ``col`` given a joined ``alias_map`` named ``alias``."""
    return f"coalesce({alias}.canonical, upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')))"


def canon_join(col: str, alias: str) -> str:
    return f"LEFT JOIN alias_map {alias} ON {alias}.code = upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


LATEST_PLAYS_CTE = """
latest_plays AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) AS rn
        FROM plays
    ) WHERE rn = 1
)"""

TEAM_GAME_EFFICIENCY_CTES = ALIAS_MAP_CTE + "," + LATEST_PLAYS_CTE + f""",
used_plays AS (
    SELECT l.game_id, l.season, l.week, l.rush, l.pass, l.epa,
           {canon('l.posteam', 'ap')} AS pos,
           {canon('l.defteam', 'ad')} AS def
    FROM latest_plays l
    {canon_join('l.posteam', 'ap')}
    {canon_join('l.defteam', 'ad')}
    WHERE l.season_type = 'REG' AND l.epa IS NOT NULL AND NOT isnan(l.epa)
),
off_rush AS (
    SELECT game_id, season, week, pos AS team, sum(epa) AS total_rush_epa,
           CAST(count(*) AS BIGINT) AS total_rush_plays
    FROM used_plays WHERE rush = 1 AND pos IS NOT NULL GROUP BY ALL
),
off_pass AS (
    SELECT game_id, season, week, pos AS team, sum(epa) AS total_pass_epa,
           CAST(count(*) AS BIGINT) AS total_pass_plays
    FROM used_plays WHERE pass = 1 AND pos IS NOT NULL GROUP BY ALL
),
def_rush AS (
    SELECT game_id, season, week, def AS team, sum(epa) AS total_rush_def_epa,
           CAST(count(*) AS BIGINT) AS total_rush_def_plays
    FROM used_plays WHERE rush = 1 AND def IS NOT NULL GROUP BY ALL
),
def_pass AS (
    SELECT game_id, season, week, def AS team, sum(epa) AS total_pass_def_epa,
           CAST(count(*) AS BIGINT) AS total_pass_def_plays
    FROM used_plays WHERE pass = 1 AND def IS NOT NULL GROUP BY ALL
),
team_game_efficiency AS (
    SELECT game_id, season, week, team,
           total_rush_epa, total_rush_plays, total_pass_epa, total_pass_plays,
           total_rush_def_epa, total_rush_def_plays, total_pass_def_epa, total_pass_def_plays
    FROM off_rush
    JOIN off_pass USING (game_id, season, week, team)
    JOIN def_rush USING (game_id, season, week, team)
    JOIN def_pass USING (game_id, season, week, team)
)"""

TEAM_GAME_EFFICIENCY_SQL = "WITH" + TEAM_GAME_EFFICIENCY_CTES + "\nSELECT * FROM team_game_efficiency"

TEAM_SEASON_EFFICIENCY_SQL = "WITH" + TEAM_GAME_EFFICIENCY_CTES + """
SELECT season, team, CAST(count(*) AS BIGINT) AS games,
       CAST(sum(total_rush_plays) AS BIGINT) AS rush_plays, CAST(sum(total_pass_plays) AS BIGINT) AS pass_plays,
       CAST(sum(total_rush_def_plays) AS BIGINT) AS rush_def_plays,
       CAST(sum(total_pass_def_plays) AS BIGINT) AS pass_def_plays,
       sum(total_rush_epa) / sum(total_rush_plays) AS rush_epa_per_play,
       sum(total_pass_epa) / sum(total_pass_plays) AS pass_epa_per_play,
       sum(total_rush_def_epa) / sum(total_rush_def_plays) AS rush_def_epa_per_play,
       sum(total_pass_def_epa) / sum(total_pass_def_plays) AS pass_def_epa_per_play
FROM team_game_efficiency GROUP BY season, team
"""

TRAILING_GAME_TOTALS_SQL = "WITH" + TEAM_GAME_EFFICIENCY_CTES + """
SELECT game_id, team,
    CASE WHEN count(*) OVER w = 4 THEN sum(total_rush_epa) OVER w END AS sum_rush_epa,
    CASE WHEN count(*) OVER w = 4 THEN sum(total_rush_plays) OVER w END AS sum_rush_plays,
    CASE WHEN count(*) OVER w = 4 THEN sum(total_pass_epa) OVER w END AS sum_pass_epa,
    CASE WHEN count(*) OVER w = 4 THEN sum(total_pass_plays) OVER w END AS sum_pass_plays,
    CASE WHEN count(*) OVER w = 4 THEN sum(total_rush_def_epa) OVER w END AS sum_rush_def_epa,
    CASE WHEN count(*) OVER w = 4 THEN sum(total_rush_def_plays) OVER w END AS sum_rush_def_plays,
    CASE WHEN count(*) OVER w = 4 THEN sum(total_pass_def_epa) OVER w END AS sum_pass_def_epa,
    CASE WHEN count(*) OVER w = 4 THEN sum(total_pass_def_plays) OVER w END AS sum_pass_def_plays
FROM team_game_efficiency
WINDOW w AS (PARTITION BY season, team ORDER BY week, game_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

# Complete four-game sums including the current game, divided, then lagged one game.
TRAILING_TEAM_RATES_CTES = TEAM_GAME_EFFICIENCY_CTES + """,
four_game_rates AS (
    SELECT *,
        CASE WHEN count(*) OVER w = 4 THEN sum(total_rush_epa) OVER w / sum(total_rush_plays) OVER w END AS r_rush,
        CASE WHEN count(*) OVER w = 4 THEN sum(total_pass_epa) OVER w / sum(total_pass_plays) OVER w END AS r_pass,
        CASE WHEN count(*) OVER w = 4 THEN sum(total_rush_def_epa) OVER w / sum(total_rush_def_plays) OVER w END AS r_rush_def,
        CASE WHEN count(*) OVER w = 4 THEN sum(total_pass_def_epa) OVER w / sum(total_pass_def_plays) OVER w END AS r_pass_def
    FROM team_game_efficiency
    WINDOW w AS (PARTITION BY season, team ORDER BY week, game_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
),
trailing_team_rates AS (
    SELECT game_id, season, week, team,
           total_rush_epa, total_rush_plays, total_pass_epa, total_pass_plays,
           total_rush_def_epa, total_rush_def_plays, total_pass_def_epa, total_pass_def_plays,
           lag(r_rush) OVER p AS rolling_rush_epa_avg,
           lag(r_pass) OVER p AS rolling_pass_epa_avg,
           lag(r_rush_def) OVER p AS rolling_rush_def_epa_avg,
           lag(r_pass_def) OVER p AS rolling_pass_def_epa_avg
    FROM four_game_rates
    WINDOW p AS (PARTITION BY season, team ORDER BY week, game_id)
)"""

TRAILING_TEAM_RATES_SQL = "WITH" + TRAILING_TEAM_RATES_CTES + "\nSELECT * FROM trailing_team_rates"

# Average rank = rank + (tie group size - 1) / 2.
WEEKLY_TEAM_RANKS_CTES = TRAILING_TEAM_RATES_CTES + """,
rank_input AS (SELECT * FROM trailing_team_rates WHERE rolling_rush_epa_avg IS NOT NULL),
weekly_team_ranks AS (
    SELECT *,
        rank() OVER (PARTITION BY season, week ORDER BY rolling_rush_epa_avg DESC)
          + (count(*) OVER (PARTITION BY season, week, rolling_rush_epa_avg) - 1) / 2.0 AS rolling_rush_epa_avg_rank,
        rank() OVER (PARTITION BY season, week ORDER BY rolling_pass_epa_avg DESC)
          + (count(*) OVER (PARTITION BY season, week, rolling_pass_epa_avg) - 1) / 2.0 AS rolling_pass_epa_avg_rank,
        rank() OVER (PARTITION BY season, week ORDER BY rolling_rush_def_epa_avg ASC)
          + (count(*) OVER (PARTITION BY season, week, rolling_rush_def_epa_avg) - 1) / 2.0 AS rolling_rush_def_epa_avg_rank,
        rank() OVER (PARTITION BY season, week ORDER BY rolling_pass_def_epa_avg ASC)
          + (count(*) OVER (PARTITION BY season, week, rolling_pass_def_epa_avg) - 1) / 2.0 AS rolling_pass_def_epa_avg_rank
    FROM rank_input
)"""

WEEKLY_TEAM_RANKS_SQL = "WITH" + WEEKLY_TEAM_RANKS_CTES + "\nSELECT * FROM weekly_team_ranks"

CANONICAL_GAMES_CTE = f""",
canonical_games AS (
    SELECT g.* REPLACE ({canon('g.away_team', 'aa')} AS away_team, {canon('g.home_team', 'ah')} AS home_team)
    FROM games g
    {canon_join('g.away_team', 'aa')}
    {canon_join('g.home_team', 'ah')}
)"""

_SIDE_VALUES = [
    "total_rush_epa", "total_rush_plays", "total_pass_epa", "total_pass_plays",
    "total_rush_def_epa", "total_rush_def_plays", "total_pass_def_epa", "total_pass_def_plays",
    "rolling_rush_epa_avg", "rolling_pass_epa_avg", "rolling_rush_def_epa_avg", "rolling_pass_def_epa_avg",
    "rolling_rush_epa_avg_rank", "rolling_pass_epa_avg_rank",
    "rolling_rush_def_epa_avg_rank", "rolling_pass_def_epa_avg_rank",
]

# Self-join form: the away row and the home row of each game, matched on game_id.
MATCHUP_FEATURES_CTES = WEEKLY_TEAM_RANKS_CTES + CANONICAL_GAMES_CTE + """,
away_rows AS (
    SELECT r.* FROM weekly_team_ranks r JOIN canonical_games g ON r.game_id = g.game_id AND r.team = g.away_team
),
home_rows AS (
    SELECT r.* FROM weekly_team_ranks r JOIN canonical_games g ON r.game_id = g.game_id AND r.team = g.home_team
),
matchup_features AS (
    SELECT a.season, a.game_id,
""" + ",\n".join(
    f"        a.{v} AS {v}_away_team, h.{v} AS {v}_home_team" for v in _SIDE_VALUES
) + """,
        g.weekday, g.away_team, g.home_team, g.spread_line, g.div_game, g.roof, g.surface,
        g.away_coach, g.home_coach, g.stadium
    FROM away_rows a
    JOIN home_rows h ON a.game_id = h.game_id AND a.season = h.season
    JOIN canonical_games g ON g.game_id = a.game_id
)"""

MATCHUP_FEATURES_SQL = "WITH" + MATCHUP_FEATURES_CTES + "\nSELECT * FROM matchup_features"

GAME_SIDES_SQL = "WITH" + ALIAS_MAP_CTE + CANONICAL_GAMES_CTE + """
SELECT game_id, 'away_team' AS type, away_team AS team FROM canonical_games
UNION ALL
SELECT game_id, 'home_team' AS type, home_team AS team FROM canonical_games
"""

SCHEDULES_FOR_SEASONS_SQL = "WITH" + ALIAS_MAP_CTE + CANONICAL_GAMES_CTE + """
SELECT game_id, season, game_type, week, away_team, home_team, result, spread_line FROM canonical_games
"""
