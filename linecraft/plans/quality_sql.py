"""Reference SQL (DuckDB dialect) for the audits in ``quality.py``."""

from linecraft.plans.features_sql import MATCHUP_FEATURES_CTES, TRAILING_TEAM_RATES_CTES
from linecraft.sources.schemas import PLAYS


def missing_profile_sql(table: str, columns: list[str], doubles: set[str]) -> str:
    """One UNION ALL branch per column: NULL count (or NaN for doubles) and row count."""
    parts = []
    for c in columns:
        test = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if c in doubles else "")
        parts.append(
            f"SELECT '{c}' AS \"column\", CAST(count_if({test}) AS BIGINT) AS missing, "
            f"CAST(count(*) AS BIGINT) AS rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


_PLAY_DOUBLES = {f.name for f in PLAYS.fields if f.dataType.typeName() == "double"}

PLAYS_MISSING_PROFILE_SQL = missing_profile_sql("plays", [f.name for f in PLAYS.fields], _PLAY_DOUBLES)

_RATE_COLUMNS = [
    "game_id", "season", "week", "team",
    "total_rush_epa", "total_rush_plays", "total_pass_epa", "total_pass_plays",
    "total_rush_def_epa", "total_rush_def_plays", "total_pass_def_epa", "total_pass_def_plays",
    "rolling_rush_epa_avg", "rolling_pass_epa_avg", "rolling_rush_def_epa_avg", "rolling_pass_def_epa_avg",
]
_RATE_DOUBLES = {c for c in _RATE_COLUMNS if c.endswith("_epa") or c.endswith("_avg")}

RATES_MISSING_PROFILE_SQL = "WITH" + TRAILING_TEAM_RATES_CTES + "\n" + missing_profile_sql(
    "trailing_team_rates", _RATE_COLUMNS, _RATE_DOUBLES)


def _matchup_columns() -> list[str]:
    values = _RATE_COLUMNS[4:] + [
        "rolling_rush_epa_avg_rank", "rolling_pass_epa_avg_rank",
        "rolling_rush_def_epa_avg_rank", "rolling_pass_def_epa_avg_rank",
    ]
    cols = ["season", "game_id"] + [f"{v}_{s}" for v in values for s in ("away_team", "home_team")]
    return cols + ["weekday", "away_team", "home_team", "spread_line", "div_game", "roof", "surface",
                   "away_coach", "home_coach", "stadium"]


_MATCHUP_COLUMNS = _matchup_columns()
_MATCHUP_DOUBLES = {c for c in _MATCHUP_COLUMNS if "_epa" in c and "_plays" not in c} | {"spread_line"}

MATCHUP_MISSING_PROFILE_SQL = "WITH" + MATCHUP_FEATURES_CTES + "\n" + missing_profile_sql(
    "matchup_features", _MATCHUP_COLUMNS, _MATCHUP_DOUBLES)

WARMUP_AUDIT_SQL = "WITH" + TRAILING_TEAM_RATES_CTES + """,
per_team AS (
    SELECT season, team, count(*) AS n, count_if(rolling_rush_epa_avg IS NULL) AS missing
    FROM trailing_team_rates GROUP BY season, team
),
per_season AS (
    SELECT season, sum(n) AS team_games, sum(missing) AS warmup, sum(least(n, 4)) AS expected_warmup
    FROM per_team GROUP BY season
),
played AS (
    SELECT season, 2 * count(*) AS scheduled_team_games FROM games
    WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY season
)
SELECT s.season,
       CAST(team_games AS BIGINT) AS team_games,
       CAST(warmup AS BIGINT) AS warmup,
       CAST(expected_warmup AS BIGINT) AS expected_warmup,
       100.0 * warmup / team_games AS pct_missing,
       CAST(team_games - warmup AS BIGINT) AS "left",
       CAST(coalesce(scheduled_team_games, 0) AS BIGINT) AS scheduled_team_games
FROM per_season s LEFT JOIN played p USING (season)
"""

SCHEDULE_PLAY_RECONCILIATION_SQL = """
SELECT g.season, g.game_type,
       CAST(count(*) AS BIGINT) AS scheduled,
       CAST(count_if(g.home_score IS NOT NULL AND g.away_score IS NOT NULL) AS BIGINT) AS played,
       CAST(count_if(g.game_id IN (SELECT game_id FROM plays)) AS BIGINT) AS with_plays,
       CAST(0 AS BIGINT) AS orphan_plays
FROM games g GROUP BY g.season, g.game_type
UNION ALL
SELECT season, NULL, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(count(*) AS BIGINT)
FROM plays WHERE game_id NOT IN (SELECT game_id FROM games) GROUP BY season
"""

FEED_QUALITY_BY_GAME_SQL = """
WITH firsts AS (SELECT game_id, min(ingested_at) AS first_at FROM plays GROUP BY game_id),
distinct_rows AS (SELECT game_id, count(*) AS n FROM (SELECT DISTINCT * FROM plays) GROUP BY game_id),
versions AS (
    SELECT game_id, play_id, count(*) AS v FROM (SELECT DISTINCT * FROM plays) GROUP BY game_id, play_id
),
corrected AS (SELECT game_id, count_if(v >= 2) AS c FROM versions GROUP BY game_id)
SELECT p.game_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT p.play_id) AS BIGINT) AS plays,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS duplicate_rows,
       CAST(any_value(c.c) AS BIGINT) AS corrected_plays,
       CAST(count_if(p.ingested_at > f.first_at + INTERVAL 24 HOUR) AS BIGINT) AS late_rows
FROM plays p
JOIN firsts f USING (game_id)
JOIN distinct_rows d USING (game_id)
JOIN corrected c USING (game_id)
GROUP BY p.game_id
"""


def _drift_features() -> list[str]:
    measures = ["rush", "pass", "rush_def", "pass_def"]
    cols = [f"rolling_{m}_epa_avg" for m in measures] + [f"rolling_{m}_epa_avg_rank" for m in measures]
    return [f"{c}_{side}" for c in cols for side in ("away_team", "home_team")]


FEATURE_DRIFT_BY_SEASON_SQL = "WITH" + MATCHUP_FEATURES_CTES + """,
long_features AS (
""" + "\nUNION ALL\n".join(
    f"    SELECT season, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM matchup_features"
    for c in _drift_features()
) + """
)
SELECT season,
       CASE WHEN season IN (2017, 2018, 2019, 2020) THEN 'train' WHEN season > 2020 THEN 'test' ELSE 'other' END
           AS split,
       feature, CAST(count(x) AS BIGINT) AS rows, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, max(x) AS max
FROM long_features GROUP BY season, feature
"""
