"""Feature jobs against their reference SQL, on a scale and on the odd-rows copy."""

import pytest
from pyspark.sql import functions as F

from linecraft.plans import features, features_sql
from linecraft.sources.tables import Tables
from tests.conftest import compare_with_sql, data_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (features.team_game_efficiency, features_sql.TEAM_GAME_EFFICIENCY_SQL),
    (features.team_season_efficiency, features_sql.TEAM_SEASON_EFFICIENCY_SQL),
    (features.trailing_game_totals, features_sql.TRAILING_GAME_TOTALS_SQL),
    (features.trailing_team_rates, features_sql.TRAILING_TEAM_RATES_SQL),
    (features.weekly_team_ranks, features_sql.WEEKLY_TEAM_RANKS_SQL),
    (features.matchup_features, features_sql.MATCHUP_FEATURES_SQL),
    (features.game_sides, features_sql.GAME_SIDES_SQL),
    (features.schedules_for_seasons, features_sql.SCHEDULES_FOR_SEASONS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    compare_with_sql(job(spark, d), sql, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_matchups_through_split_windows_match_sql(spark, folder):
    # The range-partitioned window forms, used when a team-season or a season-week
    # is too large for one task, must give the same table as the plain windows.
    d = data_dir(folder)
    split = features.matchup_features_df(Tables(spark, d), splits=features.GroupSplits(panel=True, weeks=True))
    compare_with_sql(split, features_sql.MATCHUP_FEATURES_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_group_sizes_from_one_pass(spark, folder):
    games = Tables(spark, data_dir(folder)).games
    sides = games.select("season", "week", F.explode(F.array("away_team", "home_team")).alias("team"))
    panel = sides.groupBy("season", "team").count().agg(F.max("count")).first()[0]
    weeks = sides.groupBy("season", "week").count().agg(F.max("count")).first()[0]
    for limit in (0, panel - 1, panel, weeks - 1, weeks):
        got = features.measure_group_splits(games, limit)
        assert (got.panel, got.weeks) == (panel > limit, weeks > limit)
