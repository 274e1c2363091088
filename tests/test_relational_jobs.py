"""Schedule, quality, ingest and model-table jobs against their reference SQL."""

import pytest

from linecraft.plans import (
    drives, drives_sql, ingest, ingest_sql, models, models_sql, outcomes, outcomes_sql, quality, quality_sql,
)
from tests.conftest import compare_with_sql, data_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (outcomes.team_game_results, outcomes_sql.TEAM_GAME_RESULTS_SQL),
    (outcomes.cover_outcomes, outcomes_sql.COVER_OUTCOMES_SQL),
    (outcomes.pushed_games, outcomes_sql.PUSHED_GAMES_SQL),
    (outcomes.count_distinct_games, outcomes_sql.COUNT_DISTINCT_GAMES_SQL),
    (outcomes.count_covers, outcomes_sql.COUNT_COVERS_SQL),
    (outcomes.ats_records, outcomes_sql.ATS_RECORDS_SQL),
    (outcomes.ats_streaks, outcomes_sql.ATS_STREAKS_SQL),
    (outcomes.cover_rates_by_line, outcomes_sql.COVER_RATES_BY_LINE_SQL),
    (outcomes.season_line_summary, outcomes_sql.SEASON_LINE_SUMMARY_SQL),
    (outcomes.canonical_team_codes, outcomes_sql.CANONICAL_TEAM_CODES_SQL),
    (outcomes.team_code_usage, outcomes_sql.TEAM_CODE_USAGE_SQL),
    (outcomes.unknown_team_codes, outcomes_sql.UNKNOWN_TEAM_CODES_SQL),
    (ingest.plays_ingest, ingest_sql.PLAYS_INGEST_SQL),
    (drives.drive_summary, drives_sql.DRIVE_SUMMARY_SQL),
    (ingest.quarantined_plays, ingest_sql.QUARANTINED_PLAYS_SQL),
    (ingest.regular_season_plays, ingest_sql.REGULAR_SEASON_PLAYS_SQL),
    (ingest.games_upsert, ingest_sql.GAMES_UPSERT_SQL),
    (quality.plays_missing_profile, quality_sql.PLAYS_MISSING_PROFILE_SQL),
    (quality.rates_missing_profile, quality_sql.RATES_MISSING_PROFILE_SQL),
    (quality.matchup_missing_profile, quality_sql.MATCHUP_MISSING_PROFILE_SQL),
    (quality.warmup_audit, quality_sql.WARMUP_AUDIT_SQL),
    (quality.schedule_play_reconciliation, quality_sql.SCHEDULE_PLAY_RECONCILIATION_SQL),
    (quality.feed_quality_by_game, quality_sql.FEED_QUALITY_BY_GAME_SQL),
    (quality.feature_drift_by_season, quality_sql.FEATURE_DRIFT_BY_SEASON_SQL),
    (models.season_split, models_sql.SEASON_SPLIT_SQL),
    (models.assign_folds, models_sql.ASSIGN_FOLDS_SQL),
    (models.line_summary, models_sql.LINE_SUMMARY_SQL),
    (models.line_median, models_sql.LINE_MEDIAN_SQL),
    (models.line_histogram, models_sql.LINE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    compare_with_sql(job(spark, d), sql, d)
