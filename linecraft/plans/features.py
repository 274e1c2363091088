"""From the play feed and the schedule to the one-row-per-matchup feature table.

plays -> team_game_efficiency -> trailing_team_rates -> weekly_team_ranks
      -> matchup_features (with the schedule's sides and context)
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.codes import canonicalize
from linecraft.operators.aggregate import MEASURE_NAMES, team_game_columns, team_game_totals
from linecraft.operators.reshape import SIDES, pivot_sides
from linecraft.operators.reshape import game_sides as sides_of
from linecraft.operators.windows import trailing_rates, trailing_totals, weekly_ranks
from linecraft.session import fresh_work_path
from linecraft.sources.tables import Tables

# Schedule columns carried into the matchup table.
CONTEXT_COLUMNS = [
    "weekday", "away_team", "home_team", "spread_line", "div_game",
    "roof", "surface", "away_coach", "home_coach", "stadium",
]

RATE_COLUMNS = [f"rolling_{m}_epa_avg" for m in MEASURE_NAMES]
RANK_COLUMNS = [f"rolling_{m}_epa_avg_rank" for m in MEASURE_NAMES]
# Model features: each rank for both sides.
FEATURE_COLUMNS = [f"{r}_{s}" for r in RANK_COLUMNS for s in SIDES]


def per_side_values() -> list[str]:
    """The per-team values of a ranked row, in matchup-table order."""
    return team_game_columns()[4:] + RATE_COLUMNS + RANK_COLUMNS


def matchup_columns() -> list[str]:
    cols = ["season", "game_id"]
    for v in per_side_values():
        cols += [f"{v}_{s}" for s in SIDES]
    return cols + CONTEXT_COLUMNS


def canonical_games(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """The schedule with ``away_team`` and ``home_team`` canonical."""
    return canonicalize(games, list(SIDES), aliases)


def team_game_efficiency_df(tables: Tables) -> DataFrame:
    return team_game_totals(tables.plays, tables.aliases)


# Largest window group (team-season or season-week rows) sorted in one task;
# beyond it the windows switch to their range-partitioned form.
SINGLE_TASK_ROWS = 5_000_000


@dataclass
class GroupSplits:
    """Whether team-season panels and season-week rank groups are too large for one task."""

    panel: bool
    weeks: bool


def measure_group_splits(games: DataFrame, limit: int = SINGLE_TASK_ROWS) -> GroupSplits:
    """Bound the window group sizes from the schedule, which is small next to the feed.

    A team-season has at most as many team-game rows as the team has games,
    and a season-week at most two per game. One scan and one aggregation
    with two grouping sets size both kinds of group; only two numbers reach
    the driver.
    """
    sides = games.select("season", "week", F.explode(F.array("away_team", "home_team")).alias("team"))
    sizes = sides.groupingSets([["season", "team"], ["season", "week"]], "season", "team", "week").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping("team").alias("_by_week"),
    )
    row = sizes.agg(
        F.max(F.when(F.col("_by_week") == 0, F.col("rows"))).alias("panel"),
        F.max(F.when(F.col("_by_week") == 1, F.col("rows"))).alias("weeks"),
    ).first()
    return GroupSplits(panel=(row["panel"] or 0) > limit, weeks=(row["weeks"] or 0) > limit)


def rates_df(tables: Tables, window: int = 4, splits: GroupSplits | None = None) -> DataFrame:
    splits = splits or measure_group_splits(tables.games)
    return trailing_rates(team_game_efficiency_df(tables), window, splits.panel)


def ranks_df(tables: Tables, window: int = 4, splits: GroupSplits | None = None) -> DataFrame:
    splits = splits or measure_group_splits(tables.games)
    return weekly_ranks(rates_df(tables, window, splits), split_groups=splits.weeks)


def matchups_from_ranks(ranked: DataFrame, games_canon: DataFrame, with_week: bool = False) -> DataFrame:
    """Label ranked rows home or away, widen to one row per game, attach schedule context.

    A game is kept only when both of its teams have a ranked row. With
    ``with_week`` the week of the ranked rows is kept as a last column.
    """
    sides = sides_of(games_canon)
    labelled = ranked.join(sides, ["game_id", "team"], "inner")
    wide = pivot_sides(labelled, ["season", "game_id"], "type", SIDES, per_side_values())
    if with_week:
        weeks = labelled.groupBy("season", "game_id").agg(F.max("week").alias("week"))
        wide = wide.join(weeks, ["season", "game_id"])
    both = wide.where(
        F.col("total_rush_epa_away_team").isNotNull() & F.col("total_rush_epa_home_team").isNotNull()
    )
    context = games_canon.select("game_id", *CONTEXT_COLUMNS)
    cols = matchup_columns() + (["week"] if with_week else [])
    return both.join(context, "game_id", "left").select(*cols)


def matchup_features_df(tables: Tables, window: int = 4, splits: GroupSplits | None = None) -> DataFrame:
    games_canon = canonical_games(tables.games, tables.aliases)
    return matchups_from_ranks(ranks_df(tables, window, splits), games_canon)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The read-back table has no lineage to its inputs, so later stages that
    reuse it do not recompute it, and lost executors only lose shuffle files
    of later stages.
    """
    path = fresh_work_path(spark, name)
    write_table(df, path, partition_by)
    out = spark.read.parquet(path)
    return out.select(*df.columns)


# Jobs -----------------------------------------------------------------------

def team_game_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and regular-season game: EPA totals and play counts, rushing and passing, offense and defense.

    Writes the team-game table and returns it.
    """
    return written(spark, team_game_efficiency_df(Tables(spark, data_dir)), "team_game_efficiency")


def season_totals(team_games: DataFrame) -> DataFrame:
    """Per (season, team): games, summed plays and EPA per play of each measure over the season.

    EPA per play is a ratio of season sums. A franchise holding many of the
    team-game rows only adds rows to its group; partial aggregation runs before
    the shuffle, so each task sends one row per group it saw.
    """
    sums = [F.count(F.lit(1)).alias("games")]
    for m in MEASURE_NAMES:
        sums += [F.sum(f"total_{m}_plays").alias(f"{m}_plays"), F.sum(f"total_{m}_epa").alias(f"_{m}_epa")]
    totals = team_games.groupBy("season", "team").agg(*sums)
    return totals.select(
        "season", "team", "games", *[f"{m}_plays" for m in MEASURE_NAMES],
        *[F.try_divide(F.col(f"_{m}_epa"), F.col(f"{m}_plays").cast("double")).alias(f"{m}_epa_per_play")
          for m in MEASURE_NAMES],
    )


def team_season_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and regular season: games, play counts and EPA per play, rushing and passing, offense and defense."""
    return season_totals(team_game_efficiency_df(Tables(spark, data_dir)))


def trailing_game_totals(spark: SparkSession, data_dir: str, window: int = 4) -> DataFrame:
    """Per team-game: EPA and play sums over this game and the three before it that season."""
    t = Tables(spark, data_dir)
    return trailing_totals(team_game_efficiency_df(t), window, measure_group_splits(t.games).panel)


def trailing_team_rates(spark: SparkSession, data_dir: str, window: int = 4) -> DataFrame:
    """Per team-game: EPA per play over the team's four previous games of the season."""
    return rates_df(Tables(spark, data_dir), window)


def weekly_team_ranks(spark: SparkSession, data_dir: str, window: int = 4) -> DataFrame:
    """Per team-game with full history: the four trailing rates ranked within the season-week."""
    return ranks_df(Tables(spark, data_dir), window)


def matchup_features(spark: SparkSession, data_dir: str, window: int = 4) -> DataFrame:
    """One modelling row per game whose two teams both have full history.

    Writes the matchup table and returns it.
    """
    return written(spark, matchup_features_df(Tables(spark, data_dir), window), "matchup_features")


def game_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's two teams as two rows labelled ``away_team`` / ``home_team``."""
    t = Tables(spark, data_dir)
    return sides_of(canonical_games(t.games, t.aliases))


def schedules_for_seasons(spark: SparkSession, data_dir: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Games of the chosen seasons (all when None), any game type, with canonical codes."""
    t = Tables(spark, data_dir)
    games = t.games
    if seasons is not None:
        games = games.where(F.col("season").isin(list(seasons)))
    games = games.select("game_id", "season", "game_type", "week", "away_team", "home_team", "result", "spread_line")
    return canonical_games(games, t.aliases)
