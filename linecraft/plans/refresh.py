"""Incremental weekly refresh of the stored matchup table.

A week's matchup rows depend only on that season's games up to the week:
trailing rates use earlier games and ranks compare teams within the week.
So a newly completed week is computed from its season's plays through that
week and merged into the stored table by ``game_id``; earlier weeks are
never rewritten. The stored table is partitioned by season and week.

Late and corrected deliveries reach back: they can change every later week of
their season, but no other season and no earlier week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators.aggregate import team_game_totals
from linecraft.operators.store import read_stored, upsert_partitions
from linecraft.operators.windows import trailing_rates, weekly_ranks
from linecraft.plans.features import (
    RANK_COLUMNS, canonical_games, matchup_columns, matchups_from_ranks, measure_group_splits, written,
)

STORE_PARTITIONS = ["season", "week"]


def matchup_week_rows(plays: DataFrame, games: DataFrame, aliases: DataFrame, season: int, week: int,
                      window: int = 4) -> DataFrame:
    """Matchup rows of one season-week, with a ``week`` column, from plays and games through that week."""
    p = plays.where((F.col("season") == season) & (F.col("week") <= week))
    g = canonical_games(games.where(F.col("season") == season), aliases)
    splits = measure_group_splits(g)
    rates = trailing_rates(team_game_totals(p, aliases), window, splits.panel)
    ranked = weekly_ranks(rates, split_groups=splits.weeks).where(F.col("week") == week)
    return matchups_from_ranks(ranked, g, with_week=True)


def store_matchups(rows: DataFrame, table_path: str) -> None:
    """Merge matchup rows (with ``week``) into the stored table, which may not exist yet."""
    upsert_partitions(rows.sparkSession, rows, ["game_id"], table_path, STORE_PARTITIONS)


def refresh_matchup_week(spark: SparkSession, plays: DataFrame, games: DataFrame, aliases: DataFrame,
                         season: int, week: int, table_path: str, window: int = 4) -> DataFrame:
    """Merge one season-week into the stored matchup table and return the stored table.

    Only the partition of that week is rewritten; rerunning the same week
    leaves the table unchanged. Games of the week that have no row any more go.
    """
    rows = matchup_week_rows(plays, games, aliases, season, week, window)
    this_week = spark.createDataFrame([(season, week)], "season int, week int")
    replaced = read_stored(spark, table_path, this_week)
    if replaced is not None:
        replaced = replaced.select("game_id", *STORE_PARTITIONS)
    table = upsert_partitions(spark, rows, ["game_id"], table_path, STORE_PARTITIONS, replaced=replaced,
                              keys_may_move=False)
    return table.select(*matchup_columns())


# Doubles that differ by no more than this are the same value, summed in another order.
SAME_DOUBLE = 1e-9


def _differs(column: str, kind: str) -> F.Column:
    old, new = F.col(f"_old.{column}"), F.col(f"_new.{column}")
    if kind != "double":
        return ~old.eqNullSafe(new)
    both = old.isNotNull() & new.isNotNull()
    return F.when(both, ~old.eqNullSafe(new) & ~(F.abs(old - new) <= SAME_DOUBLE)).otherwise(old.isNotNull() | new.isNotNull())


def merge_deliveries(spark: SparkSession, plays: DataFrame, arrived: DataFrame, games: DataFrame, aliases: DataFrame,
                     table_path: str, window: int = 4) -> DataFrame:
    """Bring the stored matchup table up to date after ``arrived`` plays, and return what changed.

    ``plays`` are all deliveries, the new ones included. Only the seasons with new deliveries are
    read, and only rows that changed are merged, so merging the same deliveries again changes
    nothing. Returns one row per game that was added, changed or removed, with the number of its
    ranks that differ (NULL unless changed).
    """
    first = {r["season"]: r["week"] for r in arrived.groupBy("season").agg(F.min("week").alias("week")).collect()}
    weeks = spark.createDataFrame(list(first.items()), "season int, _from int")
    late = lambda df: df.join(F.broadcast(weeks), "season").where(F.col("week") >= F.col("_from")).drop("_from")
    g = canonical_games(games.where(F.col("season").isin(list(first))), aliases)
    splits = measure_group_splits(g)
    totals = team_game_totals(plays.where(F.col("season").isin(list(first))), aliases)
    ranked = late(weekly_ranks(trailing_rates(totals, window, splits.panel), split_groups=splits.weeks))
    new = written(spark, matchups_from_ranks(ranked, g, with_week=True), "matchups_after")
    stored = read_stored(spark, table_path, weeks.select("season"))
    old = new.limit(0) if stored is None else late(stored).select(*new.columns)

    pairs = old.alias("_old").join(new.alias("_new"), F.col("_old.game_id") == F.col("_new.game_id"), "full")
    kinds = dict(new.dtypes)
    differing = [_differs(c, kinds[c]) for c in new.columns]
    ranks = [f"{r}_{side}" for r in RANK_COLUMNS for side in ("away_team", "home_team")]
    change = (
        F.when(F.col("_old.game_id").isNull(), "added").when(F.col("_new.game_id").isNull(), "removed")
        .when(F.array_contains(F.array(*differing), True), "changed")
    )
    changes = pairs.select(
        F.coalesce("_new.game_id", "_old.game_id").alias("game_id"), F.coalesce("_new.season", "_old.season").alias("season"),
        F.coalesce("_old.week", "_new.week").alias("week"), change.alias("change"),
        F.when(change == "changed", sum(_differs(r, "double").cast("int") for r in ranks)).alias("changed_ranks"),
    ).where(F.col("change").isNotNull())
    changes = written(spark, changes, "matchup_changes")
    upsert_partitions(spark, new.join(changes, "game_id", "left_semi"), ["game_id"], table_path, STORE_PARTITIONS,
                      replaced=changes.select("game_id", *STORE_PARTITIONS), keys_may_move=False)
    return changes.select("game_id", "season", "change", "changed_ranks")
