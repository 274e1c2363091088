"""Reducing plays to per-team, per-game totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.codes import alias_lookup, normalize_code
from linecraft.functions.missing import is_number
from linecraft.operators.clean import latest_deliveries

# The four efficiency measures: (name, play flag, side of the ball).
MEASURES = [
    ("rush", "rush", "off"),
    ("pass", "pass", "off"),
    ("rush_def", "rush", "def"),
    ("pass_def", "pass", "def"),
]
MEASURE_NAMES = [m for m, _, _ in MEASURES]

TEAM_GAME_KEYS = ["game_id", "season", "week", "team"]


def team_game_columns() -> list[str]:
    cols = list(TEAM_GAME_KEYS)
    for m in MEASURE_NAMES:
        cols += [f"total_{m}_epa", f"total_{m}_plays"]
    return cols


def team_game_totals(plays: DataFrame, aliases: DataFrame, season_type: str = "REG") -> DataFrame:
    """Per (game, team): EPA sum and play count for each of the four measures.

    ``plays`` is the raw feed. The latest delivery of each play is used;
    plays of other season types and plays whose EPA is NULL or NaN are not.
    Each play counts twice: for its offense (``rush``, ``pass``) and for its
    defense (``rush_def``, ``pass_def``). A team-game appears only when all four
    play counts are positive.

    Plan: one scan, one shuffle of the feed for the latest-delivery step, a
    map-side explode of each play into its two sides, a broadcast lookup of
    retired codes, and one hash aggregation with partial aggregation before
    its shuffle.
    """
    latest = latest_deliveries(plays.select(
        "game_id", "play_id", "season", "week", "season_type",
        "posteam", "defteam", "rush", "pass", "epa", "ingested_at",
    ))
    return latest_team_game_totals(latest, aliases, season_type)


def latest_team_game_totals(latest: DataFrame, aliases: DataFrame, season_type: str = "REG") -> DataFrame:
    """The totals of ``team_game_totals`` from plays that are each there once, in their latest delivery."""
    used = latest.where((F.col("season_type") == season_type) & is_number("epa"))
    sides = used.select(
        "game_id", "season", "week", "rush", "pass", "epa",
        F.inline(F.array(
            F.struct(F.lit("off").alias("side"), F.col("posteam").alias("raw_team")),
            F.struct(F.lit("def").alias("side"), F.col("defteam").alias("raw_team")),
        )),
    ).where(F.col("raw_team").isNotNull())
    lookup = alias_lookup(aliases)
    sides = sides.withColumn("_code", normalize_code("raw_team"))
    sides = (
        sides.join(lookup, sides["_code"] == lookup["_alias_code"], "left")
        .withColumn("team", F.coalesce(F.col("_alias_canonical"), F.col("_code")))
    )
    aggs = []
    for m, flag, side in MEASURES:
        cond = (F.col("side") == side) & (F.col(flag) == 1)
        aggs.append(F.sum(F.when(cond, F.col("epa"))).alias(f"total_{m}_epa"))
        aggs.append(F.count_if(cond).alias(f"total_{m}_plays"))
    totals = sides.groupBy(*TEAM_GAME_KEYS).agg(*aggs)
    keep = None
    for m in MEASURE_NAMES:
        c = F.col(f"total_{m}_plays") > 0
        keep = c if keep is None else keep & c
    return totals.where(keep).select(*team_game_columns())
