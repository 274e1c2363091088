"""Cleaning the play feed: validation, duplicate deliveries and late corrections.

The feed may deliver a play twice (identical rows) and may deliver it again
later with corrected values. The latest delivery of each (game_id, play_id)
is the valid one; identical copies collapse because exactly one row per key
survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.functions.codes import alias_lookup, canonicalize, normalize_code
from linecraft.functions.missing import nan_to_null
from linecraft.sources.schemas import PLAY_COLUMNS

PLAY_KEY = ["game_id", "play_id"]

# Rejection reasons, checked in this order; a row gets the first that applies.
REASON_UNKNOWN_GAME = "unknown_game"
REASON_BAD_FLAG = "bad_flag"
REASON_TEAM_MISMATCH = "team_mismatch"


def latest_deliveries(plays: DataFrame, key: list[str] = PLAY_KEY, order: str = "ingested_at") -> DataFrame:
    """Keep one row per ``key``: the one with the greatest ``order`` value.

    Rows equal in key and ``order`` are copies of one delivery, so which copy
    survives does not matter. Planned as a shuffle on the key with a
    per-key top-1 limit applied before the exchange.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return (
        plays.withColumn("_delivery_rank", F.row_number().over(w))
        .where(F.col("_delivery_rank") == 1)
        .drop("_delivery_rank")
    )


def game_teams(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(game_id, _away, _home)`` with canonical team codes, one row per game."""
    g = games.select("game_id", F.col("away_team").alias("_away"), F.col("home_team").alias("_home"))
    return canonicalize(g, ["_away", "_home"], aliases)


def _flag_ok(c: Column) -> Column:
    return F.coalesce(c.isin(0, 1), F.lit(False))


def with_rejection_reason(plays: DataFrame, games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``reason``: why the raw row is rejected, NULL for a valid row.

    Adds ``_pos`` and ``_def``, the canonical offense and defense codes.
    One join of the feed against the per-game team pair; the planner
    broadcasts the game side when its measured size allows.
    """
    lookup = alias_lookup(aliases)
    teams = game_teams(games, aliases).withColumn("_known", F.lit(True))
    p = plays.join(teams, "game_id", "left")
    for src, dst in (("posteam", "_pos"), ("defteam", "_def")):
        code = f"{dst}_code"
        p = p.withColumn(code, normalize_code(src))
        p = p.join(lookup, p[code] == lookup["_alias_code"], "left")
        p = p.withColumn(dst, F.coalesce(F.col("_alias_canonical"), F.col(code)))
        p = p.drop(code, "_alias_code", "_alias_canonical")

    def off_game(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.coalesce(F.col(c).isin(F.col("_away"), F.col("_home")), F.lit(False))

    bad_flag = ~_flag_ok(F.col("rush")) | ~_flag_ok(F.col("pass")) | ((F.col("rush") == 1) & (F.col("pass") == 1))
    mismatch = off_game("_pos") | off_game("_def") | (
        F.col("_pos").isNotNull() & F.col("_def").isNotNull() & (F.col("_pos") == F.col("_def"))
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit(REASON_UNKNOWN_GAME))
        .when(bad_flag, F.lit(REASON_BAD_FLAG))
        .when(mismatch, F.lit(REASON_TEAM_MISMATCH))
    )
    return p.withColumn("reason", reason).drop("_away", "_home", "_known")


def quarantined_rows(plays: DataFrame, games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rejected raw rows, unchanged, with their ``reason``; repeats kept."""
    checked = with_rejection_reason(plays, games, aliases)
    return checked.where(F.col("reason").isNotNull()).select(*plays.columns, "reason")


def clean_plays(plays: DataFrame, games: DataFrame, aliases: DataFrame) -> DataFrame:
    """The cleaned play table: valid rows, latest delivery per play, canonical codes.

    ``posteam``/``defteam`` are written canonical and NaN ``epa`` becomes NULL;
    all other columns keep their values.
    """
    checked = with_rejection_reason(plays, games, aliases).where(F.col("reason").isNull())
    valid = checked.select(
        *[
            F.col("_pos").alias("posteam") if c == "posteam"
            else F.col("_def").alias("defteam") if c == "defteam"
            else nan_to_null("epa").alias("epa") if c == "epa"
            else F.col(c)
            for c in PLAY_COLUMNS
        ]
    )
    return latest_deliveries(valid)
