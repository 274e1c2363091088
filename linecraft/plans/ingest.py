"""Loading the feed and the schedule into cleaned, stored tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.codes import canonicalize
from linecraft.operators.clean import clean_plays, quarantined_rows, with_rejection_reason
from linecraft.operators.store import upsert_partitions
from linecraft.session import fresh_work_path, stored_table_path
from linecraft.sources.schemas import GAME_COLUMNS, PLAY_COLUMNS
from linecraft.sources.tables import Tables

GAMES_KEY = ["game_id"]


def clean_play_table(tables: Tables) -> DataFrame:
    return clean_plays(tables.plays, tables.games, tables.aliases)


def plays_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """Validate the raw feed, quarantine rejected rows, keep the latest delivery of each play.

    Writes the cleaned play table (partitioned by season) and the quarantine
    table, and returns the cleaned table. Reruns on the same input give the
    same tables.
    """
    t = Tables(spark, data_dir)
    out_path = out_path or fresh_work_path(spark, "plays_clean")
    quarantine_path = quarantine_path or fresh_work_path(spark, "plays_quarantine")
    rejected = quarantined_rows(t.plays, t.games, t.aliases)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    clean = clean_play_table(t)
    clean.write.mode("overwrite").partitionBy("season").parquet(out_path)
    return spark.read.parquet(out_path).select(*PLAY_COLUMNS)


def quarantined_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed rows that fail validation, each with the first reason it failed."""
    t = Tables(spark, data_dir)
    checked = with_rejection_reason(t.plays, t.games, t.aliases)
    return checked.where(F.col("reason").isNotNull()).select("game_id", "play_id", "ingested_at", "reason")


def regular_season_plays(spark: SparkSession, data_dir: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Cleaned regular-season plays of the chosen seasons (all when None), with canonical codes."""
    chosen = None if seasons is None else sorted(seasons)
    t = Tables(spark, data_dir, (chosen[0], chosen[-1]) if chosen else (None, None))
    clean = clean_play_table(t).where(F.col("season_type") == "REG")
    if chosen is not None:
        clean = clean.where(F.col("season").isin(chosen))
    return clean.select("game_id", "play_id", "season", "week", "posteam", "defteam", "rush", "pass", "epa")


def canonical_schedule(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Schedule rows as stored: canonical team codes, coach and stadium names trimmed."""
    g = canonicalize(games, ["away_team", "home_team"], aliases)
    for c in ("away_coach", "home_coach", "stadium"):
        g = g.withColumn(c, F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return g.select(*GAME_COLUMNS)


def upsert_games(spark: SparkSession, games: DataFrame, aliases: DataFrame, table_path: str) -> DataFrame:
    """Merge a schedule batch into the stored games table keyed by ``game_id``."""
    batch = canonical_schedule(games, aliases)
    return upsert_partitions(spark, batch, GAMES_KEY, table_path, ["season"]).select(*GAME_COLUMNS)


def default_games_store(spark: SparkSession, data_dir: str) -> str:
    """The stored games table fed from ``data_dir``, below the folder of stored tables.

    Each source folder has its own store, so schedules of different leagues
    or test scales are never merged into one table.
    """
    source = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:16]
    return stored_table_path(spark, f"games-{source}")


def games_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the schedule with canonical codes and merge it into the stored games table.

    Without ``table_path`` the store is the one kept for ``data_dir``; rerunning
    the same schedule leaves it unchanged.
    """
    t = Tables(spark, data_dir)
    table_path = table_path or default_games_store(spark, data_dir)
    return upsert_games(spark, t.games, t.aliases, table_path)
