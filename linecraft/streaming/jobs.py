"""Streaming jobs over a folder that receives the play feed as Parquet files.

Each job can be run repeatedly against the same output folder: a run picks
up the files that arrived since the last one (from the saved progress) and
the returned table reflects everything seen so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linecraft.sources.schemas import PLAY_COLUMNS
from linecraft.sources.tables import Tables
from linecraft.streaming.plays import (
    IngestPaths, quarter_deriver, read_derived, read_feed, read_quarantine, read_store, run_game_refresh,
    run_play_ingest, sum_quarters, team_game_deriver,
)


def ingest_feed(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate and merge newly arrived feed files into the cleaned play table; return that table."""
    t = Tables(spark, data_dir)
    paths = IngestPaths(
        clean=os.path.join(out_dir, "plays_clean"),
        quarantine=os.path.join(out_dir, "plays_quarantine"),
        checkpoint=os.path.join(out_dir, "_progress"),
    )
    run_play_ingest(spark, read_feed(spark, feed_dir, max_files_per_trigger), t.games, t.aliases, paths)
    return read_store(spark, paths.clean).select(*PLAY_COLUMNS)


def feed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows the streaming ingest rejected so far, with their reasons."""
    return read_quarantine(spark, os.path.join(out_dir, "plays_quarantine"))


def team_game_totals_feed(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep team-game efficiency totals current from newly arrived feed files; return the totals."""
    derive = team_game_deriver(Tables(spark, data_dir).aliases)
    table = os.path.join(out_dir, "team_game_totals")
    run_game_refresh(
        spark, read_feed(spark, feed_dir, max_files_per_trigger), derive,
        os.path.join(out_dir, "plays_latest"), table, os.path.join(out_dir, "_progress"),
    )
    return read_derived(spark, table, derive)


def quarter_epa_feed(spark: SparkSession, feed_dir: str, data_dir: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-game, per-quarter offensive EPA current from newly arrived feed files; return it."""
    derive = quarter_deriver(Tables(spark, data_dir).aliases)
    table = os.path.join(out_dir, "quarter_epa")
    run_game_refresh(
        spark, read_feed(spark, feed_dir, max_files_per_trigger), derive,
        os.path.join(out_dir, "plays_latest"), table, os.path.join(out_dir, "_progress"),
    )
    return sum_quarters(read_derived(spark, table, derive))
