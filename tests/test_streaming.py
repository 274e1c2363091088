"""Streaming jobs end equal to the batch jobs, whatever the batching, across a restart.

The feed files are cut from the odd-rows copy of the tables (repeated
deliveries, corrections, late rows) by the test itself.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linecraft.operators.aggregate import team_game_totals
from linecraft.operators.clean import latest_deliveries
from linecraft.operators.store import read_stored
from linecraft.plans import features, ingest
from linecraft.sources.schemas import PLAYS
from linecraft.streaming import jobs
from linecraft.streaming.plays import merge_latest_plays, quarter_totals
from tests.conftest import data_dir


def write_round(spark, folder, feed, rows, files):
    rows.repartitionByRange(files, "ingested_at").write.mode("append").parquet(feed)


@pytest.fixture()
def feed_rounds(spark):
    d = data_dir("odd")
    plays = spark.read.parquet(os.path.join(d, "plays.parquet"))
    cut = plays.selectExpr("percentile_approx(ingested_at, 0.6)").first()[0]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed, out = os.path.join(root, "feed"), os.path.join(root, "out")
    first = plays.where(F.col("ingested_at") < cut)
    second = plays.where(F.col("ingested_at") >= cut)
    return d, feed, out, first, second


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_equals_batch_after_restart(spark, feed_rounds):
    d, feed, out, first, second = feed_rounds
    write_round(spark, d, feed, first, 3)
    jobs.ingest_feed(spark, feed, d, out, max_files_per_trigger=1)
    write_round(spark, d, feed, second, 2)
    streamed = jobs.ingest_feed(spark, feed, d, out, max_files_per_trigger=2)
    assert _same(streamed, ingest.plays_ingest(spark, d))
    # A rerun with no new files changes nothing.
    assert _same(jobs.ingest_feed(spark, feed, d, out), streamed)
    rejected = jobs.feed_quarantine(spark, out).count()
    assert rejected == ingest.quarantined_plays(spark, d).count()


def test_stream_totals_equal_batch_after_restart(spark, feed_rounds):
    d, feed, out, first, second = feed_rounds
    write_round(spark, d, feed, first, 2)
    jobs.team_game_totals_feed(spark, feed, d, out, max_files_per_trigger=1)
    write_round(spark, d, feed, second, 3)
    streamed = jobs.team_game_totals_feed(spark, feed, d, out, max_files_per_trigger=1)
    batch = features.team_game_efficiency(spark, d)
    assert streamed.count() == batch.count()
    joined = streamed.alias("s").join(batch.alias("b"), ["game_id", "team"])
    assert joined.count() == batch.count()
    for m in ("rush", "pass", "rush_def", "pass_def"):
        diff = joined.where(
            (F.abs(F.col(f"s.total_{m}_epa") - F.col(f"b.total_{m}_epa")) > 1e-9)
            | (F.col(f"s.total_{m}_plays") != F.col(f"b.total_{m}_plays"))
        ).count()
        assert diff == 0


def test_stream_quarter_epa_equals_batch(spark, feed_rounds):
    d, feed, out, first, second = feed_rounds
    write_round(spark, d, feed, first, 2)
    jobs.quarter_epa_feed(spark, feed, d, out, max_files_per_trigger=1)
    write_round(spark, d, feed, second, 2)
    streamed = jobs.quarter_epa_feed(spark, feed, d, out)
    plays = spark.read.parquet(os.path.join(d, "plays.parquet"))
    aliases = spark.read.parquet(os.path.join(d, "team_aliases.parquet"))
    batch = quarter_totals(latest_deliveries(plays), aliases)
    assert streamed.count() == batch.count()
    joined = streamed.alias("s").join(batch.alias("b"), ["game_id", "qtr", "team"])
    assert joined.count() == batch.count()
    assert joined.where(
        (F.abs(F.col("s.epa") - F.col("b.epa")) > 1e-9) | (F.col("s.plays") != F.col("b.plays"))
        | (F.col("s.rush_plays") != F.col("b.rush_plays")) | (F.col("s.pass_plays") != F.col("b.pass_plays"))
    ).count() == 0


def test_a_merge_reads_its_batch_twice_at_most(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "plays")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # Made-up plays of two games; the second delivery corrects them all.
    for delivery in (1, 2):
        rows = spark.range(100).selectExpr(
            "concat('g', id % 2) game_id", "id play_id", "2020 season", "1 week", "'REG' season_type", "'A' posteam",
            "'B' defteam", "1 qtr", "1 down", "10 ydstogo", "50 yardline_100", "'run' play_type", "1 rush", "0 pass",
            "3 yards_gained", f"{delivery}D epa", "'' desc", f"timestamp'2020-09-0{delivery}' ingested_at",
        )
        before = seen.value
        merge_latest_plays(spark, rows.mapInArrow(counted, PLAYS), store)
        assert 100 <= seen.value - before <= 200
    stored = read_stored(spark, store)
    assert stored.count() == 100
    assert stored.where("epa = 2").count() == 100


def test_a_play_corrected_to_another_week_is_stored_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed, store = os.path.join(root, "feed"), os.path.join(root, "out", "plays_latest")
    spark.createDataFrame([("OLD", "NEW")], "alias string, canonical string").write.parquet(f"{root}/team_aliases.parquet")
    # Made-up plays of one game, delivered in week 1 and then corrected to weeks 2 to 21.
    for delivery, week in ((1, "1"), (2, "2 + id % 20")):
        spark.range(100).selectExpr(
            "'g' game_id", "cast(id as int) play_id", "2020 season", f"cast({week} as int) week", "'REG' season_type",
            "if(id % 4 < 2, 'A', 'B') posteam", "if(id % 4 < 2, 'B', 'A') defteam", "1 qtr", "1 down", "10 ydstogo",
            "50 yardline_100", "'run' play_type", "cast(id % 2 as int) rush", "cast(1 - id % 2 as int) pass",
            "3 yards_gained", f"{delivery}D epa", "'' desc", f"timestamp'2020-09-0{delivery}' ingested_at",
        ).select([F.col(c.name).cast(c.dataType) for c in PLAYS]).write.mode("append").parquet(feed)
        totals = jobs.team_game_totals_feed(spark, feed, root, os.path.join(root, "out"))
    stored = read_stored(spark, store)
    assert stored.count() == 100
    assert stored.where("epa = 2").count() == 100
    # All weeks of a game share a partition, so a merge writes no folder a week.
    assert len({os.path.dirname(f) for f in stored.inputFiles()}) == 1
    batch = team_game_totals(latest_deliveries(spark.read.parquet(feed)), spark.read.parquet(f"{root}/team_aliases.parquet"))
    assert _same(totals, batch)
