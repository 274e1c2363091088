"""Keyed upserts: new keys insert, changed keys replace, absent keys stay, reruns change nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from linecraft.operators.store import read_stored, unused_versions, upsert_partitions
from linecraft.plans import ingest
from linecraft.session import stored_table_path, work_path
from tests.conftest import data_dir


def test_games_upsert_merges_by_game_id(spark):
    d = data_dir("odd")
    games = spark.read.parquet(os.path.join(d, "games.parquet"))
    aliases = spark.read.parquet(os.path.join(d, "team_aliases.parquet"))
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "games")
    ids = sorted(r.game_id for r in games.select("game_id").collect())
    first, changed, dropped = ids[: len(ids) // 2], ids[0], ids[1]
    ingest.upsert_games(spark, games.where(F.col("game_id").isin(first)), aliases, table)
    # The second batch revises one stored game (a made-up line), adds the rest and omits another.
    batch = games.where(~F.col("game_id").isin([dropped])).withColumn(
        "spread_line", F.when(F.col("game_id") == changed, F.lit(99.5)).otherwise(F.col("spread_line")))
    out = ingest.upsert_games(spark, batch, aliases, table)
    assert out.count() == len(ids)
    assert out.select("game_id").distinct().count() == len(ids)
    assert out.where(F.col("game_id") == changed).first().spread_line == 99.5
    assert out.where(F.col("game_id") == dropped).count() == 1
    assert out.where(F.col("away_coach") != F.trim(F.col("away_coach"))).count() == 0
    before = sorted(map(tuple, out.collect()), key=repr)
    again = ingest.upsert_games(spark, batch, aliases, table)
    assert sorted(map(tuple, again.collect()), key=repr) == before


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")


def merge(spark, path, rows, **kwargs):
    batch = spark.createDataFrame(rows, "id string, season int, value int")
    return rows_of(upsert_partitions(spark, batch, ["id"], path, ["season"], **kwargs))


def rows_of(table):
    return sorted((r.id, r.season, r.value) for r in table.collect())


def test_a_key_that_moves_leaves_no_old_row(spark):
    path = folder()
    merge(spark, path, [("a", 2019, 1), ("b", 2020, 2)])
    # The only row of 2019 moves, which empties that partition.
    assert merge(spark, path, [("a", 2020, 3)]) == [("a", 2020, 3), ("b", 2020, 2)]
    assert merge(spark, path, [("c", 2019, 4)]) == [("a", 2020, 3), ("b", 2020, 2), ("c", 2019, 4)]


def test_replaced_keys_without_new_rows_go(spark):
    path = folder()
    assert merge(spark, path, []) == []
    assert read_stored(spark, path) is None
    merge(spark, path, [("a", 2019, 1), ("b", 2020, 2)])
    gone = spark.createDataFrame([("a", 2019)], "id string, season int")
    assert merge(spark, path, [], replaced=gone, keys_may_move=False) == [("b", 2020, 2)]
    gone = spark.createDataFrame([("b", 2020)], "id string, season int")
    assert merge(spark, path, [], replaced=gone, keys_may_move=False) == []


def test_readers_keep_their_rows_and_broken_merges_do_not_show(spark):
    path = folder()
    merge(spark, path, [("a", 2019, 1), ("b", 2020, 2)])
    reader = read_stored(spark, path)
    merge(spark, path, [("a", 2019, 5)])
    assert rows_of(reader) == [("a", 2019, 1), ("b", 2020, 2)]
    # Rows of a merge that died before it was listed.
    left = spark.createDataFrame([("z", 2020, 9)], "id string, season int, value int")
    left.write.partitionBy("season").parquet(f"{path}/rows/_version=v0000000003-dead")
    assert rows_of(read_stored(spark, path)) == [("a", 2019, 5), ("b", 2020, 2)]
    assert unused_versions(spark, path) == []
    merge(spark, path, [("b", 2020, 6)])
    assert [v.split("=")[-1][:11] for v in unused_versions(spark, path)] == ["v0000000001"]


def test_only_the_named_partitions_are_read(spark):
    path = folder()
    merge(spark, path, [("a", 2019, 1), ("b", 2020, 2), ("c", 2021, 3)])
    some = read_stored(spark, path, spark.createDataFrame([(2020,)], "season int"))
    assert {f.split("season=")[1][:4] for f in some.inputFiles()} == {"2020"}


def test_stored_tables_outlive_an_application_where_a_folder_is_set(spark):
    root = folder()
    assert stored_table_path(spark, "games").startswith(work_path(spark, "tables"))
    spark.conf.set("spark.linecraft.tables.dir", root)
    try:
        assert stored_table_path(spark, "games") == os.path.join(root, "games")
    finally:
        spark.conf.unset("spark.linecraft.tables.dir")
