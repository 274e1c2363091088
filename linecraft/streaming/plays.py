"""Streaming ingest of the play feed into keyed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linecraft.functions.codes import normalize_code
from linecraft.functions.missing import is_number
from linecraft.operators.aggregate import latest_team_game_totals
from linecraft.operators.clean import PLAY_KEY, latest_deliveries, with_rejection_reason
from linecraft.functions.missing import nan_to_null
from linecraft.functions.codes import alias_lookup
from linecraft.operators.store import read_stored, replace_partitions
from linecraft.plans.features import written
from linecraft.sources.schemas import PLAY_COLUMNS, PLAYS

# Plays, and the per-game rows derived from them, are stored by season and a hash bucket of
# the game. So all plays of a season's game lie in one partition, whatever their weeks, and a
# micro-batch rewrites only the partitions that its games live in.
GAME_BUCKETS = 16
GAME_PARTITIONS = ["season", "game_bucket"]
# What per-game tables are derived from. Their play store leaves out the rest, mostly descriptions.
DERIVED_FROM = [
    "game_id", "play_id", "season", "week", "season_type", "qtr", "posteam", "defteam", "rush", "pass", "epa", "ingested_at",
]


def game_bucket() -> F.Column:
    return F.pmod(F.xxhash64(F.col("game_id")), F.lit(GAME_BUCKETS)).cast("int")


def read_feed(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The play feed as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(PLAYS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def merge_latest_plays(spark: SparkSession, rows: DataFrame, store_path: str) -> DataFrame:
    """Merge deliveries into the play store keeping, per play, the latest ``ingested_at``.

    Only the stored plays that share a partition with the batch are read; a
    late delivery older than the stored one leaves it unchanged. Returns the
    partitions that the batch touched; each play is in them once.
    """
    batch = rows.withColumn("game_bucket", game_bucket())
    touched = batch.select(*GAME_PARTITIONS).distinct().checkpoint(eager=True)
    stored = read_stored(spark, store_path, touched)
    if stored is not None:
        batch = batch.unionByName(stored.select(*batch.columns))
    # Each touched partition is written anew from one pass over its old and new deliveries.
    latest = latest_deliveries(batch.repartition("game_id"))
    replace_partitions(spark, latest, touched, store_path, GAME_PARTITIONS)
    return touched


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored plays."""
    stored = read_stored(spark, store_path)
    return spark.createDataFrame([], PLAYS) if stored is None else stored.select(*PLAY_COLUMNS)


@dataclass
class IngestPaths:
    """Where a streaming ingest keeps its tables and its progress."""

    clean: str
    quarantine: str
    checkpoint: str


def _ingest_batch(games: DataFrame, aliases: DataFrame, paths: IngestPaths):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = written(spark, with_rejection_reason(batch, games, aliases), "checked_plays")
        rejected = (
            checked.where(F.col("reason").isNotNull())
            .select(*PLAY_COLUMNS, "reason").withColumn("batch_id", F.lit(batch_id))
        )
        # Replaying a batch overwrites its own quarantine partition only.
        (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(paths.quarantine))
        valid = checked.where(F.col("reason").isNull()).select(*[
            F.col("_pos").alias("posteam") if c == "posteam"
            else F.col("_def").alias("defteam") if c == "defteam"
            else nan_to_null("epa").alias("epa") if c == "epa"
            else F.col(c)
            for c in PLAY_COLUMNS
        ])
        merge_latest_plays(spark, valid, paths.clean)
    return handle


def run_play_ingest(
    spark: SparkSession, feed: DataFrame, games: DataFrame, aliases: DataFrame, paths: IngestPaths,
) -> None:
    """Run the validating ingest over everything available in ``feed``, then stop.

    Rejected rows go to the quarantine table; valid rows are merged into the
    cleaned play table (canonical codes, NaN EPA as NULL, latest delivery
    per play). Progress is saved in ``paths.checkpoint``.
    """
    query = (
        feed.writeStream.foreachBatch(_ingest_batch(games, aliases, paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected rows with their reasons; none before the first batch."""
    columns = StructType([*PLAYS.fields, StructField("reason", StringType())])
    try:
        return spark.read.schema(columns).parquet(path).select(*columns.names)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


# Derived per-game tables ---------------------------------------------------------

def _refresh_games(spark: SparkSession, batch: DataFrame, store_path: str, table_path: str, derive) -> None:
    """Merge ``batch`` into the play store and derive anew the rows of each partition that it touched."""
    touched = merge_latest_plays(spark, batch.select(*DERIVED_FROM), store_path)
    plays = read_stored(spark, store_path, touched)
    if plays is not None:
        rows = derive(plays).withColumn("game_bucket", game_bucket())
        replace_partitions(spark, rows, touched, table_path, GAME_PARTITIONS)


def run_game_refresh(
    spark: SparkSession, feed: DataFrame, derive, store_path: str, table_path: str, checkpoint_path: str,
) -> None:
    """Keep a per-game table current from the feed.

    ``derive`` maps the latest deliveries of some games' plays to rows with their ``season`` and ``game_id``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _refresh_games(batch.sparkSession, batch, store_path, table_path, derive)

    query = (
        feed.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def team_game_deriver(aliases: DataFrame):
    """Team-game efficiency totals of a set of plays (latest deliveries only)."""
    return lambda plays: latest_team_game_totals(plays, aliases)


def quarter_totals(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per game, quarter and offense: plays, EPA sum, rushes and passes over the latest deliveries."""
    return sum_quarters(latest_quarter_totals(latest_deliveries(plays), aliases))


def latest_quarter_totals(latest: DataFrame, aliases: DataFrame) -> DataFrame:
    """The sums of ``quarter_totals`` by season as well, from plays that are each there once."""
    used = latest.where(F.col("posteam").isNotNull() & is_number("epa"))
    # Codes are mapped after a first sum, on one row per code instead of every play.
    sums = used.groupBy("season", "game_id", "qtr", "posteam").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("epa").alias("epa"),
        F.count_if(F.col("rush") == 1).alias("rush_plays"),
        F.count_if(F.col("pass") == 1).alias("pass_plays"),
    )
    lookup = alias_lookup(aliases)
    sums = sums.withColumn("_code", normalize_code("posteam"))
    sums = sums.join(lookup, sums["_code"] == lookup["_alias_code"], "left").withColumn(
        "team", F.coalesce(F.col("_alias_canonical"), F.col("_code"))
    )
    return sum_quarters(sums, "season")


def sum_quarters(sums: DataFrame, *more: str) -> DataFrame:
    return sums.groupBy(*more, "game_id", "qtr", "team").agg(
        *[F.sum(c).alias(c) for c in ("plays", "epa", "rush_plays", "pass_plays")]
    )


def quarter_deriver(aliases: DataFrame):
    return lambda plays: latest_quarter_totals(plays, aliases)


def read_derived(spark: SparkSession, path: str, derive) -> DataFrame:
    """The stored per-game table that ``derive`` feeds; without rows, what it makes of no plays."""
    none = derive(spark.createDataFrame([], PLAYS))
    stored = read_stored(spark, path)
    return none if stored is None else stored.select(*none.columns)
