"""The trailing-rate table for other uses: exported in order, audited for look-ahead, with other window lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.betting import negate
from linecraft.functions.codes import alias_lookup, normalize_code
from linecraft.functions.missing import is_number
from linecraft.operators.aggregate import MEASURE_NAMES, MEASURES
from linecraft.operators.clean import PLAY_KEY
from linecraft.operators.folds import fold_of
from linecraft.operators.linear import add_sums, fit_from_sums, gram_sums, predict_by_group
from linecraft.operators.reshape import SIDES, game_sides, pivot_sides
from linecraft.operators.sequence import ordered_prefix
from linecraft.operators.windows import PANEL_ORDER, PANEL_PARTITION, average_rank, rates_by_window
from linecraft.plans.features import (
    FEATURE_COLUMNS, RANK_COLUMNS, RATE_COLUMNS, canonical_games, rates_df, team_game_efficiency_df, write_table, written,
)
from linecraft.plans.models import FOLD_SEED, FOLDS, LABEL, TRAIN_SEASONS
from linecraft.session import fresh_work_path
from linecraft.sources.tables import Tables


def sorted_team_panel(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the trailing-rate table in season, team and week order, numbered from 1 across all files.

    Read in the order of their names, the files hold the rows in order. Rows are numbered and
    written by range partitions, so no task sorts the whole table. Returns the written table.
    """
    rates = rates_df(Tables(spark, data_dir))
    numbered = ordered_prefix(rates, [], [F.col(c) for c in ("season", "team", "week", "game_id")])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    panel = numbered.select((F.col("_before") + 1).alias("position"), *rates.columns)
    panel = panel.repartitionByRange(parts, "position").sortWithinPartitions("position")
    out_path = out_path or fresh_work_path(spark, "team_panel")
    write_table(panel, out_path)
    return spark.read.parquet(out_path).select(*panel.columns)


# Deliveries of a play become visible on the midnight after they arrive, and stay so until
# the midnight after the next one: each is an entry on one day and its reverse on another.
DAY_MICROS = 86_400_000_000


def known_by_day(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per game, team and day: by how much each measure's known EPA and plays change at that midnight (UTC).

    Summing all days up to one gives the totals as the feed had delivered them before it.
    """
    later = Window.partitionBy(*PLAY_KEY).orderBy("_at")
    copies = ["game_id", "play_id", "season_type", "posteam", "defteam", "rush", "pass", "epa"]
    arrived = plays.select(*copies, F.unix_micros("ingested_at").alias("_at")).dropDuplicates([*PLAY_KEY, "_at"])
    day = lambda c: (F.floor(F.col(c) / DAY_MICROS) + 1).cast("int")
    spans = arrived.withColumn("_next", F.lead("_at").over(later)).where((F.col("season_type") == "REG") & is_number("epa"))
    spans = spans.withColumns({"_from": day("_at"), "_to": day("_next")}).where("_to is null or _to > _from")
    entry = lambda at, sign: F.struct(F.col(at).alias("day"), F.lit(sign).alias("sign"))
    side = lambda name, team: F.struct(F.lit(name).alias("side"), F.col(team).alias("raw_team"))
    entries = spans.select(
        "game_id", "rush", "pass", "epa", F.inline(F.array(side("off", "posteam"), side("def", "defteam"))), "_from", "_to",
    ).select("*", F.inline(F.array(entry("_from", 1), entry("_to", -1)))).where("day is not null and raw_team is not null")
    lookup = alias_lookup(aliases)
    entries = entries.withColumn("_code", normalize_code("raw_team"))
    entries = entries.join(lookup, entries["_code"] == lookup["_alias_code"], "left")
    aggs = []
    for m, flag, on in MEASURES:
        counts = F.when((F.col("side") == on) & (F.col(flag) == 1), F.col("sign"))
        aggs += [F.sum(counts * F.col("epa")).alias(f"{m}_epa"), F.sum(counts).alias(f"{m}_plays")]
    return entries.groupBy("game_id", F.coalesce("_alias_canonical", "_code").alias("team"), "day").agg(*aggs)


def lookahead_audit(spark: SparkSession, data_dir: str, window: int = 4) -> DataFrame:
    """Each team-game's trailing rates beside the same rates from what was delivered before game day.

    Where the two differ, a backtest on the final feed sees plays that nobody had yet.
    """
    t = Tables(spark, data_dir)
    before = Window.partitionBy(*PANEL_PARTITION).orderBy(*PANEL_ORDER).rowsBetween(-window, -1)
    rates = rates_df(t, window).withColumn("_earlier", F.collect_list("game_id").over(before))
    # Only a full date names a midnight.
    date = F.when(F.col("gameday").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.expr("try_cast(gameday as date)"))
    days = t.games.select("game_id", F.unix_date(date).alias("_day"))
    rows = rates.where(F.col(RATE_COLUMNS[0]).isNotNull()).join(days, "game_id")
    rows = written(spark, rows.select("game_id", "season", "week", "team", *RATE_COLUMNS, "_earlier", "_day"), "rated_games")

    asked = rows.select("game_id", "team", "_day", F.explode("_earlier").alias("_past"))
    known = known_by_day(t.plays, t.aliases).withColumnRenamed("game_id", "_past")
    seen = asked.join(known, ["_past", "team"]).where(F.col("day") <= F.col("_day"))
    rate = lambda m: F.when(F.sum(f"{m}_plays") > 0, F.sum(f"{m}_epa") / F.sum(f"{m}_plays")).alias(f"known_{m}_epa_avg")
    totals = seen.groupBy("game_id", "team").agg(*[rate(m) for m in MEASURE_NAMES])
    return rows.join(totals, ["game_id", "team"], "left").select(
        "game_id", "season", "week", "team", *RATE_COLUMNS, *[f"known_{m}_epa_avg" for m in MEASURE_NAMES],
    )


def matchups_by_window(team_games: DataFrame, games: DataFrame, windows: list[int]) -> DataFrame:
    """The rank features of every game for each window length, one row per length and game."""
    sides = game_sides(games)
    ranked = rates_by_window(team_games, windows).where(F.col(RATE_COLUMNS[0]).isNotNull())
    for rate, rank in zip(RATE_COLUMNS, RANK_COLUMNS):
        ranked = ranked.withColumn(rank, average_rank(rate, ["window", "season", "week"], "_def" not in rate))
    wide = pivot_sides(ranked.join(sides, ["game_id", "team"]), ["window", "season", "game_id"], "type", SIDES, RANK_COLUMNS)
    both = [F.col(f"{RANK_COLUMNS[0]}_{s}").isNotNull() for s in SIDES]
    return wide.where(both[0] & both[1])


def rolling_window_search(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = tuple(range(2, 9))) -> DataFrame:
    """How well least squares predicts the line when the trailing rates cover 2 to 8 games.

    All lengths are compared on the same training games, those that have features for each, by
    the mean error over the folds of the training seasons.
    """
    t = Tables(spark, data_dir)
    games = canonical_games(t.games, t.aliases)
    team_games = written(spark, team_game_efficiency_df(t), "team_games")
    rows = matchups_by_window(team_games, games, list(windows)).join(games.select("game_id", negate("spread_line").alias(LABEL)), "game_id")
    rows = written(spark, rows, "matchups_by_window")
    table = rows.groupBy("window").agg(F.count(F.lit(1)).alias("games"))

    labelled = rows.where(F.col("season").isin(list(TRAIN_SEASONS)) & F.col(LABEL).isNotNull())
    shared = labelled.groupBy("game_id").count().where(F.col("count") == len(windows)).select("game_id")
    compared = labelled.join(shared, "game_id", "left_semi").withColumn("fold", fold_of("game_id", FOLD_SEED, FOLDS))
    sums = gram_sums(compared, LABEL, FEATURE_COLUMNS, ["window", "fold"])
    fits = {
        (k, fold): fit_from_sums(add_sums(v for (w, f), v in sums.items() if w == k and f != fold), FEATURE_COLUMNS)
        for k, fold in sums if len({f for _, f in sums}) > 1
    }
    error = F.col(LABEL) - F.col("pred")
    folds = predict_by_group(compared, fits, ["window", "fold"], FEATURE_COLUMNS).groupBy("window", "fold").agg(F.sqrt(F.avg(error * error)).alias("rmse"))
    count = int(sum(v["xx_0_0"] for (w, _), v in sums.items() if w == windows[0]))
    means = folds.groupBy("window").agg(F.avg("rmse").alias("rmse"))
    every = spark.createDataFrame([(k,) for k in windows], "window int")
    return every.join(table, "window", "left").join(means, "window", "left").select(
        "window", F.coalesce("games", F.lit(0).cast("bigint")).alias("games"), F.lit(count).cast("bigint").alias("compared"), "rmse",
    )
