"""Schedule-side jobs: who covered, against-the-spread records, and team codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.betting import ats_outcome, covering_team
from linecraft.functions.codes import alias_lookup, normalize_code
from linecraft.operators.reshape import team_perspective
from linecraft.operators.sizing import bounded_broadcast
from linecraft.operators.streaks import longest_runs
from linecraft.plans.features import canonical_games, measure_group_splits
from linecraft.sources.tables import Tables

# Quantiles reported for the point spread: quartiles and the outer deciles.
LINE_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
# Relative accuracy passed to percentile_approx: rank error about 1 / ACCURACY.
QUANTILE_ACCURACY = 10_000


def cover_outcomes_df(tables: Tables) -> DataFrame:
    g = canonical_games(tables.games, tables.aliases)
    cover = covering_team("result", "spread_line", "home_team", "away_team")
    return g.select("game_id", cover.alias("actual_cover_team")).where(F.col("actual_cover_team").isNotNull())


# Jobs -----------------------------------------------------------------------

def team_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game from both sides: scores, margin and line from the team's view, and whether it covered."""
    t = Tables(spark, data_dir)
    return team_perspective(canonical_games(t.games, t.aliases))


def cover_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The covering team of every game that has one; pushes and unsettled games have no row."""
    return cover_outcomes_df(Tables(spark, data_dir))


def pushed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games nobody covered: exact pushes and games missing a result or a line."""
    g = Tables(spark, data_dir).games
    settled = (F.col("result") > F.col("spread_line")) | (F.col("result") < F.col("spread_line"))
    return g.where(~F.coalesce(settled, F.lit(False))).select("game_id", "result", "spread_line")


def count_distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct games in the schedule, any game type."""
    g = Tables(spark, data_dir).games
    return g.agg(F.count_distinct("game_id").cast("bigint").alias("games"))


def count_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of team-game rows that covered the spread."""
    rows = team_game_results(spark, data_dir)
    return rows.agg(F.coalesce(F.sum("team_cover"), F.lit(0)).cast("bigint").alias("covers"))


def ats_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Against-the-spread record per team and season: covers, pushes, losses and unsettled games."""
    t = Tables(spark, data_dir)
    games = canonical_games(t.games, t.aliases)
    rows = team_perspective(games, carry=["season"])
    r, s = F.col("result"), F.col("spread_line")
    return rows.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(r > s).alias("covers"),
        F.count_if(r == s).alias("pushes"),
        F.count_if(r < s).alias("losses"),
        F.count_if(r.isNull() | s.isNull()).alias("unsettled"),
    )


def ats_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: games played, and the longest runs of covers and of failures to cover.

    Games are taken in season order (week, then game id), all game types
    included. A push or a game without a result or line ends both kinds of
    run. The runs are found with grouped counts rather than a scan of each
    team-season, and a franchise that plays a large share of the games is
    spread over many tasks when its season is too large for one.
    """
    t = Tables(spark, data_dir)
    games = canonical_games(t.games, t.aliases)
    rows = team_perspective(games, carry=["season", "week"]).withColumn("outcome", ats_outcome())
    split = measure_group_splits(t.games).panel
    return longest_runs(
        rows, ["season", "team"], [F.col("week"), F.col("game_id"), F.col("outcome")], "outcome",
        {"cover": "longest_cover_streak", "fail": "longest_fail_streak"}, split_groups=split,
    )


def season_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and game type: games with a line and result, mean line and margin, and home cover rates."""
    g = Tables(spark, data_dir).games.where(F.col("spread_line").isNotNull() & F.col("result").isNotNull())
    r, s = F.col("result"), F.col("spread_line")
    return g.groupBy("season", "game_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(s).alias("mean_spread_line"),
        F.avg(r.cast("double")).alias("mean_result"),
        F.count_if(r > s).alias("home_covers"),
        F.count_if(r < s).alias("away_covers"),
        F.count_if(r == s).alias("pushes"),
    )


# Width, in points of the home line, of the bands in ``cover_rates_by_line``.
LINE_BAND_POINTS = 3.0


def cover_rates_by_line(spark: SparkSession, data_dir: str, band_points: float = LINE_BAND_POINTS) -> DataFrame:
    """Home cover rates per band of the market line, over played games with a line.

    Bands are ``[line_low, line_high)`` of ``band_points`` points of the home
    line (negative when home is the underdog). ``home_cover_rate`` counts
    decided games only (pushes left out) and ``mean_margin_vs_line`` is the
    mean of result minus line; a line-size band where either strays from
    one half and zero is where the market is beatable. One grouped
    aggregation with partial aggregation before its shuffle.
    """
    g = Tables(spark, data_dir).games.where(F.col("spread_line").isNotNull() & F.col("result").isNotNull())
    r, s = F.col("result"), F.col("spread_line")
    band = F.floor(s / F.lit(band_points))
    out = g.groupBy(band.alias("_band")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(r > s).alias("home_covers"),
        F.count_if(r < s).alias("away_covers"),
        F.count_if(r == s).alias("pushes"),
        F.avg(r - s).alias("mean_margin_vs_line"),
    )
    decided = F.col("home_covers") + F.col("away_covers")
    return out.select(
        (F.col("_band") * F.lit(band_points)).cast("double").alias("line_low"),
        ((F.col("_band") + 1) * F.lit(band_points)).cast("double").alias("line_high"),
        "games", "home_covers", "away_covers", "pushes",
        F.when(decided > 0, F.col("home_covers") / decided).alias("home_cover_rate"),
        "mean_margin_vs_line",
    )


def _written_codes(tables: Tables) -> DataFrame:
    """``(source_column, code)`` for every non-NULL team code in the schedule and the feed."""
    g = tables.games
    p = tables.plays
    parts = [
        g.select(F.lit("games.away_team").alias("source_column"), F.col("away_team").alias("code")),
        g.select(F.lit("games.home_team").alias("source_column"), F.col("home_team").alias("code")),
        p.select(F.lit("plays.posteam").alias("source_column"), F.col("posteam").alias("code")),
        p.select(F.lit("plays.defteam").alias("source_column"), F.col("defteam").alias("code")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("code").isNotNull())


def canonical_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team code as written in the schedule and the feed, with its canonical code."""
    t = Tables(spark, data_dir)
    codes = _written_codes(t).select("code").distinct()
    lookup = alias_lookup(t.aliases)
    codes = codes.withColumn("_norm", normalize_code("code"))
    return (
        codes.join(lookup, codes["_norm"] == lookup["_alias_code"], "left")
        .select("code", F.coalesce(F.col("_alias_canonical"), F.col("_norm")).alias("canonical"))
    )


def team_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical team and season, each code it was written under in the schedule and in how many games."""
    t = Tables(spark, data_dir)
    sides = t.games.select(
        "game_id", "season",
        F.explode(F.array(F.col("away_team"), F.col("home_team"))).alias("code"),
    ).distinct()
    counts = sides.groupBy("season", "code").agg(F.count(F.lit(1)).alias("games"))
    lookup = alias_lookup(t.aliases)
    counts = counts.withColumn("_norm", normalize_code("code"))
    return (
        counts.join(lookup, counts["_norm"] == lookup["_alias_code"], "left")
        .select(F.coalesce(F.col("_alias_canonical"), F.col("_norm")).alias("team"), "season", "code", "games")
    )


# A league's current and retired codes; a larger known-code set is not broadcast.
MAX_KNOWN_CODES = 100_000


def unknown_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that are neither a current team nor a known alias, per source column, with occurrence counts."""
    t = Tables(spark, data_dir)
    counts = _written_codes(t).groupBy("source_column", "code").agg(F.count(F.lit(1)).alias("rows"))
    known = (
        t.teams.select(normalize_code("team_abbr").alias("_known"))
        .unionByName(t.aliases.select(normalize_code("alias").alias("_known")))
        .distinct()
    )
    known = bounded_broadcast(known, MAX_KNOWN_CODES)
    counts = counts.withColumn("_norm", normalize_code("code"))
    return counts.join(known, counts["_norm"] == known["_known"], "left_anti").select("source_column", "code", "rows")


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and outer deciles of the spread over games with a line and a result."""
    g = Tables(spark, data_dir).games.where(F.col("spread_line").isNotNull() & F.col("result").isNotNull())
    qs = F.array(*[F.lit(q) for q in LINE_QUANTILES])
    summary = g.agg(
        F.percentile_approx("spread_line", qs, QUANTILE_ACCURACY).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    return summary.select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))), "n"
    ).select("q", "value", "n")
