"""Point-in-time rolling features and within-week ranks.

Each team's games are ordered within a season by week, then game id. A row
frame counts games, so a bye week takes no slot, and seasons restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.operators.aggregate import MEASURE_NAMES
from linecraft.operators.sequence import ordered_prefix, shifted_sums

PANEL_PARTITION = ["season", "team"]
PANEL_ORDER = ["week", "game_id"]
RANK_PARTITION = ["season", "week"]


def _panel(start: int, end: int, partition=PANEL_PARTITION, order=PANEL_ORDER):
    return Window.partitionBy(*partition).orderBy(*order).rowsBetween(start, end)


def full_frame_sum(c: str, frame, length: int) -> Column:
    """Sum of ``c`` over ``frame``, NULL unless the frame holds ``length`` rows."""
    return F.when(F.count(F.col(c)).over(frame) == length, F.sum(F.col(c)).over(frame))


def _panel_index(team_games: DataFrame) -> DataFrame:
    indexed = ordered_prefix(team_games, PANEL_PARTITION, [F.col(c) for c in PANEL_ORDER])
    return indexed.withColumn("_idx", F.col("_before") + 1).drop("_before")


def _measure_columns() -> list[str]:
    return [f"total_{m}_{kind}" for m in MEASURE_NAMES for kind in ("epa", "plays")]


def trailing_totals(team_games: DataFrame, window: int = 4, split_groups: bool = False) -> DataFrame:
    """Sums of each measure's EPA and plays over this game and the ``window - 1`` before it.

    NULL until the team has ``window`` games in the season. With
    ``split_groups`` no team-season is processed in a single task.
    """
    cols = ["game_id", "team"] + [f"sum_{m}_{kind}" for m in MEASURE_NAMES for kind in ("epa", "plays")]
    if split_groups:
        out = shifted_sums(_panel_index(team_games), PANEL_PARTITION, _measure_columns(), list(range(window)))
        for m in MEASURE_NAMES:
            for kind in ("epa", "plays"):
                out = out.withColumn(f"sum_{m}_{kind}",
                                     F.when(F.col("_rows") == window, F.col(f"_sum_total_{m}_{kind}")))
        return out.select(*cols)
    frame = _panel(-(window - 1), 0)
    out = team_games
    for m in MEASURE_NAMES:
        out = out.withColumn(f"sum_{m}_epa", full_frame_sum(f"total_{m}_epa", frame, window))
        out = out.withColumn(f"sum_{m}_plays", full_frame_sum(f"total_{m}_plays", frame, window))
    return out.select(*cols)


def rate_columns(window: int) -> list[Column]:
    """EPA per play of each measure over the ``window`` rows before each row of its panel."""
    frame = _panel(-window, -1)
    both = lambda m: (full_frame_sum(f"total_{m}_{kind}", frame, window) for kind in ("epa", "plays"))
    return [F.try_divide(epa, plays.cast("double")).alias(f"rolling_{m}_epa_avg") for m in MEASURE_NAMES for epa, plays in [both(m)]]


def rates_by_window(team_games: DataFrame, windows: list[int]) -> DataFrame:
    """``trailing_rates`` for several lengths at once, one row per team-game and ``window``.

    All lengths are frames over one sort of the panels.
    """
    each = [F.struct(F.lit(k).alias("window"), *rate_columns(k)) for k in windows]
    return team_games.withColumn("_rates", F.array(*each)).select(*team_games.columns, F.inline("_rates"))


def trailing_rates(team_games: DataFrame, window: int = 4, split_groups: bool = False) -> DataFrame:
    """EPA per play over the ``window`` games before this one, for each measure.

    A ratio of sums, not a mean of per-game ratios; the current game is
    excluded, so a game's own plays never feed its own rate. NULL until
    ``window`` earlier games exist that season. With ``split_groups`` no
    team-season is processed in a single task.
    """
    if split_groups:
        cols = team_games.columns
        out = shifted_sums(_panel_index(team_games), PANEL_PARTITION, _measure_columns(),
                           list(range(1, window + 1)))
        for m in MEASURE_NAMES:
            ratio = F.try_divide(F.col(f"_sum_total_{m}_epa"), F.col(f"_sum_total_{m}_plays").cast("double"))
            out = out.withColumn(f"rolling_{m}_epa_avg", F.when(F.col("_rows") == window, ratio))
        return out.select(*cols, *[f"rolling_{m}_epa_avg" for m in MEASURE_NAMES])
    return team_games.select("*", *rate_columns(window))


def average_rank(c: str, partition: list[str], descending: bool) -> Column:
    """Rank of ``c`` within ``partition``; 1 is the best and ties share the mean position.

    ``rank()`` gives one plus the rows strictly ahead; the default range frame
    of ``count`` reaches the last tied row, so the mean of the two is the
    mean position of the tie group.
    """
    order = F.col(c).desc() if descending else F.col(c).asc()
    w = Window.partitionBy(*partition).orderBy(order)
    return ((F.rank().over(w) + F.count(F.lit(1)).over(w)) / F.lit(2.0)).cast("double")


def split_average_rank(df: DataFrame, c: str, partition: list[str], descending: bool, out: str) -> DataFrame:
    """``average_rank`` without a single task per partition group.

    Equal values are counted once per (group, value); the ordered prefix of
    those counts gives the rows strictly ahead, and the tie group's mean
    position is ``ahead + (ties + 1) / 2``. The ranks are joined back on the
    value, so ``df`` must be materialised: recomputing a floating-point sum may
    change its last bits and miss the join.
    """
    counts = df.groupBy(*partition, c).agg(F.count(F.lit(1)).alias("_ties"))
    order = F.col(c).desc() if descending else F.col(c).asc()
    ahead = ordered_prefix(counts, partition, [order], weight="_ties")
    ranks = ahead.select(*partition, c, ((F.col("_before") + (F.col("_ties") + 1) / F.lit(2.0))).alias(out))
    return df.join(ranks, [*partition, c], "left")


def weekly_ranks(rates: DataFrame, partition: list[str] = RANK_PARTITION, split_groups: bool = False) -> DataFrame:
    """Rank team-games with a full history within each season-week.

    Offense rates rank high-to-low, defense rates (EPA allowed) low-to-high.
    Rows without a trailing rate are left out before ranking. With
    ``split_groups`` no season-week is processed in a single task.
    """
    ranked = rates.where(F.col("rolling_rush_epa_avg").isNotNull())
    if split_groups:
        # The split form joins ranks back on the rate values themselves. Rates are
        # sums of doubles whose last bits depend on the order partial sums arrive
        # in, so they are written once (to the shared checkpoint folder) and both
        # sides of each join read the same values.
        ranked = ranked.checkpoint(eager=True)
        cols = ranked.columns
        for m in MEASURE_NAMES:
            ranked = split_average_rank(ranked, f"rolling_{m}_epa_avg", partition, not m.endswith("_def"),
                                        f"rolling_{m}_epa_avg_rank")
        return ranked.select(*cols, *[f"rolling_{m}_epa_avg_rank" for m in MEASURE_NAMES])
    for m in MEASURE_NAMES:
        descending = not m.endswith("_def")
        ranked = ranked.withColumn(
            f"rolling_{m}_epa_avg_rank", average_rank(f"rolling_{m}_epa_avg", partition, descending)
        )
    return ranked
