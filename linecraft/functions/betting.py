"""Rules of the point-spread market.

``spread_line`` is the expected home margin; ``result`` is home minus away.
A side covers when its margin beats its line; an exact tie is a push.
Models are trained on the negated line, so a home favourite is negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def negate(c: Column | str) -> Column:
    """``0 - c``; unlike unary minus this never yields ``-0.0``."""
    return F.lit(0.0) - _c(c)


def cover_flag(result: Column | str, spread_line: Column | str) -> Column:
    """1 when the margin beats the line, else 0 (including when either is NULL)."""
    return F.when(_c(result) > _c(spread_line), F.lit(1)).otherwise(F.lit(0))


def covering_team(result, spread_line, home_team, away_team) -> Column:
    """Home when result > line, away when result < line, NULL for a push or a missing value."""
    return (
        F.when(_c(result) > _c(spread_line), _c(home_team))
        .when(_c(result) < _c(spread_line), _c(away_team))
    )


def pick_side(pred, label, home_team, away_team) -> Column:
    """Pick against the negated line: home if the model expects a better home margin.

    ``pred`` and ``label`` are both on the negated scale, so a prediction
    below the label means the model sees the home side stronger than the market.
    Equal values give no pick.
    """
    return (
        F.when(_c(pred) < _c(label), _c(home_team))
        .when(_c(pred) > _c(label), _c(away_team))
    )


def hit_flag(pick, actual) -> Column:
    """1 when the pick covered, 0 when it did not, NULL without a pick."""
    return (_c(pick) == _c(actual)).cast("int")


def ats_outcome(result: Column | str = "result", spread_line: Column | str = "spread_line") -> Column:
    """A side's result against its line: cover, fail, push, or unsettled when either value is missing."""
    r, s = _c(result), _c(spread_line)
    return (
        F.when(r > s, F.lit("cover")).when(r < s, F.lit("fail")).when(r == s, F.lit("push"))
        .otherwise(F.lit("unsettled"))
    )
