"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    Beyond the bound the side is returned unhinted, so the planner falls back
    to a shuffled join (adaptive execution may still broadcast it from its
    measured size).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
