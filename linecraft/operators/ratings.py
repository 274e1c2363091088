"""Ridge ratings of both sides of an event from sums of team pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The solver stops when the gradient is this small next to the first one.
TOLERANCE = 1e-14


def solve_ratings(one: np.ndarray, other: np.ndarray, n: np.ndarray, total: np.ndarray, teams: int, penalty: float) -> np.ndarray:
    """Minimise ``sum (y - m - o[one] - d[other])^2 + penalty * (|o|^2 + |d|^2)``; returns m, o and d in one array.

    Pair ``i`` stands for ``n[i]`` events with a summed y of ``total[i]``. Conjugate gradients
    need only the pairs that met, never a matrix of all teams.
    """
    def times(v: np.ndarray) -> np.ndarray:
        fitted = n * (v[0] + v[1 + one] + v[1 + teams + other])
        return gather(fitted) + penalty * np.append(0.0, v[1:])

    def gather(x: np.ndarray) -> np.ndarray:
        return np.concatenate([[x.sum()], np.bincount(one, x, teams), np.bincount(other, x, teams)])

    # Scaling by the diagonal evens out teams with few and with many events.
    scale = 1 / (gather(n) + np.append(0.0, np.full(2 * teams, penalty)))
    v = np.zeros(1 + 2 * teams)
    left = gather(total)
    step = scaled = scale * left
    size = first = left @ scaled
    for _ in range(20 * len(v)):
        if size <= TOLERANCE**2 * first:
            break
        moved = times(step)
        by = size / (step @ moved)
        v, left = v + by * step, left - by * moved
        scaled = scale * left
        size, before = left @ scaled, size
        step = scaled + size / before * step
    return v


def pair_ratings(pairs: DataFrame, group: list[str], penalty: float) -> DataFrame:
    """Ratings of every team on both sides, for each group of ``pairs``.

    ``pairs`` has ``group``, ``one``, ``other``, ``n`` and ``total``, one row for each two teams
    that met. Returns ``group, team, n_one, n_other, mean, one_value, other_value``. A group's
    pairs, not its events, meet in one task.
    """
    columns = [*group, "team", "n_one", "n_other", "mean", "one_value", "other_value"]

    def rate(part: pd.DataFrame) -> pd.DataFrame:
        teams, code = np.unique(np.concatenate([part["one"], part["other"]]).astype(str), return_inverse=True)
        one, other = np.split(code, 2)
        n, k = part["n"].to_numpy(float), len(teams)
        v = solve_ratings(one, other, n, part["total"].to_numpy(), k, penalty)
        out = pd.DataFrame({
            "team": teams, "n_one": np.bincount(one, n, k).astype("int64"), "n_other": np.bincount(other, n, k).astype("int64"),
            "mean": v[0], "one_value": v[1 : 1 + k], "other_value": v[1 + k :],
        })
        for g in group:
            out[g] = part[g].iloc[0]
        return out[columns]

    types = dict(pairs.dtypes)
    schema = ", ".join([f"{g} {types[g]}" for g in group] + ["team string", "n_one bigint", "n_other bigint", "mean double", "one_value double", "other_value double"])
    return pairs.groupBy(*group).applyInPandas(rate, schema)
