"""Ordinary least squares from sufficient statistics.

One distributed aggregation collects ``X'X``, ``X'y`` and ``n`` (per group,
for example per cross-validation fold); only those small matrices reach the
driver, where the normal equations are solved. Predictions are plain column
expressions, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linecraft.functions.stats import f_upper_p, t_two_sided_p


# A term is aliased (linearly dependent on the terms before it) when the part
# of its sum of squares not explained by them falls below this share.
ALIAS_TOLERANCE = 1e-9


@dataclass
class LinearFit:
    """A least-squares fit with an intercept; ``coef[0]`` is the intercept.

    Aliased terms have a NaN coefficient and take no part in predictions.
    """

    features: list[str]
    coef: np.ndarray
    n: int
    xtx: np.ndarray
    kept: list[int] = field(default_factory=list)

    @property
    def p(self) -> int:
        return len(self.features) + 1

    @property
    def rank(self) -> int:
        return len(self.kept)

    def prediction(self) -> Column:
        expr = F.lit(float(self.coef[0]) if 0 in self.kept else 0.0)
        for i, name in enumerate(self.features, start=1):
            if i in self.kept:
                expr = expr + F.lit(float(self.coef[i])) * F.col(name)
        return expr


def independent_terms(xtx: np.ndarray, tol: float = ALIAS_TOLERANCE) -> list[int]:
    """Indices of terms kept in order, skipping any that the kept ones already span."""
    kept: list[int] = []
    for j in range(xtx.shape[0]):
        total = xtx[j, j]
        if total <= 0:
            continue
        if kept:
            a = xtx[np.ix_(kept, kept)]
            b = xtx[kept, j]
            left = total - b @ np.linalg.solve(a, b)
        else:
            left = total
        if left > tol * total:
            kept.append(j)
    return kept


def _gram_aggs(label: str, features: list[str]) -> tuple[list[Column], list[tuple[int, int]]]:
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i, j in pairs]
    aggs += [F.sum(cols[i] * F.col(label)).alias(f"xy_{i}") for i in range(len(cols))]
    return aggs, pairs


def _solve(row, features: list[str], pairs) -> LinearFit:
    p = len(features) + 1
    xtx = np.zeros((p, p))
    for i, j in pairs:
        v = row[f"xx_{i}_{j}"] or 0.0
        xtx[i, j] = xtx[j, i] = v
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(p)])
    kept = independent_terms(xtx)
    coef = np.full(p, np.nan)
    if kept:
        coef[kept] = np.linalg.solve(xtx[np.ix_(kept, kept)], xty[kept])
    n = int(round(xtx[0, 0]))
    return LinearFit(features=list(features), coef=coef, n=n, xtx=xtx, kept=kept)


def fit_ols(df: DataFrame, label: str, features: list[str]) -> LinearFit:
    """Fit ``label ~ 1 + features`` on the rows of ``df`` (rows with a NULL label or feature are skipped)."""
    used = df.where(F.col(label).isNotNull())
    for f in features:
        used = used.where(F.col(f).isNotNull())
    aggs, pairs = _gram_aggs(label, features)
    row = used.agg(*aggs).first()
    return _solve(row, features, pairs)


def gram_sums(df: DataFrame, label: str, features: list[str], group: list[str]) -> dict[tuple, dict[str, float]]:
    """Sums of all products of label and features for each group: all that fits on unions of groups need.

    One aggregation; one row of sums per group reaches the driver.
    """
    used = df.where(F.col(label).isNotNull())
    for f in features:
        used = used.where(F.col(f).isNotNull())
    aggs, _ = _gram_aggs(label, features)
    rows = used.groupBy(*group).agg(*aggs).collect()
    return {tuple(r[g] for g in group): {k: v or 0.0 for k, v in r.asDict().items() if k not in group} for r in rows}


def add_sums(parts: Iterable[dict[str, float]]) -> dict[str, float]:
    total: dict[str, float] = {}
    for part in parts:
        for k, v in part.items():
            total[k] = total.get(k, 0.0) + v
    return total


def fit_from_sums(sums: dict[str, float], features: list[str]) -> LinearFit:
    """The fit on the rows behind ``sums`` (see ``gram_sums``)."""
    _, pairs = _gram_aggs("", features)
    return _solve(defaultdict(float, sums), features, pairs)


def fit_ols_excluding_groups(df: DataFrame, label: str, features: list[str], group: str) -> dict:
    """For each value ``g`` of ``group``, the fit on all rows outside ``g``."""
    parts = gram_sums(df, label, features, [group])
    return {g[0]: fit_from_sums(add_sums(v for h, v in parts.items() if h != g), features) for g in parts}


def predict_by_group(df: DataFrame, fits: dict[tuple, LinearFit], group: list[str], features: list[str]) -> DataFrame:
    """Add ``pred`` from the fit of each row's group; rows of groups without a fit are dropped.

    The fits are one small row for each group, joined by broadcast.
    """
    names = [f"_b{i}" for i in range(len(features) + 1)]
    rows = [(*g, *[float(c) if i in fit.kept else 0.0 for i, c in enumerate(fit.coef)]) for g, fit in fits.items()]
    keys = [f for f in df.select(*group).schema.fields]
    schema = StructType(keys + [StructField(n, DoubleType()) for n in names])
    table = df.sparkSession.createDataFrame(rows, schema)
    pred = F.col(names[0])
    for name, feature in zip(names[1:], features):
        pred = pred + F.col(name) * F.col(feature)
    return df.join(F.broadcast(table), group).withColumn("pred", pred).drop(*names)


def fit_statistics(df: DataFrame, fit: LinearFit, label: str) -> dict:
    """Residual and total sums of squares and the derived overall statistics.

    A second pass over the rows computes the sums of squares directly from
    residuals, avoiding cancellation in ``y'y - b'X'y``.
    """
    used = df.where(F.col(label).isNotNull())
    for f in fit.features:
        used = used.where(F.col(f).isNotNull())
    mean_y = used.agg(F.avg(label)).first()[0]
    if mean_y is None:
        return {}
    resid = F.col(label) - fit.prediction()
    row = used.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(resid * resid).alias("rss"),
        F.sum((F.col(label) - F.lit(mean_y)) * (F.col(label) - F.lit(mean_y))).alias("tss"),
    ).first()
    n, rss, tss = row["n"], row["rss"], row["tss"]
    k = fit.rank - 1
    df_resid = n - fit.rank
    out = {"n": n, "df_residual": df_resid, "rss": rss, "tss": tss}
    if df_resid <= 0:
        return out
    sigma2 = rss / df_resid
    r2 = 1.0 - rss / tss if tss else float("nan")
    out.update(
        sigma=math.sqrt(sigma2),
        r_squared=r2,
        adj_r_squared=1.0 - (1.0 - r2) * (n - 1) / df_resid,
    )
    if k > 0:
        f_stat = (r2 / k) / ((1.0 - r2) / df_resid) if r2 < 1.0 else float("inf")
        out["f_statistic"] = f_stat
        out["f_p_value"] = f_upper_p(f_stat, k, df_resid)
    else:
        out["f_statistic"] = out["f_p_value"] = float("nan")
    kept = fit.kept
    se = np.full(fit.p, np.nan)
    se[kept] = np.sqrt(np.maximum(np.diag(sigma2 * np.linalg.inv(fit.xtx[np.ix_(kept, kept)])), 0.0))
    out["std_error"] = se
    with np.errstate(divide="ignore", invalid="ignore"):
        out["t_value"] = fit.coef / se
    out["p_value"] = np.array([
        t_two_sided_p(float(t), df_resid) if not np.isnan(t) else float("nan") for t in out["t_value"]
    ])
    return out
