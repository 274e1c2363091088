"""Regression error metrics as one grouped aggregation of native expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ["mae", "mape", "rmse", "rsq"]


def regression_metrics(df: DataFrame, label: str, pred: str, group: list[str] | None = None) -> DataFrame:
    """``(group..., metric, value, n)`` for MAE, MAPE (percent), RMSE and squared correlation.

    MAPE is infinite when any label is 0. ``rsq`` is the squared Pearson
    correlation of label and prediction, NULL when either is constant.
    Rows with a NULL label or prediction are skipped.
    """
    group = group or []
    y, p = F.col(label), F.col(pred)
    used = df.where(y.isNotNull() & p.isNotNull())
    err = F.abs(y - p)
    stats = used.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mae"),
        F.when(F.count_if(y == 0) > 0, F.lit(float("inf")))
        .otherwise(F.avg(F.try_divide(err, F.abs(y))) * 100.0).alias("mape"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.try_divide(F.covar_pop(y, p) * F.covar_pop(y, p), F.var_pop(y) * F.var_pop(p)).alias("rsq"),
    )
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])
    return stats.select(*group, F.inline(pairs), "n")


def summarize_metrics(fold_metrics: DataFrame, group: list[str]) -> DataFrame:
    """Mean, fold count and standard error (sample deviation / sqrt(folds)) per group and metric."""
    v = F.col("value")
    return fold_metrics.groupBy(*group, "metric").agg(
        F.avg(v).alias("mean"),
        F.count(F.lit(1)).alias("folds"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp(v) / F.sqrt(F.count(F.lit(1)))).alias("std_err"),
    )
