"""Data-quality profiles computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.missing import is_missing


def missing_profile(df: DataFrame) -> DataFrame:
    """``(column, missing, rows)``: NULL (or NaN for floating columns) count of every column.

    One pass: a single aggregation with one conditional count per column,
    then the one-row result is turned into one row per column.
    """
    names = df.columns
    aliases = [f"c{i}" for i in range(len(names))]
    aggs = [F.count_if(is_missing(df, n)).alias(a) for n, a in zip(names, aliases)]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    pairs = F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(a).alias("missing")) for n, a in zip(names, aliases)
    ])
    return counts.select(F.inline(pairs), F.col("_rows").alias("rows"))
