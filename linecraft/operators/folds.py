"""Seeded cross-validation folds that do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_of(key: Column | str, seed: int = 234, folds: int = 10) -> Column:
    """``1 + (first 8 hex digits of md5('<seed>:<key>') as an unsigned integer) mod folds``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.pmod(value, F.lit(folds)) + 1).cast("int")
