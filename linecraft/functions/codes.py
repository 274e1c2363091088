"""Team codes: normalising what a feed wrote and mapping retired codes.

A code is canonical after trimming surrounding white space, upper-casing it,
and replacing it by the current code when it is a retired alias. Codes that
are neither stay in their upper-cased form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.operators.sizing import bounded_broadcast

# A league has a few dozen franchises, each with a handful of retired codes;
# an alias table beyond this many rows is not broadcast.
MAX_ALIAS_ROWS = 100_000


def normalize_code(c: Column | str) -> Column:
    """Trim surrounding white space and upper-case a team code."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """``(code, canonical)`` rows for retired codes, broadcast when small enough."""
    lookup = aliases.select(
        normalize_code("alias").alias("_alias_code"),
        normalize_code("canonical").alias("_alias_canonical"),
    )
    return bounded_broadcast(lookup, MAX_ALIAS_ROWS)


def canonicalize(df: DataFrame, columns: list[str], aliases: DataFrame) -> DataFrame:
    """Replace each named code column by its canonical code (NULL stays NULL).

    Each column costs one broadcast hash join against the alias table, done
    map-side inside the scan stage; no shuffle of ``df``.
    """
    lookup = alias_lookup(aliases)
    out = df
    for name in columns:
        code = f"_code_{name}"
        out = out.withColumn(code, normalize_code(name))
        out = out.join(lookup, out[code] == lookup["_alias_code"], "left")
        out = out.withColumn(name, F.coalesce(F.col("_alias_canonical"), F.col(code)))
        out = out.drop(code, "_alias_code", "_alias_canonical")
    return out
