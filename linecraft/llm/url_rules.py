"""Allow and block rules for web addresses, looked up by hashed expressions.

Each address is expanded into its host suffixes and path prefixes. Their digests meet the
rules' digests in an equi-join on a short prefix; full digests then confirm the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty if it is null or has no ://."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _ADDRESS, 1), UPPER, LOWER), F.regexp_extract(url, _ADDRESS, 2)


def _suffixes(host: Column, most: int) -> Column:
    labels = F.split(host, r"\.", -1)
    n = F.size(labels)
    return F.transform(F.sequence(F.greatest(F.lit(1), n - (most - 1)), n), lambda i: F.array_join(F.slice(labels, i, n), "."))


def _folders(path: Column, most: int) -> Column:
    """The empty prefix, and the path up to each slash."""
    parts = F.split(path, "/", -1)
    ends = F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most)))
    return F.transform(ends, lambda i: F.when(i == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to pages with a ``url``.

    Rules have ``host, path, verdict`` (allow or block). A rule fits its host and all
    subdomains where the address's path starts with the rule's. The longest rule wins, and
    block before allow among equals; without a rule, ``rule`` is null and the verdict is
    ``otherwise``. Null rules fit nothing.

    Every input row keeps its place, repeated ones too; input columns with the names of
    new ones are replaced. A null address, or one without ://, has an empty host and path.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict")).dropna()
    rules = rules.withColumn("_folder", F.regexp_extract("rule_path", "(?s)^(.*/)?", 0)).withColumn("rule", F.concat("rule_host", "rule_path"))
    rules = rules.withColumn("_digest", F.sha2(F.concat_ws("\n", "rule_host", "_folder"), 256))
    labels, slashes = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("_folder", "/")) - 1)).first()
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    if labels is None:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    asked = (
        pages.select("host", "path").distinct()
        .withColumn("_suffix", F.explode(_suffixes(F.col("host"), labels)))
        .withColumn("_prefix", F.explode(_folders(F.col("path"), slashes)))
        .withColumn("_asked", F.sha2(F.concat_ws("\n", "_suffix", "_prefix"), 256))
    )
    short = lambda c: F.substring(c, 1, 8)
    fits = asked.join(rules, short(F.col("_asked")) == short(F.col("_digest"))).where(
        (F.col("_asked") == F.col("_digest")) & F.col("path").startswith(F.col("rule_path"))
    )
    order = F.struct(F.length("rule"), F.col("verdict"), F.col("rule"))
    best = fits.groupBy("host", "path").agg(F.max(order).alias("_best")).select("host", "path", "_best.rule", "_best.verdict")
    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
