"""Jobs over a folder of corpus tables: documents, pages and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from linecraft.llm import (
    decontaminate, lattice, mixing, near_copies, quality, secret_scan, suffix_array, superkmer, surrogates, url_rules,
)

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Example rules; the most specific decides.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages of 13 words."""
    docs, items = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    found = decontaminate.mark_contamination(docs.select("doc_id", "text"), items, columns=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the most specific rule for its address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 and again for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    return docs.select("source").distinct().withColumn("weight", F.when(place == 1, 5.0).when(place == 2, 2.0).otherwise(1.0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    docs = table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return mixing.schedule(sized, source_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the words of any 35-word window that repeats in the corpus."""
    cleaned = superkmer.remove_repeated_passages(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def first_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document has."""
    cleaned = suffix_array.remove_earlier_strings(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document, as spans."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"), columns=["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s.kind != secret_scan.NOVEL)
    return found.select(
        "doc_id", *map(count, secret_scan.PATTERNS), F.sha2(secret_scan.written(base), 256).alias("base_sha256"),
        secret_scan.written(F.col("secrets")).alias("spans"),
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether to keep it."""
    judged = quality.judge_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_copies.near_copies(table(spark, data_dir, "documents"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is under a subword model of the others."""
    return lattice.score_texts(table(spark, data_dir, "documents"))


def private_data_replaced(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Documents with personal data replaced by surrogates. Set a key of your own."""
    return surrogates.replace_entities(table(spark, data_dir, "documents").select("doc_id", "text"), key)
