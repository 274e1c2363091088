"""Turns raw documents into a training mix, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from linecraft.llm import decontaminate, jobs, mixing, near_copies, quality, secret_scan
from linecraft.llm.tables import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are too short, repetitive or mostly such lines."""
    judged = quality.judge_quality(docs).where("kept").withColumn("text", F.col("cleaned"))
    return judged.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies.

    Of rows that repeat an id and a text one stays. Documents without an id can't be told apart and stay.
    """
    groups = near_copies.near_copies(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.union(docs.where("doc_id is null")).select(COLUMNS)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontaminate.mark_contamination(docs, jobs.table(spark, data_dir, "benchmark"))
    return found.where("not contaminated").select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens within the texts."""
    found = secret_scan.find_secrets(docs)
    text = secret_scan.masked(F.col("text"), F.col("secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their weights, in training order; a document may come twice."""
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(jobs.WORD)), F.lit(0)))
    return mixing.mix(sized, jobs.source_weights(docs))


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
