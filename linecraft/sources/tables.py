"""Readers for the input tables of one data folder."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linecraft.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: a ``name.parquet`` file or folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


@dataclass
class Tables:
    """Lazy handles on the four league tables of one data folder.

    With ``seasons``, only their games and plays are read; a game and all deliveries of its
    plays belong to one season, so the filter works on the scan.
    """

    spark: SparkSession
    data_dir: str
    seasons: tuple[int | None, int | None] = (None, None)

    def _chosen(self, name: str) -> DataFrame:
        df, (first, last) = read_table(self.spark, self.data_dir, name), self.seasons
        if first is not None:
            df = df.where(df["season"] >= first)
        return df if last is None else df.where(df["season"] <= last)

    @property
    def games(self) -> DataFrame:
        return self._chosen("games")

    @property
    def plays(self) -> DataFrame:
        return self._chosen("plays")

    @property
    def teams(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "teams")

    @property
    def aliases(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "team_aliases")
