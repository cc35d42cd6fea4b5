"""Declared-schema readers for the stored warehouse and the run inputs.

Tables are Parquet folders or files named ``<base>/<table>.parquet``. Each is
read with its declared schema so that types never depend on inference, and
every reader is lazy: filters and projections applied later reach the
Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one project table from ``base`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to all project tables under one base folder.

    ``Tables(spark, base).market_bars`` returns the DataFrame of that table;
    each attribute is read once per instance.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def replaced(self, **frames: DataFrame) -> "Tables":
        """The same tables, with ``frames`` in place of those of that name."""
        other = Tables(self.spark, self.base)
        other._cache = self._cache | frames
        return other
