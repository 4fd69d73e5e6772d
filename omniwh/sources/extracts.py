"""Read the raw channel extracts with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omniwh.schemas import RAW


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw extract as a DataFrame; the Parquet scan is checked against RAW[name]."""
    return spark.read.schema(RAW[name]).parquet(table_path(folder, name))


class Extracts:
    """Lazy accessor for the raw extracts in one folder: ``src.marketplace_orders``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_extract(self.spark, self.folder, name)
        return self._cache[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW}
