"""Operational sales database: parallel reads and batched appends over JDBC.

Reads split a numeric or date column into ranges so that each task opens its
own connection; appends are batched inserts from every partition. The driver
jar of the database must be on Spark's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              properties: Mapping[str, str] | None = None, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """A table (or a parenthesised query with an alias) as a DataFrame.

    With ``partition_column`` and bounds, the scan is split into
    ``num_partitions`` range queries; filters and column pruning are pushed
    into each query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query) \
        .option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               batch_size: int = 1_000, max_connections: int | None = None) -> None:
    """Append rows to a database table in batches; at most ``max_connections`` writers."""
    out = df.coalesce(max_connections) if max_connections else df
    writer = out.write.format("jdbc").mode("append").option("url", url) \
        .option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
