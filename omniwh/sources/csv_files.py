"""Headered CSV extracts: export per channel and read back with a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from omniwh.schemas import RAW

# Options shared by writer and reader so that files round-trip exactly:
# RFC 4180 quote doubling and padding kept. A null is written as an empty
# field and empty text as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# On reading, a bare empty field is null and "" is empty text; the null marker
# is set to a character that never occurs in the extracts, so that Spark does
# not also turn "" into null.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true", "mode": "FAILFAST"}
EXPORT_TABLES = ("marketplace_orders", "marketplace_order_items", "marketplace_refunds",
                 "shopper_accounts", "channel_listings")
FOLDER_COLUMN = "export_channel"


def write_source_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV, one folder per channel, columns in table order.

    The channel is copied into a folder column so the files keep every column.
    """
    df.withColumn(FOLDER_COLUMN, F.col("channel")).write.mode("errorifexists") \
        .options(**CSV_OPTIONS).partitionBy(FOLDER_COLUMN).csv(path)


def read_source_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV extract with the table's declared types, columns in any order.

    A malformed row fails the read, and so does a file whose header differs from the others'.
    """
    header = [c for c in spark.read.options(**READ_OPTIONS).csv(path).columns if c != FOLDER_COLUMN]
    declared = {f.name: f for f in RAW[table].fields}
    schema = StructType([declared.get(c, StructField(c, StringType())) for c in header])
    df = spark.read.options(**READ_OPTIONS, enforceSchema="false").schema(schema).csv(path)
    return df.select(*RAW[table].fieldNames())


def export_channel_extracts(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table's per-channel CSV folders; returns row counts per (table, channel)."""
    counts = None
    for name, df in tables.items():
        write_source_csv(df, f"{out_dir.rstrip('/')}/{name}")
        part = df.groupBy("channel").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table_name"), "channel", "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts
