"""Small helpers that every operator on text tables shares."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from omniwh.session import stored



def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text of ``docs``, so that no other column can clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_rest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, rest): ``rest`` holds every column but the text, whatever its name."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest"))


def with_new_text(changed: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """Back to the columns of the table that ``with_rest`` took, with the text as it is now."""
    return changed.select(*[F.col("text").alias(c) if c == text_col else
                            F.length("text").cast(changed.schema["rest"].dataType["n_chars"].dataType).alias(c)
                            if c == "n_chars" else F.col(f"rest.`{c}`").alias(c) for c in columns])


def ranked(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``rank``: 0, 1, ... within each value of the long column ``key``, in no set order.

    Tasks number their own rows; a table of one count per task and key then gives the
    offsets. No key's rows ever meet in one task. The result is stored.
    """
    schema = StructType([*df.schema, StructField("part", IntegerType()), StructField("nth", LongType())])
    at = df.columns.index(key)
    rows = stored(df.mapInArrow(_numbered(at), schema), name)
    counts = rows.groupBy("part", key).agg(F.count("*").alias("rows"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", key, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    return (rows.join(offsets, ["part", key]).withColumn("rank", F.col("offset") + F.col("nth"))
                .select(*df.columns, "rank"))


def _numbered(at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        part = TaskContext.get().partitionId()
        for batch in batches:
            keys = batch.column(at).to_numpy(zero_copy_only=False)
            order = np.argsort(keys, kind="stable")
            values, begin, count = np.unique(keys[order], return_index=True, return_counts=True)
            nth = np.arange(len(keys)) - np.repeat(begin, count)
            nth += np.repeat(np.array([seen.get(v, 0) for v in values.tolist()], np.int64), count)
            for v, n in zip(values.tolist(), count.tolist()):
                seen[v] = seen.get(v, 0) + n
            out = np.empty(len(keys), np.int64)
            out[order] = nth
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(keys), part, np.int32)), pa.array(out)],
                [*batch.schema.names, "part", "nth"])
    return run
