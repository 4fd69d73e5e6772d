"""Deal documents into shards of nearly equal bytes, equal texts together.

Longest-processing-time scheduling: the largest group goes first, each to the shard
with the least load so far, through a heap. Groups whose sizes agree in their first
eight binary digits are interchangeable, so the driver only schedules one count per
such size, some hundreds for each power of ten whatever the input; groups then take
the places of their size by rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omniwh.llm.tables import ranked, texts

_DIGITS = 8


def deal(sizes: list[tuple[int, int]], shards: int) -> dict[int, list[int]]:
    """How many groups of each size go to each shard; ``sizes`` holds (size, count).

    Many groups of one size fill the least-loaded shards up to a common level, as the
    heap would one by one; the heap then deals the last few.
    """
    loads = [0] * shards
    out: dict[int, list[int]] = {}
    for size, count in sorted(sizes, reverse=True):
        own = [0] * shards
        low, high = min(loads), max(loads) + size * (count + 1)
        fits = lambda level: sum(max(0, (level - load) // size) for load in loads)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if fits(middle) <= count else (low, middle)
        for k, load in enumerate(loads):
            own[k] = max(0, (low - load) // size)
        heap = [(load + n * size, k) for k, (load, n) in enumerate(zip(loads, own))]
        heapq.heapify(heap)
        for _ in range(count - sum(own)):
            load, k = heap[0]
            heapq.heapreplace(heap, (load + size, k))
            own[k] += 1
        loads = [load + n * size for load, n in zip(loads, own)]
        out[size] = own
    return out


def _rounded(size: Column) -> Column:
    """``size`` rounded up to ``_DIGITS`` binary digits."""
    spare = F.greatest(F.lit(0), F.length(F.bin(size)) - _DIGITS)
    step = F.pow(F.lit(2), spare).cast("long")
    return (F.ceil(size / step) * step).cast("long")


def _place(plan: dict[int, list[int]]):
    ends = {size: np.cumsum(own) for size, own in plan.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            shard = np.zeros(len(size), np.int32)
            for value in np.unique(size).tolist():
                own = size == value
                shard[own] = np.searchsorted(ends[value], rank[own], "right")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shard)], ["low", "high", "shard"])
    return run


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shards: int = 24, overhead: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row.

    A row weighs its text's UTF-8 bytes plus ``overhead``; a null text weighs like an
    empty one and goes with it. ``slot`` numbers a shard's rows from 0. Rows may repeat
    and ids may be null. A group that is larger than a fair shard has a shard to itself.
    """
    text = F.coalesce("text", F.lit(""))
    rows = texts(docs, id_col, text_col).select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("low"), F.xxhash64(F.lit(1), text, F.octet_length(text)).alias("high"))
    groups = (rows.groupBy("low", "high").agg(F.sum("size").alias("size"))
                  .select("low", "high", _rounded(F.col("size")).alias("size")))
    groups = ranked(groups, "size", "text-groups")
    plan = deal([(r["size"], r["n"]) for r in groups.groupBy("size").agg(F.count("*").alias("n")).collect()], shards)
    placed = rows.join(groups.mapInArrow(_place(plan), "low long, high long, shard int"), ["low", "high"])
    return ranked(placed.select("doc_id", "size", "text_crc32", F.col("shard").cast("long").alias("shard")), "shard", "shards").select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.col("rank").alias("slot"))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """Every document's shard among 24 of nearly equal bytes, and its place there."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
