"""Stored tables that can be searched for a piece of text without reading them whole.

The table lies in blocks of rows, one folder each. Beside it is an index from every run of three
letters (in lower case) to the rows whose texts hold it. A search looks up the runs of
its pattern and reads only the blocks with rows that hold them all.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omniwh.operators.numbering import number_rows
from omniwh.sources.store import WarehouseStore

PIECE = 3


def _pieces(text: Column) -> Column:
    places = F.when(F.length(text) >= PIECE, F.sequence(F.lit(1), F.length(text) - PIECE + 1))
    return F.transform(places, lambda i: F.substring(text, i, F.lit(PIECE)))


def write_searchable(store: WarehouseStore, table: str, rows: DataFrame, key: str, texts: Sequence[str],
                     rows_per_block: int = 100_000) -> None:
    """Store ``rows``, which have a unique ``key``, and the index over their ``texts``."""
    blocks = number_rows(rows, [key], "_nth", 0).withColumn("block", F.floor(F.col("_nth") / rows_per_block)).drop("_nth")
    store.write(table, blocks, "block")
    held = F.array_distinct(F.flatten(F.array(*[F.coalesce(_pieces(F.lower(F.col(t))), F.array().cast("array<string>"))
                                                for t in texts])))
    index = store.read(table).select(F.explode(held).alias("piece"), "block", F.col(key).alias("key"))
    # sorted by piece, so that a lookup reads few row groups; a very common piece is spread over several files
    store.write(f"{table}_pieces", index.repartitionByRange("piece", "block", "key").sortWithinPartitions("piece", "block", "key"))


def pattern_pieces(pattern: str) -> list[str]:
    """Every run of three letters that a text must hold to match; '%' and '_' are wildcards, a backslash escapes."""
    literal = [""]
    for escaped, wild, letter in re.findall(r"\\(.)|([%_])|(.)", pattern.lower(), re.S):
        if wild:
            literal.append("")
        else:
            literal[-1] += escaped or letter
    return sorted({part[i:i + PIECE] for part in literal for i in range(len(part) - PIECE + 1)})


def search_candidates(store: WarehouseStore, table: str, pattern: str, key: str) -> DataFrame:
    """Rows of a stored table that may match ``pattern`` in one of their texts; the caller checks them.

    A pattern without three letters in a row can match any row. The numbers of the blocks to
    read, one for each hundred thousand rows at most, are looked up first.
    """
    rows, pieces = store.read(table), pattern_pieces(pattern)
    if not pieces:
        return rows.drop("block")
    found = (store.read(f"{table}_pieces").where(F.col("piece").isin(pieces)).groupBy("block", "key")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(pieces)))
    blocks = [r.block for r in found.select("block").distinct().collect()]
    return rows.where(F.col("block").isin(blocks)).join(
        found.select("block", F.col("key").alias(key)), ["block", key], "left_semi").drop("block")
