"""Remove boilerplate lines that many documents repeat, keeping one copy.

Line hashes are kept in sorted runs: a run holds, per line, the number of documents
seen with it and the largest of their ids. Documents arrive in batches. Each batch
is merge-anti-joined with the lines that the runs have settled and adds a run of its
own; once a level holds ``FANOUT`` runs they are compacted into one run of the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.llm.tables import with_rest
from omniwh.llm.words import SPACE
from omniwh.session import stored

FANOUT = 3


def _key(line: bytes, min_chars: int) -> bytes | None:
    key = line.strip(SPACE).lower()  # of bytes: A-Z only
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _line_keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if doc is not None and text.is_valid:
                    own = {_key(x, min_chars) for x in text.as_buffer().to_pybytes().split(b"\n")} - {None}
                    docs += [doc] * len(own)
                    keys += own
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "line"])
    return run


class LineRuns:
    """Sorted runs of (line, docs, last) in levels, each run in a folder of its own."""

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = [[]]

    def merged(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return _merge(runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct (doc_id, line). Batches must come with falling ids.

        A line that enough documents hold is settled, as no later id can be larger;
        the anti-join keeps it out of the new run.
        """
        known = self.merged()
        if known is not None:
            lines = lines.join(known.where(F.col("docs") >= self.min_docs), "line", "left_anti")
        run = lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
        self._put(run, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == FANOUT:
            runs, self.levels[level] = self.levels[level], []
            self._put(_merge(runs), level + 1)


def _merge(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, runs).groupBy("line").agg(
        F.sum("docs").alias("docs"), F.max("last").alias("last"))


def _without_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone, digests = [], [], [], []
            for text, drop in zip(batch.column(1), batch.column(2)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                lines = data.split(b"\n")
                totals.append(len(lines))
                if drop.is_valid:
                    drop = set(drop.as_py())
                    lines = [x for x in lines if _key(x, min_chars) not in drop]
                    data = b"\n".join(lines)
                gone.append(totals[-1] - len(lines))
                texts.append(data.decode() if text.is_valid else None)
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), batch.column(3), pa.array(totals, pa.int64()),
                 pa.array(gone, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "text", "rest", "n_lines", "n_dropped", "kept_sha256"])
    return run


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5, batches: int = 3) -> DataFrame:
    """Every document without the lines that at least ``min_docs`` documents hold.

    Lines are compared without surrounding white space and with A-Z as a-z; shorter
    ones than ``min_chars`` characters always stay. The document with the largest id
    keeps its copies. Returns (doc_id, text, rest, n_lines, n_dropped, kept_sha256),
    where ``rest`` holds the other columns. A null text stays null and counts as one
    empty line. Rows with equal ids count as one document. Rows with a null id are
    returned as they are.
    """
    docs = with_rest(docs, id_col, text_col)
    lines = stored(docs.select("doc_id", "text").mapInArrow(_line_keys(min_chars), "doc_id long, line binary"), "lines")
    cuts = lines.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)], 1000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    runs = LineRuns(min_docs)
    for low, high in reversed(list(zip(bounds[:-1], bounds[1:]))):
        part = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add((part if high is None else part.where(F.col("doc_id") <= high)).distinct())
    frequent = runs.merged().where(F.col("docs") >= min_docs).select("line", "last")
    drops = (lines.join(frequent, "line").where("doc_id != last")
                  .groupBy("doc_id").agg(F.collect_set("line").alias("drop")))
    schema = docs.select("doc_id", "text", "rest").schema
    for name, kind in (("n_lines", "long"), ("n_dropped", "long"), ("kept_sha256", "string")):
        schema = schema.add(name, kind)
    return (docs.join(drops, "doc_id", "left").select("doc_id", "text", "drop", "rest")
                .mapInArrow(_without_lines(min_chars), schema))


def line_dedup(spark, sf_dir: str) -> DataFrame:
    """Every document's number of lines, of dropped lines, and a hash of what stays."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_lines", "n_dropped", "kept_sha256")
