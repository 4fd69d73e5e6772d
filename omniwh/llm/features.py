"""Bounded training samples and document frequencies of hashed text features."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.llm.tables import texts

#: Feature numbers of each text of a column, repeats included.
Features = Callable[[pa.Array], Iterator[np.ndarray]]


def inverse_frequencies(docs: DataFrame, features: Features, size: int) -> np.ndarray:
    """Smoothed inverse document frequency of ``size`` features over every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(size + 1, np.int64), 0
        for batch in batches:
            for found in features(batch.column(0)):
                seen = np.zeros(size, bool)
                seen[found] = True
                total[:-1] += seen
                rows += 1
        total[-1] = rows
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["feature", "docs"])

    counts = np.zeros(size + 1)
    rows = docs.select("text").mapInArrow(run, "feature long, docs long").groupBy("feature").agg(F.sum("docs"))
    for feature, n in rows.collect():  # at most one row per feature
        counts[feature] = n
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def labelled_sample(docs: DataFrame, labels: DataFrame, features: Features, size: int,
                    rows: int) -> tuple[list[np.ndarray], list]:
    """Feature counts and labels of at most ``rows`` documents, chosen by a hash of their ids.

    ``labels`` is (doc_id, label) without nulls. Only sparse counts reach the driver, as
    one array of features and one of counts per document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.unique(found, return_counts=True) for found in features(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([p[0] for p in pairs], pa.list_(pa.int32())),
                 pa.array([p[1] for p in pairs], pa.list_(pa.int32()))], ["label", "feature", "count"])

    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    found = (docs.join(F.broadcast(chosen), "doc_id").select("text", "label", "doc_id")
                 .select("text", F.col("label").cast("string").alias("label"))
                 .mapInArrow(run, "label string, feature array<int>, count array<int>").toArrow())
    sample = sorted(zip(found["label"].to_pylist(), found["feature"].to_pylist(), found["count"].to_pylist()))
    return [(np.array(f, np.int64), np.array(c, np.float64)) for _, f, c in sample], [label for label, _, _ in sample]


def learnable(docs: DataFrame, id_col: str, text_col: str, parts: int, held_out: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text, held_out) of all rows, and of those to learn from.

    A row is held out if the CRC-32 of its id in decimals leaves ``held_out`` when divided
    by ``parts``; a null id is never held out.
    """
    rest = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))
    rows = texts(docs, id_col, text_col).withColumn("held_out", F.coalesce(rest == held_out, F.lit(False)))
    return rows, rows.where("not held_out")
