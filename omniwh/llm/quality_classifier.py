"""Quality of whole texts by the votes of similar labelled texts.

Texts become TF-IDF vectors of the shapes of their characters, three at a time, and of
immediate word repeats, projected to a few latent dimensions. The vectors of a bounded
labelled sample go to every task; each document is compared with all of them in
blocks, and its nearest neighbours vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.llm.features import inverse_frequencies, labelled_sample, learnable
from omniwh.llm.tables import with_rest
from omniwh.llm.words import slices, word_hashes

SIZE = 1024
#: Shapes: lower-case letters and all characters beyond ASCII are alike, so are capitals, digits and blanks.
_shape = np.arange(256, dtype=np.uint32)
_shape[128:] = _shape[97:123] = ord("a")
_shape[65:91] = ord("A")
_shape[48:58] = ord("0")
_shape[9:14] = ord(" ")


def shape_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashed shape trigrams of each text; the last feature counts words that repeat the one before."""
    for _, data, offsets in slices(column):
        shape = _shape[data]
        code = shape[:-2] * np.uint32(0x9E3779B1) + shape[1:-1] * np.uint32(0x85EBCA77) + shape[2:] * np.uint32(0xC2B2AE3D)
        code = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(8)) % np.uint32(SIZE - 1)
        words, _, _, rows = word_hashes(data, offsets)
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        for k in range(len(offsets) - 1):
            own = code[offsets[k]:max(offsets[k], offsets[k + 1] - 2)].astype(np.int64)
            repeats = int(np.count_nonzero(again[rows[k] + 1:rows[k + 1]]))
            yield np.append(own, np.full(repeats, SIZE - 1)) if repeats else own


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Square roots of term shares times IDF, at length 1; a row without terms stays zero."""
    weights = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * idf
    return _unit(weights)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _votes(idf: np.ndarray, axes: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int):
    def scores(column: pa.Array) -> np.ndarray:
        counts = np.array([np.bincount(found, minlength=SIZE) for found in shape_features(column)], np.float32)
        near = _unit(_vectors(counts, idf) @ axes) @ known.T
        k = min(neighbours, len(labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** 8
        total = weight.sum(axis=1)
        score = (weight * labels[best]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.where(counts.any(axis=1), np.clip(score, 0, 1), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                score = scores(part.column(1)) if len(labels) else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*part.schema.names, "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = 4000, dimensions: int = 48, neighbours: int = 15,
                  threshold: float = 0.3, parts: int = 5, held_out: int = 0) -> DataFrame:
    """(doc_id, text, rest, held_out, score, predicted) of every row; ``rest`` holds the other columns.

    ``score`` is the share of good labels (1) among the nearest of at most ``sample``
    labelled texts, none of them held out, and ``predicted`` is 1 from ``threshold`` on.
    Inverse document frequencies come from all texts. A null or empty text, and every
    text if no label is known, scores 0. Null labels are left out. Rows may repeat.
    """
    rows, known = learnable(docs, id_col, text_col, parts, held_out)
    rest = F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(parts))
    good = labels.where(F.col(label_col).isNotNull() & (rest != held_out)).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    found, marks = labelled_sample(known.select("doc_id", "text"), good, shape_features, SIZE, sample)
    idf = inverse_frequencies(rows, shape_features, SIZE)
    counts = np.zeros((len(found), SIZE))
    for row, (at, n) in zip(counts, found):
        row[at] = n
    full = counts.any(axis=1)
    x = _vectors(counts[full], idf)
    _, axes = np.linalg.eigh(x.T @ x)
    axes = np.ascontiguousarray(axes[:, ::-1][:, :dimensions]).astype(np.float32)
    latent = _unit(x @ axes).astype(np.float32)
    marks = np.array([int(m) for m in marks], np.float64)[full] if len(found) else np.zeros(0)
    held = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == held_out, F.lit(False))
    whole = with_rest(docs, id_col, text_col)
    schema = with_rest(docs, id_col, text_col).schema.add("score", "double")
    return (whole.mapInArrow(_votes(idf.astype(np.float32), axes, latent, marks, neighbours), schema)
                 .withColumn("held_out", held).withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Every document's quality score and verdict."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return score_quality(read("documents").select("doc_id", "text"), read("labels")).select(
        "doc_id", "held_out", "score", "predicted")
