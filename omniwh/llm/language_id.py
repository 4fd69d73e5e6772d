"""Language of whole texts by sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed runs of one to three characters, lower-cased, with
every run of other characters than letters as one space. Weights are trained with
follow-the-regularised-leader under an elastic-net penalty, which leaves most of them at
zero, and a temperature fitted on texts that training did not see calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.llm.features import inverse_frequencies, labelled_sample, learnable

SIZE = 1 << 16
_SCALE = 100.0


_letters: list[np.ndarray] = []  # one table, made where it is first needed


def ngram_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashed 1-, 2- and 3-grams of each text; none for a text without letters."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    letters = _letters[0]
    for text in column.to_pylist():
        codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
        inside = letters[codes]
        if not inside.any():
            yield np.zeros(0, np.int64)
            continue
        codes = np.where(inside, codes, 32)
        keep = np.ones(len(codes), bool)
        keep[1:] = inside[1:] | inside[:-1]
        c = np.concatenate([[np.uint32(32)], codes[keep], [np.uint32(32)]]).astype(np.uint32)
        one = c * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
        three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
        yield (np.concatenate([one, two, three]) >> np.uint32(16)).astype(np.int64)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
          alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (features, classes) by follow-the-regularised-leader with per-weight step sizes."""
    z, n = np.zeros((SIZE, classes)), np.zeros((SIZE, classes))

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, value = rows[k]
            w = weights(at)
            error = _softmax(value @ w)
            error[labels[k]] -= 1
            gradient = value[:, None] * error
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient ** 2
    return weights(slice(None))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    options = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def _predict(table: np.ndarray, names: list[str], temperature: float):
    """``table`` holds each feature's weights times its IDF, and the IDF itself in the last column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predicted, scores = [], []
            for found in ngram_features(batch.column(1)):
                if not len(found) or not names:
                    predicted.append("und")
                    scores.append(0.0)
                    continue
                total = np.zeros(table.shape[1])
                for k in range(0, len(found), 1 << 16):
                    total += table[found[k:k + (1 << 16)]].sum(axis=0, dtype=np.float64)
                chance = _softmax(total[:-1] / total[-1] * _SCALE / temperature)
                best = int(chance.argmax())
                predicted.append(names[best])
                scores.append(float(chance[best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(predicted, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       sample: int = 3000, parts: int = 3, held_out: int = 1) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every row.

    The model learns from at most ``sample`` texts with a language, none of them held
    out; inverse document frequencies come from all texts that are not. A null text
    and one without a letter are ``und`` with score 0, and so is every text if no
    row has a language to learn. Rows may repeat.
    """
    rows, known = learnable(docs.select(id_col, text_col), id_col, text_col, parts, held_out)
    rest = F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(parts))
    labels = docs.where(F.col(lang_col).isNotNull() & (rest != held_out)).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).alias("label"))
    found, langs = labelled_sample(known.select("doc_id", "text"), labels, ngram_features, SIZE, sample)
    pairs = [(f, lang) for f, lang in zip(found, langs) if len(f[0])]
    names = sorted({lang for _, lang in pairs})
    table, temperature = np.zeros((SIZE, len(names) + 1), np.float32), 1.0
    if names:
        idf = inverse_frequencies(known, ngram_features, SIZE)
        vectors = [(at, (w := n * idf[at]) / w.sum() * _SCALE) for (at, n), _ in pairs]
        y = np.array([names.index(lang) for _, lang in pairs])
        spare = np.arange(len(y)) % 5 == 4
        w = train([v for v, s in zip(vectors, spare) if not s], y[~spare], len(names))
        if spare.any():
            temperature = _temperature(np.array([v @ w[at] for (at, v), s in zip(vectors, spare) if s]), y[spare])
        table = np.column_stack([w * idf[:, None], idf]).astype(np.float32)
    return rows.select("doc_id", "text", "held_out").mapInArrow(
        _predict(table, names, temperature), "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Every document's predicted language."""
    return identify_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
