"""Find and collapse stretches of text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q that neither neighbour extends. Runs are
found with string synchronising sets. At each scale of 1, 2, 4, ... words, hashes of short
windows select positions that depend only on the words around them, so a run selects the same
places in each of its periods. Two successive selected places with equal words after them
propose their distance as a period, which is then extended to both sides. Windows inside
runs already found have no say at larger scales: their small periods are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from omniwh.llm.tables import texts
from omniwh.llm.words import mix

_BATCH_WORDS = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SCHEMA = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
           "collapsed string")


class _Hashes:
    """Hashes of any run of words, read off running sums."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        steps = np.full(n + 1, _BASE, np.uint64)
        back = np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        self.inverse = np.cumprod(back, dtype=np.uint64)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * np.cumprod(steps, dtype=np.uint64)[:n],
                  out=self.total[1:])

    def at(self, start: np.ndarray, size: int) -> np.ndarray:
        return (self.total[start + size] - self.total[start]) * self.inverse[start]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def _selected(hashes: _Hashes, n: int, scale: int, known: np.ndarray) -> np.ndarray:
    """Places whose window, or the window ``scale`` further, has the lowest hash of those between.

    ``known`` marks windows inside a run of a much smaller period; they are passed over.
    """
    none = np.uint64(2**64 - 1)
    if n < 2 * scale:
        return np.zeros(0, np.int64)
    value = mix(hashes.at(np.arange(n - scale + 1), scale)) >> np.uint64(1)
    value[known] = none
    low = _lowest(value, scale + 1)
    return np.flatnonzero((low != none) & ((low == value[:len(low)]) | (low == value[scale:])))


def _extended(hashes: _Hashes, n: int, place: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest stretch around each place in which words ``period`` apart have equal hashes."""
    right, left = np.zeros_like(place), np.zeros_like(place)
    size = 1 << max(n.bit_length() - 1, 0)
    while size:
        start = place + right
        fits = start + period + size <= n
        at = np.where(fits, start, 0)
        right += size * (fits & (hashes.at(np.minimum(at, n - size), size)
                                 == hashes.at(np.minimum(at + np.where(fits, period, 0), n - size), size)))
        start = place - left - size
        fits = start >= 0
        at = np.where(fits, start, 0)
        left += size * (fits & (hashes.at(np.minimum(at, n - size), size)
                                == hashes.at(np.minimum(at + np.where(fits, period, 0), n - size), size)))
        size //= 2
    return place - left, place + right + period


def find_runs(codes: np.ndarray, min_words: int = 6, min_repeats: int = 4) -> np.ndarray:
    """(start, end, period) of every run in a sequence of word numbers, by start and period.

    A run has at least ``min_words`` words and ``min_repeats`` (4 or more) periods. Texts may
    follow one another if a number that occurs nowhere else stands between them.
    """
    if min_repeats < 4:
        raise ValueError("places of a scale only meet each other in runs of four periods or more")
    n = len(codes)
    found = np.zeros((0, 3), np.int64)
    if n < max(min_words, min_repeats):
        return found

    def kept(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        long = end - start >= np.maximum(min_words, min_repeats * period)
        return np.unique(np.stack([start, end, period], axis=1)[long], axis=0)

    # a period of one word has no scale of its own: neighbours are equal
    edges = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1], True])
    found = kept(edges[:-1], edges[1:], np.ones(len(edges) - 1, np.int64))
    hashes, scale = _Hashes(codes), 1
    while 4 * 2 * scale <= n:
        known = np.zeros(n - scale + 1, bool)
        for start, end, _ in found[found[:, 2] * 4 <= scale].tolist():
            known[start:max(start, end - scale + 1)] = True
        place = _selected(hashes, n, scale, known)
        place = place[place + 4 * scale <= n]
        context = hashes.at(place, 4 * scale)
        order = np.argsort(context, kind="stable")
        same = context[order[1:]] == context[order[:-1]]
        if not same.any():
            break  # a longer period would repeat these words too
        first, second = place[order[:-1][same]], place[order[1:][same]]
        period = second - first
        fits = (period >= 2 * scale) & (period <= 4 * scale)
        if fits.any():
            found = np.concatenate([found, kept(*_extended(hashes, n, first[fits], period[fits]), period[fits])])
        scale *= 2
    exact = np.array([np.array_equal(codes[a:b - q], codes[a + q:b]) for a, b, q in found.tolist()], bool)
    for period in np.unique(found[~exact, 2]).tolist():  # different words had the same hash
        edges = np.flatnonzero(np.diff(np.r_[False, codes[:-period] == codes[period:], False]))
        own = kept(edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period))
        found, exact = np.concatenate([found, own]), np.r_[exact, np.ones(len(own), bool)]
    found = np.unique(found[exact], axis=0)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # the same stretch under a multiple of its smallest period is the same run
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[fresh]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(min_words: int, min_repeats: int):
    def solve(group: list[tuple[int, list[bytes]]]) -> Iterator[tuple]:
        numbers: dict[bytes, int] = {}
        codes, begins = [], []
        for k, (_, words) in enumerate(group):
            begins.append(len(codes))
            codes += [numbers.setdefault(w, len(numbers)) for w in words]
            codes.append(-1 - k)
        runs = find_runs(np.array(codes, np.int64), min_words, min_repeats)
        cut = np.searchsorted(runs[:, 0], [*begins, len(codes)])
        for k, (doc, words) in enumerate(group):
            own = runs[cut[k]:cut[k + 1]] - [begins[k], begins[k], 0]
            if len(own):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, own[:, 0] + own[:, 2], 1)
                np.add.at(change, own[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            yield (doc, begins[k + 1] - begins[k] - 1 if k + 1 < len(group) else len(codes) - begins[k] - 1,
                   [{"start": a, "length": b - a, "period": q} for a, b, q in own.tolist()], b" ".join(words).decode())

    def flush(group: list) -> pa.RecordBatch:
        rows = list(solve(group))
        span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        kinds = (pa.int64(), pa.int64(), pa.list_(span), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                          ["doc_id", "n_words", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                group.append((doc, words))
                size += len(words) + 1
                if size >= _BATCH_WORDS:
                    yield flush(group)
                    group, size = [], 0
        if group:
            yield flush(group)
    return run


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row.

    ``runs`` lists each run's first word (from 0), length and smallest period in words, by start
    and period. ``collapsed`` is the text with only the first period of each run, its words joined
    by one space. Words are separated by ASCII white space and compared exactly. A null or empty
    text has no words, no runs and an empty result. Rows may repeat; other columns are not read.
    """
    return texts(docs, id_col, text_col).mapInArrow(_collapse(min_words, min_repeats), _SCHEMA)
