"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Those bytes never occur inside a UTF-8 character, so
words can be cut without decoding. A word's hash is a polynomial over its bytes
modulo 2**64, read off a running sum; A-Z hash like a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_byte_value = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_byte_value[65:91] = _byte_value[97:123]
_is_word = np.ones(256, bool)
_is_word[list(SPACE)] = False
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SLICE_BYTES, 1 << (n - 1).bit_length()) if n else SLICE_BYTES
    if size not in _powers:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size + 1, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if size > SLICE_BYTES:
            return tables[0], tables[1]  # for one very long text; not worth keeping
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's offsets in them; null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of whole texts of about a megabyte."""
    data, offsets = utf8(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(rows, max(end, row + 1))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, and each row's offsets into the words."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    inside = _is_word[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_value[data] * power[:n], out=total[1:])
    hashes = mix((total[end] - total[first]) * inverse[first])
    return hashes, first, end, np.searchsorted(first, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; windows may cross rows, callers cut them."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if size <= 8:
        out = np.zeros(n, np.uint64)
        factor = 1
        for k in range(size):
            factor = factor * int(_BASE) % (1 << 64)
            out += words[k:k + n] * np.uint64(factor)
        return mix(out)
    total, inverse = running_hashes(words)
    return mix((total[size:] - total[:-size]) * inverse[:n])


def running_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors of which (sums[end] - sums[start]) * factors[start] is a hash of the words between."""
    power, inverse = _power_tables(len(words))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:len(words)], out=total[1:])
    return total, inverse


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingle hashes.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    for _, data, offsets in slices(column):
        words, _, _, rows = word_hashes(data, offsets)
        windows = window_hashes(words, size)
        for begin, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if end - begin >= size:
                values = np.sort(windows[begin:end - size + 1])
                keep = np.ones(len(values), bool)
                np.not_equal(values[1:], values[:-1], out=keep[1:])
                yield values[keep]
            elif end > begin:
                yield window_hashes(words[begin:end], end - begin) ^ np.uint64(end - begin)
            else:
                yield words[:0]
