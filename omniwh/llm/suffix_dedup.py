"""Find and cut long passages that documents repeat, with a sparse suffix array.

Only suffixes at content-selected positions are kept: those whose first words hash
lowest among their neighbours (minimisers), so equal passages keep equal suffixes.
The kept suffixes of all texts are sorted across the cluster; each is compared with
the one before it, and a match is extended word by word to the left and right. A
window around a suffix that the one before does not share can still occur further up,
so those windows are matched by hash with all others of their kind: none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omniwh.llm.tables import texts, with_rest
from omniwh.llm.words import mix, running_hashes, slices, window_hashes, word_hashes
from omniwh.session import stored

_SUFFIX = "key long, doc_id long, pos long, after long, context binary"
_FOUND = f"{_SUFFIX}, start long, stop long, repeat boolean, part int"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out, have = pick(out[:-step], out[step:]), have + step
    return out


def selected(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the minimum of some run of ``width`` values."""
    low = _sliding(grams, width, np.minimum)
    pad = np.zeros(width - 1, grams.dtype)
    return np.flatnonzero(_sliding(np.r_[pad, low, pad], width, np.maximum) == grams)


def _around(words: np.ndarray, at: np.ndarray, keys: np.ndarray, key_words: int, width: int) -> np.ndarray:
    """16 bits for each word to the left and right of a key, nearest first.

    Each value is a hash of the key and all words from there to that word. Once two texts differ they
    stay different, and no two words look alike everywhere.
    """
    totals, inverse = running_hashes(words)
    reach = np.arange(1, width + 1)
    out = np.empty((len(at), 2 * width), np.uint16)
    end = at + key_words
    for side, start, stop in ((0, np.maximum(at[:, None] - reach, 0), at[:, None]),
                              (width, end[:, None], np.minimum(end[:, None] + reach, len(words)))):
        hashes = (totals[stop] - totals[start]) * inverse[start]
        out[:, side:side + width] = mix(hashes ^ keys[:, None]) >> np.uint64(48)
    return out


def _suffixes(min_words: int):
    key_words = min_words // 2
    width = min_words - key_words + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in slices(batch.column(1)):
                words, _, _, rows = word_hashes(data, offsets)
                grams = window_hashes(words, key_words)
                found, owner, after = [], [], []
                for k in np.flatnonzero(np.diff(rows) >= min_words).tolist():
                    begin, end = int(rows[k]), int(rows[k + 1])
                    at = selected(grams[begin:end - key_words + 1], width) + begin
                    found.append(at)
                    owner.append(np.full(len(at), k))
                    after.append(end - key_words - at)
                if not found:
                    continue
                at, owner, after = (np.concatenate(x) for x in (found, owner, after))
                context = _around(words, at, grams[at], key_words, width)
                step = context.shape[1] * 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[at].view(np.int64)), pa.array(ids[row + owner].astype(np.int64)),
                     pa.array(at - rows[owner]), pa.array(after), _binary(context.tobytes(), len(at), step)],
                    ["key", "doc_id", "pos", "after", "context"])
    return run


def _binary(data: bytes, rows: int, step: int) -> pa.Array:
    offsets = (np.arange(rows + 1) * step).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _contexts(table: pa.RecordBatch, rows: np.ndarray, min_words: int) -> np.ndarray:
    """Words to the left and right of the key of each row, nearest first."""
    data = b"".join(table.column(4).take(pa.array(rows)).to_pylist())
    return np.frombuffer(data, np.uint16).reshape(len(rows), 2, min_words - min_words // 2 + 1)


def _shared(table: pa.RecordBatch, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with the key of the row before, and how many words left and right of it both have."""
    key, _, pos, after = (table.column(i).to_numpy() for i in range(4))
    at = np.flatnonzero(key[1:] == key[:-1]) + 1
    here, before = _contexts(table, at, min_words), _contexts(table, at - 1, min_words)
    differ = np.ones((len(at), 2, here.shape[2] + 1), bool)
    differ[:, :, :-1] = here != before
    room = np.stack([pos, after], axis=1)
    return at, np.minimum(differ.argmax(axis=2), np.minimum(room[at], room[at - 1]))


def _open_windows(table: pa.RecordBatch, at: np.ndarray, shared: np.ndarray, min_words: int,
                  firsts: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and start of the windows around keys that the row before does not have.

    With ``firsts``, also of those that the next row does not have. The first and last holder
    of a window are then always among them. Keys whose rows all agree need none; at the ends of
    a batch that is not known.
    """
    key, doc, pos, after = (table.column(i).to_numpy() for i in range(4))
    extra = min_words - min_words // 2
    left = np.arange(extra + 1)
    within = lambda room: (left <= room[:, :1]) & (extra - left <= room[:, 1:])
    exists = within(np.stack([pos, after], axis=1))
    missing = []
    for rows in (at, at - 1):
        room = np.full((len(key), 2), -1)
        room[rows] = shared
        missing.append(exists & ~within(room))
    group = np.cumsum(np.r_[True, key[1:] != key[:-1]]) - 1
    mixed = np.zeros(group[-1] + 1, bool)
    mixed[group[at[missing[0][at].any(axis=1) | missing[1][at - 1].any(axis=1)]]] = True
    mixed[[0, -1]] = True
    wanted = (missing[0] | missing[1] if firsts else missing[0]) & mixed[group][:, None]
    rows = np.flatnonzero(wanted.any(axis=1))
    near = _contexts(table, rows, min_words).astype(np.uint64)
    place = np.arange(1, 2 * extra + 3, dtype=np.uint64).reshape(2, -1) << np.uint64(16)
    total = np.zeros((len(rows), 2, extra + 2), np.uint64)
    np.cumsum(mix(near + place), axis=2, out=total[:, :, 1:])
    around = total[:, 0, left] + total[:, 1, extra - left]
    hashes = mix(around + mix(key[rows].view(np.uint64)[:, None] + left.astype(np.uint64)))
    nth, shift = np.nonzero(wanted[rows])
    return hashes[nth, shift].view(np.int64), doc[rows[nth]], pos[rows[nth]] - shift


def _found(table: pa.RecordBatch, min_words: int, firsts: bool, windows: bool) -> pa.RecordBatch:
    """Passages that neighbours share and, with ``windows``, those windows that need a look further."""
    doc, pos = table.column(1).to_numpy(), table.column(2).to_numpy()
    at, shared = _shared(table, min_words)
    size = shared.sum(axis=1) + min_words // 2
    long = size >= min_words
    rows, left, size = at[long], shared[long, 0], size[long]
    docs, starts, stops, repeat = [doc[rows]], [pos[rows] - left], [pos[rows] - left + size], [np.ones(len(rows), bool)]
    if firsts:
        docs.append(doc[rows - 1])
        starts.append(pos[rows - 1] - left)
        stops.append(starts[1] + size)
        repeat.append(~repeat[0])
    n = sum(map(len, docs))
    hashes, owners, begins = _open_windows(table, at, shared, min_words, firsts) if windows else (doc[:0],) * 3
    known = lambda parts: pa.concat_arrays([pa.array(np.concatenate(parts)), pa.nulls(len(hashes), pa.array(parts[0]).type)])
    none = lambda kind: pa.nulls(n + len(hashes), kind)
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(hashes)]), pa.array(np.concatenate([*docs, owners])),
         none(pa.int64()), none(pa.int64()), none(pa.binary()), pa.array(np.concatenate([*starts, begins])),
         known(stops), known(repeat), none(pa.int32())],
        ["key", "doc_id", "pos", "after", "context", "start", "stop", "repeat", "part"])


def _compare(min_words: int, firsts: bool):
    """Matches and open windows within a sorted partition, and its first and last suffix for the seams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, rows = TaskContext.get().partitionId(), None, 0

        def seam(rows: pa.Table) -> pa.RecordBatch:
            none = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.bool_())]
            return pa.RecordBatch.from_arrays(
                [c.combine_chunks() for c in rows.columns] + none + [pa.array([part], pa.int32())],
                ["key", "doc_id", "pos", "after", "context", "start", "stop", "repeat", "part"])

        for batch in batches:
            if batch.num_rows:
                here = pa.Table.from_batches([batch])
                if last is None:
                    yield seam(here.slice(0, 1))
                else:
                    here = pa.concat_tables([last, here]).combine_chunks()
                yield _found(here.to_batches()[0], min_words, firsts, True)
                last = here.slice(here.num_rows - 1, 1)
                rows += batch.num_rows
        if rows > 1:  # a single suffix must not meet itself at the seam
            yield seam(last)
    return run


def _seams(min_words: int, firsts: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            yield _found(pa.Table.from_batches(batches).combine_chunks().to_batches()[0], min_words, firsts, False)
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50, firsts: bool = True) -> DataFrame:
    """Passages of at least ``min_words`` words that occur more than once.

    Returns (doc_id, start_word, n_words, repeat), one row per passage of a document.
    ``repeat`` is true for a passage that a smaller id, or the same text before it, has
    too: it can go, and a first copy stays. It is false for one that occurs again later;
    a document can have both. Without ``firsts`` only the former are returned. Words
    are compared with A-Z as a-z. Rows with a null id or text and shorter texts hold no
    passage.
    """
    key = ["key", "doc_id", "pos"]
    rows = (texts(docs, id_col, text_col).where("doc_id is not null and text is not null")
            .mapInArrow(_suffixes(min_words), _SUFFIX)
            .repartitionByRange(*key).sortWithinPartitions(*key)
            .mapInArrow(_compare(min_words, firsts), _FOUND))
    found = stored(rows, "passages")
    # two rows per partition: small whatever the input
    seams = (found.where("part is not null").select("key", "doc_id", "pos", "after", "context", "part")
                  .coalesce(1).sortWithinPartitions("part", *key).drop("part")
                  .mapInArrow(_seams(min_words, firsts), _FOUND))
    spans = found.where("repeat is not null").union(seams).select("doc_id", "repeat", "start", "stop")
    # dealt by key once, for both the ends and the windows that meet them
    windows = found.where("repeat is null and part is null").select("key", F.struct("doc_id", "start").alias("at")).repartition("key")
    ends = windows.groupBy("key").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first != last")
    kinds = [F.when(F.col("at") != F.col("first"), True), F.when(F.col("at") != F.col("last"), False)]
    further = (windows.join(ends, "key")
                      .select("at.doc_id", F.explode(F.array_compact(F.array(*kinds[:1 + firsts]))).alias("repeat"), "at.start")
                      .withColumn("stop", F.col("start") + min_words))
    spans = spans.union(further).distinct()
    order = Window.partitionBy("doc_id", "repeat").orderBy("start", "stop")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.coalesce(F.col("start") > F.max("stop").over(before), F.lit(True))
    return (spans.withColumn("fresh", fresh.cast("int")).withColumn("passage", F.sum("fresh").over(order))
                 .groupBy("doc_id", "repeat", "passage").agg(F.min("start").alias("start_word"), F.max("stop").alias("stop"))
                 .select("doc_id", "start_word", (F.col("stop") - F.col("start_word")).alias("n_words"), "repeat"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row, data, offsets in slices(batch.column(1)):
            spans = batch.column(3).slice(row, len(offsets) - 1).to_pylist()
            _, first, _, rows = word_hashes(data, offsets) if any(spans) else (None,) * 4
            for k, cuts in enumerate(spans):
                raw, at = data[offsets[k]:offsets[k + 1]].tobytes(), 0
                if cuts:
                    begins = np.r_[first[rows[k]:rows[k + 1]] - offsets[k], len(raw)]
                    kept = []
                    for cut in sorted(cuts, key=lambda c: c["start_word"]):
                        kept.append(raw[at:begins[cut["start_word"]]])
                        at = begins[cut["start_word"] + cut["n_words"]]
                    raw = b"".join(kept) + raw[at:]
                out.append(raw.decode())
        text = pa.array(out, pa.string(), mask=np.asarray(batch.column(1).is_null()) if out else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), text, batch.column(2)], ["doc_id", "text", "rest"])


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = 50) -> DataFrame:
    """(doc_id, text, rest) of every document, without its repeats of passages found elsewhere.

    One copy of each passage stays. A null text stays null.
    """
    cuts = (repeated_passages(docs, id_col, text_col, min_words, firsts=False)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "n_words")).alias("cuts")))
    docs = with_rest(docs, id_col, text_col)
    return (docs.join(cuts, "doc_id", "left").select("doc_id", "text", "rest", "cuts")
                .mapInArrow(_cut, docs.schema))


def passage_repeats(spark, sf_dir: str) -> DataFrame:
    """Every passage of 50 words or more that documents repeat."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
