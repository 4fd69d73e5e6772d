"""Pack tokenised documents into as few fixed-length training sequences as possible.

Linear grouping: large lengths are sorted and cut into groups of equal cardinality,
and each counts as its group's largest. For these few sizes, the fullest configuration
that the remaining counts allow is repeated until one size runs out. Actual lengths
then replace the rounded ones, and small documents go where they fit best. All of this
needs only how many pieces there are of each length, at most one count per token of
a sequence; pieces take the planned places of their length by rank.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.llm.tables import ranked, texts


#: How byte-level BPE splits a text before merging.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _encoding(content: str):
    """A byte-level BPE tokenizer file's vocabulary, in the faster of the two public encoders.

    In such a file, printable Latin-1 characters stand for their own byte and the other
    bytes, in order, for the characters from 256 on; ids follow the order of merges.
    """
    import tiktoken
    spec = json.loads(content)
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {**{chr(b): b for b in plain}, **{chr(256 + k): b for k, b in enumerate(rest)}}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _pieces(content: str, length: int, end_id: int, with_ids: bool):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(content)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoding.encode_to_numpy(text or "", allowed_special="all").tobytes() + end
                    total = len(ids) // 4
                    stop = (total - 1) % length + 1
                    start = piece = 0
                    while start < total:
                        own = ids[4 * start:4 * stop]
                        rows.append((doc, piece, start, stop - start, zlib.crc32(own), own if with_ids else None))
                        start, stop, piece = stop, stop + length, piece + 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
    return run


def _fullest(sizes: list[int], left: list[int], room: int) -> Counter:
    """The multiset of sizes, within what is left of each, that fills ``room`` best."""
    reach, steps = 1, []
    for size, count in zip(sizes, left):
        for _ in range(min(count, room // size)):
            new = (reach << size) & ((1 << room + 1) - 1) & ~reach
            if not new:
                break
            steps.append((size, new))
            reach |= new
    total, out = reach.bit_length() - 1, Counter()
    for size, new in reversed(steps):
        if total and new >> total & 1:
            out[size] += 1
            total -= size
    return out


def plan_sequences(counts: dict[int, int], room: int, groups: int = 512) -> list[tuple[list[int], int]]:
    """(lengths, how many sequences hold exactly these) for all pieces; ``counts`` is by length."""
    large = sorted((n for n in counts if n > room // 8), reverse=True)
    total, done, members = sum(counts[n] for n in large), 0, {}
    top = None
    for n in large:  # groups of equal cardinality; one length may span several and then is one
        if top is None or done >= total / groups * (len(members)):
            top = n
            members[top] = []
        members[top].append([n, counts[n]])
        done += counts[n]
    left = {top: sum(c for _, c in own) for top, own in members.items()}
    plans: list[tuple[list[int], int]] = []
    while left:
        sizes = list(left)
        config = _with_largest(sizes, left, room)
        times = min(left[s] // k for s, k in config.items())
        for s, k in config.items():
            left[s] -= k * times
            if not left[s]:
                del left[s]
        slots = [s for s, k in config.items() for _ in range(k)]
        while times:  # runs over which every slot's actual length stays the same
            runs = Counter(slots)
            heads: dict[int, list[int]] = {}
            run = times
            for s, k in runs.items():
                length, have = members[s][0]
                if have >= k:
                    heads[s] = [length] * k
                    run = min(run, have // k)
                else:
                    heads[s], run = _mixed(members[s], k), 1
            for s, own in heads.items():
                _take(members[s], own, run)
            plans.append((sorted((x for own in heads.values() for x in own), reverse=True), run))
            times -= run
    return _best_fit(plans, {n: c for n, c in counts.items() if n <= room // 8}, room)


def _with_largest(sizes: list[int], left: dict[int, int], room: int) -> Counter:
    """The fullest configuration that holds the largest size left."""
    first = sizes[0]
    rest = [left[s] - (s == first) for s in sizes]
    return Counter([first]) + _fullest(sizes, rest, room - first)


def _mixed(own: list[list[int]], k: int) -> list[int]:
    out: list[int] = []
    for length, have in own:
        out += [length] * min(have, k - len(out))
    return out


def _take(own: list[list[int]], lengths: list[int], times: int) -> None:
    for length, k in Counter(lengths).items():
        entry = next(e for e in own if e[0] == length)
        entry[1] -= k * times
    own[:] = [e for e in own if e[1]]


def _best_fit(plans: list[tuple[list[int], int]], small: dict[int, int], room: int) -> list[tuple[list[int], int]]:
    """Put each small length into the fullest sequences that still have room for it."""
    free = sorted((room - sum(own), k) for k, (own, _) in enumerate(plans))
    plans = list(plans)
    for size in sorted(small, reverse=True):
        count = small[size]
        while count:
            at = bisect_left(free, (size, -1))
            if at == len(free):
                each = min(count, room // size)
                plans.append(([size] * each, count // each))
                insort(free, (room - size * each, len(plans) - 1))
                count -= each * (count // each)
                continue
            space, k = free.pop(at)
            own, times = plans[k]
            each = min(count, space // size)
            used = min(times, count // each)
            plans[k] = (own + [size] * each, used)
            insort(free, (space - size * each, k))
            if used < times:
                plans.append((own, times - used))
                insort(free, (space, len(plans) - 1))
            count -= each * used
    return plans


def _places(plans: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted."""
    seen: Counter = Counter()
    rows, sequence = [], 0
    for own, times in plans:
        offset = 0
        for length in own:
            rows.append((length, seen[length], sequence, offset))
            seen[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _placed(places: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 44) + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            sequence = places[at, 2] + rank - places[at, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(places[at, 3])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset), one row per piece.

    A document is its text's ids and then ``end_id``; a null text has no ids before it.
    Only documents longer than a sequence are cut, into full pieces after a first one
    that may be shorter. ``ids`` holds a piece's ids as little-endian 32-bit numbers if
    ``with_ids`` is set, else null. Rows may repeat and ids may be null. The driver reads
    ``tokenizer_file`` and sends it to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    pieces = texts(docs, id_col, text_col).mapInArrow(
        _pieces(content, length, end_id, with_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    pieces = ranked(pieces, "length", "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    schema = pieces.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return pieces.mapInArrow(_placed(_places(plan_sequences(counts, length))), schema)


def packed_documents(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          os.path.join(folder, "byte_bpe_50k.json")).drop("ids")
