"""Links between documents with nearly the same word shingles, by PartEnum signatures.

Two shingle sets of sizes a and b with a Jaccard similarity of at least p % differ
in at most (a + b) (100 - p) / (100 + p) shingles. The domain of shingle hashes is
cut into more parts than that, so two such sets agree on some part as a whole. A
document's signatures are hashes of its shingles in one part. Sizes are cut into
bands, each with a number of parts of its own; sets of equal-size bands, or of a band
and the next one within reach, share signatures. Parts with many shingles come first
in an order that all documents share, and each document only emits as many parts
from that order as it could lose to differences, plus one: nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.llm.tables import texts
from omniwh.llm.words import mix, shingle_sets
from omniwh.operators.components import connected_components
from omniwh.session import stored

BLOCK = 256


def band_tops(size: int, percent: int) -> list[int]:
    """Largest sizes of the bands in which a set of ``size`` meets its partners."""
    top = 1 << max(0, size - 1).bit_length()
    return [top, 2 * top] if size * 100 // percent > top else [top]


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a sorted distinct shingle set."""
    size, out = len(grams), []
    for top in band_tops(size, percent) if size else []:
        parts = top * 2 // 5 + 8
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        begin = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        count = np.diff(np.r_[begin, size])
        total = np.add.reduceat(mix(grams), begin)
        keys = mix(total + part[begin] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(top))
        keys = (np.uint64(63) - np.minimum(count, 63).astype(np.uint64) << np.uint64(58)) | (keys >> np.uint64(6))
        partner = min(top, size * 100 // percent)
        needed = (size + partner) * (100 - percent) // (100 + percent) + 1
        if needed > len(keys):  # some pairs may agree on empty parts only
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[begin])
            empty = mix(empty * np.uint64(0xD6E8FEB86659FD93) + np.uint64(top))
            keys = np.r_[keys, np.uint64(63 << 58) | (empty >> np.uint64(6))]
        out.append(np.sort(keys)[:needed])
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def sketch(grams: np.ndarray) -> np.ndarray:
    """One bit for each bin of shingle hashes: whether it holds an odd number of shingles.

    Two sets differ in at least as many shingles as their sketches differ in bits. There are
    two to four bins for each shingle, and 64 at least.
    """
    bins = 2 << max(5, (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """A sketch over fewer bins: as if it had been made with ``words`` * 64 of them."""
    while len(bits) > words:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(grams), int(mix(grams).sum(dtype=np.uint64).astype(np.int64)),
                     int(mix(~grams).sum(dtype=np.uint64).astype(np.int64)), sketch(grams).tobytes())
                    for grams in shingle_sets(batch.column(1), size)]
            n, low, high, bits = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(high, pa.int64()), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "low", "high", "sketch"])
    return run


def _signature_rows(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            keys, owners, held = [], [], 0
            for doc, grams in zip(ids, shingle_sets(batch.column(1), size)):
                own = signatures(grams, percent)
                keys.append(own)
                owners.append(np.full(len(own), doc, np.int64))
                held += len(own)
                if held > 200_000:
                    yield _rows(["sig", "doc_id"], np.concatenate(keys).view(np.int64), np.concatenate(owners))
                    keys, owners, held = [], [], 0
            if held:
                yield _rows(["sig", "doc_id"], np.concatenate(keys).view(np.int64), np.concatenate(owners))
    return run


def _rows(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature and id, those of signatures that two ids share, with the first id."""
    sig, pivot, waiting = None, None, False
    for batch in batches:
        keys, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(keys):
            continue
        fresh = np.r_[sig is None or keys[0] != sig, keys[1:] != keys[:-1]]
        begin = np.flatnonzero(fresh)
        group = np.cumsum(fresh) - 1
        # rows before the first new signature belong to the one that the last batch ended in
        first = np.r_[docs[:1] if pivot is None else pivot, docs[begin]][group + 1]
        alone = np.r_[fresh[1:], False] & fresh
        keep = ~alone
        last_alone = fresh[-1]  # the next batch tells whether this row has partners
        keep[-1] &= not last_alone
        columns = [keys[keep], docs[keep], first[keep]]
        if waiting and not fresh[0]:
            columns = [np.r_[v, c] for v, c in zip((sig, pivot, pivot), columns)]
        if len(columns[0]):
            yield _rows(["sig", "doc_id", "pivot"], *(c.astype(np.int64) for c in columns))
        sig, pivot, waiting = keys[-1], first[-1], bool(last_alone)


def _gram_bytes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g.tobytes() for g in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())], ["doc_id", "grams"])
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _cross_pairs(percent: int, nearest: bool):
    """Pairs of a group's two blocks that no earlier link joins and whose sizes and sketches allow a match.

    With ``nearest``, each document of the first block only gets the one with the closest sketch.
    """
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        left, right = key[1].as_py(), key[2].as_py()
        block, ids, comp, n = (table[c].to_numpy() for c in ("block", "doc_id", "comp", "n_shingles"))
        bits = [np.frombuffer(v, np.uint64) for v in table["sketch"].to_pylist()]
        words = np.array([len(v) for v in bits])
        # sets of one signature have sketches of one length or of two, one twice the other
        short = np.stack([folded(v, words.min()) for v in bits])
        full = np.stack([v if len(v) == words.max() else np.zeros(words.max(), np.uint64) for v in bits])
        x, y = np.flatnonzero(block == left), np.flatnonzero(block == right)
        a, b = [], []
        for i in x:
            j = y[(comp[y] != comp[i]) & ((ids[y] > ids[i]) | (left != right))]
            apart = np.bitwise_count(short[j] ^ short[i]).sum(axis=1, dtype=np.int64)
            allowed = apart * (100 + percent) <= (n[j] + n[i]) * (100 - percent)
            j, apart = j[allowed], apart[allowed]
            if nearest:
                j = j[np.argsort(apart, kind="stable")[:1]]
            elif words[i] == words.max():
                apart = np.bitwise_count(full[j] ^ full[i]).sum(axis=1, dtype=np.int64)
                j = j[(words[j] < words.max()) | (apart * (100 + percent) <= (n[j] + n[i]) * (100 - percent))]
            a.append(np.full(len(j), ids[i]))
            b.append(ids[j])
        a, b = (np.concatenate(v or [ids[:0]]).astype(np.int64) for v in (a, b))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return run


def _near(percent: int):
    """The pairs whose sizes and sketches allow a match."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column(2).to_numpy()
            apart = []
            for left, right in zip(batch.column(3), batch.column(4)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                words = min(len(x), len(y))
                apart.append(int(np.bitwise_count(folded(x, words) ^ folded(y, words)).sum()))
            keep = np.array(apart, np.int64) * (100 + percent) <= total * (100 - percent)
            yield batch.select([0, 1]).filter(pa.array(keep))
    return run


def _linked(pairs: DataFrame, profiles: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets are similar enough; exact."""
    side = lambda c: profiles.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                                     F.col("sketch").alias(f"sketch_{c}"))
    pairs = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                        .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "sketch_a", "sketch_b")
                        .mapInArrow(_near(percent), "a long, b long"), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    grams = stored(docs.join(wanted, "doc_id", "left_semi")
                       .mapInArrow(_gram_bytes(size), "doc_id long, grams binary"), "grams")
    return stored(pairs.join(grams.select(F.col("doc_id").alias("a"), F.col("grams").alias("x")), "a")
                       .join(grams.select(F.col("doc_id").alias("b"), F.col("grams").alias("y")), "b")
                       .select("a", "b", "x", "y").mapInArrow(_similar(percent), "a long, b long"), "similar")


def _open_pairs(shared: DataFrame, groups: DataFrame, profiles: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs to compare among documents that share a signature but no component yet."""
    placed = (shared.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                    .select("sig", "doc_id", F.coalesce("component", "doc_id").alias("comp")))
    undecided = (placed.groupBy("sig").agg(F.count("*").alias("members"), F.min("comp").alias("lo"),
                                           F.max("comp").alias("hi"), F.bit_xor(F.xxhash64("doc_id")).alias("x"),
                                           F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"))
                       .where("lo != hi and members > 2")
                       .groupBy("members", "x", "y").agg(F.min("sig").alias("sig"))  # once per set of documents
                       .select("sig", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    rest = (placed.join(undecided, "sig").join(profiles, "doc_id")
                  .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("sig", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                          "block", "doc_id", "comp", "n_shingles", "sketch"))
    return (rest.groupBy("sig", "left", "right")
                .applyInArrow(_cross_pairs(percent, nearest), "a long, b long").distinct())


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent`` %.

    Returns (doc_id, n_shingles, component_id) for every row; component_id is the
    smallest id that links lead to. Ids must be unique for that; rows that repeat an
    id get equal groups. A null or blank text has no shingles and no links; a null id
    links with nothing and has a null component.

    Of documents with equal sets only the one with the smallest id is compared. Every
    document that shares a signature is first compared with the smallest id that has it. Where documents of a signature then still belong to several
    components, each is compared with the closest one of another component, and then
    all pairs that are still apart and that sizes and sketches allow. This goes block
    by block, so a group never meets in one task.
    """
    docs = texts(docs, id_col, text_col)
    profiles = stored(docs.mapInArrow(
        _profiles(size), "doc_id long, n_shingles long, low long, high long, sketch binary"), "profiles")
    known = docs.where("doc_id is not null and text is not null")
    equal = ["n_shingles", "low", "high"]
    keepers = profiles.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("keeper"))
    copies = stored(profiles.select("doc_id", *equal).join(keepers, equal).where("doc_id != keeper")
                            .groupBy("doc_id").agg(F.min("keeper").alias("keeper")), "copies")
    shared = stored(
        known.mapInArrow(_signature_rows(size, percent), "sig long, doc_id long")
             .repartition("sig").sortWithinPartitions("sig", "doc_id")
             .mapInArrow(_repeated, "sig long, doc_id long, pivot long")
             .join(copies, "doc_id", "left_anti"), "signatures")
    first = shared.where("doc_id != pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _linked(first, profiles, known, size, percent)
    groups = connected_components(links)

    # most links of a large group show up between closest documents; what is then still apart is compared in full
    for nearest in (True, False):
        pairs = _open_pairs(shared, groups, profiles, percent, nearest).join(first, ["a", "b"], "left_anti")
        links = links.union(_linked(pairs, profiles, known, size, percent))
        groups = connected_components(links)
    return (profiles.select("doc_id", "n_shingles").join(copies, "doc_id", "left")
                    .withColumn("id", F.coalesce("keeper", "doc_id")).join(groups, "id", "left")
                    .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")))


def near_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """Every document with its shingle count and its group of near copies."""
    return ngram_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
