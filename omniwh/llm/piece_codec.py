"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

All new words of a batch lie in one flat array of symbols. Each round looks up the
rank of every neighbouring pair, takes the best rank of each word, merges all its
occurrences from the left at once, and closes the gaps; words without a pair that the
vocabulary knows leave the array. Only where a merged symbol could at once take part in
a merge that is at least as good does a round merge just the word's first occurrence,
so that the order of merges is the one that one-by-one merging has.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from omniwh.llm.tables import texts

_WORDS_KEPT = 600_000
_MARK = "▁"
_NONE = np.int64(1) << 40


class PieceCodec:
    """Encodes and decodes with the vocabulary of a BPE model with byte fallback.

    Text is taken as it is (identity normalisation), with one mark before it, and marks
    in place of spaces. No piece has a mark after another character, so words that begin
    with their marks can be encoded apart.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocab.vocab_size()
        self.pieces = [vocab.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (vocab.is_byte(i) or vocab.is_control(i) or vocab.is_unknown(i))]
        ids = {self.pieces[i]: i for i in plain}
        self.byte_ids = [vocab.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        _, rank = np.unique([-vocab.get_score(i) for i in range(size)], return_inverse=True)
        self.rank = rank.astype(np.int64)
        self.size = size
        pairs, self.risky = {}, np.zeros(size, bool)
        for i in plain:
            piece = self.pieces[i]
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = i
                    self.risky[left] |= self.rank[i] <= self.rank[left]
                    self.risky[right] |= self.rank[i] <= self.rank[right]
        keys = np.array(sorted(pairs), np.int64)
        self.pair_keys, self.pair_ids = np.r_[keys, _NONE], np.array([*map(pairs.get, keys.tolist()), 0], np.int64)
        self.char_id = np.full(0x110000, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_id[ord(piece)] = i
        surface = [p.replace(_MARK, " ").encode() for p in self.pieces]
        for b, i in enumerate(self.byte_ids):
            surface[i] = bytes([b])
        self.surfaces = _Strings(surface)
        self.numbers = _Strings([b"%d," % i for i in range(size)])
        self.known: dict[str, bytes] = {}

    def _pair(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the symbols at these places merge into with the next one of their word, or -1."""
        after = np.minimum(at + 1, len(symbol) - 1)
        left, right = symbol[at], symbol[after]
        out = np.full(len(at), -1, np.int64)
        open_ = np.flatnonzero((word[at] == word[after]) & (after > at) & (left >= 0) & (right >= 0))
        key = left[open_] * self.size + right[open_]
        found = np.searchsorted(self.pair_keys, key)
        out[open_] = np.where(self.pair_keys[found] == key, self.pair_ids[found], -1)
        return out

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' final symbols and each word's offsets; a character without a piece is -1 - its code."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbol = self.char_id[codes]
        symbol = np.where(symbol < 0, -1 - codes, symbol)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        merged = self._pair(symbol, word, np.arange(len(symbol)))
        while len(symbol):
            rank = np.where(merged >= 0, self.rank[merged], _NONE)
            begin = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.r_[begin, len(word)]))
            active = best < _NONE
            done_symbols.append(symbol[~active])
            done_words.append(word[~active])
            hit = np.flatnonzero((rank == best) & active)
            if not len(hit):
                break
            run = np.flatnonzero(np.r_[True, np.diff(hit) > 1])  # overlapping pairs: every second one
            odd = (np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 1
            first = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
            group = np.cumsum(first) - 1
            risky = np.logical_or.reduceat(self.risky[merged[hit]], np.flatnonzero(first))[group]
            hit = hit[np.where(risky, first, ~odd)]
            symbol[hit] = merged[hit]
            active[hit + 1] = False
            at = (np.cumsum(active) - 1)[hit]
            symbol, word, merged = symbol[active], word[active], merged[active]
            at = np.r_[at, at[at > 0] - 1]  # only these have new neighbours
            merged[at] = self._pair(symbol, word, at)
        symbol, word = np.concatenate(done_symbols or [symbol]), np.concatenate(done_words or [word])
        order = np.argsort(word, kind="stable")
        ends = np.searchsorted(word[order], np.arange(len(words) + 1))
        return symbol[order], ends

    def _learn(self, words: list[str]) -> None:
        symbol, ends = self._merge([_MARK + w.replace(" ", _MARK) for w in words])
        unknown = np.flatnonzero(symbol < 0)
        if len(unknown):  # such characters become their UTF-8 bytes
            spelled = [[self.byte_ids[b] for b in chr(-1 - s).encode()] for s in symbol[unknown].tolist()]
            size = np.ones(len(symbol), np.int64)
            size[unknown] = [len(x) for x in spelled]
            offsets = np.r_[0, np.cumsum(size)]
            symbol = np.repeat(symbol, size)
            symbol[symbol < 0] = [i for x in spelled for i in x]
            ends = offsets[ends]
        ids, ends = symbol.astype(np.int32).tobytes(), (4 * ends).tolist()
        self.known.update(zip(words, map(ids.__getitem__, map(slice, ends[:-1], ends[1:]))))

    def encode(self, rows: list[str]) -> list[np.ndarray]:
        """Each text's ids."""
        split = [_words(text) for text in rows]
        if len(self.known) > _WORDS_KEPT:
            self.known.clear()
        self._learn(list({w for words in split for w in words} - self.known.keys()))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids in UTF-8, without the space that the first mark stands for."""
        text = self.surfaces.join(ids)
        return text[1:] if text[:1] == b" " else text

    def decimals(self, ids: np.ndarray) -> bytes:
        """Ids as decimal numbers joined by commas."""
        return self.numbers.join(ids)[:-1]


class _Strings:
    """A table of byte strings whose rows can be joined in bulk."""

    def __init__(self, rows: list[bytes]):
        self.data = np.frombuffer(b"".join(rows), np.uint8)
        self.size = np.array([len(r) for r in rows], np.int32)
        self.start = (np.cumsum(self.size) - self.size).astype(np.int32)

    def join(self, rows: np.ndarray) -> bytes:
        size = self.size[rows]
        shift = self.start[rows] - (np.cumsum(size) - size)
        return self.data[np.repeat(shift, size) + np.arange(int(size.sum()))].tobytes()


def _words(text: str) -> list[str]:
    """Parts between spaces; a part takes further spaces before it along. A mark reads as a space."""
    words = text.replace(_MARK, " ").split(" ") if text else []
    if "" not in words:
        return words
    out, spaces = [], 0
    for k, word in enumerate(words):
        if word or k == len(words) - 1:
            out.append(" " * spaces + word)
            spaces = 0
        else:
            spaces += 1
    return out


def _encoded(model: bytes, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = codec.encode([t or "" for t in part.column(1).to_pylist()])
                if digests:
                    columns = {"n_tokens": pa.array([len(ids) for ids in rows], pa.int64()),
                               "ids_sha256": pa.array([hashlib.sha256(codec.decimals(ids)).hexdigest() for ids in rows]),
                               "decoded_sha256": pa.array([hashlib.sha256(codec.decode(ids)).hexdigest() for ids in rows])}
                else:
                    columns = {"ids": pa.array(rows, pa.list_(pa.int32())),
                               "decoded": pa.array([codec.decode(ids).decode() for ids in rows])}
                yield pa.RecordBatch.from_arrays([part.column(0), *columns.values()], ["doc_id", *columns])
    return run


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                  digests: bool = False) -> DataFrame:
    """Every text's piece ids and the text that they decode to.

    Returns (doc_id, ids, decoded), ids as an array; with ``digests`` only (doc_id,
    n_tokens, ids_sha256, decoded_sha256), with the ids in decimals joined by commas.
    A null text counts as empty and has no ids. Rows may repeat and ids may be null.
    The driver reads ``model_file`` and sends it to the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    docs = texts(docs, id_col, text_col)
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return docs.mapInArrow(_encoded(model, digests), f"doc_id long, {schema}")


def piece_round_trip(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of pieces, and hashes of its ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         os.path.join(folder, "piece_bpe_32k.model"), digests=True)
