"""Text operators against plain brute force on small made-up tables with odd rows."""

import hashlib
import os
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from omniwh.llm.language_id import _predict, identify_languages
from omniwh.llm.line_dedup import drop_repeated_lines
from omniwh.llm.ngram_join import _repeated, ngram_groups
from omniwh.llm.packing import pack_documents, plan_sequences
from omniwh.llm.page_text import _extract
from omniwh.llm.periodic_runs import _collapse
from omniwh.llm.piece_codec import PieceCodec, encode_pieces
from omniwh.llm.quality_classifier import score_quality
from omniwh.llm.quality_rules import quality_filter
from omniwh.llm.sharding import deal, shard_documents
from omniwh.llm.suffix_dedup import cut_repeated_passages, repeated_passages
from omniwh.llm.vector_dedup import vector_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, score int, rest string"


def words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(4000)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, repeats, shared lines and passages, empty, null and long texts."""
    rng = random.Random(7)
    passage, line = " ".join(words(rng, 60)), "Boilerplate line that MANY pages of a site repeat at their end"
    texts = [None, "", " \n ", "one two", "One two", "x" * 5000, "same words again " * 200]
    for k in range(60):
        base = words(rng, rng.choice([8, 30, 90, 400]))
        texts.append(" ".join(base))
        for _ in range(k % 4):
            copy = list(base)
            for _ in range(len(base) // 40):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
        if k % 5 == 0:
            texts.append(" ".join(words(rng, 30)) + " " + passage + " " + " ".join(words(rng, 30)))
            texts.append(" ".join(words(rng, 25)) + "\n  " + (line.upper() if k % 2 else line) + "\t\n" + "end")
    return [(i, t, None if i % 7 == 0 else "en", "s" + str(i % 2), i, "r") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def groups_by_all_pairs(rows):
    """{id: (shingles, smallest linked id)} from comparing every pair of documents."""
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and sets[a]:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_ngram_groups_equal_all_pairs(docs, rows):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_groups(docs).collect()}
    assert found == groups_by_all_pairs(rows)


def test_ngram_groups_of_many_variants_around_the_limit(spark):
    """Made-up variants of one text, more than a block holds, some just similar enough and some not."""
    rng = random.Random(11)
    base, rows = words(rng, 260), []
    for i in range(300):
        text = list(base)
        for _ in range(rng.choice([2, 3, 4, 5, 6])):
            text[rng.randrange(len(text))] = rng.choice(["", f"new{rng.randrange(10**6)}"])
        rows.append((i, " ".join(text)))
    rows += [(300 + i, rows[i % 7][1]) for i in range(40)]
    expected = groups_by_all_pairs(rows)
    assert 1 < len({g for _, g in expected.values()}) < 300
    found = ngram_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected


@pytest.mark.parametrize("size", [1, 2, 3, 5, 40])
def test_signature_that_spans_several_batches_keeps_all_its_rows(size):
    keys = np.repeat([3, 5, 7, 8, 9], [1, 2, 17, 1, 3])
    ids = np.arange(100, 100 + len(keys))
    rows = pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["sig", "doc_id"])
    found = [tuple(r.values()) for b in _repeated(rows.slice(k, size) for k in range(0, len(keys), size)) for r in b.to_pylist()]
    assert found == [(k, i, ids[keys == k][0]) for k, i in zip(keys, ids) if k not in (3, 8)]


def test_lines_that_many_documents_hold_go_from_all_but_the_last(docs, rows):
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for x in (text or "").split("\n"):
            holders[key(x)].add(i)
    gone = lambda i, x: len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and max(holders[key(x)]) != i
    found = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert sum(r.n_dropped for r in found.values()) > 5
    for i, text, *_ in rows:
        kept = "\n".join(x for x in (text or "").split("\n") if not gone(i, x))
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert found[i].text == (None if text is None else kept)


def test_shared_passage_is_cut_from_all_but_one(spark):
    rng = random.Random(3)
    passage = " ".join(words(rng, 55))
    rows = [(i, " ".join(words(rng, 40)) + (f" {passage} " if i < 6 else " ") + " ".join(words(rng, 40))) for i in range(9)]
    docs = spark.createDataFrame([*rows, (9, None), (None, passage), (10, "")], "doc_id long, text string")
    found = {(r.doc_id, r.start_word, r.n_words) for r in repeated_passages(docs).where("repeat").collect()}
    assert found == {(i, 40, 55) for i in range(1, 6)}
    cut = {r.doc_id: r.text for r in cut_repeated_passages(docs).collect()}
    for i, text in rows:
        assert cut[i].split() == (text.replace(passage, "") if 0 < i < 6 else text).split()
    assert cut[9] is None and cut[10] == "" and cut[None] == passage


def test_passages_of_alternating_variants_equal_all_windows(spark):
    """Made-up texts around one phrase: variants take turns, so the copy before is mostly another variant."""
    rng = random.Random(13)
    phrase = words(rng, 32)
    variants = [(words(rng, 40), words(rng, 40)) for _ in range(4)]
    texts = []
    for i in range(40):
        left, right = variants[i % 4][0], variants[(i // 3) % 4][1]
        texts.append(words(rng, 9) + left[rng.randrange(40):] + phrase + right[:rng.randrange(40)] + words(rng, 9))
    holders = defaultdict(list)
    for i, text in enumerate(texts):
        for k in range(len(text) - 49):
            holders[tuple(text[k:k + 50])].append((i, k))
    expected = {(i, k + j, repeat) for at in holders.values() for repeat, own in ((True, at[1:]), (False, at[:-1]))
                for i, k in own for j in range(50)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    covered = lambda found: {(r.doc_id, r.start_word + j, r.repeat) for r in found.collect() for j in range(r.n_words)}
    assert covered(repeated_passages(docs)) == expected
    assert covered(repeated_passages(docs, firsts=False)) == {x for x in expected if x[2]}


def test_pieces_equal_the_library(docs, rows):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in encode_pieces(docs, path).join(docs, "doc_id").select("ids", "decoded", "text").collect():
        ids = library.encode(r.text or "")
        assert r.ids == ids and r.decoded == library.decode(ids)
    with open(path, "rb") as file:
        codec, rng = PieceCodec(file.read()), random.Random(1)
    odd = ["".join(rng.choice("ab th  \n\té▁①中🎉<s>") for _ in range(40)) for _ in range(500)]
    for text, ids in zip(odd, codec.encode(odd)):
        assert ids.tolist() == library.encode(text) and codec.decode(ids).decode() == library.decode(ids.tolist())


def test_shards_keep_equal_texts_together_and_balance(docs, rows):
    found = shard_documents(docs, shards=4).collect()
    text = {i: t or "" for i, t, *_ in rows}
    by_text, slots, loads = defaultdict(set), defaultdict(list), Counter()
    for r in found:
        by_text[text[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += len(text[r.doc_id].encode()) + 8
    assert len(found) == len(rows) and all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) < 1.05 * min(loads.values())
    assert [sum(own) for own in deal([(5, 1000), (3, 7), (100, 1)], 4).values()] == [1, 1000, 7]


def test_packed_sequences_hold_every_piece_once(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = pack_documents(docs, path, length=256, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: r.piece):
        pieces[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        assert pieces[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert ends[-1] <= 256 and [o for o, _ in sorted(own)] == [0, *ends[:-1]]
    assert len(sequences) <= 1.1 * sum(map(len, pieces.values())) / 256 + 1
    assert plan_sequences({}, 256) == []


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 8))
    vectors = [*base, *(base[:30] + rng.normal(size=(30, 8)) * 0.12), base[0], base[0] * 3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [0.0] * 8), (202, [None] + [1.0] * 7), (203, [float("nan")] + [1.0] * 7), (204, [1.0])]
    found = {r.vec_id: r for r in vector_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    for i, _ in rows:
        reach = {i}
        while (more := {int(j) for k in reach for j in np.flatnonzero(near[k])}) - reach:
            reach |= more
        assert (found[i].n_links, found[i].component_id) == (near[i].sum() - 1, min(reach))
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)


def test_vectors_meet_in_tiles_without_a_shuffle(spark, monkeypatch):
    from omniwh.llm import vector_dedup
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 12))
    x = np.concatenate([base, base[:200] + rng.normal(size=(200, 12)) * 0.1, base[:50]])  # made-up near and exact copies
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    whole = sorted(map(tuple, vector_groups(vectors).collect()))
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)
    assert sorted(map(tuple, vector_groups(vectors).collect())) == whole and sum(r[1] for r in whole) >= 100
    classes = vectors.selectExpr("vec_id", "1L as copies", "embedding as vector")
    plan = vector_dedup._links(classes, 12, 550, 0.95)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_quality_statistics_equal_plain_counts(docs, rows):
    found = {r.doc_id: r for r in quality_filter(docs).collect()}
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        seen = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        again = {k + j for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for j in range(8)}
        r = found[i]
        lines = [x.strip(" \t\n\x0b\x0c\r") and x for x in (text or "").split("\n")]
        lines = [x for x in lines if x]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert (r.n_symbols, r.n_dup_lines) == (sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w)) and not (r.kept and r.base_failed)


def test_quality_limits_hold_where_a_source_has_much_junk(spark):
    """Made-up texts; those with many symbols are junk: a fifth of one source, most of another, one of a small one."""
    rng = random.Random(17)
    rows, junk = [], set()
    for source, n, bad in (("clean", 300, 3), ("mixed", 100, 20), ("spam", 60, 40), ("small", 4, 1)):
        for k in range(n):
            text = words(rng, 60)
            if k < bad:
                junk.add(len(rows))
                text = [w + "#" * rng.choice([1, 2]) if j % 3 == 0 else w for j, w in enumerate(text)]
            elif k % 10 == 0:
                text[5] += "%"  # one symbol is no junk
            rows.append((len(rows), " ".join(text), "en", source))
    found = quality_filter(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("not kept").collect()} == junk


def test_quality_limits_equal_exact_quantiles(spark):
    """Made-up texts of many lengths in two sources, one too small for limits of its own; ties and repeated rows."""
    rng = random.Random(23)
    rows = []
    for source, n in (("big", 400), ("tiny", 60)):
        for _ in range(n):
            rate = rng.choice([0] * 9 + [0.9])
            text = [w + "#" * (rng.random() < rate) for w in words(rng, rng.randint(80, 250))]
            rows.append((len(rows), " ".join(text), source))
    rows += rows[:5]
    found = quality_filter(spark.createDataFrame(rows, "doc_id long, text string, source string"), group_cols=("source",))
    found = [r for r in found.join(spark.createDataFrame(rows, "doc_id long, text string, source string").distinct(), "doc_id").collect()
             if not r.base_failed]
    beyond, close = set(), set()
    for part, whole in (("n_symbols", "word_chars"), ("word_chars", "n_words")):
        value = lambda r: np.log((r[part] + 1) / (r[whole] + 1))
        for source in ("big", "tiny"):
            middle, low = np.quantile([value(r) for r in found if source == "tiny" or r.source == "big"], [0.5, 0.05])
            limit = middle + 2.5 * (middle - low)
            own = [r for r in found if r.source == source and r[part] > 1]
            beyond |= {r.doc_id for r in own if value(r) > limit}
            close |= {r.doc_id for r in own if abs(value(r) - limit) < 0.02}  # about the width of the buckets
    assert len(beyond) > 20 and len(close) < 20
    assert {r.doc_id for r in found if not r.kept} - close == beyond - close


def test_passages_end_where_words_differ_whose_hashes_look_alike(spark):
    """The hashes of w1501 and w2256 share their first 16 bits; the texts share 49 words and no more."""
    rng = random.Random(2)
    shared = words(rng, 49)
    texts = [shared + ["w1501"] + words(rng, 60), words(rng, 9) + shared + ["w2256"] + words(rng, 60)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert repeated_passages(docs).count() == 0
    longer = docs.selectExpr("doc_id", "replace(text, 'w2256', 'w1501') as text")
    assert sorted((r.doc_id, r.start_word, r.n_words) for r in repeated_passages(longer).collect()) == [(0, 0, 50), (1, 9, 50)]


def test_worker_functions_do_not_need_the_package(tmp_path):
    """Functions sent to Python workers load and run where only third-party packages are installed."""
    made = {"words": (_predict(np.ones((1 << 16, 3), np.float32), ["en", "de"], 1.0), [pa.array([1]), pa.array(["some text"]), pa.array([True])]),
            "runs": (_collapse(6, 4), [pa.array([1]), pa.array(["a b " * 9])]),
            "pages": (_extract, [pa.array([1]), pa.array(["u"]), pa.array(["<p>text</p>"]), pa.array([None], pa.string())])}
    (tmp_path / "functions").write_bytes(cloudpickle.dumps(made))
    code = ("import pickle, sys, pyarrow as pa; sys.modules['omniwh'] = None\n"
            "for run, columns in pickle.load(open(sys.argv[1], 'rb')).values():\n"
            "    batch = pa.RecordBatch.from_arrays(columns, [str(k) for k in range(len(columns))])\n"
            "    assert sum(b.num_rows for b in run(iter([batch]))) == 1")
    subprocess.run([sys.executable, "-c", code, str(tmp_path / "functions")], check=True, cwd=tmp_path)


def test_models_predict_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    langs = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert langs.selectExpr("avg(int(lang = lang_pred)) a").first().a > 0.97
    marks = score_quality(docs, labels).select("doc_id", "held_out", "predicted").join(labels, "doc_id").where("held_out")
    assert marks.selectExpr("avg(int(quality = predicted)) a").first().a > 0.95


def test_models_accept_odd_and_empty_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.predicted for r in score_quality(docs, none).collect()} == {0}
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs).collect()}[0] == "und"
    empty = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for run in (ngram_groups, drop_repeated_lines, repeated_passages, shard_documents, quality_filter, identify_languages,
                lambda d: pack_documents(d, path), lambda d: score_quality(d, none)):
        assert run(empty).count() == 0
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
