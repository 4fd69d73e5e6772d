"""Periodic runs, page text and conversation repair against plain versions, on made-up rows with odd ones."""

import heapq
import random

import numpy as np
import pytest

from omniwh.llm.page_text import extract_articles, text_blocks
from omniwh.llm.periodic_runs import collapse_runs, find_runs
from omniwh.llm.turn_repair import Lattice, repair_conversations


def runs_by_all_periods(words):
    """(start, end, period) of every run, from trying each period at each word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((a, b, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("longest, cases", [(60, 1500), (900, 40)])
def test_runs_equal_trying_every_period(longest, cases):
    rng = random.Random(longest)
    for _ in range(cases):
        words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(0, longest))]
        for _ in range(rng.randint(0, 3) if len(words) > 8 else 0):
            first, period = rng.randrange(len(words)), rng.randint(1, max(1, longest // 5))
            for i in range(first, min(len(words), first + period * rng.randint(3, 7) + rng.randint(0, 3))):
                words[i] = words[first + (i - first) % period]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == runs_by_all_periods(words)


def test_collapsed_texts_keep_one_period(spark):
    rows = [(1, "a b c " * 5 + "end", 0), (1, "a b c " * 5 + "end", 0), (2, None, 0), (3, " \n", 0),
            (4, "No no\tno no no no no", 0), (None, "x" * 100_000 + " y", 0), (5, "go " * 50_000, 0)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed[:12]) for r in found) == sorted([
        (1, 16, [(0, 15, 3)], "a b c end"), (1, 16, [(0, 15, 3)], "a b c end"), (2, 0, [], ""), (3, 0, [], ""),
        (4, 7, [(1, 6, 1)], "No no"), (0, 2, [], "x" * 12), (5, 50_000, [(0, 50_000, 1)], "go")])
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_blocks_of_a_page():
    page = """<!DOCTYPE html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
        <script>var t = "</p>";</script><!-- note --><div class="content"><h2>A &amp; B</h2>one<b>two</b>&nbsp; x<br>y
        <p>first<p>second <a href="?a>b">link</a><ul><li>i<li>ii</ul><div id="commentForm">Nice!</div></div>
        <div class="side-menu">m</div><form>name</form>"""
    assert [text for _, text, _ in text_blocks(page)] == ["A & B", "onetwo x y", "first", "second link", "i", "ii"]
    assert text_blocks("") == [] and text_blocks("plain < text") == [("", "plain < text", 0)]


def test_articles_lie_where_their_host_keeps_them(spark):
    """Made-up pages of a host whose template has no article element, and single pages of others."""
    frame = "<body><div class=top>The very same long welcome text on each and every page of this site</div>{}</body>"
    page = lambda k: frame.format(f"<div class=story><h1>Story {k}</h1><p>{'word ' * k}{k}.</p></div><div class=ticker>now {k}</div>")
    rows = [(k, f"http://A.example/{k}", page(k), 1) for k in range(30, 60)]
    rows += [(1, "https://b.example", "<article><h1>Only</h1><p>One <i>page</i></article><p>other</p>", 1),
             (2, None, "<p>no url</p>", 1), (3, "http://c.example/", None, 1), (3, "http://c.example/", "", 1),
             (4, "http://a.example/odd", "<p>unlike the others</p>", 1)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, place int").repartition(3)
    found = {(r.page_id, r.url): r.text for r in extract_articles(docs).collect()}
    assert all(found[k, f"http://A.example/{k}"] == f"Story {k}\n{'word ' * k}{k}." for k in range(30, 60))
    assert found[1, "https://b.example"] == "Only\nOne page"
    assert (found[2, None], found[3, "http://c.example/"], found[4, "http://a.example/odd"]) == ("no url", "", "unlike the others")
    assert extract_articles(docs.limit(0)).count() == 0


def cheapest(turns):
    """(cost, edits) of the first cheapest repair in alphabetical order, from a search by cost and edits."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        role = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", at, role))
        if at < len(turns):
            own, cut, copies = turns[at]
            heapq.heappush(heap, (cost + 4 * max(copies, 1), edits + "D" * max(copies, 1), at + 1, last))
            if not copies:
                heapq.heappush(heap, (cost + 3 + 3 * cut, edits + "R", at + 1, role))
                if own == role or (own, last) == ("s", ""):
                    heapq.heappush(heap, (cost + 3 * cut, edits + "K", at + 1, own))


def test_repairs_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(1500):
        turns = [(rng.choice("suuaax"), rng.random() < 0.2, rng.choice([0] * 8 + [1, 3])) for _ in range(rng.choice([0, 1, 3, 8, 50]))]
        lattice = Lattice([("_sua".find(role), cut, copies) for role, cut, copies in turns], [0, None, None, 0])
        edits = "".join(e * (max(turns[at][2], 1) if e == "D" else 1) for e, at, _ in lattice.trace(0)[0])
        assert (lattice.price[0], edits) == cheapest(turns)


def test_conversations_are_repaired_alike_in_blocks_of_any_size(spark):
    """Made-up turns: one long conversation, short ones, nulls, repeats and an unknown role."""
    rng = random.Random(1)
    say = lambda: rng.choice(["Yes.", "No!", "cut off", "", None, f"Reply {rng.randrange(99)}."])
    rows = [(0, k, rng.choice(["user", "assistant"]), say(), 1) for k in range(300)]
    rows += [(c, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "tool", None]), say(), 1)
             for c in range(1, 60) for _ in range(rng.randint(1, 7))]
    rows += [(99, 0, "system", "Be kind.", 1), (99, 1, "user", "Hi.", 1), (99, 1, "user", "Hi.", 1), (99, 4, "assistant", "Hello", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    whole = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert whole == {r.conv_id: r for r in repair_conversations(turns, rows_per_block=7).collect()}
    assert len(whole) == 61
    told = whole[99]
    assert (told.gaps, told.blank, told.duplicate, told.truncated, told.illegal, told.cost, told.audit) == (2, 0, 1, 1, 1, 7, "KKDK")
    assert [tuple(t) for t in told.repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello")]
    for r in whole.values():
        roles = "".join(t.role[0] for t in r.repaired)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"
    assert repair_conversations(turns.limit(0)).count() == 0
