"""Search, conversation repair and token counts against brute force and the tokenizer library.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter
from functools import lru_cache, reduce

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from callscope.llm import conversation_repair, ranked_search, token_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


# -- ranked search ---------------------------------------------------------------------------------


def scored_directly(docs, items, limit=10):
    """Every document scored for every item, one term at a time."""
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    held = [(i, terms(text)) for i, text in docs]
    filled, words = sum(1 for _, w in held if w), sum(len(w) for _, w in held)
    df = Counter(t for _, w in held for t in set(w))
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, w in held:
            tf = Counter(w)
            length = 25 + 75 * len(w) * filled // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * length))
                for t in terms(text)
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores, key=lambda s: s[:3])[:limit], 1)]
    return sorted(found, key=str)


def search_rows():
    rng = random.Random(1)
    names = ["ash", "Birch", "CEDAR", "elm-tree", "Éclair", "é́t", "你好", "x1", "the", "a", "İ", "_b_"]
    text = lambda n: "".join(rng.choice(names) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    docs = [(i, text(rng.randrange(0, 60))) for i in range(80)]
    docs += [docs[3], docs[3], (4, "ash under one id"), (90, None), (91, "..."), (None, "elm ash"), (92, "ash " * 40_000)]
    items = [(k, text(rng.randrange(1, 25))) for k in range(30)] + [(40, "nowhere"), (41, None), (42, "!"), (None, "ash")]
    return docs, items


def test_search_matches_direct_scores(spark):
    docs, items = search_rows()
    extra = [(i, t, 7, "x") for i, t in docs]
    frame = table(spark, extra, "doc_id long, text string, n int, terms string").repartition(5)
    repeated = table(spark, items + items[:3], "item_id long, text string")
    found = ranked_search.search(spark, frame, repeated)
    assert sorted((tuple(r) for r in found.collect()), key=str) == scored_directly(docs, items)


def test_search_in_blocks_gives_the_same(spark, monkeypatch):
    docs, items = search_rows()
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 700)
    monkeypatch.setattr(ranked_search, "HELD", 2000)
    found = ranked_search.search(spark, table(spark, docs, "doc_id long, text string"), table(spark, items, "item_id long, text string"), 3)
    assert sorted((tuple(r) for r in found.collect()), key=str) == scored_directly(docs, items, 3)


def test_search_without_documents_or_items(spark):
    docs, items = table(spark, [], "doc_id long, text string"), table(spark, [(1, "a")], "item_id long, text string")
    assert ranked_search.search(spark, docs, items).collect() == []
    assert ranked_search.search(spark, table(spark, [(1, "a")], "doc_id long, text string"), items.limit(0)).collect() == []


def test_shared_sets_are_summed_once():
    """Items that hold four terms in common reach one node for all of them."""
    items = [{0: 1, 1: 1, 2: 1, 3: 2, 10 + k: 1} for k in range(8)]
    sets = ranked_search.shared_sets(items)
    assert all(b - a == 2 for a, b in itertools.pairwise(sets.starts)) and len(sets.left) == 4
    values = np.arange(36).reshape(18, 2) ** 2
    want = [[sum(n * values[t, d] for t, n in item.items()) for d in range(2)] for item in items]
    assert ranked_search.item_scores(sets, values).tolist() == want


# -- conversation repair ---------------------------------------------------------------------------


def repaired_directly(turns):
    """The least ``(cost, audit)`` over all edits, by following the grammar turn by turn."""
    @lru_cache(None)
    def rest(i, state, inserted):
        options = [(0, "")] if i == len(turns) and state in ("empty", "pairs") else []
        after = "pairs" if state == "half" else "half"
        step = lambda cost, edit, *to: options.extend((cost + c, edit + a) for c, a in [rest(*to)] if c < math.inf)
        if i < len(turns):
            turn, cut = turns[i].lower(), 3 * turns[i].isupper()
            step(4, "D", i + 1, state, 0)
            if turn == "s" and state == "empty":
                step(cut, "K", i + 1, "system", 0)
            if turn != "x":
                fits = turn == ("a" if state == "half" else "u")
                step(cut + 3 * (not fits), "K" if fits else "R", i + 1, after, 0)
        if inserted < 3:
            step(3, "I", i, after, inserted + 1)
        return min(options, default=(math.inf, ""))

    return rest(0, "empty", 0)


def test_cheapest_repair_of_every_short_conversation():
    for size in range(5):
        for turns in map("".join, itertools.product("uasoxUS", repeat=size)):
            assert conversation_repair.best_edits(turns) == repaired_directly(turns), turns


def test_cheapest_repair_of_long_conversations():
    rng = random.Random(6)
    for _ in range(300):
        turns = "".join(rng.choice("uauauauasxUAo") for _ in range(rng.randrange(5, 80)))
        assert conversation_repair.best_edits(turns) == repaired_directly(turns), turns


def test_conversations_are_repaired_by_turn(spark):
    rows = [
        (1, 1, "assistant", "Yes."), (1, 0, "user", "Is it?"), (1, 3, "user", "So"), (1, 5, "assistant", " \n"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Hi."), (2, 1, "user", "Hi."),
        (3, None, None, None), (None, 4, "user", "Who?"), (4, 0, "user", "Long. " * 30_000), (4, 1, "assistant", "Ok."),
    ]
    frame = table(spark, [(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: tuple(r)[1:8] for r in conversation_repair.repair(frame).collect()}
    assert found == {
        1: (2, 1, 0, 1, 0, 8, "KKDD"), 2: (0, 0, 1, 0, 1, 7, "KKDI"), 3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 3, "KI"), 4: (0, 0, 0, 0, 0, 0, "KK"),
    }
    texts = {r.conv_id: [tuple(t) for t in r.repaired] for r in conversation_repair.repair(frame).collect()}
    assert texts[2] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "")] and texts[3] == []
    assert conversation_repair.repair(frame.limit(0)).collect() == []


# -- token counts ----------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=token_counts.read_model())


def token_texts():
    rng = random.Random(8)
    letters = "   ▁abcdeeettiinngg \n\tthéß梦優試ла.,'0123\u0000𝔘ﬁ"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(4000)]
    runs = [rng.choice(["a", " ", "ab", "==", "的"]) * rng.randrange(1, 90) + rng.choice(["b", " c", " ﬁ", ""]) for _ in range(400)]
    return texts + runs + ["", " ", "<s>x</s>", "<unk>", "a" * 9000]


def test_counts_equal_the_library(library):
    counter = token_counts.TokenCounter(token_counts.read_model())
    for text in token_texts():
        assert counter.count(text) == len(library.encode(text)), text


def test_maps_of_chunks_compose(library):
    counter = token_counts.counter(token_counts.read_model())
    for text in token_texts()[::5]:
        chunks = [text[a : a + 19] for a in range(0, len(text), 19)] or [""]
        head, tokens, tail = reduce(counter.compose, [counter.chunk_map(token_counts.marked(c, k)) for k, c in enumerate(chunks)])
        assert counter.tokens(head) + (tokens or 0) + counter.tokens(tail) == len(library.encode(text)), text


def test_counts_of_documents(spark, library):
    rng = random.Random(9)
    long = "".join(rng.choice(["then ", "梦優", "in  ", "xy,", "\n"]) for _ in range(90_000))
    rows = [(1, "a b"), (1, "a b"), (2, None), (3, ""), (None, "é"), (4, long), (5, long), (6, "a" * 70_000)]
    frame = table(spark, [(*r, 5) for r in rows], "doc_id long, text string, n_tokens int")
    found = [tuple(r) for r in token_counts.count_tokens(spark, frame, token_counts.read_model()).collect()]
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(spark, frame.limit(0), token_counts.read_model()).collect() == []
