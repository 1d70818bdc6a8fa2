"""Removal of repeated passages against a direct search over all windows."""

from __future__ import annotations

import random

import pytest

from callscope.llm import repeated_passages as R

W = R.WINDOW


def brute(docs):
    """Words left per row; null ids count as the smallest document."""
    order = lambda i: -1 if i is None else i
    first = {}
    words = [(order(i), (t or "").encode().split()) for i, t in docs]
    for i, w in words:
        for k in range(len(w) - W + 1):
            run = tuple(w[k : k + W])
            first[run] = min(first.get(run, i), i)
    kept = []
    for i, w in words:
        keep = [True] * len(w)
        for k in range(len(w) - W + 1):
            if first[tuple(w[k : k + W])] < i:
                keep[k : k + W] = [False] * W
        kept.append((len(w), b" ".join(x for x, y in zip(w, keep) if y)))
    return sorted(kept)


def corpus():
    """Made-up texts of few different words, with copied, shifted and inner repeats."""
    rng = random.Random(2)
    word = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)]
    shared, docs = word(40), []
    for i in range(40):
        a = rng.randrange(25)
        part = shared[a : a + rng.randrange(10, 30)]
        docs.append((i, " ".join(word(9) + part + word(rng.randrange(20)) + part + word(5))))
    docs += [(50, docs[3][1]), (50, "other " + docs[4][1]), (50, docs[3][1]), (None, docs[5][1]), (None, None)]
    return docs + [(51, ""), (52, "a " * 400), (53, "a " * 12), (54, "b " + "a " * 30), (55, " ".join(shared[:13]))]


@pytest.mark.parametrize("shard_passages", [1000, 1])
def test_same_words_left_as_by_direct_search(spark, monkeypatch, shard_passages):
    monkeypatch.setattr(R, "SHARD_PASSAGES", shard_passages)
    docs = corpus()
    found = R.remove_repeats(spark, spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.n_words, bytes(r.kept)) for r in found) == brute(docs)
    assert all(r.n_removed == r.n_words - len(r.kept.split()) for r in found)


def test_empty_table(spark):
    assert R.remove_repeats(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_automaton_finds_every_run_of_earlier_passages():
    rng = random.Random(1)
    automaton, earlier = R.SuffixAutomaton(), []
    for document in range(60):
        words = [rng.choice([b"x", b"y", b"z"]) for _ in range(12)]
        runs = {tuple(p[i : i + 4]) for p in earlier for i in range(len(p) - 3)}
        covered = {j for i in range(9) if tuple(words[i : i + 4]) in runs for j in range(i, i + 4)}
        spans = automaton.spans(words, document, least=4)
        assert {j for a, b in spans for j in range(a, b)} == covered
        automaton.add(words, document)
        earlier.append(words)
