"""Removal of word passages that an earlier document already holds.

A window of ``WINDOW`` words repeats if its sequence also starts in a document with a smaller id.
The reference is the corpus itself, far too large to broadcast, so it is cut into shards that
hold a suffix automaton each, and only passages that can match are sent to a shard:

1. Every window has an anchor: the smallest hash of its ``ANCHOR``-word runs. Consecutive windows
   with the same anchor form a passage. Equal windows have equal anchors, so an anchor that one
   passage has alone can't repeat.
2. If all passages of an anchor are equal, as inside copied text, the smallest document keeps its
   own and the others lose theirs. That needs no text.
3. Passages that differ under one anchor, as where copied text begins and ends, go to the anchor's
   shard. It reads them in ascending document order, streams each through the suffix automaton of
   those before it, reports maximal spans that match, and adds it to the automaton.

An anchor with very many different passages would make a large shard. Their windows are compared
one by one by digest instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from callscope.context import new_run_dir
from callscope.llm.ordering import unpack
from callscope.llm.text import map_batches, map_rows, utf8
from callscope.sources.tables import materialize, read_table

WINDOW = 13
ANCHOR = 5
#: Different passages that one shard takes.
SHARD_PASSAGES = 1000


class SuffixAutomaton:
    """All runs of words of the passages added so far, with the first document that holds each.

    Passages must be added in ascending document order.
    """

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [-1]

    def _state(self, follows: dict[bytes, int], link: int, length: int, first: int) -> int:
        self.next.append(follows)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to from ``state``, holding no longer runs than that."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(dict(self.next[old]), self.link[old], self.length[state] + 1, self.first[old])
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def add(self, words: list[bytes], document: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new = self._state({}, 0, self.length[last] + 1, document)
            state, last = last, new
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)

    def spans(self, words: list[bytes], document: int, least: int = WINDOW) -> Iterator[tuple[int, int]]:
        """Maximal spans covered by runs of ``least`` words that a smaller document holds."""
        state, length, start, end = 0, 0, 0, 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            while state and self.length[self.link[state]] >= least:
                state = self.link[state]
                length = self.length[state]
            if length >= least and self.first[state] < document:
                if at - least > end or not end:
                    if end:
                        yield start, end
                    start = at - least
                end = at
        if end:
            yield start, end


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a fixed odd number modulo 2^64, and their inverses."""
    base = 0x9E3779B97F4A7C15
    fill = lambda x: np.cumprod(np.append(np.uint64(1), np.full(n - 1, x, np.uint64)), dtype=np.uint64)
    return fill(base), fill(pow(base, -1, 1 << 64))


def passages(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor and digest of each passage, and its first window (with the end of the last one).

    Runs of words are hashed by differences of one running sum over word hashes, so each word is
    hashed once. Digests have 48 bits.
    """
    n = len(words)
    if n < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)
    power, inverse = _powers(1 << n.bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, n) * inverse[:n], out=sums[1:])

    def mixed(start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        x = (sums[end] - sums[start]) * power[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    hashes = mixed(slice(0, n - ANCHOR + 1), slice(ANCHOR, n + 1))
    size = len(hashes) - (WINDOW - ANCHOR)
    lowest = hashes[:size].copy()
    for i in range(1, WINDOW - ANCHOR + 1):
        np.minimum(lowest, hashes[i : i + size], out=lowest)
    opens = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1], [True]]))
    digests = mixed(opens[:-1], opens[1:] + WINDOW - 1) >> np.uint64(16)
    return lowest[opens[:-1]].view(np.int64), digests.astype(np.int64), opens


#: Keys of rows without an id lie below; together they count as the smallest document.
NO_ID = -(1 << 62)


def _rows(docs: DataFrame) -> DataFrame:
    """``(key, doc_id, text)``: the id, or for null ids a number below ``NO_ID`` that equal texts share."""
    nameless = F.xxhash64("text").bitwiseAND((1 << 62) - 1) + F.lit(-(1 << 63))
    doc_id = F.col("doc_id").cast("long")
    return docs.select(F.coalesce(doc_id, nameless).alias("key"), doc_id.alias("doc_id"), "text")


def _packed(rows: DataFrame) -> DataFrame:
    """Rows with compressed texts, for shuffles."""
    def convert(batch: pa.RecordBatch) -> list:
        pack = zstandard.ZstdCompressor(level=3).compress
        return [*batch.columns[:2], [pack(utf8(t)) for t in batch.column("text").to_pylist()]]

    return map_batches(rows.select("key", "doc_id", "text"), "key long, doc_id long, packed binary", convert)


def _anchored(rows: DataFrame, with_digest: bool) -> DataFrame:
    """``(anchor, key)`` or ``(anchor, digest, key)``: the distinct anchors (and passages) of each row."""
    names = "anchor long, digest long, key long" if with_digest else "anchor long, key long"

    def convert(batch: pa.RecordBatch) -> list:
        found = []
        for text in batch.column("text").to_pylist():
            anchors, digests, _ = passages(utf8(text).split())
            pairs = np.stack([anchors, digests] if with_digest else [anchors])
            found.append(np.unique(pairs, axis=1) if with_digest else np.unique(pairs).reshape(1, -1))
        sizes = [x.shape[1] for x in found]
        return [*np.concatenate([np.empty((1 + with_digest, 0), np.int64), *found], axis=1),
                np.repeat(batch.column("key").to_numpy(), sizes)]

    return map_batches(rows.select("key", "text"), names, convert)


def _candidates(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """``(key, text_key, start, end, anchor, words)`` of passages that may repeat.

    Without ``words`` the span is known to repeat.
    """
    doc = F.greatest(F.col("key"), F.lit(NO_ID))
    shared = (
        _anchored(rows, True).groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min(doc).alias("low"), F.min("digest").alias("a"), F.max("digest").alias("b"))
        .filter("n > 1").select("anchor", F.when(F.col("a") == F.col("b"), F.col("low")).alias("low"))
    )
    marks = (
        _anchored(rows, False).join(shared, "anchor").filter(F.col("low").isNull() | (doc > F.col("low")))
        .groupBy("key").agg(F.collect_set(F.struct("anchor", F.col("low").isNull().alias("differ"))).alias("marks"))
    )

    def cut(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, packed, marks in found:
            raw, marks = unpack(packed), {m["anchor"]: m["differ"] for m in marks}
            words, text_key, start, end = raw.split(), xxh3_64_intdigest(raw) >> 1, 0, 0
            anchors, _, opens = passages(words)
            for anchor, a, b in zip(anchors.tolist(), opens.tolist(), opens[1:].tolist()):
                differ = marks.get(anchor)
                if differ:
                    yield key, text_key, a, b + WINDOW - 1, anchor, b" ".join(words[a : b + WINDOW - 1])
                elif differ is False:
                    if a > end:
                        if end:
                            yield key, text_key, start, end, None, None
                        start = a
                    end = b + WINDOW - 1
            if end:
                yield key, text_key, start, end, None, None

    return materialize(spark, map_rows(
        _packed(rows).join(marks, "key").select("key", "packed", "marks"),
        "key long, text_key long, start int, end int, anchor long, words binary", cut,
    ), f"{folder}/passages")


def _match(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repeated spans of ``(anchor, key, text_key, start, words)`` sorted by anchor and key."""
    for _, shard in groupby(rows, key=lambda r: r[0]):
        automaton = SuffixAutomaton()
        for _, key, text_key, start, words in shard:
            words, doc = words.split(), max(key, NO_ID)
            yield from ((key, text_key, start + a, start + b) for a, b in automaton.spans(words, doc))
            automaton.add(words, doc)


def _windows(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, text_key, start, words in rows:
        words = words.split()
        for i in range(len(words) - WINDOW + 1):
            yield hashlib.md5(b" ".join(words[i : i + WINDOW])).digest(), key, text_key, start + i


def repeated_spans(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``(key, text_key, start, end)``: word spans to remove; they may overlap."""
    folder = new_run_dir(spark, "repeated_passages")
    found = _candidates(spark, rows, folder)
    doc = F.greatest(F.col("key"), F.lit(NO_ID))
    certain = found.filter("words is null").select("key", "text_key", "start", "end")
    differ = found.filter("words is not null").withColumn("digest", F.xxhash64("words"))
    # Equal passages repeat as a whole in all but the smallest document; only that one's enter
    # the shard, with every place that it has them in.
    low = differ.groupBy("anchor", "digest").agg(F.min(doc).alias("low"))
    known = differ.join(low, ["anchor", "digest"])
    copies = known.filter(doc > F.col("low")).select("key", "text_key", "start", "end")
    first = known.filter(doc == F.col("low")).select("anchor", "key", "text_key", "start", "words")
    first = materialize(spark, first, f"{folder}/first")
    crowded = low.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > SHARD_PASSAGES).select("anchor")
    sharded = (
        first.join(crowded, "anchor", "left_anti").select("anchor", "key", "text_key", "start", "words")
        .repartition("anchor").sortWithinPartitions("anchor", "key", "text_key", "start")
    )
    matched = map_rows(sharded, "key long, text_key long, start int, end int", _match)
    windows = materialize(spark, map_rows(
        first.join(crowded, "anchor", "left_semi").select("key", "text_key", "start", "words"),
        "digest binary, key long, text_key long, start int", _windows,
    ), f"{folder}/windows")
    single = (
        windows.join(windows.groupBy("digest").agg(F.min(doc).alias("low")), "digest").filter(doc > F.col("low"))
        .select("key", "text_key", "start", (F.col("start") + WINDOW).alias("end"))
    )
    return certain.union(copies).union(matched).union(single)


KEPT = "doc_id long, n_words long, n_removed long, kept binary"


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` per row of ``docs``; ``kept`` is the UTF-8 text left.

    Kept words are joined by single spaces. Null texts have no words. Rows with null ids count as
    one document before all others.
    """
    rows = _rows(docs)
    span = F.struct("text_key", "start", "end")
    spans = repeated_spans(spark, rows).groupBy("key").agg(F.collect_set(span).alias("spans"))

    def cut(found: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, packed, spans in found:
            raw = unpack(packed)
            words, text_key = raw.split(), xxh3_64_intdigest(raw) >> 1
            keep = np.ones(len(words), bool)
            for span in spans or ():
                if span["text_key"] == text_key:
                    keep[span["start"] : span["end"]] = False
            yield doc_id, len(words), int(len(words) - keep.sum()), b" ".join(compress(words, keep.tolist()))

    joined = _packed(rows).join(spans, "key", "left").select("doc_id", "packed", "spans")
    return map_rows(joined, KEPT, cut)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat earlier documents, and a digest of the rest."""
    kept = remove_repeats(spark, read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
