"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel chunks.

A split pattern cuts a text into pre-tokens that are encoded one by one, so a text can be encoded
in pieces if these begin and end at pre-token boundaries. Long texts are cut into overlapping
chunks that are pre-tokenised on their own. A chunk starts in the middle of a pre-token, but once
it has a boundary in common with the chunk before it, both agree from there on: matches depend
only on what follows. The text is cut at these places and the pieces are encoded in parallel.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.context import new_run_dir
from callscope.llm.text import map_batches, map_rows
from callscope.sources.tables import materialize, read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Longer texts are encoded in chunks of so many characters that overlap by so many.
CHUNK = 1 << 16
OVERLAP = 1 << 10
#: Characters that decide whether a contraction matches.
LONGEST_CONTRACTION = 3


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


@lru_cache(2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
    )


def chunk_boundaries(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> tuple[list[int], list[int]]:
    """Pre-token boundaries of one chunk in its first ``overlap`` characters and after ``chunk``.

    Behind the chunk only boundaries count that no further text could change, and only those
    after a character that isn't white space, where a piece may end.
    """
    head, tail = [0], []
    for match in regex.finditer(PATTERN, text):
        end = match.end()
        if end >= len(text) or match.start() + LONGEST_CONTRACTION > len(text):
            break
        if end < overlap:
            head.append(end)
        if end >= chunk and not text[end - 1].isspace():
            tail.append(end - chunk)
    return head, tail


def cuts(chunks: list[tuple[list[int], list[int]]], chunk: int = CHUNK) -> list[int]:
    """Places at which the text may be cut: the first common boundary of each two neighbours.

    If two chunks have none, the rest of the text stays in one piece.
    """
    found = []
    for k in range(1, len(chunks)):
        common = set(chunks[k - 1][1]) & set(chunks[k][0])
        if not common:
            break
        found.append(k * chunk + min(common))
    return found


def _flat(df: DataFrame, schema: str, each) -> DataFrame:
    """``map_rows`` for a function that gives any number of rows for one row."""
    return map_rows(df, schema, lambda rows: (found for row in rows for found in each(*row)), batch_rows=100)


def _encode_long(spark: SparkSession, texts: DataFrame, ranks: bytes, folder: str) -> DataFrame:
    """``(text_key, ids)`` of the distinct long ``texts`` (``text_key``, ``text``)."""
    def split(key: bytes, text: str) -> Iterator[tuple]:
        for k, start in enumerate(range(0, len(text), CHUNK)):
            yield key, k, text[start : start + CHUNK + OVERLAP]

    chunks = _flat(texts, "text_key binary, k int, chunk string", split).repartition("text_key", "k")
    bounds = _flat(
        chunks, "text_key binary, k int, head array<int>, tail array<int>",
        lambda key, k, chunk: [(key, k, *chunk_boundaries(chunk))],
    )
    gathered = bounds.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("k", "head", "tail"))).alias("parts"))
    places = _flat(
        gathered, "text_key binary, places array<int>",
        lambda key, parts: [(key, cuts([(p["head"], p["tail"]) for p in parts]))],
    )

    def pieces(key: bytes, text: str, at: list[int]) -> Iterator[tuple]:
        for k, (a, b) in enumerate(zip([0, *at], [*at, len(text)])):
            yield key, k, text[a:b]

    cut = _flat(texts.join(places, "text_key"), "text_key binary, k int, piece string", pieces)
    ids = _flat(
        cut.repartition("text_key", "k"), "text_key binary, k int, ids binary",
        lambda key, k, piece: [(key, k, to_bytes(encoding(ranks).encode_ordinary(piece)))],
    )
    whole = ids.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("parts"))
    joined = _flat(whole, "text_key binary, ids binary", lambda key, parts: [(key, b"".join(p["ids"] for p in parts))])
    return materialize(spark, joined, f"{folder}/long")


def to_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def decode(ids: bytes, ranks: bytes) -> bytes:
    """The bytes that encoded ids stand for; they concatenate piece by piece."""
    return encoding(ranks).decode_bytes(np.frombuffer(ids, "<u4").tolist())


def encode(spark: SparkSession, docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs`` (``doc_id``, ``text``); null texts count as empty."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > CHUNK
    folder = new_run_dir(spark, "byte_pairs")
    long = materialize(
        spark, docs.filter(is_long).withColumn("text_key", F.unhex(F.sha2("text", 256))), f"{folder}/texts"
    )

    def convert(batch: pa.RecordBatch) -> list:
        one = encoding(ranks).encode_ordinary
        return [batch.column("doc_id"), [to_bytes(one(t)) for t in batch.column("text").to_pylist()]]

    short = map_batches(docs.filter(~is_long), "doc_id long, ids binary", convert)
    texts = long.select("text_key", "text").dropDuplicates(["text_key"])
    encoded = _encode_long(spark, texts, ranks, folder)
    return short.union(long.select("doc_id", "text_key").join(encoded, "text_key").select("doc_id", "ids"))


def digests(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Per document the number of ids, their digest, and the digest of the decoded bytes."""
    def convert(batch: pa.RecordBatch) -> list:
        ids = batch.column("ids").to_pylist()
        sha = lambda b: hashlib.sha256(b).hexdigest()
        return [batch.column("doc_id"), [len(b) // 4 for b in ids], list(map(sha, ids)), [sha(decode(b, ranks)) for b in ids]]

    return map_batches(encoded, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", convert)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number and digest of its token ids, and the digest of what they decode to."""
    ranks = read_ranks()
    return digests(encode(spark, read_table(spark, data_dir, "documents"), ranks), ranks)
