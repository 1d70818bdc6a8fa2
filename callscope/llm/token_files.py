"""Token-id files with length-limited canonical Huffman codes.

Documents are tokenised in ascending id order and their ids counted over the whole corpus. The
counts give one canonical code, stored as a table of code lengths. Ids are written in segments
that decode on their own. Inside a segment the bit offset of every 256th id is kept, so a reader
can start there, and decodes all stretches side by side with one table lookup per step.

A folder holds ``code`` (``id``, ``length``) and ``segments``, a folder per ascending block with
``start`` (ids before the segment), ``doc_ids``, ``lengths``, ``offsets`` and ``payload``.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callscope.context import new_run_dir
from callscope.llm.ordering import ordered_documents, unpack
from callscope.llm.text import map_rows
from callscope.sources.tables import materialize, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Longest code in bits; the decoding table has 2 to this power entries.
MAX_BITS = 20
#: Ids after which a segment ends with the current document.
SEGMENT_IDS = 1 << 18
#: Ids between bit offsets.
STRETCH = 256
#: Words, and pieces of words, whose ids each task remembers.
CACHE_SIZE = 1_000_000

#: Words of these characters only (ASCII and Western European letters) are split here; the
#: tokenizer's own steps would change nothing in them but capital letters.
WESTERN = re.compile(r"[\x00-\x7FÀ-ÖØ-öø-ÿ]*")
#: The tokenizer's own split pattern for such words in lower case.
PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'s|'t|'re|'ve|'m|'ll|'d|[^a-z0-9ß-öø-ÿ]+")


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file of ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class Remembered(dict):
    """What ``find`` returned for each key; starts anew when full."""

    def __init__(self, find: Callable):
        self.find = find

    def __missing__(self, key):
        if len(self) >= CACHE_SIZE:
            self.clear()
        self[key] = found = self.find(key)
        return found


class WordEncoder:
    """Encodes texts word by word: this tokenizer drops white space and never joins words.

    Most new words are known pieces in a new combination, so pieces are remembered too.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        shown = ((c, self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))) for c in range(256))
        self.as_bytes = {c: parts[0][0] for c, parts in shown if parts}
        self.pieces, self.words = Remembered(self._piece), Remembered(self._word)

    def _piece(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.tokenize(piece.translate(self.as_bytes))]).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if b"<|" in word or not (text.isascii() or WESTERN.fullmatch(text)):
            # "<|" may open a special token, which is found before anything else.
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text.lower())))

    def encode(self, text: bytes) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.split())), "<u4")


word_encoder = lru_cache(1)(WordEncoder)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each symbol with a count, none above ``max_bits`` (package-merge)."""
    used = np.flatnonzero(counts)
    order = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.int64)
    if len(order) < 2:
        lengths[order] = 1
        return lengths
    leaves = np.sort(counts[used]).astype(np.float64)
    items, levels = leaves, [np.ones(len(leaves), bool)]
    for _ in range(max_bits - 1):
        even = len(items) // 2 * 2
        both = np.concatenate([leaves, items[:even:2] + items[1:even:2]])
        places = np.argsort(both, kind="stable")
        items = both[places]
        levels.append(places < len(leaves))
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        single = int(is_leaf[:take].sum())
        lengths[order[:single]] += 1
        take = 2 * (take - single)
    return lengths


class HuffmanCode:
    """The canonical code of given lengths: shorter codes first, equal lengths by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self.bits = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        symbols = used[np.lexsort((used, lengths[used]))]
        room = 1 << (self.bits - lengths[symbols])
        first = np.cumsum(room) - room
        self.left = np.zeros(len(lengths), np.uint64)
        self.left[symbols] = first.astype(np.uint64) << np.uint64(64 - self.bits)
        pad = (1 << self.bits) - int(room.sum())
        self.symbol = np.concatenate([np.repeat(symbols, room), np.zeros(pad, np.int64)]).astype(np.uint32)
        self.length = np.concatenate([np.repeat(lengths[symbols], room), np.ones(pad, np.int64)]).astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bit offsets of every ``STRETCH``-th id, and the packed codes."""
        size = self.lengths[ids]
        end = np.cumsum(size)
        at = end - size
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        code = self.left[ids]
        out = np.zeros(int(end[-1] >> np.uint64(6)) + 2, np.uint64)
        opens = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[opens]] = np.bitwise_or.reduceat(code >> shift, opens)
        last = np.append(opens[1:], len(ids)) - 1
        spill = np.where(shift[last] > 0, code[last] << ((np.uint64(64) - shift[last]) & np.uint64(63)), np.uint64(0))
        out[word[last] + 1] |= spill
        return at[::STRETCH].astype(np.int64), out.astype(">u8").tobytes()

    def decode(self, n: int, offsets: np.ndarray, payload: bytes) -> np.ndarray:
        """The ``n`` ids of a segment; all stretches advance together."""
        data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at, out = offsets.copy(), np.empty((STRETCH, len(offsets)), np.uint32)
        end = len(window) - 1
        for step in range(min(STRETCH, n)):
            near = np.minimum(at >> 3, end)
            code = (window[near] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            out[step] = self.symbol[code]
            at += self.length[code]
        return out.T.ravel()[:n]


def tokenise(rows: Iterator[tuple], definition: str) -> Iterator[tuple]:
    """Segments ``(block, first, doc_ids, lengths, ids)`` of sorted ``(block, doc_id, packed)`` rows."""
    encoder = word_encoder(definition)
    pack = zstandard.ZstdCompressor(level=1).compress
    first, size, held, block = 0, 0, [], None
    end = np.array([END_ID], "<u4")

    def segment() -> tuple:
        ids = np.concatenate([x for _, ids in held for x in (ids, end)])
        return block, first, [d for d, _ in held], [len(ids) + 1 for _, ids in held], pack(ids.astype("<u4").tobytes())

    for now, doc_id, packed in rows:
        if held and (now != block or size >= SEGMENT_IDS):
            yield segment()
            first, size, held = (first + size if now == block else 0), 0, []
        block = now
        held.append((doc_id, encoder.encode(unpack(packed))))
        size += len(held[-1][1]) + 1
    if held:
        yield segment()


def count_ids(rows: Iterator[tuple[bytes]]) -> Iterator[tuple[int, int]]:
    total = np.zeros(0, np.int64)
    for (packed,) in rows:
        found = np.bincount(np.frombuffer(unpack(packed), "<u4"))
        total = np.pad(total, (0, max(0, len(found) - len(total))))
        total[: len(found)] += found
    yield from ((int(i), int(total[i])) for i in np.flatnonzero(total))


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, definition: str) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write their ids to a new folder.

    Null texts count as empty; each document ends with ``END_ID``. What reaches the driver is a
    count per vocabulary entry and per block.
    """
    ordered, _ = ordered_documents(spark, docs)
    segments = materialize(spark, map_rows(
        ordered.select("block", "doc_id", "packed"),
        "block int, first long, doc_ids array<long>, lengths array<long>, ids binary",
        lambda rows: tokenise(rows, definition), batch_rows=4,
    ), f"{new_run_dir(spark, 'token_files')}/segments")
    counts = map_rows(segments.select("ids"), "id int, n long", count_ids, 10_000).groupBy("id").agg(F.sum("n").alias("n"))
    found = {r.id: r.n for r in counts.collect()}
    lengths = np.zeros(max(found, default=0) + 1, np.int64)
    lengths[list(found)] = list(found.values())
    lengths = code_lengths(lengths)
    table = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(table, "id int, length int").coalesce(1).write.parquet(f"{folder}/code")
    sizes = segments.groupBy("block").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before, starts = 0, []
    for row in sorted(sizes.collect()):
        starts.append((row.block, before))
        before += row.n
    starts = spark.createDataFrame(starts, "block int, before long")
    code = HuffmanCode(lengths)

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, start, doc_ids, sizes, packed in rows:
            offsets, payload = code.encode(np.frombuffer(unpack(packed), "<u4"))
            yield block, start, doc_ids, sizes, offsets, payload

    placed = segments.join(F.broadcast(starts), "block").select(
        "block", F.col("first") + F.col("before"), "doc_ids", "lengths", "ids"
    )
    map_rows(
        placed, "block int, start long, doc_ids array<long>, lengths array<long>, offsets array<long>, payload binary",
        encode, batch_rows=4,
    ).write.partitionBy("block").parquet(f"{folder}/segments")


def read_token_files(spark: SparkSession, folder: str, schema: str, use) -> DataFrame:
    """``use(doc_id, start, ids)`` for every document; it returns a row of ``schema``."""
    table = spark.read.parquet(f"{folder}/code").collect()
    lengths = np.zeros(max((r.id for r in table), default=0) + 1, np.int64)
    for row in table:
        lengths[row.id] = row.length

    def decode(rows: Iterator[tuple]) -> Iterator[tuple]:
        code = HuffmanCode(lengths)
        for start, doc_ids, sizes, offsets, payload in rows:
            ids, at = code.decode(sum(sizes), np.array(offsets, np.int64), payload), 0
            for doc_id, size in zip(doc_ids, sizes):
                yield use(doc_id, start + at, ids[at : at + size])
                at += size

    files = spark.read.schema(
        "start long, doc_ids array<long>, lengths array<long>, offsets array<long>, payload binary, block int"
    ).parquet(f"{folder}/segments")
    return map_rows(files.select("start", "doc_ids", "lengths", "offsets", "payload"), schema, decode)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and list place, number and checksum as read back."""
    folder = f"{new_run_dir(spark, 'token_files')}/files"
    write_token_files(spark, read_table(spark, data_dir, "documents"), folder, read_tokenizer())
    return read_token_files(
        spark, folder, "doc_id long, start long, n_tokens long, ids_crc32 long",
        lambda doc_id, start, ids: (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())),
    )
