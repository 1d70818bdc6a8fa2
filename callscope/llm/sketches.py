"""Threshold-scaled document fingerprints.

The fingerprint of a text keeps every word-shingle hash below a fixed fraction of the hash range,
so its size follows the text. Where these are few, it keeps the smallest ``LEAST`` hashes: a text
with fewer has all of them in its fingerprint, and two such texts compare exactly. Two
fingerprints are compared over the part of the hash range that both cover, so texts of very
unequal length stay comparable. The fingerprint of a union follows from the fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from callscope.llm.ordering import ordered_documents, unpack
from callscope.llm.text import map_rows, shingle_hashes, utf8
from callscope.sources.tables import read_table

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 2
#: Hashes that are kept at least, if the text has as many.
LEAST = 64


def _keep(hashes: np.ndarray, scale: int) -> np.ndarray:
    return hashes[: max(int(np.searchsorted(hashes, np.uint64((1 << 64) // scale))), LEAST)]


def sketch(text: bytes, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> np.ndarray:
    """Sorted distinct kept hashes of a UTF-8 text; empty for a text without words."""
    return _keep(np.unique(shingle_hashes(text.split(), shingle_words)), scale)


def merge(a: np.ndarray, b: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The fingerprint of both texts' shingles together."""
    return _keep(np.union1d(a, b), scale)


def _covered(a: np.ndarray, scale: int) -> int:
    """The fingerprint holds all hashes of its text up to this one."""
    return (1 << 64) - 1 if len(a) < LEAST else max((1 << 64) // scale - 1, int(a[-1]))


def _comparable(a: np.ndarray, b: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of both fingerprints in the range that both cover."""
    last = np.uint64(min(_covered(a, scale), _covered(b, scale)))
    return a[: np.searchsorted(a, last, "right")], b[: np.searchsorted(b, last, "right")]


def likeness(a: np.ndarray, b: np.ndarray, scale: int = SCALE) -> float:
    """Estimated share of common shingles among all of both texts; 1 for two texts without words."""
    a, b = _comparable(a, b, scale)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray, scale: int = SCALE) -> float | None:
    """Estimated share of the first text's shingles that the second holds; 1 if it has none.

    None if it can't be told: a text of very few shingles may have none in the range that the
    fingerprint of a long text covers.
    """
    if not len(a):
        return 1.0
    a, b = _comparable(a, b, scale)
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else None


def to_text(a: np.ndarray) -> str:
    """16 hexadecimal digits per kept hash, ascending."""
    return a.astype(">u8").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), ">u8").astype(np.uint64)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of ``following``."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


FINGERPRINTS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, contained_in_edited double"
)


def _compare(rows: Iterator[tuple]) -> Iterator[tuple]:
    """A result row for each document that another row follows; guests only follow."""
    last = None
    for guest, doc_id, packed in rows:
        raw = unpack(packed)
        now = (guest, doc_id, raw.decode(), sketch(raw))
        if last and not last[0]:
            _, last_id, text, prints = last
            new = edited(text, now[2])
            new_prints = sketch(utf8(new))
            yield (
                last_id, len(text), hashlib.sha256(utf8(new)).hexdigest(), to_text(prints), to_text(new_prints),
                likeness(prints, new_prints), likeness(prints, now[3]), containment(prints, new_prints),
            )
        last = now


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and how near they and the next one are.

    The edited copy ends with the beginning of the next document in ``doc_id`` order (the first
    follows the last). Null texts count as empty; null ids come first.
    """
    ordered, _ = ordered_documents(spark, read_table(spark, data_dir, "documents"), with_next=True)
    return map_rows(ordered.select("guest", "doc_id", "packed"), FINGERPRINTS, _compare)
