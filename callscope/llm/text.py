"""Words and word shingles of UTF-8 texts, and small helpers for Arrow batches.

A word is a run of characters other than space and the control characters 9 to 13. On UTF-8
bytes that is what ``bytes.split()`` returns, and it never cuts a character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HASH_SEED = 42


def utf8(text: str | None) -> bytes:
    """The bytes of a text; null counts as empty."""
    return text.encode() if text else b""


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Unsigned 64-bit XXH64 of every run of ``size`` words joined by single spaces.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return np.array([digest(joined, HASH_SEED)], np.uint64)
    ends = [e - 1 for e in accumulate(map((1).__add__, map(len, words)))]
    starts = [0, *map((1).__add__, ends)]
    return np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1 :])),
        np.uint64, len(words) - size + 1,
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Arrow form of a schema string; needs a Spark session, so not for use inside tasks."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, schema: str, convert: Callable[[pa.RecordBatch], list[list]]
) -> DataFrame:
    """Apply ``convert`` to each Arrow batch of ``df``; it returns one list per column of ``schema``."""
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = convert(batch)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def map_rows(
    df: DataFrame, schema: str, convert: Callable[[Iterator[tuple]], Iterator[tuple]], batch_rows: int = 1000
) -> DataFrame:
    """Apply the generator ``convert`` to the rows of each partition of ``df``, in their order."""
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = convert(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        while rows := list(islice(found, batch_rows)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)
