"""Documents in ascending id order, cut into one contiguous block per partition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.text import map_batches, utf8


def block_starts(spark: SparkSession, docs: DataFrame) -> list[int]:
    """Ids at which blocks after the first begin: quantiles of ``doc_id``, one per shuffle partition."""
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(i / blocks) for i in range(1, blocks))) if blocks > 1 else F.array(F.lit(0.5))
    found = docs.agg(F.percentile_approx("doc_id", shares, 10 * blocks).alias("q"), F.min("doc_id").alias("low")).first()
    return sorted({x for x in found.q or () if x > found.low})


def ordered_documents(
    spark: SparkSession, docs: DataFrame, *, with_next: bool = False
) -> tuple[DataFrame, int]:
    """``(block, guest, doc_id, packed)`` rows, and the number of blocks.

    Partition i holds block i sorted by ``doc_id`` (null ids first, ties by text). ``packed`` is
    the compressed text, so the one shuffle of all texts stays small. With ``with_next`` each
    block ends with ``guest`` rows: the first document of the next block, and for the last
    block the very first document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    starts = block_starts(spark, docs)
    first = None
    if with_next:
        first = docs.agg(F.when(F.count_if(F.col("doc_id").isNull()) == 0, F.min("doc_id"))).first()[0]
    last = len(starts)
    bounds = np.array(starts, np.int64)

    def pack(batch: pa.RecordBatch) -> list:
        ids = batch.column("doc_id")
        known = pc.is_valid(ids).to_numpy(zero_copy_only=False)
        values = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)
        block = np.where(known, np.searchsorted(bounds, values, side="right"), 0)
        compress = zstandard.ZstdCompressor(level=1).compress
        packed = pa.array([compress(utf8(t)) for t in batch.column("text").to_pylist()], pa.binary())
        rows = [np.arange(len(ids))]
        blocks, guests = [block], [np.zeros(len(ids), bool)]
        if with_next:
            opens = np.flatnonzero(known & np.isin(values, bounds))
            opener = np.flatnonzero(~known if first is None else known & (values == first))
            rows += [opens, opener]
            blocks += [block[opens] - 1, np.full(len(opener), last)]
            guests += [np.ones(len(opens) + len(opener), bool)]
        take = pa.array(np.concatenate(rows))
        return [np.concatenate(blocks), np.concatenate(guests), ids.take(take), packed.take(take)]

    placed = map_batches(docs, "block int, guest boolean, doc_id long, packed binary", pack)
    ordered = placed.repartitionById(last + 1, F.col("block")).sortWithinPartitions(
        "block", "guest", F.asc_nulls_first("doc_id"), "packed"
    )
    return ordered, last + 1


def unpack(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)
