"""Mixing sources to target weights, with exact quotas for every output shard.

The documents of each source fall into permuted blocks. A source's target decides how many whole
passes over its blocks the mix takes and which blocks it takes once more. The block quotas of all
sources are then split among the output shards down a binary tree: each node deals its quotas to
its two halves by a multivariate hypergeometric draw, as if all blocks had been shuffled and cut.
Every shard can follow its own path through the tree, so nothing is dealt out centrally, and no
block copy is drawn twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.context import new_run_dir
from callscope.llm.text import map_batches
from callscope.sources.tables import materialize, read_table

#: Weights given to the sources in turn, in code-point order with null last.
WEIGHTS = (5, 2, 1)
#: A document is taken at most so many times.
MOST_COPIES = 3
#: Blocks per source, at least; small enough to fill a target closely.
BLOCKS = 1024
#: Documents for which a corpus gets one more block per source, so blocks don't grow with it.
BLOCK_DOCUMENTS = 20_000
SEED = 7


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> dict[str | None, float]:
    """Words to take of each source: the total, shared by weight, at most ``most`` times its size.

    What a full source can't take is shared among the others by weight until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    rest, left, found = set(names), float(sum(sizes.values())), {}
    while rest:
        unit = left / sum(weight[s] for s in rest)
        full = {s for s in rest if weight[s] * unit > most * sizes[s]}
        if not full:
            return found | {s: weight[s] * unit for s in rest}
        found |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        rest -= full
    return found


def fill(blocks: pd.DataFrame, seed: int = SEED) -> pd.DataFrame:
    """How often to take each block of one source to come near its target.

    Whole passes take all blocks. What remains is filled in random order with every block that
    still fits. Then one more block is taken, or one exchanged for another, if that comes nearer.
    """
    blocks = blocks.sort_values("block").reset_index(drop=True)
    words, target = blocks["words"].to_numpy(), float(blocks["target"].iloc[0])
    passes = int(target // words.sum())
    rest = target - passes * words.sum()
    copies = np.full(len(words), passes)
    if passes < MOST_COPIES:
        for i in np.random.default_rng(seed).permutation(len(words)):
            if words[i] <= rest:
                copies[i] += 1
                rest -= words[i]
        out = np.flatnonzero(copies == passes)
        out = out[np.argsort(words[out])]
        taken = np.append(np.flatnonzero(copies > passes), -1)
        if len(out):
            given = np.append(words[taken[:-1]], 0)
            above = np.minimum(np.searchsorted(words[out], given + rest), len(out) - 1)
            pairs = [(abs(given[i] + rest - words[out[j]]), taken[i], out[j])
                     for i in range(len(taken)) for j in {above[i], max(above[i] - 1, 0)}]
            off, old, new = min(pairs)
            if off < rest:
                copies[new] += 1
                copies[old] -= old >= 0
    return pd.DataFrame({"source": blocks["source"], "block": blocks["block"], "copies": copies})


def shard_ranges(quotas: list[int], shard: int, shards: int, seed: int = SEED) -> list[tuple[int, int]]:
    """First block copy and number of copies of each source that ``shard`` of ``shards`` gets.

    Follows the shard's path down the splitting tree; all shards together get every copy once.
    """
    low, high = 0, shards
    first, quota = np.zeros(len(quotas), np.int64), np.array(quotas, np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        size = int(quota.sum()) * (middle - low) // (high - low)
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(quota, size, method="marginals")
        if shard < middle:
            high, quota = middle, left
        else:
            low, first, quota = middle, first + left, quota - left
    return list(zip(first.tolist(), quota.tolist()))


def plan_mix(spark: SparkSession, sized: DataFrame, shards: int, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """``sized`` has ``source``, ``block`` and ``size``. Returns the sources and the dealt blocks.

    The first table is ``(source, source_size, target)``, the second ``(source, block, shard)``
    with a row for every copy of a block in the mix. Both are bounded by sources and blocks.
    """
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    blocks = materialize(spark, blocks, f"{new_run_dir(spark, 'mixing')}/blocks")
    sizes = {r.source: r.words for r in blocks.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    wanted = targets(sizes)
    sources = spark.createDataFrame(
        [(s, sizes[s], wanted[s]) for s in wanted], "source string, source_size long, target double"
    )
    copies = (
        blocks.alias("b").join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
        .select("b.source", "block", "words", "target").filter("words > 0")
        .groupBy("source").applyInPandas(lambda rows: fill(rows, seed), "source string, block int, copies int")
        .filter("copies > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    )
    permuted = Window.partitionBy("source").orderBy(F.xxhash64("block", "copy", F.lit(seed + 1)), "block", "copy")
    copies = copies.withColumn("place", F.row_number().over(permuted) - 1)
    copies = materialize(spark, copies, f"{new_run_dir(spark, 'mixing')}/copies")
    quota = {r.source: r.n for r in copies.groupBy("source").agg(F.count("*").alias("n")).collect()}
    names, counts = list(quota), list(quota.values())

    def deal(batch: pa.RecordBatch) -> list:
        rows = [
            (name, first, first + n - 1, shard)
            for shard in batch.column("id").to_pylist() if names
            for name, (first, n) in zip(names, shard_ranges(counts, shard, shards, seed)) if n
        ]
        return list(zip(*rows)) or [[]] * 4

    ranges = map_batches(spark.range(shards), "source string, low int, high int, shard int", deal)
    dealt = ranges.select("source", "shard", F.explode(F.sequence("low", "high")).alias("place"))
    same = F.col("c.source").eqNullSafe(F.col("d.source")) & (F.col("c.place") == F.col("d.place"))
    return sources, copies.alias("c").join(dealt.alias("d"), same).select("c.source", "block", "shard")


def _blocks(docs: DataFrame) -> int:
    return max(BLOCKS, docs.count() // BLOCK_DOCUMENTS)


def _block(doc_id: Column, text: Column, blocks: int, seed: int = SEED) -> Column:
    return F.pmod(F.xxhash64(doc_id, text, F.lit(seed)), F.lit(blocks)).cast("int")


def _shards(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mixed corpus: documents of ``docs`` taken up to three times or not at all, in random order.

    One shard per shuffle partition. Documents without words are not part of any mix. Repeated
    rows and null ids, texts and sources are treated like any others.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    key = {"source": F.col("doc.source"), "block": _block(F.col("doc.doc_id"), F.col("doc.text"), _blocks(docs))}
    sized = whole.select(*(c.alias(n) for n, c in key.items()), word_count(F.col("doc.text")).alias("size"))
    _, dealt = plan_mix(spark, sized, _shards(spark))
    dealt = dealt.withColumnsRenamed({"source": "_source", "block": "_block"})
    same = F.col("_source").eqNullSafe(key["source"]) & (F.col("_block") == key["block"])
    has_words = F.col("doc.text").rlike(r"[^\x20\x09-\x0D]")
    return (
        whole.filter(has_words).join(dealt, same).repartitionById(_shards(spark), F.col("shard"))
        .sortWithinPartitions(F.xxhash64("doc.doc_id", "doc.text", "_block", F.lit(SEED))).select("doc.*")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    docs = read_table(spark, data_dir, "documents")
    block = _block(F.col("doc_id"), F.col("text"), _blocks(docs))
    sized = docs.select("doc_id", "source", block.alias("block"), word_count(F.col("text")).alias("size"))
    sized = materialize(spark, sized, f"{new_run_dir(spark, 'mixing')}/sized")
    sources, dealt = plan_mix(spark, sized, _shards(spark))
    copies = dealt.groupBy("source", "block").agg(F.count("*").alias("copies"))
    return (
        sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .join(copies.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.block") == F.col("c.block")), "left")
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"), "d.source",
        )
    )
