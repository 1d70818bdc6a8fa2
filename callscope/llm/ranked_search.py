"""Ranked lexical search for many items at once, with the work that items share done once.

Items often hold the same terms side by side. These shared term sets are mined first: in every item
the terms stand in one common order, and the pair of neighbours found in most items becomes a set of
its own, again and again, until no pair repeats. The sets form a graph in which each is the sum of
two smaller ones and serves all items that reach it.

Documents are cut into terms once per block of items, and only the counts of the items' terms are
stored. Then the graph is evaluated over groups of documents: a partial score per set and document,
from single terms up to whole items. Each task keeps the best documents of every item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.context import new_run_dir
from callscope.llm.text import arrow_schema, map_batches
from callscope.sources.tables import materialize, read_table

#: Bytes of item text that are searched for together, about; each such block reads the documents once.
BLOCK_BYTES = 1 << 20
#: Partial scores held at a time.
HELD = 1 << 22
#: Saturation and length weight of the score, in hundredths, and its scales.
LENGTH_SHARE = 75
WEIGHT_SCALE = 1000
TERM_SCALE = 1_000_000_000

#: Bytes of a UTF-8 text as terms see them: digits, letters and everything beyond ASCII stay, A to Z become lower case.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(FOLDED).split()


@dataclass
class SharedSets:
    """Term sets that items share, as a graph of sums.

    Node i below ``len(leaf)`` stands for the term ``leaf[i]``; a term that an item repeats has a
    node for each time. Node ``len(leaf) + j`` is the sum of the nodes ``left[j]`` and ``right[j]``;
    the sums of a step of ``steps`` depend on earlier nodes only. ``roots[starts[k]:starts[k + 1]]``
    add up to item k.
    """

    leaf: np.ndarray
    left: np.ndarray
    right: np.ndarray
    steps: list[tuple[int, int]]
    roots: np.ndarray
    starts: np.ndarray


def shared_sets(items: list[dict[int, int]]) -> SharedSets:
    """Mine the shared term sets of ``items``, each a non-empty ``{term: repeats}``."""
    holders = Counter((t, k) for item in items for t, n in item.items() for k in range(n))
    mark: Counter = Counter()
    for number, item in enumerate(items):
        for t, n in item.items():
            for k in range(n):
                mark[t, k] += hash((number, number + 1))
    # Terms of equally many items stand together, those of the same items side by side.
    order = {leaf: i for i, leaf in enumerate(sorted(holders, key=lambda x: (-holders[x], mark[x], x)))}
    rows = [sorted(order[t, k] for t, n in item.items() for k in range(n)) for item in items]
    sums: list[tuple[int, int]] = []
    steps = []
    while True:
        found = Counter(chain.from_iterable(set(pairwise(row)) for row in rows))
        taken: set[int] = set()
        chosen = {}
        begin = len(sums)
        for pair, n in sorted(((p, n) for p, n in found.items() if n > 1), key=lambda x: (-x[1], x[0])):
            if taken.isdisjoint(pair):
                taken.update(pair)
                chosen[pair] = len(order) + len(sums)
                sums.append(pair)
        if not chosen:
            break
        steps.append((begin, len(sums)))
        rows = [list(_joined(row, chosen)) for row in rows]
    left, right = np.array(sums, np.int64).reshape(-1, 2).T
    ends = np.cumsum([len(row) for row in rows])
    return SharedSets(
        np.array([t for t, _ in order], np.int64), left, right, steps,
        np.array(list(chain.from_iterable(rows)), np.int64), np.concatenate([[0], ends]),
    )


def _joined(row: list[int], chosen: dict[tuple[int, int], int]) -> Iterator[int]:
    """The nodes of an item with chosen pairs of neighbours replaced by their sums."""
    place = 0
    while place < len(row):
        pair = chosen.get(tuple(row[place : place + 2]))
        yield row[place] if pair is None else pair
        place += 1 if pair is None else 2


def item_scores(sets: SharedSets, of_terms: np.ndarray) -> np.ndarray:
    """Scores of all items (rows) for the documents whose term scores are the columns of ``of_terms``."""
    size = len(sets.leaf)
    partial = np.empty((size + len(sets.left), of_terms.shape[1]), np.int64)
    partial[:size] = of_terms[sets.leaf]
    for a, b in sets.steps:
        partial[size + a : size + b] = partial[sets.left[a:b]] + partial[sets.right[a:b]]
    return np.add.reduceat(partial[sets.roots], sets.starts[:-1], axis=0)


def term_counts(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document its id, its number of terms ``n``, and how often it holds each term of ``number``."""
    def convert(batch: pa.RecordBatch) -> list:
        sizes, ends, found, times = [], [0], [], []
        for text in pc.cast(batch.column("text"), pa.binary()).to_pylist():
            words = terms(text or b"")
            counts = Counter(words)
            wanted = number.keys() & counts.keys()
            sizes.append(len(words))
            found += map(number.__getitem__, wanted)
            times += map(counts.__getitem__, wanted)
            ends.append(len(found))
        lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times))
        return [batch.column("doc_id"), sizes, *lists]

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(docs, "doc_id long, n long, terms array<int>, times array<int>", convert)


def _holders(counts: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of ``size`` terms."""
    arrow = arrow_schema("term int, docs long")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], schema=arrow)

    found = np.zeros(size, np.int64)
    for term, n in counts.select("terms").mapInArrow(add_up, "term int, docs long").groupBy("term").sum("docs").collect():
        found[term] = n
    return found


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, known: np.ndarray, limit: int) -> np.ndarray:
    """Places of each item's ``limit`` highest scores; equal ones by ascending document, null ids last."""
    order = np.lexsort((doc, ~known, -score, item))
    item = item[order]
    first = np.searchsorted(item, item)
    return order[np.arange(len(item)) - first < limit]


def _search_block(spark: SparkSession, docs: DataFrame, bags: dict, limit: int, folder: str) -> DataFrame:
    """``(item, doc_id, score)``: candidates for the best documents of the items ``bags``, from every task."""
    number = {term: i for i, term in enumerate(sorted(set().union(*bags)))}
    sets = shared_sets([{number[t]: n for t, n in bag.items()} for bag in bags])
    counts = materialize(spark, term_counts(docs, number), f"{folder}/counts")
    filled, words = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([
        math.floor(WEIGHT_SCALE * math.log((2 * filled + 2) / (2 * df + 1))) for df in _holders(counts, len(number)).tolist()
    ], np.int64)
    group = max(1, HELD // (len(number) + len(sets.leaf) + len(sets.left) + len(sets.roots)))
    columns = "item int, doc_id long, score long"
    arrow = arrow_schema(columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        enough = np.ones(len(bags), np.int64)
        for batch in batches:
            for start in range(0, len(batch), group):
                part = batch.slice(start, group)
                lists = part.column("terms")
                doc = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                term, times = lists.flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
                length = [100 - LENGTH_SHARE + LENGTH_SHARE * n * filled // max(words, 1) for n in part.column("n").to_pylist()]
                of_terms = np.zeros((len(number), len(part)), np.int64)
                of_terms[term, doc] = weights[term] * (TERM_SCALE * times // (1000 * times + 8 * np.array(length)[doc]))
                scores = item_scores(sets, of_terms)
                item, place = np.nonzero(scores >= enough[:, None])
                ids = part.column("doc_id")
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                found = (item, scores[item, place], ids.fill_null(0).to_numpy()[place], known[place])
                kept = [np.concatenate(pair) for pair in zip(kept, found)]
                best = _best(*kept, limit)
                kept = [x[best] for x in kept]
                # From now on only scores that reach an item's last place so far matter.
                full = np.flatnonzero(np.bincount(kept[0], minlength=len(bags)) == limit)
                enough[full] = kept[1][np.searchsorted(kept[0], full, side="right") - 1]
        item, score, doc, known = kept
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(doc, mask=~known), pa.array(score)], schema=arrow
        )

    return counts.mapInArrow(search, columns)


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``limit`` documents of highest score above 0 for each item.

    ``docs`` holds ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns are
    ignored. Equal scores rank by ascending ``doc_id``, null ids last. Null texts hold no terms and
    count nowhere; repeated documents are ranked one by one. Repeated items count once, and different
    texts of one ``item_id`` make up one item. An item without terms, or without documents, has no rows.
    """
    folder = new_run_dir(spark, "ranked_search")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text IS NOT NULL").distinct()
    items = materialize(spark, items, f"{folder}/items")
    blocks = int(items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // BLOCK_BYTES + 1
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        bags: dict[int | None, Counter] = {}
        for item_id, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            bags.setdefault(item_id, Counter()).update(terms(text.encode()))
        bags = {item_id: bag for item_id, bag in sorted(bags.items(), key=lambda x: (x[0] is None, x[0])) if bag}
        if not bags:
            continue
        best = _search_block(spark, docs, list(bags.values()), limit, f"{folder}/{block}")
        names = spark.createDataFrame(list(enumerate(bags)), "item int, item_id long")
        ranked = best.join(F.broadcast(names), "item").withColumn("rank", rank).filter(F.col("rank") <= limit)
        found = found.union(materialize(spark, ranked.select(*found.columns), f"{folder}/{block}/best"))
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best; null texts match nothing."""
    return search(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
