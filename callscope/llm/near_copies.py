"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; two documents are linked when theirs differ in few bits. Exact copies
share a fingerprint, so the search runs over distinct fingerprints. These are cut into two segments
of 32 bits, wide enough that billions of fingerprints spread thinly over the segment values. If two
differ in at most four bits, then one of the segments differs in at most two. Each fingerprint is
listed under both of its segments and under their one-bit neighbourhoods, so that two differing bits
meet halfway. Full distances are checked among the fingerprints listed under the same value, and
each connected set of them leaves a link per member rather than one per pair.

Comparing all fingerprints under a value that very many share (large groups of near copies) would
take quadratically long. For these, the whole fingerprint's two-bit neighbourhood is listed instead:
two fingerprints differ in at most four bits exactly if these neighbourhoods meet, and a common
neighbour links all that list it at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.context import new_run_dir
from callscope.llm.text import arrow_schema, map_batches, shingle_hashes, utf8
from callscope.operators.components import connected_components
from callscope.sources.tables import materialize, read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Bits of each of the two segments.
SEGMENT_BITS = 32
#: Segment values that list more distinct fingerprints are searched by whole neighbourhoods.
CROWD = 1000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the word shingles, A-Z in lower case; 0 for a text without words."""
    hashes = shingle_hashes(utf8(text).translate(LOWER).split(), shingle_words)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, columns: str = "doc_id long") -> DataFrame:
    """``columns`` and ``print`` (long) of each document."""
    names = [c.split()[0] for c in columns.split(", ")]

    def convert(batch):
        prints = [fingerprint(t) for t in batch.column("text").to_pylist()]
        return [*(batch.column(c) for c in names), prints]

    return map_batches(docs.select(*names, "text"), f"{columns}, print long", convert)


def _entries(prints: DataFrame) -> DataFrame:
    """``(value, print)``: each fingerprint under both segments and those with any one bit changed.

    Values of the second segment are negative, so they never meet those of the first.
    """
    low = F.col("print").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    high = F.bitwise_not(F.shiftrightunsigned("print", SEGMENT_BITS))
    masks = [0, *(1 << b for b in range(SEGMENT_BITS))]
    values = [own.bitwiseXOR(F.lit(m).cast("long")) for own in (low, high) for m in masks]
    return prints.select(F.explode(F.array(*values)).alias("value"), "print")


def _star_links(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of the smallest member of each connected set of ``prints`` to its other members."""
    left = np.sort(prints)
    while len(left) > 1:
        first, left = left[0], left[1:]
        edge = np.array([first])
        while len(edge) and len(left):
            near = (np.bitwise_count((left[:, None] ^ edge).view(np.uint64)) <= MAX_DISTANCE).any(axis=1)
            edge, left = left[near], left[~near]
            yield np.full(len(edge), first), edge


def _value_links(values: np.ndarray, prints: np.ndarray, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(a, b)`` among the ``prints`` of each of the sorted ``values``; ``a = b`` marks those in a crowd."""
    starts = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    sizes = np.diff(starts, append=len(values))
    pairs = starts[(sizes == 2) & (crowd > 1)]
    one, two = prints[pairs], prints[pairs + 1]
    near = np.bitwise_count((one ^ two).view(np.uint64)) <= MAX_DISTANCE
    links = [(np.minimum(one, two)[near], np.maximum(one, two)[near])]
    for start, size in zip(starts[sizes > min(crowd, 2)], sizes[sizes > min(crowd, 2)]):
        members = prints[start : start + size]
        links += [(members, members)] if size > crowd else _star_links(members)
    return tuple(map(np.concatenate, zip(*links)))


def _links_of(crowd: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the links in batches of ``(value, print)`` in the order of ``value``."""

    def table(links):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in links], schema=schema)

    def run(batches):
        values = prints = np.empty(0, np.int64)
        for batch in filter(len, batches):
            values = np.concatenate([values, batch.column("value").to_numpy()])
            prints = np.concatenate([prints, batch.column("print").to_numpy()])
            # The last value may go on in the next batch. Of a crowd, enough members wait to show that it is one.
            last = np.searchsorted(values, values[-1])
            if last:
                yield table(_value_links(values[:last], prints[:last], crowd))
            rest = prints[last:][crowd + 1 :]
            yield table((rest, rest))
            values, prints = values[last:][: crowd + 1], prints[last:][: crowd + 1]
        if len(values):
            yield table(_value_links(values, prints, crowd))

    return run


def _common_neighbours(prints: DataFrame) -> DataFrame:
    """Links among ``prints`` through common members of their two-bit neighbourhoods.

    At most 2081 fingerprints can list the same neighbour, so its list is bounded.
    """
    ball = [(), *((b,) for b in range(64)), *combinations(range(64), 2)]

    def convert(batch):
        masks = np.array([sum(1 << b for b in bits) for bits in ball], np.uint64).view(np.int64)
        values = batch.column("print").to_numpy()
        return [np.repeat(values, len(masks)), (values[:, None] ^ masks).ravel()]

    listed = map_batches(prints.repartition("print"), "print long, near long", convert)
    met = listed.groupBy("near").agg(F.collect_set("print").alias("prints")).filter(F.size("prints") > 1)
    return met.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).filter("a < b").distinct()


def near_links(spark: SparkSession, prints: DataFrame, folder: str) -> DataFrame:
    """``(a, b)``: links that connect all distinct fingerprints within ``MAX_DISTANCE`` bits.

    Their number grows with that of the fingerprints: a group of near copies has links enough to
    connect it, not one for every pair.
    """
    schema = "a long, b long"
    listed = _entries(prints).repartition("value").sortWithinPartitions("value")
    found = listed.mapInArrow(_links_of(CROWD, arrow_schema(schema)), schema).distinct()
    found = materialize(spark, found, f"{folder}/links")
    in_crowds = found.filter("a = b").select(F.col("a").alias("print"))
    return found.filter("a < b").union(_common_neighbours(in_crowds))


def near_groups(spark: SparkSession, printed: DataFrame) -> DataFrame:
    """``(print, component_id, root)`` per distinct fingerprint of ``printed`` (``doc_id``, ``print``).

    ``component_id`` is the smallest ``doc_id`` reachable over links (null if all are null) and
    ``root`` a fingerprint that names the group.
    """
    folder = new_run_dir(spark, "near_copies")
    firsts = materialize(
        spark, printed.groupBy("print").agg(F.min("doc_id").alias("first")), f"{folder}/prints"
    )
    links = near_links(spark, firsts.select("print"), folder)
    roots = connected_components(spark, links, "a", "b").withColumnRenamed("node", "print")
    rooted = firsts.join(roots, "print", "left").withColumn("root", F.coalesce("component", "print"))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(ids, "root").select("print", "component_id", "root")


def drop_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest ``doc_id``.

    Rows that tie (repeated rows, null ids) leave one row. Columns stay as they are.
    """
    folder = new_run_dir(spark, "near_copies")
    keyed = docs.select("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    printed = materialize(
        spark, fingerprints(keyed.withColumn("text_key", F.xxhash64("text")), "doc_id long, text_key long"),
        f"{folder}/documents",
    )
    groups = near_groups(spark, printed)
    first = (
        printed.join(groups, "print").filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("pick")).select("pick.*")
        .select(*_place(F.col("doc_id"), F.col("text_key")))
    )
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    whole = whole.select("doc", *_place(F.col("doc.doc_id").cast("long"), F.xxhash64("doc.text")))
    # Repeated rows lie side by side after the join, so the texts are shuffled once.
    return whole.join(first, PLACE, "left_semi").dropDuplicates(PLACE).select("doc.*")


PLACE = ["_id", "_unknown", "_text"]


def _place(doc_id: Column, text_key: Column) -> list[Column]:
    """Columns ``PLACE``, never null, that are equal for rows with equal ids and texts."""
    return [F.coalesce(doc_id, F.lit(0)).alias("_id"), doc_id.isNull().alias("_unknown"), text_key.alias("_text")]


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest ``doc_id`` of its group."""
    folder = new_run_dir(spark, "near_copies")
    docs = read_table(spark, data_dir, "documents")
    printed = materialize(spark, fingerprints(docs), f"{folder}/documents")
    return printed.join(near_groups(spark, printed), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
