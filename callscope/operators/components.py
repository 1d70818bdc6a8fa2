"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.context import new_run_dir


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(spark: SparkSession, edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an edge; the component is its smallest node.

    Each round first points all larger neighbours of a node at its smallest neighbour, then
    all smaller ones. Paths shorten by a constant factor per round, so a chain of n nodes
    takes about log(n) rounds. Neighbour minima are aggregated before they are shuffled and
    joined back, so a node with very many edges is never gathered into one task. They are joined
    by sorting, since a broadcast in every round would pile up in the driver's memory. Every round
    is a table in the shared checkpoint folder. Edges with a null end and edges from a node to
    itself are ignored.
    """
    folder = new_run_dir(spark, "components")
    links = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .filter("node > other").distinct()
    )
    links.write.parquet(f"{folder}/0")
    links = spark.read.parquet(f"{folder}/0")
    state, rounds = None, 0
    while True:
        both = links.union(links.select("other", "node"))
        up = (
            both.join(_smallest_neighbour(both).hint("merge"), "node").filter("other > node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct()
        )
        low = _smallest_neighbour(up)
        down = (
            up.join(low.hint("merge"), "node").filter("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
            .union(low).distinct()
        )
        rounds += 1
        down.write.parquet(f"{folder}/{rounds}")
        links = spark.read.parquet(f"{folder}/{rounds}")
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.select("node", F.col("other").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
