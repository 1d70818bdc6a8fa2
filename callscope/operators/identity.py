"""Grouping sign-ins into likely persons (connected components).

Two sign-ins are linked when they share a non-null account id, or a non-null hardware address
compared case-insensitively after trimming. Groups are the connected components of the
bipartite graph sign-in <-> key, found in a number of rounds that grows with the logarithm of
the longest chain of sign-ins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.readings import trim_space
from callscope.operators.components import connected_components


def signin_keys(signins: DataFrame) -> DataFrame:
    """Edges (node, key): node is ``meeting_uuid#slot``; keys are ``i:<id>`` and ``m:<mac>``."""
    node = F.concat_ws("#", F.col("meeting_uuid"), F.col("slot").cast("string"))
    mac = F.lower(trim_space(F.col("mac_addr")))
    keys = F.array(
        F.when(F.col("id").isNotNull(), F.concat(F.lit("i:"), F.col("id"))),
        F.when(F.col("mac_addr").isNotNull(), F.concat(F.lit("m:"), mac)),
    )
    return signins.select(node.alias("node"), F.explode(F.array_compact(keys)).alias("key"))


def identity_groups(spark: SparkSession, signins: DataFrame) -> DataFrame:
    """Per sign-in: ``person_key``, the smallest ``meeting_uuid#slot`` text in its group."""
    node = F.concat_ws("#", F.col("meeting_uuid"), F.col("slot").cast("string"))
    nodes = signins.select("meeting_uuid", "slot", node.alias("node"))
    edges = signin_keys(signins).select(
        F.concat(F.lit("s:"), "node").alias("node"), F.concat(F.lit("k:"), "key").alias("key")
    )
    members = connected_components(spark, edges, "node", "key").filter(F.col("node").startswith("s:"))
    named = members.groupBy("component").agg(F.min("node").alias("first"))
    person = members.join(named, "component").select(
        F.substring("node", 3, 1 << 30).alias("node"), F.substring("first", 3, 1 << 30).alias("first")
    )
    return nodes.join(person, "node", "left").select(
        "meeting_uuid", "slot", F.coalesce("first", "node").alias("person_key")
    )
