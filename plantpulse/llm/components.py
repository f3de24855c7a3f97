"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.session import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and
    self-links do not matter. Returns ``id, component`` for every id that has a
    link to another one. Alternates the "large star" and "small star" steps:
    each hangs a node's neighbours on the smallest one, so the number of steps
    grows with the logarithm of the longest path. Every step aggregates before
    it joins, and its result is written to the shared folder.
    """
    edges = stage_table(links.where("a != b")
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(lowest, "u").where("v != low")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = stage_table(lowest.select("u", F.col("low").alias("v")).union(small).distinct(), "stars")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("id")).distinct()
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .union(roots.select("id", F.col("id").alias("component"))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum; equal for equal edge sets."""
    digest = F.xxhash64("u", "v")
    row = edges.agg(F.count("*"), F.sum(digest.bitwiseAND(0xFFFFFFFF)),
                    F.sum(F.shiftrightunsigned(digest, 32))).first()
    return tuple(row)
