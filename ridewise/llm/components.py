"""Connected components of a link table, without gathering it anywhere.

Alternates the large-star and small-star steps: each node's larger neighbours,
then its smaller ones, are tied to the smallest node in reach.  Both steps are a
grouped minimum and a join, and the table of links never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.tables import keep


def _tied(links: DataFrame) -> DataFrame:
    """Each link (u, v) becomes (v, smallest of u and its v's)."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    return links.join(least, "u").select("u", "v", "m")


def connected_components(pairs: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in pairs (a, b).

    Pairs may repeat, run in both directions or join a node to itself.  No
    pairs give no rows.
    """
    links = (pairs.filter("a != b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _tied(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tied = _tied(large.distinct())
        small = tied.select("u", F.col("m").alias("v")).unionByName(
            tied.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = keep(small.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
