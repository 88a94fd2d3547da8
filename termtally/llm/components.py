"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.frames import settle


def _smallest(links: DataFrame, node: str) -> DataFrame:
    """(node, root): the smallest node that each node is linked to, or itself."""
    return settle(links.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias(node), F.least("u", "v").alias("root")))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the smallest of its component, which is the root.

    ``links`` has the columns a and b in any order; repeated links are fine, links
    with a null end or of a node with itself count for nothing.

    Each round links all larger neighbours of a node to its smallest neighbour,
    then its smaller neighbours too.  This keeps components whole and ends when
    each is a star around its smallest node.  Minima are summed up and written
    before they are joined back, so that a node with very many links is spread
    over tasks.
    """
    links = settle(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        smallest = _smallest(links.union(links.select("v", "u")), "v")
        links = settle(links.join(smallest, "v").select("u", F.col("root").alias("v")).distinct())
        near = links.join(_smallest(links, "u"), "u")
        links = settle(near.select("u", F.col("root").alias("v")).union(near.where("v != root").select("v", "root")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "root")
        before = now
