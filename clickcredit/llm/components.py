"""Connected groups of documents, from links between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.storage import stored


def groups(links: DataFrame) -> DataFrame:
    """For every id in the links `a`, `b` (longs), the smallest id that a chain of links leads to, as `group`.

    Each round merges every node into its best neighbour, unless it is better itself: the one with the
    most links, counted in powers of two, and of those a random one. The centre of a family so takes in
    the whole family at once, and a round removes a large share of the nodes of other shapes. A link from
    an id to itself puts it in a group of its own.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    ends = links.select(F.col("a").alias("id")).union(links.select("b"))
    nodes = stored(ends.groupBy("id").agg((-F.floor(F.log2(F.count("*")))).alias("level")), "nodes")
    node = F.struct("level", "id")
    member = nodes.select("id", node.alias("root"))
    links = links.where("a != b")
    for end in ("a", "b"):
        links = links.join(nodes.select(F.col("id").alias(end), node.alias("node")), end).drop(end).withColumnRenamed("node", end)
    links = stored(links.select("a", "b"), "links")
    turn = 0
    while not links.isEmpty():
        turn += 1

        def ranked(c: str) -> Column:
            return F.struct(F.col(c)["level"].alias("level"), F.xxhash64(F.col(c)["id"], F.lit(turn)).alias("rank"), F.col(c).alias("node"))

        both = links.select("a", "b").union(links.select("b", "a"))
        into = stored(both.groupBy(F.col("a").alias("from")).agg(F.least(F.min(ranked("b")), F.min(ranked("a")))["node"].alias("to")), "merges")
        member = stored(member.join(into, F.col("root") == F.col("from"), "left").select("id", F.coalesce("to", "root").alias("root")), "members")
        for end in ("a", "b"):
            links = links.join(into.select(F.col("from").alias(end), "to"), end).drop(end).withColumnRenamed("to", end)
        links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), "links")
    smallest = member.groupBy("root").agg(F.min("id").alias("group"))
    return member.join(smallest, "root").select("id", "group")
