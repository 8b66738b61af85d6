"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

The rows of a group (a source) are the leaves of the group's tree, and the groups' top digests are the
leaves of one more tree, whose top is the root of the dataset. A node is the SHA-256 of up to 16 digests
below it. A row's proof is what stands beside its path to the root, so that anyone who holds the row and
the root can check it alone.

Proofs are found by pointer jumping. Every node first holds the segment of siblings on the way to its
parent. Then the table of nodes is joined with itself: each node appends the segment that the node it
points to holds, and points where that one points. The distance doubles with each join, so trees of any
size take a few joins. Leaves stay packed in runs of siblings, which share all of their way but its
first step; nodes that many others point to are near the root and therefore few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.llm.storage import stored

WIDTH = 16
TASK_LEAVES = 16384
PATH = "array<struct<before: string, after: string, among_groups: boolean>>"
#: The tree over all groups; the groups' own trees are numbered from 0.
GROUPS = -1


def row_digest(docs: DataFrame, columns: list[str], **changed: Column) -> Column:
    """SHA-256 of a row: the columns one after another, each with its length in bytes before it.

    A null is a dash, which no length looks like. `changed` gives other values for columns.
    """
    values = [changed.get(c, F.col(f"`{c}`")).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The digest at the top of a path, worked out from a leaf and the siblings beside its way."""
    return F.aggregate(path, leaf, lambda low, step: F.sha2(F.concat(step["before"], low, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All sibling digests of a path, level by level, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def beside(hashes: Column, at: Column, among_groups: bool) -> Column:
    """The step from the digest at a place (from 0) of a run to the run's node."""
    return F.array(F.struct(F.array_join(F.slice(hashes, F.lit(1), at), "").alias("before"),
                            F.array_join(F.slice(hashes, at + 2, F.lit(WIDTH)), "").alias("after"), F.lit(among_groups).alias("among_groups")))


def numbered(leaves: DataFrame) -> DataFrame:
    """Number the groups as `tree`, a group's leaves as `at`, and give each group's size as `n`.

    Leaves lie in ranges, so a large group is numbered by many tasks; only counts by range are added up.
    """
    ranged = stored(leaves.repartitionByRange("group", "id", "hash").withColumn("part", F.spark_partition_id()), "leaves")
    group = Window.partitionBy("group")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("group", "part").agg(F.count("*").alias("n"))
    sizes = stored(sizes.select("group", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"), F.sum("n").over(group).alias("n"),
                                F.min("part").over(group).alias("first")), "sizes")
    groups = sizes.where("part = first").select("group", "first")
    # One row for each range that a group begins in.
    ahead = groups.groupBy("first").agg(F.count("*").alias("begun"))
    ahead = ahead.select("first", F.coalesce(F.sum("begun").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    trees = groups.join(ahead, "first").select("group", (F.col("ahead") + F.row_number().over(Window.partitionBy("first").orderBy("group")) - 1).alias("tree"))
    placed = ranged.withColumn("at", F.row_number().over(Window.partitionBy("group", "part").orderBy("id", "hash")) - 1)
    return placed.join(sizes.join(trees, "group"), ["group", "part"]).select("tree", (F.col("begin") + F.col("at")).alias("at"), "n", "hash", "id", "more")


def node(tree: Column, level: int, at: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), at.cast("long").alias("at"))


def runs_of(nodes: DataFrame, level: int, *more: str) -> DataFrame:
    """Up to 16 neighbours each of the trees that have several nodes, in order, and their common node."""
    run = F.floor(F.col("at") / WIDTH)
    members = F.sort_array(F.collect_list(F.struct("at", "hash", "node", *more))).alias("members")
    runs = nodes.where("n > 1").groupBy("tree", run.alias("run")).agg(members, F.ceil(F.max("n") / WIDTH).alias("n"))
    return runs.select("tree", F.col("run").alias("at"), "n", F.sha2(F.array_join("members.hash", ""), 256).alias("hash"), node(F.col("tree"), level, F.col("run")).alias("node"), "members")


def climb(nodes: DataFrame, level: int, largest: int) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Build the trees above `nodes`: the first steps of all nodes below a top, the tops, and the last level."""
    steps, tops = [], []
    among_groups = F.col("tree") == GROUPS
    while largest > 1:
        level, largest = level + 1, -(-largest // WIDTH)
        runs = stored(runs_of(nodes, level), "nodes")
        for is_top in (False, True):
            exploded = runs.where(among_groups if is_top else ~among_groups).select(F.col("node").alias("to"), F.col("members.hash").alias("hashes"), F.posexplode("members").alias("place", "member"))
            steps.append(exploded.select(F.col("member.node").alias("node"), "to", beside(F.col("hashes"), F.col("place"), is_top).alias("path")))
        tops.append(nodes.where("n = 1"))
        nodes = runs.drop("members")
    return steps, [*tops, nodes.where("n = 1")], level


def union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


def prove_rows(docs: DataFrame, leaf: Column, group: str = "source", id_col: str = "doc_id", **more: Column) -> DataFrame:
    """For every row its digest `leaf`, its group's digest `subroot`, the dataset's `root`, and the `path`.

    Rows of a group stand in order of their ids, then digests; groups in the bytewise order of their names,
    the null group first, as are null ids. A group of one row has that row's digest. Repeated rows are
    leaves of their own. `path` leads from the leaf to the root, see `folded` and `siblings`. Returns the
    id column, the columns given as `more`, then these four. An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rest = F.struct(F.lit(0).alias("_"), *[c.alias(k) for k, c in more.items()])
    # Texts are read once, here; all that follows works on digests.
    leaves = stored(docs.select(name.alias("group"), F.col(f"`{id_col}`").alias("id"), leaf.alias("hash"), rest.alias("more")), "digests")
    at_leaf = node(F.col("tree"), 0, F.col("at"))
    nodes = stored(numbered(leaves).withColumn("node", at_leaf), "numbered")
    n_leaves, largest, n_groups = (x or 0 for x in nodes.agg(F.count("*"), F.max("n"), F.max("tree") + 1).first())

    packed = stored(runs_of(nodes, 1, "id", "more"), "runs")
    lone = nodes.where("n = 1")
    alone = lone.select("node", F.array(F.struct("at", "hash", "node", "id", "more")).alias("members"), F.lit(False).alias("several"))
    steps, tops, own_levels = climb(packed.drop("members"), 1, -(-largest // WIDTH))
    tops = union([lone.select("tree", "hash", "node"), *[t.select("tree", "hash", "node") for t in tops]])
    tops = tops.select(F.lit(GROUPS).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(n_groups).cast("long").alias("n"), "hash", "node")
    further, top, all_levels = climb(stored(tops, "subroots"), own_levels, n_groups)
    root = union([t.select("hash") for t in top]).first()

    ways = union([*steps, *further]) if steps or further else None
    above = nodes.limit(0).select("node", F.array().cast(PATH).alias("path")) if ways is None else stored(ways, "steps")
    reach = 1
    while reach < all_levels:
        then = above.select(F.col("node").alias("to"), F.col("to").alias("there"), F.col("path").alias("rest"))
        longer = F.concat("path", F.coalesce("rest", F.array().cast(PATH)))
        above = stored(above.join(then, "to", "left").select("node", F.coalesce("there", "to").alias("to"), longer.alias("path")), "paths")
        reach *= 2

    runs = packed.select("node", "members", F.lit(True).alias("several")).union(alone)
    runs = runs.repartition(1 + n_leaves // TASK_LEAVES, "node").join(above.select("node", "path"), "node", "left")
    each = runs.select("several", F.coalesce("path", F.array().cast(PATH)).alias("above"), F.col("members.hash").alias("hashes"), F.posexplode("members").alias("place", "member"))
    path = F.when(F.col("several"), F.concat(beside(F.col("hashes"), F.col("place"), False), "above")).otherwise(F.col("above"))
    out = each.select("member", path.alias("path"))
    subroot = folded(F.col("member.hash"), F.filter("path", lambda step: ~step["among_groups"]))
    return out.select(F.col("member.id").alias(id_col), *[F.col(f"member.more.`{k}`").alias(k) for k in more], F.col("member.hash").alias("leaf"),
                      subroot.alias("subroot"), F.lit(root[0] if root else None).cast("string").alias("root"), "path")
