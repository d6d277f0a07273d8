"""Groups of similar items from shared buckets, in DataFrame operations only.

Items that share a bucket may be similar. A small bucket compares all its members.
The members of a large one are first compared with one leader, the one that shares
most buckets with others, as edited copies are often closer to their original than
to each other. That joins most of them to one group.

In buckets that still hold several groups, all pairs of different groups are compared,
so no link is missed. Members are gathered in blocks of bounded size, and every two blocks
of a bucket meet in one row, where the items' small sketches are compared. Only pairs with
near sketches leave that row and are verified. The number of comparisons still grows with
the square of such a bucket, but each is cheap, and memory and disk follow its near pairs.

Without ``compare_all``, such buckets are sorted by their members' other buckets instead,
and each member is compared with the next few. That takes less time in large families of
edited copies, but items that are only similar to a distant member can stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import ROWS_PER_TASK, checkpointed, compacted

SMALL_BUCKET = 8
# Sort orders of a bucket, and how many of the next members each one is compared with in every order.
ORDERS, NEXT_MEMBERS = 2, 2
# Sorted members that one window holds, and about as many that are gathered in one row to compare all.
BLOCK = 1000


def similar_groups(nodes: DataFrame, verify: Callable[[DataFrame], DataFrame], near: Callable[[Column, Column], Column] | None = None,
                   compare_all: bool = True, near_pairs: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``(node, root)`` for every node with a similar one in a bucket: groups connected by verified links.

    ``nodes`` has ``node``, a small ``sketch`` and ``buckets``, an array of distinct numbers
    or null, best equally long in all nodes. ``verify`` takes distinct pairs ``(a, b)`` and
    returns the similar ones; ``near`` says of two sketches whether their nodes may be similar.
    ``near_pairs`` can take its place: it gets the members that :func:`split_buckets` returns, and gives
    the pairs ``(a, b)`` of different groups that may be similar. Without ``near``, no ``sketch`` is needed.
    With ``compare_all`` no pair of a bucket is left out, and time can grow with the square of its size.
    """
    shared = shared_buckets(nodes.select("node", F.explode("buckets").alias("bucket")))
    large = with_leaders(shared.filter(F.col("size") > SMALL_BUCKET))
    groups = connected_groups(verify(close_pairs(shared).unionByName(leader_pairs(large)).distinct()))
    rooted = large.join(groups, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "bucket")
    split = split_buckets(rooted)
    if split.isEmpty():
        return groups
    if not compare_all:
        apart = neighbour_pairs(split, nodes)
    elif near_pairs:
        apart = near_pairs(split)
    else:
        apart = pairs_of_blocks(facing_blocks(split, nodes.select("node", "sketch")), near)
    apart = apart.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return connected_groups(verify(apart.distinct()).unionByName(groups.filter("node <> root").toDF("a", "b")))


def split_buckets(rooted: DataFrame) -> DataFrame:
    """Members of buckets that hold several groups, with the largest group's root and the bucket's size."""
    counts = rooted.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    buckets = counts.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("size"), F.count("*").alias("groups"))
    return compacted(rooted.join(compacted(buckets.filter("groups > 1").drop("groups")), "bucket"))


def neighbour_pairs(split: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of different groups among members that lie together when their bucket is sorted by other buckets.

    All buckets are sorted as one range, so that a large one is spread over many tasks.
    """
    members = split.groupBy("node", "root").agg(F.collect_list("bucket").alias("in_buckets")).join(nodes.select("node", "buckets"), "node")
    members = members.select("node", "root", "buckets", F.explode("in_buckets").alias("bucket"))
    members = members.select("*", F.explode(F.sequence(F.lit(1), F.lit(ORDERS))).alias("step"))
    place = F.array_position("buckets", F.col("bucket")).cast("int") - 1
    others = [F.get("buckets", (place + k * F.col("step")) % F.size("buckets")).alias(f"other_{k}") for k in (1, 2, 3)]
    members = compacted(members.select("step", "bucket", *others, "node", "root"))
    order = ["step", "bucket", "other_1", "other_2", "other_3", "node"]
    partitions = int(split.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = members.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    row = checkpointed(row.select("step", "bucket", "node", "root", F.monotonically_increasing_id().alias("row")))
    # The first rows of a block also end the one before.
    block = F.floor(F.col("row") / BLOCK)
    row = row.select("*", F.explode(F.array_distinct(F.array(block, F.floor((F.col("row") - NEXT_MEMBERS) / BLOCK)))).alias("block"))
    following = Window.partitionBy("block").orderBy("row")
    mates = [F.lead(F.struct("step", "bucket", "node", "root"), k).over(following) for k in range(1, NEXT_MEMBERS + 1)]
    row = row.select("step", "bucket", "node", "root", F.array(*mates).alias("mates"))
    apart = F.expr("filter(mates, mate -> mate.step = step AND mate.bucket = bucket AND mate.root <> root)")
    pairs = row.select("node", F.explode(apart["node"]).alias("mate"))
    return pairs.select(F.greatest("node", "mate").alias("a"), F.least("node", "mate").alias("b"))


def facing_blocks(split: DataFrame, sketches: DataFrame) -> DataFrame:
    """Every two blocks of a bucket that may hold links between its groups, in one row.

    Columns: ``node, root, sketch``, arrays of one block's members, and ``other, other_root,
    other_sketch``, those of a block of members outside the bucket's largest group.
    """
    # Each sketch is moved once to its node, and from there to the node's buckets.
    places = split.groupBy("node", "root").agg(F.collect_list(F.struct("bucket", "main", "size")).alias("places"))
    members = places.join(sketches, "node").select(F.struct("node", "root", "sketch").alias("member"), F.inline("places"))
    blocks = F.ceil(F.col("size") / BLOCK)
    members = members.select("bucket", "member", "main", blocks.alias("blocks"), F.pmod(F.xxhash64("member.node"), blocks).alias("block"))
    inside = members.groupBy("bucket", "block").agg(F.collect_list("member").alias("members"))
    outside = members.filter("member.root <> main").withColumn("other_block", F.col("block"))
    # Blocks outside are sent to all blocks of their bucket, so that a large bucket is spread over many tasks.
    outside = outside.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    outside = outside.groupBy("bucket", "block", "other_block").agg(F.collect_list("member").alias("others"))
    names = {"node": "other", "root": "other_root", "sketch": "other_sketch"}
    return inside.join(outside, ["bucket", "block"]).select(*[F.col(f"members.{c}").alias(c) for c in names], *[F.col(f"others.{c}").alias(o) for c, o in names.items()])


def pairs_of_blocks(blocks: DataFrame, near: Callable[[Column, Column], Column]) -> DataFrame:
    """The pairs ``(a, b)`` of nodes from facing blocks that are in different groups and have near sketches."""
    others = F.arrays_zip("other", "other_root", "other_sketch").alias("others")
    members = blocks.select(F.inline(F.arrays_zip("node", "root", "sketch")), others)
    found = F.filter("others", lambda o: (o["other_root"] != F.col("root")) & near(F.col("sketch"), o["other_sketch"]))
    return members.select(F.col("node").alias("a"), F.explode(found["other"]).alias("b"))


def shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` that are not alone in their bucket, with its size."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return compacted(members.join(compacted(sizes), "bucket"))


def with_leaders(large: DataFrame) -> DataFrame:
    """``large`` with each bucket's leader: the member whose buckets hold the most members in all."""
    weights = large.groupBy("node").agg(F.sum("size").alias("weight"))
    leaders = large.join(weights, "node").groupBy("bucket").agg(F.max_by("node", F.struct("weight", "node")).alias("leader"))
    return compacted(large.join(compacted(leaders), "bucket"))


def close_pairs(shared: DataFrame) -> DataFrame:
    """All pairs of each small bucket."""
    small = shared.filter(F.col("size") <= SMALL_BUCKET).groupBy("bucket").agg(F.collect_list("node").alias("nodes"))
    mates = F.filter("nodes", lambda other: other < F.col("node"))
    small = small.select("nodes", F.explode("nodes").alias("node"))
    return small.select(F.col("node").alias("a"), F.explode(mates).alias("b"))


def leader_pairs(large: DataFrame) -> DataFrame:
    """Each member of a large bucket with the bucket's leader."""
    return large.filter("node <> leader").select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b"))


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node, where root is the smallest node connected to it.

    Alternates large-star and small-star steps: each node hands its larger, then
    its smaller neighbours to the smallest neighbour, until every group is a star
    around its root.
    """
    edges = compacted(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    # Steps never add edges.
    tasks = 1 + edges.count() // ROWS_PER_TASK
    while not is_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = compacted(edges.coalesce(tasks).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = edges.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = compacted(small.unionByName(least.select("a", F.col("least").alias("b"))).coalesce(tasks).distinct())
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return compacted(edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots))


def is_stars(edges: DataFrame) -> bool:
    """Whether each node has either one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("ends")).filter("up > 0 AND ends > 1").isEmpty()
