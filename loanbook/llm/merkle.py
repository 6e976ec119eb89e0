"""A Merkle manifest of a dataset: one root hash, and for every record the proof that it belongs to it.

Records stand in order within trees (one for each language, say), and every
node of a tree is labelled with the interval of record positions below it.
Each level is built from the one below by grouping on the bucket of the label.
Proofs go the other way: a level meets the one above by bucket and containment,
and what a parent's interval holds outside a node's own one are its siblings.

A bucket holds at most eight nodes, so neither a large tree nor a common key
puts more than that into one group, and levels shrink by a factor of eight.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import stored

#: Consecutive nodes below one parent.
RUN = 8


def record_hash(*fields: Column) -> Column:
    """SHA-256 of a record: every field as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a record's hash leads to over its siblings."""
    return F.aggregate(path, digest, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def siblings_hash(path: Column) -> Column:
    """SHA-256 of all siblings of a path, level by level, from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda level: F.concat(level["before"], level["after"]))), 256)


def manifest(records: DataFrame) -> DataFrame:
    """Prove every record's place under one root hash.

    ``records``: tree (string, null for records without one), key (their order
    within it), digest; other columns are kept, apart from the names returned.
    Nulls come first, and trees follow one another bytewise. Records with one
    key stand in the order of their digests, so results don't depend on how the
    table is stored. An empty table gives no rows.

    Adds subroot (the root of the record's tree), root, and path: for every
    level the hashes ``before`` and ``after`` the node, joined.
    """
    extra = [c for c in records.columns if c not in ("tree", "key", "digest", "subroot", "root", "path", "place", "lo", "hi", "size")]
    named = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # joins as a plain key and sorts nulls first
    leaves = stored(records.select(named.alias("tree"), "key", "digest", *extra, F.monotonically_increasing_id().alias("place")))
    levels = tree_levels(in_order(leaves, "key", "digest", "place"))

    upper = tree_levels(in_order(tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"))
    none = F.array().cast("array<struct<before:string,after:string>>")
    root = tops(upper).select("tree", F.col("digest").alias("root"), none.alias("path"))
    trees = with_siblings(upper, root).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    found = with_siblings(levels, stored(trees))
    tree = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return found.select(tree.alias("tree"), "key", "digest", *extra, "subroot", "root", "path")


def in_order(leaves: DataFrame, *order: str) -> DataFrame:
    """Label every leaf with its interval [lo, hi) in its tree, and add the tree's size.

    Leaves are sorted across tasks; the rows that earlier tasks hold of a tree
    give each task its first position, so no task sees a whole tree.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranged.drop("place").withColumn("at", F.monotonically_increasing_id())).withColumn("task", F.shiftright("at", 33))
    tasks = placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")  # one row for each task that holds the tree
    before = F.coalesce(F.sum("rows").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = tasks.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    labelled = placed.join(tasks, ["tree", "task"]).withColumn("lo", F.col("at") + F.col("shift")).drop("at", "task", "shift")
    return stored(labelled.withColumn("hi", F.col("lo") + 1))


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees from the leaves up; nodes above them hold their ``children``, ordered."""
    levels, span = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while span < largest:
        span *= RUN
        inner = levels[-1].where("hi - lo < size").withColumn("bucket", F.floor(F.col("lo") / span))
        nodes = inner.groupBy("tree", "bucket").agg(
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
            F.first("size").alias("size"),
            F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"),
        )
        levels.append(stored(nodes.withColumn("digest", F.sha2(F.concat_ws("", "children.digest"), 256))))
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """tree and digest of the nodes that cover their whole tree."""
    return reduce(DataFrame.union, (level.where("hi - lo = size").select("tree", "digest") for level in levels))


def with_siblings(levels: list[DataFrame], trees: DataFrame) -> DataFrame:
    """The leaves with the siblings of all their ancestors, from each tree's own ``path`` down."""
    carried = [c for c in trees.columns if c not in ("tree", "path")]
    above = None
    for height in reversed(range(len(levels))):
        level = levels[height]
        found = level.where("hi - lo = size").join(trees, "tree")
        if above is not None:
            node = level.where("hi - lo < size").withColumn("bucket", F.floor(F.col("lo") / RUN ** (height + 1)))
            parent = above.select("tree", "bucket", F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("children").alias("run"), "path", *carried)
            inside = node.join(parent, ["tree", "bucket"]).where("lo >= from and hi <= to")
            before = F.filter("run", lambda n: n["hi"] <= F.col("lo"))
            after = F.filter("run", lambda n: n["lo"] >= F.col("hi"))
            beside = F.struct(_joined(before).alias("before"), _joined(after).alias("after"))
            inside = inside.withColumn("path", F.concat(F.array(beside), "path"))
            found = found.unionByName(inside.select(*found.columns))
        above = found.withColumn("bucket", F.floor(F.col("lo") / RUN**height))
    return above


def _joined(nodes: Column) -> Column:
    return F.concat_ws("", F.transform(nodes, lambda n: n["digest"]))
