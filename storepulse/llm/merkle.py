"""A manifest that proves each document unchanged: one Merkle tree for each group, and one over the groups.

Leaves are numbered within their group.  Level by level, conditional aggregates
spread the nodes with one parent over ``FANOUT`` slot columns.  All columns
concatenated give the parent's hash; all but a node's own give its siblings.
Back down from the root, a leaf gathers the siblings that lead up to it.  Its
hash folded with them is the root, unless the document has changed.

Hashes are SHA-256 in lower-case hex, over the hex text of the nodes below.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.ranking import with_total_before
from storepulse.session import stored

FANOUT = 3


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(columns: Sequence[str]) -> Column:
    """The hash of a row's values: each as its UTF-8 length, ``:`` and its text, or as ``-`` where it is null."""
    texts = [F.col(c).cast("string") for c in columns]
    return _hash(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def proof_hash(siblings: str) -> Column:
    """One hash over all siblings on the way from a leaf to the root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: str, siblings: str) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(siblings, F.col(leaf), lambda h, s: _hash(s["left"], h, s["right"]))


def _climb(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The slot columns of each level, and the one node that is left of each tree.

    ``nodes`` has (tree, place, size, node): ``size`` nodes in a tree, placed from 0,
    each a struct with its ``hash``.  A tree with one node left waits for the others.
    """
    levels, slots = [], [f"slot{i}" for i in range(FANOUT)]
    while largest > 1:
        own = [F.max(F.when(F.col("place") % FANOUT == i, F.col("node"))).alias(s) for i, s in enumerate(slots)]
        level = stored(nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
                            .agg(F.max("size").alias("size"), *own), "merkle_levels")
        levels.append(level)
        above = _hash(*(F.coalesce(F.col(s)["hash"], F.lit("")) for s in slots))
        node = F.struct(F.when(F.col("size") > 1, above).otherwise(F.col("slot0.hash")).alias("hash"))
        nodes = level.select("tree", "place", F.ceil(F.col("size") / FANOUT).alias("size"), node.alias("node"))
        largest = -(-largest // FANOUT)
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tops`` (tree, place, node, siblings and more) replaced by the leaves below them, with all their siblings."""
    kept = [c for c in tops.columns if c not in ("tree", "place", "node", "siblings")]
    for level in reversed(levels):
        hashes = [F.coalesce(F.col(f"slot{i}.hash"), F.lit("")) for i in range(FANOUT)]
        below = F.array(*(F.struct((F.col("place") * FANOUT + i).alias("place"), F.col(f"slot{i}").alias("node"),
                                   F.concat(F.lit(""), *hashes[:i]).alias("left"),
                                   F.concat(F.lit(""), *hashes[i + 1:]).alias("right")) for i in range(FANOUT)))
        found = (level.join(tops.drop("node"), ["tree", "place"])
                      .select("tree", "size", "siblings", *kept, F.explode(below).alias("below"))
                      .where("below.node is not null"))
        own = F.when(F.col("size") > 1, F.array(F.struct("below.left", "below.right"))).otherwise(
            F.array().cast("array<struct<left:string,right:string>>"))
        tops = found.select("tree", "below.place", "below.node", F.concat(own, "siblings").alias("siblings"), *kept)
    return tops


def build_manifest(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source",
                   current: Mapping[str, str] | None = None) -> DataFrame:
    """(key, leaf, current_leaf, subroot, root, siblings) of every row.

    A leaf covers the values of ``columns``.  In each group leaves stand in order of
    the key, nulls first; every ``FANOUT`` neighbours hash to a parent until one
    node is left, the group's ``subroot``.  The subroots, in order of the group, hash
    to the ``root`` in the same way.  ``siblings`` lists, from the leaf up, the hashes
    to the left and right of each node on the way.

    ``current`` names columns that hold today's values of others; ``current_leaf``
    covers those instead.  Rows that share a key stand in order of their hashes and
    have a leaf each.  An empty table gives no rows.
    """
    now = [(current or {}).get(c, c) for c in columns]
    leaves = docs.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf_hash(columns).alias("hash"),
                         leaf_hash(now).alias("now"))
    order = [F.col(c).asc_nulls_first() for c in ("group", "key", "hash")]
    placed = with_total_before(leaves, order, F.lit(1), "place")
    groups = stored(placed.groupBy("group").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")), "groups")
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    own = groups.withColumnRenamed("group", "_group")
    nodes = (placed.join(own, placed["group"].eqNullSafe(own["_group"]))
                   .select("tree", (F.col("place") - F.col("tree")).alias("place"), "size",
                           F.struct("hash", "key", "now").alias("node")))
    levels, subroots = _climb(nodes, largest)

    # The groups' places in the upper tree follow their first leaves' places.
    ranked = with_total_before(groups.select("tree"), [F.col("tree")], F.lit(1), "place")
    upper = ranked.join(subroots.select("tree", "node"), "tree").select(
        F.lit(0).alias("tree"), "place", F.lit(n_groups).alias("size"),
        F.struct("node.hash", F.col("tree").alias("group_tree")).alias("node"))
    upper_levels, root = _climb(stored(upper, "subroots"), n_groups)
    none = F.array().cast("array<struct<left:string,right:string>>")
    tops = _descend(upper_levels, root.select("tree", "place", "node", F.col("node.hash").alias("root"),
                                              none.alias("siblings")))
    tops = tops.select(F.col("node.group_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "node",
                       F.col("node.hash").alias("subroot"), "root", "siblings")
    if not levels:
        # Every group is a single leaf, which is its own subroot.
        tops = tops.drop("node").join(nodes.select("tree", "node"), "tree")
    found = _descend(levels, tops)
    return found.select(F.col("node.key").alias(key), F.col("node.hash").alias("leaf"),
                        F.col("node.now").alias("current_leaf"), "subroot", "root", "siblings")


def verify_documents(docs: DataFrame, columns: Sequence[str], current: Mapping[str, str], key: str = "doc_id",
                     group: str = "source") -> DataFrame:
    """The manifest with ``folded_root``, which follows from today's values, and whether it is the root."""
    found = build_manifest(docs, columns, key, group, current)
    checked = found.withColumn("folded_root", folded("current_leaf", "siblings"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
