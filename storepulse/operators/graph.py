"""Graph algorithms as iterated DataFrame joins.

Both algorithms join nodes and edges once per iteration and store each result
in the session's checkpoint folder, so the plan never grows with the number of
iterations and a lost executor only recomputes from the last one.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import spread, stored

# Nodes of a block, at most about.
BLOCK_NODES = 200_000


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of each edge, as (src, dst, plus any other columns)."""
    other = [c for c in edges.columns if c not in (src, dst)]
    return (edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), *other)
                 .unionByName(edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"), *other)))


def _stars(links: DataFrame) -> DataFrame:
    """Link every node's neighbours to the smallest node among them and itself.

    The two steps of alternating stars: first every node hands its larger
    neighbours to the smallest one it knows, then its smaller ones.
    """
    both = undirected(links)
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("least"))
    larger = (both.where(F.col("dst") > F.col("src")).join(smallest, "src")
                  .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())
    smallest = larger.groupBy("src").agg(F.min("dst").alias("least"))
    smaller = (larger.join(smallest, "src").where(F.col("dst") > F.col("least"))
                     .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
    return smaller.unionByName(smallest.withColumnRenamed("least", "dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id of its component.

    Links are turned into stars around ever smaller nodes until nothing
    changes; then each node is linked to the smallest of its component and to
    nothing else.  The number of rounds grows with the logarithm of the graph,
    not with its longest path.  Edges with a null end or from a node to itself
    link nothing, though the latter's node is a component.
    """
    given = edges.select("src", "dst").where("src is not null and dst is not null")
    alone = given.where("src = dst").select("src", "dst")
    links = stored(given.where("src <> dst").select(F.greatest("src", "dst").alias("src"),
                                                    F.least("src", "dst").alias("dst")).distinct(), "components")
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        links = stored(_stars(links), "components")
    return (links.unionByName(links.select(F.col("dst").alias("src"), "dst")).unionByName(alone)
                 .groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component")))


def _cells(edges: DataFrame, nodes: DataFrame, blocks: int) -> DataFrame:
    """Edges dealt into cells, one for each two blocks of nodes, that stay where they are.

    Only what a cell's nodes hold travels then, not the edges.
    """
    placed = undirected(edges).join(nodes.select(F.col("node").alias("src"), "block", "place"), "src")
    cells = placed.select((_block("dst", blocks) * blocks + F.col("block")).alias("cell"), "place", "dst", "weight")
    return spread(cells, "cell").sortWithinPartitions("cell").persist()


def _block(node: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(blocks)).cast("int")


def _inflow(cells: DataFrame, state: DataFrame, blocks: int) -> DataFrame:
    """(node, inflow): what each node gets if all share out their ``residual`` by the weight of their edges."""
    shares = (state.groupBy("block")
                   .agg(F.array_sort(F.collect_list(F.struct("place", (F.col("residual") / F.col("total")).alias("share"))))
                         .getField("share").alias("shares"))
                   .select(F.explode(F.sequence("block", F.col("block") + blocks * (blocks - 1), F.lit(blocks))).alias("cell"),
                           "shares"))
    return (cells.join(shares, "cell").groupBy(F.col("dst").alias("node"))
                 .agg(F.sum(F.col("weight") * F.get("shares", F.col("place"))).alias("inflow")))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """(node, rank) for an undirected weighted graph with edges (src, dst, weight).

    ``r(v) = (1 - d) / n + d * sum_u r(u) * w(u, v) / W(u)`` is solved by
    conjugate gradients, which takes far fewer steps than applying the formula
    again and again.  It starts from the weighted-degree distribution
    ``W(v) / sum W`` (the fixed point of the walk without teleports) and ends
    when applying the formula once more would change the ranks by less than
    ``tolerance`` in all.
    Every node has an edge, so no rank mass leaks and the ranks sum to 1.
    Without edges there are no ranks.
    """
    totals = undirected(edges.select("src", "dst", "weight")).groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").cast("double").alias("total"))
    totals = stored(totals, "ranks")
    n, weight = totals.agg(F.count(F.lit(1)), F.sum("total")).first()
    if not n:
        return totals.withColumnRenamed("total", "rank")
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(ceil(2 * sqrt(parts)), ceil(n / BLOCK_NODES))
    place = F.row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    rank = F.col("total") / F.lit(weight)
    state = stored(totals.withColumn("block", _block("node", blocks)).withColumn("place", place)
                         .withColumns({"rank": rank, "residual": (1 - damping) * (1 / F.lit(n) - rank),
                                       "step": F.lit(0.0), "effect": F.lit(0.0)}), "ranks")
    cells = _cells(edges.select("src", "dst", "weight"), state, blocks)
    size = length = ahead = None
    while True:
        # What the residual turns into if it is added to the ranks.
        state = stored(state.join(_inflow(cells, state, blocks), "node")
                            .withColumn("turned", F.col("residual") - damping * F.col("inflow")).drop("inflow"), "ranks")
        change, found, along = state.agg(F.sum(F.abs("residual")), F.sum(F.col("residual") ** 2 / F.col("total")),
                                         F.sum(F.col("residual") * F.col("turned") / F.col("total"))).first()
        if change < tolerance:
            break
        ahead = found / size if size else 0.0
        length = found / (along - (ahead * found / length if size else 0.0))
        size = found
        state = (state.withColumns({"step": F.col("residual") + ahead * F.col("step"),
                                    "effect": F.col("turned") + ahead * F.col("effect")})
                      .withColumns({"rank": F.col("rank") + length * F.col("step"),
                                    "residual": F.col("residual") - length * F.col("effect")}).drop("turned"))
    cells.unpersist()
    return state.select("node", "rank")
