"""Connected components of a large graph by alternating star contraction.

Links always point from the greater node to the smaller one. A *large star* step moves every
greater neighbour of a node to the node's smallest neighbour; a *small star* step moves a
node and its smaller neighbours to the smallest of them. Each pair of steps keeps what is
connected and roughly halves the length of a chain, so the number of passes grows with the
logarithm of the longest chain. The passes end when the links no longer change: every node
then points at the smallest node of its component.

A pass is grouped minima, combined before the shuffle, and joins. The smaller ends of links
gather most of them; the join on those reads stored tables on both sides, so adaptive
execution can split a node that has a large share of all links.
Each pass is written to the session's checkpoint folder, which cuts the lineage; the tables
of earlier passes are deleted as soon as the next one exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.operators.current import discard, materialize


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the greater to the smaller node, without loops and NULLs."""
    return links.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Attach every greater neighbour of a node to the smallest neighbour of that node."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("node"), F.col("src").alias("other")))).alias("e")).select("e.*")
    smallest = materialize(ends.groupBy("node").agg(F.min("other").alias("other")).select(
        F.col("node").alias("dst"), F.least("node", "other").alias("root")))
    moved = materialize(_downward(links.join(smallest, "dst").select("src", F.col("root").alias("dst"))))
    discard(smallest)
    return moved


def _small_star(links: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("root"))
    return materialize(_downward(links.join(smallest, "src").select(F.explode(F.array(
        F.struct("src", F.col("root").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("root").alias("dst")))).alias("e")).select("e.*")))


def _summary(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    digest = F.xxhash64("src", "dst").cast("decimal(20,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(digest), F.bit_xor(F.xxhash64("dst", "src"))).first())


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, label)`` where label is the smallest starting label in the node's component.

    ``edges`` has columns ``src`` and ``dst`` (undirected, of one orderable type); ``nodes``
    has ``node`` and may contain nodes without edges. With a ``label`` column, nodes start
    from it (NULL labels are passed over, as for hub nodes); without one, each node starts
    as its own label. Chains may have any length.
    """
    links = materialize(_downward(edges))
    before = _summary(links)
    while before[0]:
        wide = _large_star(links)
        discard(links)
        links = _small_star(wide)
        discard(wide)
        after = _summary(links)
        if after == before:
            break
        before = after
    rooted = nodes.distinct().join(links.withColumnRenamed("src", "node"), "node", "left").withColumn(
        "dst", F.coalesce("dst", "node"))
    if "label" not in nodes.columns:
        return rooted.select("node", F.col("dst").alias("label"))
    labels = rooted.groupBy("dst").agg(F.min("label").alias("label"))
    return rooted.select("node", "dst").distinct().join(labels, "dst").select("node", "label")
