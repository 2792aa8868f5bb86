"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another one.

    ``edges`` has columns ``src`` and ``dst`` of any one orderable type. The
    component is its smallest node. Edges with a null end and loops are left
    out; a node without edges isn't returned, it is a component of its own.

    Alternating star steps: each node's larger neighbours are linked to the
    smallest node of its neighbourhood, then its smaller ones are, until
    every component is one star. A round keeps at most as many edges as
    before, so a hub costs its number of edges and never their square; a few
    rounds suffice even for long chains. Each round is checkpointed, so a
    lost executor costs that round only.
    """
    links = (
        edges.where("src is not null and dst is not null and src <> dst")
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("parent"))
        .distinct()
        .checkpoint()
    )
    state = _state(links)
    while state[0]:
        links = _small_star(_large_star(links)).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("node").alias("at"), F.col("parent").alias("near")).unionByName(
        links.select(F.col("parent").alias("at"), F.col("node").alias("near"))
    )
    lowest = both.groupBy("at").agg(F.min("near").alias("low")).select("at", F.least("at", "low").alias("low"))
    larger = both.where("near > at").join(lowest, "at")
    return larger.select(F.col("near").alias("node"), F.col("low").alias("parent")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("parent").alias("low"))
    moved = links.join(lowest, "node").where("parent <> low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    return moved.unionByName(lowest.select("node", F.col("low").alias("parent"))).distinct()
