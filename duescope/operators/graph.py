"""Connected components over an edge table, in rounds that grow with the
logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duescope.sources.stages import stored_once


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Move the edges of each node ``u`` to its smallest neighbour (or itself).

    With ``larger_only`` the neighbours above ``u`` move; otherwise each edge
    is seen from its larger end, and ``u`` moves along with its neighbours.
    """
    seen = edges.union(edges.select("v", "u")).toDF("u", "v") if larger_only else edges
    # the least neighbour is found by a grouped minimum, combined before the shuffle
    least = seen.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("k"), F.least("u", "m").alias("m"))
    joined = seen.join(least, seen.u == least.k)
    if larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("k", "m"))
    return moved.where("u <> v").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of an undirected edge table; the
    component is its smallest node. Null ends are ignored.

    Alternates two steps until the edges form stars: larger neighbours move to
    the least neighbour of a node, then smaller ones do. Each round is written
    to the shared checkpoint folder, so a lost executor repeats one round only.
    Edges never outnumber those given, whatever the size of a component.
    """
    a, b = F.col(src), F.col(dst)
    nodes = edges.where(a.isNotNull() & b.isNotNull())
    current = stored_once(
        nodes.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components")
    loops = current.where("u = v").select("u", "v")
    links = current.where("u > v")
    before = None
    while True:
        links = stored_once(_to_smallest(_to_smallest(links, True), False), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
    members = links.union(links.select("v", "v")).union(loops)
    return members.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
