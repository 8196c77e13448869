"""Connected components of a large graph by alternating star operations.

A large star links every larger neighbour of a node to the smallest node
around it; a small star does so with the smaller neighbours and the node
itself.  Both keep the components.  Alternating them ends in stars: each node
is linked to the smallest node of its component, after a number of rounds
that grows with the logarithm of the component's size.  Each operation is an
aggregation with partial sums and a join, so no neighbourhood is ever
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpanel.sources.files import checkpoint_table


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star operation on edges (u, v) with u > v."""
    if large:
        around = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).union(
            edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
        )
    else:
        around = edges.select(F.col("u").alias("x"), F.col("v").alias("y"))
    least = around.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    linked = around.join(least, "x")
    if large:
        linked = linked.where("y > x").select(F.col("y").alias("u"), F.col("m").alias("v"))
    else:
        linked = linked.select(F.col("y").alias("u"), F.col("m").alias("v")).union(
            least.select(F.col("x").alias("u"), F.col("m").alias("v"))
        )
    return linked.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v).

    ``component`` is the smallest node that can be reached, itself included.
    Loops, repeated edges and edges with a null end add nothing; without
    edges the result is empty.
    """
    state = checkpoint_table(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges"
    )
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = state.select(mark.alias("m")).first()
    while before["m"][0]:
        state = checkpoint_table(_star(_star(state, large=True), large=False), "edges")
        now = state.select(mark.alias("m")).first()
        if now == before:
            break
        before = now
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
