"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinstate.llm.common import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hook neighbours of each node to the smallest node around it.

    The large star moves a node's larger neighbours, the small star the node
    itself and its smaller neighbours.  Minima are summed up before the shuffle
    and joined back, so a node with very many neighbours is never one group.
    """
    if large:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = around.groupBy("u").agg(F.min("v").alias("low")).select(
        F.col("u").alias("centre"), F.least("u", "low").alias("low"))
    hooked = around.join(lowest, F.col("u") == F.col("centre"))
    if large:
        moved = hooked.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = hooked.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
    return moved.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for nodes with edges.

    ``edges`` has two bigint columns u and v; direction, order, repeats and
    loops do not matter.  Alternates large and small stars until the edges form
    stars, which takes a number of rounds logarithmic in the size of a component.
    """
    edges = materialize(edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "component-edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state
        edges = materialize(_star(_star(edges, large=True), large=False), "component-edges")
