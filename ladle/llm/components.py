"""Connected components of an undirected graph by alternating star operations.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest neighbour, until every node points at its component's smallest node.
Rounds grow with the logarithm of the longest path, and minima are taken before
the shuffle, so a node with very many links is no hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.tables import settle


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours and itself to its smallest neighbour."""
    if larger:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("low"))
    linked = around.join(least, F.col("a") == F.col("node"))
    if larger:
        made = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        made = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return made.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); the component is its smallest node."""
    state = settle(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "component-edges")
    mark = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        state = settle(_star(_star(state, larger=True), larger=False), "component-edges")
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        state.select("b", "b").distinct())
