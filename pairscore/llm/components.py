"""Connected components of a graph of any size, as joins and aggregations.

The edges are rewritten until every node points at the smallest node of its
component: alternately, all larger neighbours of a node are attached to its
smallest neighbour, and so are all smaller ones (the large-star and small-star
steps of Kiveris et al., 2014). Each step costs two shuffles and the number of
steps grows with the logarithm of the graph. A node with very many neighbours
is only ever a join key, which Spark can split, and never one task's group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.sources.storage import save_table


def _attach(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Edges from every ``v`` to the smallest neighbour of its ``u``."""
    return edges.join(smallest.withColumnRenamed("u", "at"), F.col("u") == F.col("at"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _attach(both, smallest).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = _attach(edges, smallest).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.withColumnRenamed("m", "v")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node points at one node only, which itself points at none."""
    several = edges.groupBy("u").count().where("count > 1").select("u")
    reached = edges.select(F.col("v").alias("at")).distinct()
    on_the_way = edges.join(reached, F.col("u") == F.col("at"), "left_semi").select("u")
    return several.unionByName(on_the_way).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its ``component`` for linked nodes.

    ``links`` has the columns ``a`` and ``b``; a node that is itself the
    smallest of its component is left out, and so are nodes without links.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = save_table(edges, "components")
    while not _settled(edges):
        edges = save_table(_small_star(_large_star(edges)), "components")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
