"""Connected components of large graphs, by joins only."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.running import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b"), F.least("a", "b"))
    both = both.toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = both.join(least, "a")
    if larger:
        return linked.where("b > a").select("b", "m").toDF("a", "b").distinct()
    return linked.select("b", "m").union(least).toDF("a", "b").where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a long, b long): the smallest node it is connected to.

    Alternates linking larger and smaller neighbours to the least node
    nearby until nothing changes, which takes about as many rounds as the
    logarithm of the longest path.  No round has more edges than the graph,
    and every round is written, so a lost executor costs one round.  Without
    edges the result is empty; edges from a node to itself are ignored.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    state = None
    while True:
        edges = stored(_stars(_stars(edges, True), False), "components")
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == state:
            break
        state = sums
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` nodes that each is connected to by the edges from ``a`` to ``b``."""
    least = np.arange(n)
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, least[a])
        new = reduce(lambda x, _: x[x], range(3), new)
        if (new == least).all():
            return least
        least = new
