"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored


def _neighbours(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both directions of each edge, and each node with the smallest of itself and its neighbours."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both, both.groupBy("a").agg(F.least("a", F.min("b")).alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both, smallest = _neighbours(edges)
    return both.where("b > a").join(smallest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them. Edges go from larger to smaller."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    moved = edges.join(smallest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("smallest").alias("b")).where("a != b")
    return moved.unionAll(smallest.select("a", F.col("smallest").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (columns ``a, b``): the smallest node that it reaches.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which keep the components and
    end in one star around each smallest node. The rounds grow with the logarithm of the longest
    path. A node with very many neighbours is reduced to its smallest one before the shuffle.
    The joins ask for a merge: stars take little space in files, by which Spark would choose a broadcast.
    Roots themselves are listed too; links from a node to itself are ignored.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or not found[0]:
            break
        state = found
        edges = stored(_small_star(_large_star(edges)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
