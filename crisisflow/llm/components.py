"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisisflow.session import fresh_path


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component is its smallest node.

    Each round hangs all neighbours of a node below the smallest of them, first
    the larger neighbours and then the smaller ones, until nothing moves. The
    number of rounds grows with the logarithm of a component's size. Smallest
    neighbours come from a grouped minimum, so a node with very many links is
    no burden for one task.
    """
    spark = links.sparkSession

    def kept(frame: DataFrame) -> DataFrame:
        path = fresh_path(spark, "components")
        frame.distinct().write.parquet(path)
        return spark.read.parquet(path)

    def hang(edges: DataFrame, below: bool) -> DataFrame:
        """Link each node's neighbours (only smaller ones if `below`) to the smallest of them and itself."""
        near = edges if below else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = near.join(least, "a")
        if below:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        else:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return kept(moved.where("a > b"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"))
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = hang(hang(edges, below=False), below=True)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
